"""Posts put together again: whole question threads, and every version of a post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qamerge.functions.tags import clean_tag_set
from qamerge.sources.raw import child_rows, current_posts, current_users

#: Post history types that set a field: first, edited and rolled back.
SETS = {"title": (1, 4, 7), "body": (2, 5, 8), "tags": (3, 6, 9)}
COMMENT = "array<struct<comment_id: bigint, author: string, text: string>>"
ANSWER = f"array<struct<answer_id: bigint, accepted: boolean, score: int, author: string, body: string, comments: {COMMENT}>>"


def _or_empty(column: str, kind: str) -> Column:
    return F.coalesce(F.col(column), F.array().cast(kind)).cast(kind).alias(column)


def _with_author(rows: DataFrame, users: DataFrame, user: str, own_name: str) -> DataFrame:
    """Adds ``author``: the current name of the user, or the name kept in the row."""
    names = users.select(F.col("ArchiveVersion").alias("_archive"), F.col("Id").alias("_user"), F.col("DisplayName").alias("_name"))
    # Rows without a user are spread over values that no user has, so they don't meet in one task.
    key = F.struct(F.col("ArchiveVersion").cast("int"), F.coalesce(F.col(user), F.xxhash64("Id")), F.col(user).isNull())
    match = key == F.struct(F.col("_archive").cast("int"), F.col("_user"), F.lit(False))
    return rows.join(names, match, "left").withColumn("author", F.coalesce("_name", own_name)).drop("_archive", "_user", "_name")


def question_threads(posts: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """One row per question with its comments and its answers, each with their comments, in reading order.

    The accepted answer comes first, then the others by falling score;
    comments are in the order they were written.
    """
    written = F.struct("CreationDate", F.col("Id").alias("comment_id"), "author", F.col("Text").alias("text"))
    by_post = (_with_author(comments, users, "UserId", "UserDisplayName").where(F.col("PostId").isNotNull())
               .groupBy("ArchiveVersion", F.col("PostId").alias("Id")).agg(F.array_sort(F.collect_list(written)).alias("comments"))
               .withColumn("comments", F.transform("comments", lambda c: F.struct(c["comment_id"], c["author"], c["text"]))))
    posts = (_with_author(posts.where(F.col("PostTypeId").isin(1, 2)), users, "OwnerUserId", "OwnerDisplayName")
             .join(by_post, ["ArchiveVersion", "Id"], "left").withColumn("comments", _or_empty("comments", COMMENT)))
    questions = posts.where(F.col("PostTypeId") == 1)
    answers = posts.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
    accepted = (questions.where(F.col("AcceptedAnswerId").isNotNull())
                .select("ArchiveVersion", F.col("AcceptedAnswerId").alias("Id"), F.col("Id").alias("ParentId"), F.lit(True).alias("accepted")))
    answer = F.struct((~F.col("accepted")).alias("other"), (-F.col("Score").cast("long")).alias("rank"), F.col("Id").alias("answer_id"),
                      "accepted", F.col("Score").alias("score"), "author", F.col("Body").alias("body"), "comments")
    by_question = (answers.join(accepted, ["ArchiveVersion", "Id", "ParentId"], "left").fillna(False, ["accepted"])
                   .groupBy("ArchiveVersion", F.col("ParentId").alias("Id")).agg(F.array_sort(F.collect_list(answer)).alias("answers"))
                   .withColumn("answers", F.transform("answers", lambda a: F.struct(
                       *(a[c] for c in ("answer_id", "accepted", "score", "author", "body", "comments"))))))
    return (questions.join(by_question, ["ArchiveVersion", "Id"], "left")
            .select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("question_id"), F.col("Title").alias("title"),
                    F.col("Body").alias("body"), "author", F.coalesce(clean_tag_set("Tags"), F.array().cast("array<string>")).alias("tags"),
                    "comments", _or_empty("answers", ANSWER)))


def post_versions(history: DataFrame) -> DataFrame:
    """Title, body and tags of each post as they stood after every edit, and how long.

    Edits made at the same time are one version; of several that set the same
    field the one with the highest id counts.  A field keeps its last value
    until it is set again.
    """
    kind = F.col("PostHistoryTypeId")
    sets = {field: F.when(kind.isin(*types), F.col("Id")) for field, types in SETS.items()}
    edits = (history.where(kind.isin(*sum(SETS.values(), ())) & F.col("PostId").isNotNull() & F.col("Text").isNotNull())
             .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("PostId").alias("post_id"),
                      F.col("CreationDate").alias("valid_from"))
             .agg(*[F.max_by("Text", by).alias(field) for field, by in sets.items()]))
    in_order = Window.partitionBy("archiveversion", "post_id").orderBy("valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return edits.select("archiveversion", "post_id", F.row_number().over(in_order).alias("version"), "valid_from",
                        F.lead("valid_from").over(in_order).alias("valid_to"),
                        *[F.last(field, ignorenulls=True).over(so_far).alias(field) for field in SETS])


def question_threads_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return question_threads(current_posts(spark, sf_dir), child_rows(spark, sf_dir, "qa_comments"), current_users(spark, sf_dir))


def post_versions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return post_versions(child_rows(spark, sf_dir, "qa_post_history"))
