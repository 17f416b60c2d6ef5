"""Per-tag analytics over questions.

A question's tags here are its clean tag set: tokens of the tag string with
empty and blank tokens dropped, each tag once (``clean_tag_set``).  All counts
are exact; every per-tag aggregation is a hash aggregate with a map-side
partial stage, so a tag carried by a third of all questions is pre-counted in
every task before the shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qamerge.functions import clamp_non_negative, clean_tag_set, hours_between
from qamerge.operators.keys import spread_nulls
from qamerge.sources.raw import child_rows, current_posts

QKEY = ["archiveversion", "question_id"]


def questions(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == 1)


def answers(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == 2)


def question_tags(posts: DataFrame, *extra: str) -> DataFrame:
    """One row per (question, tag) of the clean tag set, with ``extra`` columns kept."""
    return questions(posts).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("question_id"),
        F.explode(clean_tag_set("Tags")).alias("tag"), *extra)


def _answer_keys(posts: DataFrame) -> DataFrame:
    return answers(posts).select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("answer_id"))


def tag_usage_counts(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Questions per tag and archive beside the count stored in the tag table."""
    counted = (question_tags(posts).groupBy("archiveversion", F.col("tag").alias("tag_name"))
               .agg(F.count(F.lit(1)).alias("questions")))
    stored = (tags.dropDuplicates(["ArchiveVersion", "Id"])
              .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("TagName").alias("tag_name"))
              .agg(F.max("Count").alias("stored_count")))
    return (counted.join(stored, ["archiveversion", "tag_name"], "full")
            .select("archiveversion", "tag_name", F.coalesce("questions", F.lit(0)).alias("questions"),
                    "stored_count"))


def accepted_answer_rate_by_tag(posts: DataFrame) -> DataFrame:
    """Per tag: questions, those whose accepted answer exists, and the share."""
    q = questions(posts).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("question_id"),
        spread_nulls("AcceptedAnswerId", "Id").alias("answer_id"), clean_tag_set("Tags").alias("tags"))
    flagged = (q.join(_answer_keys(posts).withColumn("exists", F.lit(1)), ["archiveversion", "answer_id"], "left")
               .select(F.explode("tags").alias("tag"), F.col("exists").isNotNull().cast("long").alias("ok")))
    return (flagged.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"), F.sum("ok").alias("accepted"))
            .withColumn("accept_rate", F.col("accepted") / F.col("questions")))


def unanswered_questions_by_tag(posts: DataFrame) -> DataFrame:
    """Per tag: questions with no answer present and the oldest of them."""
    parents = answers(posts).select(F.col("ArchiveVersion").alias("archiveversion"),
                                    F.col("ParentId").alias("question_id")).where(F.col("question_id").isNotNull())
    q = questions(posts).select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("question_id"),
                                "CreationDate", clean_tag_set("Tags").alias("tags"))
    open_q = q.join(parents, QKEY, "left_anti")
    return (open_q.select(F.explode("tags").alias("tag"), "CreationDate").groupBy("tag")
            .agg(F.count(F.lit(1)).alias("unanswered"), F.min("CreationDate").alias("oldest")))


def closed_questions_by_tag(posts: DataFrame) -> DataFrame:
    """Per tag and year of asking: questions, closed ones and the closed share."""
    rows = question_tags(posts, F.year("CreationDate").alias("year"),
                         F.col("ClosedDate").isNotNull().cast("long").alias("is_closed"))
    return (rows.groupBy("tag", "year").agg(F.count(F.lit(1)).alias("questions"), F.sum("is_closed").alias("closed"))
            .withColumn("closed_share", F.col("closed") / F.col("questions")))


def _tag_sets(posts: DataFrame) -> DataFrame:
    """Questions with their clean tags sorted by code point (UTF-8 byte order)."""
    return questions(posts).select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("question_id"),
                                   F.array_sort(clean_tag_set("Tags")).alias("tags"))


def _question_pairs(posts: DataFrame) -> DataFrame:
    """Unordered tag pairs (tag_a < tag_b) per question.

    Pairs are generated inside each question's own tag array, so no join or
    shuffle is needed to form them; a question's pairs are bounded by the
    size of its tag string (at most k*(k-1)/2 for k tags).
    """
    pairs = F.expr("""flatten(transform(sequence(1, size(tags)),
                        i -> transform(slice(tags, i + 1, size(tags)), b -> named_struct('a', tags[i - 1], 'b', b))))""")
    return (_tag_sets(posts).where(F.size("tags") >= 2)
            .select("archiveversion", "question_id", F.explode(pairs).alias("p"))
            .select("archiveversion", "question_id", F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b")))


def tag_pair_counts(posts: DataFrame) -> DataFrame:
    """Questions carrying each unordered pair of different tags."""
    return _question_pairs(posts).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("questions"))


def related_tags_top_k(posts: DataFrame, k: int = 10) -> DataFrame:
    """For every tag, its ``k`` most frequent companions, ranked."""
    counts = tag_pair_counts(posts)
    both = (counts.select(F.col("tag_a").alias("tag"), F.col("tag_b").alias("related"), "questions")
            .unionByName(counts.select(F.col("tag_b").alias("tag"), F.col("tag_a").alias("related"), "questions")))
    w = Window.partitionBy("tag").orderBy(F.col("questions").desc(), F.col("related").asc())
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("tag", "related", "questions", F.col("rank").cast("int")))


def tag_jaccard_similarity(posts: DataFrame) -> DataFrame:
    """Jaccard similarity of the question sets of tags that share a question."""
    shared = tag_pair_counts(posts).withColumnRenamed("questions", "shared")
    per_tag = question_tags(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    a = per_tag.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a"))
    b = per_tag.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b"))
    return (shared.join(a, "tag_a").join(b, "tag_b")
            .select("tag_a", "tag_b", "shared",
                    (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("jaccard")))


def top_answerers_by_tag(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per tag, the ``k`` users with most accepted answers on questions carrying it.

    An answer that several such questions accept counts once.
    """
    q = questions(posts).where(F.col("AcceptedAnswerId").isNotNull()).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("AcceptedAnswerId").alias("answer_id"),
        clean_tag_set("Tags").alias("tags"))
    a = answers(posts).where(F.col("OwnerUserId").isNotNull()).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("answer_id"),
        F.col("OwnerUserId").alias("user_id"))
    per_user = (q.join(a, ["archiveversion", "answer_id"])
                .select(F.explode("tags").alias("tag"), "archiveversion", "user_id", "answer_id").distinct()
                .groupBy("tag", "archiveversion", "user_id").agg(F.count(F.lit(1)).alias("accepted")))
    w = Window.partitionBy("tag").orderBy(F.col("accepted").desc(), "archiveversion", "user_id")
    return (per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("tag", F.col("rank").cast("int"), "archiveversion", "user_id", "accepted"))


def approx_distinct_responders_by_tag(posts: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimated distinct responders per tag.

    A theta sketch keeps at most ``2 ** log2_entries`` hashes per tag and
    task.  Up to that many responders the count is exact; beyond it the
    relative standard error is ``2 ** (-log2_entries / 2)`` (0.8 %).
    """
    q = questions(posts).select(F.col("ArchiveVersion").alias("archiveversion"),
                                F.col("Id").alias("question_id"), clean_tag_set("Tags").alias("tags"))
    a = answers(posts).where(F.col("OwnerUserId").isNotNull() & F.col("ParentId").isNotNull()).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("ParentId").alias("question_id"),
        F.col("OwnerUserId").alias("user_id"))
    rows = (a.join(q, QKEY).select(F.explode("tags").alias("tag"),
                                   F.concat_ws(":", "archiveversion", "user_id").alias("responder")))
    return rows.groupBy("tag").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("responder", log2_entries)).alias("responders"))


def approx_median_latency_by_tag(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per tag, exact question counts and a sketch-based median of hours to the accepted answer."""
    q = questions(posts).where(F.col("AcceptedAnswerId").isNotNull()).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("AcceptedAnswerId").alias("answer_id"),
        F.col("CreationDate").alias("q_date"), clean_tag_set("Tags").alias("tags"))
    a = answers(posts).select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("answer_id"),
                              F.col("CreationDate").alias("a_date"))
    rows = (q.join(a, ["archiveversion", "answer_id"])
            .select(F.explode("tags").alias("tag"),
                    clamp_non_negative(hours_between("q_date", "a_date")).alias("hours")))
    return rows.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"),
                                   F.percentile_approx("hours", F.lit(0.5), F.lit(accuracy)).alias("median_hours"))


def heavy_hitter_tags(posts: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Tags on at least ``support`` of all questions, with counts.

    Counting is a map-side combined aggregation: each task holds one counter
    per tag it saw (memory bounded by the tag vocabulary of a partition, not
    by rows), and the merged counts are exact, so the reported set has no
    false positives or negatives and each estimate has zero error, within the
    allowed ``error`` of the question total.
    """
    # Each question also counts once under a NULL tag, so one aggregation
    # gives the total as well; both sides of the join below reuse its output.
    tags = F.concat(F.coalesce(clean_tag_set("Tags"), F.array().cast("array<string>")),
                    F.array(F.lit(None).cast("string")))
    counts = (questions(posts).select(F.explode(tags).alias("tag"))
              .groupBy("tag").agg(F.count(F.lit(1)).alias("questions"), F.count("tag").alias("_tagged"))
              .withColumn("_one", F.lit(1)))
    total = counts.where(F.col("_tagged") == 0).select("_one", F.col("questions").alias("total"))
    return (counts.where(F.col("_tagged") > 0).join(F.broadcast(total), "_one")
            .where(F.col("questions") >= F.lit(support) * F.col("total"))
            .select("tag", "questions"))


# Jobs over a folder of raw tables.

def tag_usage_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tag_usage_counts(current_posts(spark, sf_dir), child_rows(spark, sf_dir, "qa_tags"))


def accepted_answer_rate_by_tag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return accepted_answer_rate_by_tag(current_posts(spark, sf_dir))


def unanswered_questions_by_tag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return unanswered_questions_by_tag(current_posts(spark, sf_dir))


def closed_questions_by_tag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return closed_questions_by_tag(current_posts(spark, sf_dir))


def tag_pair_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tag_pair_counts(current_posts(spark, sf_dir))


def related_tags_top_k_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return related_tags_top_k(current_posts(spark, sf_dir))


def tag_jaccard_similarity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tag_jaccard_similarity(current_posts(spark, sf_dir))


def top_answerers_by_tag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return top_answerers_by_tag(current_posts(spark, sf_dir))


def approx_distinct_responders_by_tag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_distinct_responders_by_tag(current_posts(spark, sf_dir))


def approx_median_latency_by_tag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_median_latency_by_tag(current_posts(spark, sf_dir))


def heavy_hitter_tags_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return heavy_hitter_tags(current_posts(spark, sf_dir))
