"""Tag-pair analytics around an anchor tag.

* ``tag_cooccurrence``: the tags seen most often beside the anchor tag on
  questions that have an accepted answer.
* ``answer_latency``: for each of those pairs and each question carrying both
  tags, the hours to the accepted answer and the responder's reputation.
* ``tag_pair_reputation``: per pair, count, mean and median of latency and
  reputation and their correlation.  By default a question counts once per
  token of its tag string (``weighting="tag_rows"``), the report's
  established weighting; ``weighting="question"`` counts each question once.
* ``approx_tag_pair_reputation``: the same with approximate medians, for
  inputs where an exact median per pair does not fit one task.
* ``answer_latency_regression``: a least-squares line of latency against the
  log of the responder's reputation per pair.

All functions take every exported version of posts and users and use the
current one.

Plan shape: the type, accepted-answer and tag filters are pushed into a first
scan that finds candidate questions; a second one fetches the versions of these
and of their accepted answers, and both the pair list and the latencies come
from that.  Questions are fanned out over the pair list last.  The pair list is at
most ``top_n`` rows, so it is the only side that is always broadcast; the tag
containment join becomes an equi-join on exploded tokens instead of a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.functions import (clamp_non_negative, has_tag, hours_between, raw_tag_tokens,
                               round_half_away, safe_correlation, tag_token_count, text_preview)
from qamerge.model import CURRENT_ROW_ORDER
from qamerge.sources.raw import KEY, current_matches, first_of, read_raw, version_order

DEFAULT_TAG = "postgresql"
EXCLUDED_TOKENS = ["", " ", "  "]
QUESTION = ["archiveversion", "question_id"]


def _answered(tag: str, post: str = "") -> Column:
    """Whether a post is a question with an accepted answer id that carries ``tag``."""
    return ((F.col(f"{post}PostTypeId") == 1) & F.col(f"{post}AcceptedAnswerId").isNotNull()
            & has_tag(f"{post}Tags", tag))


def answered_questions(posts: DataFrame, tag: str) -> DataFrame:
    """Questions with an accepted answer id (the answer need not exist) carrying ``tag``."""
    return current_matches(posts, _answered(tag), CURRENT_ROW_ORDER["qa_posts"])


def _questions_and_answers(posts: DataFrame, tag: str, *extra: Column) -> DataFrame:
    """(archiveversion, question_id, question, answer): the questions of ``answered_questions`` and their accepted answers.

    ``question`` and ``answer`` are the current rows of the two posts;
    ``answer`` is NULL where no such post exists.  ``extra`` columns are added
    to both.  All versions of both posts are fetched in one pass and meet in
    one group per question, so a plan that uses the result twice shuffles once.
    """
    # Every exported version of a question may name another answer.
    candidates = posts.where(_answered(tag)).select(
        "ArchiveVersion", F.col("Id").alias("question_id"), F.explode(F.array("Id", "AcceptedAnswerId")).alias("Id"))
    version = F.struct(*CURRENT_ROW_ORDER["qa_posts"], "Id", "PostTypeId", "AcceptedAnswerId", "OwnerUserId",
                       "CreationDate", "Tags", *extra)
    versions = (posts.select("ArchiveVersion", "Id", version.alias("version")).join(candidates, KEY)
                .groupBy(F.col("ArchiveVersion").alias("archiveversion"), "question_id")
                .agg(F.collect_set("version").alias("versions")))

    def current(post: Column) -> Column:
        return F.array_max(F.filter("versions", lambda v: v["Id"] == post))

    return (versions.withColumn("question", current(F.col("question_id")))
            .where(_answered(tag, "question."))
            .withColumn("answer", current(F.col("question.AcceptedAnswerId"))).drop("versions"))


def _with_author(answered: DataFrame, users: DataFrame, *author: str) -> DataFrame:
    """Add the ``author`` columns of each accepted answer's author; rows without answer or author go."""
    answers = (answered.where(F.col("answer.PostTypeId") == 2)
               .select("*", F.col("question.AcceptedAnswerId").alias("answer_id"),
                       F.col("answer.OwnerUserId").alias("owneruserid")))
    profiles = users.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("owneruserid"),
                            version_order(CURRENT_ROW_ORDER["qa_users"]).alias("_author"), *author)
    return first_of(answers.join(profiles, ["archiveversion", "owneruserid"]), QUESTION, ["_author"]).drop("_author")


def tag_cooccurrence(posts: DataFrame, tag: str = DEFAULT_TAG, top_n: int = 50) -> DataFrame:
    """The ``top_n`` tokens by occurrences beside ``tag``; ties broken by the token.

    A token repeated in one question counts each time, as splitting the tag
    string does.  Returns ``tag1, tag2, pair_count``.
    """
    return _top_pairs(answered_questions(posts, tag), "Tags", tag, top_n)


def _top_pairs(questions: DataFrame, tags: str, tag: str, top_n: int) -> DataFrame:
    tokens = questions.select(F.explode(raw_tag_tokens(tags)).alias("tag2"))
    counted = (tokens.where(~F.col("tag2").isin([tag] + EXCLUDED_TOKENS))
               .groupBy("tag2").agg(F.count(F.lit(1)).alias("pair_count")))
    return (counted.orderBy(F.col("pair_count").desc(), F.col("tag2").asc())
            .limit(top_n)
            .select(F.lit(tag).alias("tag1"), "tag2", "pair_count"))


def answer_latency(posts: DataFrame, users: DataFrame, tag: str = DEFAULT_TAG,
                   top_n: int = 50, pairs: DataFrame | None = None) -> DataFrame:
    """One row per (pair, question) with hours to the accepted answer and the responder's reputation."""
    answered = _questions_and_answers(posts, tag)
    pairs = pairs if pairs is not None else _top_pairs(answered, "question.Tags", tag, top_n)
    rows = (_with_author(answered, users, "Reputation")
            .select(*QUESTION, "answer_id", "owneruserid", F.col("Reputation").alias("reputation"),
                    F.col("question.Tags").alias("tags"),
                    clamp_non_negative(hours_between("question.CreationDate", "answer.CreationDate"))
                    .alias("hours_to_answer"))
            .withColumn("tag_rows", tag_token_count("tags")))
    # Each question meets each of its distinct tokens once; the pair list is at
    # most top_n rows, so broadcasting it is bounded whatever the data size.
    exploded = rows.withColumn("tag2", F.explode(F.array_distinct(raw_tag_tokens("tags"))))
    joined = (exploded.join(F.broadcast(pairs.select("tag1", "tag2")), "tag2", "inner")
              .where(has_tag("tags", F.col("tag2"))))
    return joined.select("tag1", "tag2", "archiveversion", "question_id", "answer_id", "owneruserid",
                         "reputation", "hours_to_answer", "tag_rows")


def _pair_stats(latency: DataFrame, top_n: int, min_count: int, median) -> DataFrame:
    """Statistics per pair; there are at most ``top_n`` pairs, so the limit only spares a range shuffle."""
    hours, rep = F.col("hours_to_answer"), F.col("reputation").cast("double")
    stats = (latency.groupBy("tag1", "tag2").agg(
        F.count(F.lit(1)).alias("question_count"),
        F.avg(hours).alias("avg_hours"),
        median(hours).alias("median_hours"),
        F.avg(rep).alias("avg_rep"),
        median(rep).alias("median_rep"),
        F.covar_pop(hours, rep).alias("cov"),
        F.stddev_pop(hours).alias("sd_h"),
        F.stddev_pop(rep).alias("sd_r"))
        .where(F.col("question_count") >= min_count))
    return (stats.orderBy(F.col("question_count").desc(), F.col("avg_hours").asc_nulls_last(), F.col("tag2")).limit(top_n)
            .select("tag1", "tag2", "question_count",
                    round_half_away("avg_hours", 2).alias("avg_hours_to_answer"),
                    round_half_away("median_hours", 2).alias("median_hours_to_answer"),
                    round_half_away("avg_rep", 2).alias("avg_responder_reputation"),
                    round_half_away("median_rep", 2).alias("median_responder_reputation"),
                    round_half_away(safe_correlation("cov", "sd_h", "sd_r"), 4)
                    .alias("time_reputation_correlation")))


def _weighted(latency: DataFrame, weighting: str) -> DataFrame:
    if weighting == "tag_rows":
        # A question contributes one row per token of its tag string.
        return latency.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("tag_rows")))).drop("_copy")
    if weighting == "question":
        return latency
    raise ValueError(f"unknown weighting {weighting!r}")


def tag_pair_reputation(posts: DataFrame, users: DataFrame, tag: str = DEFAULT_TAG, top_n: int = 50,
                        min_count: int = 5, weighting: str = "tag_rows") -> DataFrame:
    """Latency and reputation statistics per tag pair with exact, interpolated medians."""
    rows = _weighted(answer_latency(posts, users, tag, top_n), weighting)
    return _pair_stats(rows, top_n, min_count, lambda c: F.percentile(c, F.lit(0.5)))


def approx_tag_pair_reputation(posts: DataFrame, users: DataFrame, tag: str = DEFAULT_TAG,
                               top_n: int = 50, min_count: int = 5, weighting: str = "tag_rows",
                               accuracy: int = 10_000) -> DataFrame:
    """As ``tag_pair_reputation`` but medians come from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy), so a pair holding a large share of the rows no longer needs
    all of its values in one task.
    """
    rows = _weighted(answer_latency(posts, users, tag, top_n), weighting)
    return _pair_stats(rows, top_n, min_count, lambda c: F.percentile_approx(c, F.lit(0.5), F.lit(accuracy)))


def answer_latency_regression(posts: DataFrame, users: DataFrame, tag: str = DEFAULT_TAG,
                              top_n: int = 50, min_rows: int = 5) -> DataFrame:
    """Per pair, the least-squares line hours = intercept + slope * log10(reputation).

    Reputation below 1 is read as 1.  Pairs with fewer than ``min_rows`` rows
    or a constant x are left out; r2 is NULL when the hours are constant.
    Sums are computed in one aggregation (partial aggregation on the map side).
    """
    lat = answer_latency(posts, users, tag, top_n)
    x = F.log10(F.greatest(F.col("reputation"), F.lit(1)).cast("double"))
    y = F.col("hours_to_answer")
    stats = lat.groupBy("tag1", "tag2").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"), F.avg(x).alias("mx"), F.avg(y).alias("my"))
    fitted = (stats.where((F.col("n") >= min_rows) & (F.col("vx") > 0))
              .withColumn("slope", F.col("cxy") / F.col("vx"))
              .withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
              .withColumn("r2", F.when(F.col("vy") > 0,
                                       F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))))
    return fitted.select("tag1", "tag2", "n", "slope", "intercept", "r2")


def lowest_scored_accepted_answers(posts: DataFrame, users: DataFrame, tag: str = DEFAULT_TAG,
                                   limit: int = 50, preview_chars: int = 100) -> DataFrame:
    """The lowest-scored accepted answers to ``tag`` questions, with author and a body preview.

    ``orderBy`` directly followed by ``limit`` plans as a top-N
    (``TakeOrderedAndProject``): each task keeps ``limit`` rows, never a sort
    of the whole input.  Bodies are cut to their previews as they are read,
    so no shuffle carries a whole body.
    """
    answered = _questions_and_answers(posts, tag, text_preview("Body", preview_chars).alias("body_preview"))
    joined = _with_author(answered, users, "DisplayName", "Reputation").select(
        *QUESTION, "answer_id", F.col("answer.Score").alias("score"), F.col("DisplayName").alias("user_name"),
        F.col("Reputation").alias("reputation"), F.col("answer.CreationDate").alias("answer_date"), "answer.body_preview")
    return (joined.orderBy(F.col("score").asc(), "archiveversion", "answer_id", "question_id")
            .limit(limit)
            .select("archiveversion", "answer_id", "score", "user_name", "reputation", "answer_date",
                    "question_id", "body_preview"))


def tag_pair_responders(posts: DataFrame, users: DataFrame, tag: str = DEFAULT_TAG, top_n: int = 50,
                        min_count: int = 5) -> DataFrame:
    """Per tag pair of the reputation report, its questions and how many different users answered them."""
    return (answer_latency(posts, users, tag, top_n).groupBy("tag1", "tag2")
            .agg(F.count(F.lit(1)).alias("questions"),
                 F.count_distinct("archiveversion", "owneruserid").alias("unique_responders"),
                 F.sum("tag_rows").alias("_rows"))
            .where(F.col("_rows") >= min_count).drop("_rows"))


# Jobs over a folder of raw tables.

def tag_cooccurrence_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tag_cooccurrence(read_raw(spark, sf_dir, "qa_posts"))


def answer_latency_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return answer_latency(read_raw(spark, sf_dir, "qa_posts"), read_raw(spark, sf_dir, "qa_users"))


def tag_pair_reputation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tag_pair_reputation(read_raw(spark, sf_dir, "qa_posts"), read_raw(spark, sf_dir, "qa_users"))


def tag_pair_reputation_by_question_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tag_pair_reputation(read_raw(spark, sf_dir, "qa_posts"), read_raw(spark, sf_dir, "qa_users"),
                               weighting="question")


def approx_tag_pair_reputation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_tag_pair_reputation(read_raw(spark, sf_dir, "qa_posts"), read_raw(spark, sf_dir, "qa_users"))


def answer_latency_regression_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return answer_latency_regression(read_raw(spark, sf_dir, "qa_posts"), read_raw(spark, sf_dir, "qa_users"))


def lowest_scored_accepted_answers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lowest_scored_accepted_answers(read_raw(spark, sf_dir, "qa_posts"), read_raw(spark, sf_dir, "qa_users"))


def tag_pair_responders_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tag_pair_responders(read_raw(spark, sf_dir, "qa_posts"), read_raw(spark, sf_dir, "qa_users"))
