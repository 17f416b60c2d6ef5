"""Reports over whole sites: volumes with subtotals, percentiles, bounties, active responders, and what a new export changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.functions.numeric import clamp_non_negative
from qamerge.functions.temporal import hours_between
from qamerge.model import CURRENT_ROW_ORDER
from qamerge.operators.quantiles import exact_quantiles, union_all
from qamerge.session import new_run_dir
from qamerge.sources.published import append_increment, publication, publish, read_published
from qamerge.sources.raw import KEY, child_rows, current_posts, current_rows, read_raw, version_order

SHARES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
LEVELS = {0: "month", 1: "year", 3: "archive", 7: "all"}  # by the bits of the columns summed over
LOG2_ENTRIES = 13


def activity_report(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Questions, answers, comments, votes and active users per archive, year and month, with all subtotals.

    ``level`` tells a subtotal from the row of votes without a date.
    """
    kinds = ["questions", "answers", "comments", "votes"]

    def events(rows: DataFrame, kind: str, user: Column) -> DataFrame:
        return rows.select("ArchiveVersion", "CreationDate", user.cast("long").alias("user"), F.lit(kind).alias("kind"))

    rows = union_all([events(posts.where(F.col("PostTypeId") == 1), "questions", F.col("OwnerUserId")),
                      events(posts.where(F.col("PostTypeId") == 2), "answers", F.col("OwnerUserId")),
                      events(comments, "comments", F.col("UserId")), events(votes, "votes", F.lit(None))])
    monthly = (rows.groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.year("CreationDate").alias("year"),
                            F.month("CreationDate").alias("month"), "user")
               .agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
               .withColumn("person", F.when(F.col("user").isNotNull(), F.struct("archiveversion", "user"))))
    level = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])[F.col("bits").cast("int")]
    return (monthly.rollup("archiveversion", "year", "month")
            .agg(F.grouping_id().alias("bits"), *[F.sum(k).alias(k) for k in kinds], F.count_distinct("person").alias("active_users"))
            .select(level.alias("level"), "archiveversion", "year", "month", *kinds, "active_users"))


def bounty_effect(votes: DataFrame, posts: DataFrame, comments: DataFrame, history: DataFrame, days: int = 7) -> DataFrame:
    """What each question drew while a bounty ran, beside as many days before.

    Events meet bounties by question and by stretches of ``days``, of which a
    bounty touches three at most, so a busy question is not compared in full.
    """
    stretch = lambda at: F.floor(F.unix_date(at.cast("date")) / days)
    length = F.make_dt_interval(F.lit(days))
    questions = posts.where(F.col("PostTypeId") == 1).select("ArchiveVersion", F.col("Id").alias("question_id"))
    bounties = (votes.where((F.col("VoteTypeId") == 8) & F.col("CreationDate").isNotNull())
                .select("ArchiveVersion", F.col("Id").alias("bounty_id"), F.col("PostId").alias("question_id"),
                        F.col("BountyAmount").alias("amount"), F.col("CreationDate").alias("started"))
                .join(questions, ["ArchiveVersion", "question_id"]))

    def events(rows: DataFrame, kind: str, question: str) -> DataFrame:
        return rows.where(F.col(question).isNotNull() & F.col("CreationDate").isNotNull()).select(
            "ArchiveVersion", F.col(question).alias("question_id"), F.col("CreationDate").alias("at"), F.lit(kind).alias("kind"))

    drawn = union_all([events(posts.where(F.col("PostTypeId") == 2), "answers", "ParentId"), events(comments, "comments", "PostId"),
                       events(history.where(F.col("PostHistoryTypeId").isin(4, 5, 6)), "edits", "PostId"),
                       events(votes.where(F.col("VoteTypeId") == 2), "upvotes", "PostId")]).withColumn("stretch", stretch(F.col("at")))
    touched = F.sequence(stretch(F.col("started") - length), stretch(F.col("started") + length))
    near = (bounties.select("ArchiveVersion", "question_id", "bounty_id", "started", F.explode(touched).alias("stretch"))
            .join(drawn, ["ArchiveVersion", "question_id", "stretch"])
            .where((F.col("at") >= F.col("started") - length) & (F.col("at") < F.col("started") + length)))
    during = F.col("at") >= F.col("started")
    kinds = ["answers", "comments", "edits", "upvotes"]
    names = kinds + [f"{k}_before" for k in kinds]
    counts = near.groupBy("ArchiveVersion", "bounty_id").agg(
        *[F.count_if((F.col("kind") == k) & during).alias(k) for k in kinds],
        *[F.count_if((F.col("kind") == k) & ~during).alias(f"{k}_before") for k in kinds])
    return (bounties.join(counts, ["ArchiveVersion", "bounty_id"], "left").fillna(0, names)
            .select(F.col("ArchiveVersion").alias("archiveversion"), "bounty_id", "question_id", "amount", "started", *names))


def site_percentiles(posts: DataFrame) -> DataFrame:
    """Exact percentiles of score, views and answer times per archive, and over all (archiveversion null)."""
    q = posts.where(F.col("PostTypeId") == 1).select("ArchiveVersion", "Id", "AcceptedAnswerId", "CreationDate", "Score", "ViewCount")
    a = posts.where(F.col("PostTypeId") == 2).select("ArchiveVersion", "Id", "ParentId", F.col("CreationDate").alias("answered"))
    first = (a.where(F.col("ParentId").isNotNull()).groupBy("ArchiveVersion", F.col("ParentId").alias("Id"))
             .agg(F.min("answered").alias("answered")))
    accepted = a.select("ArchiveVersion", F.col("Id").alias("AcceptedAnswerId"), "answered")
    hours = clamp_non_negative(hours_between("CreationDate", "answered"))
    metric = lambda rows, name, value: rows.select("ArchiveVersion", F.lit(name).alias("metric"), value.cast("double").alias("value"))
    values = union_all([
        metric(q, "score", F.col("Score")), metric(q, "views", F.col("ViewCount")),
        metric(q.join(first, KEY), "hours_to_first_answer", hours),
        metric(q.where(F.col("AcceptedAnswerId").isNotNull()).join(accepted, ["ArchiveVersion", "AcceptedAnswerId"]),
               "hours_to_accepted_answer", hours)])
    scopes = values.withColumn("scope", F.explode(F.array(F.col("ArchiveVersion").cast("int"), F.lit(1 << 20))))
    found = exact_quantiles(scopes, ["metric", "scope"], "value", list(SHARES.values()))
    return found.select(F.when(F.col("scope") < 1 << 20, F.col("scope")).cast("smallint").alias("archiveversion"), "metric",
                        F.col("n").alias("questions"), "lowest", *[F.col(f"q{i}").alias(name) for i, name in enumerate(SHARES)], "highest")


def preview_posts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per archive and field, how many posts a merge of ``incoming`` would fill, clear or change."""
    order = CURRENT_ROW_ORDER["qa_posts"]
    old, new = current_rows(stored, order).alias("old"), current_rows(incoming, order).alias("new")
    later = old.join(new, KEY).where(version_order([f"new.{c}" for c in order]) > version_order([f"old.{c}" for c in order]))
    fields = [c for c in stored.columns if c not in KEY]
    counts = []
    for c in fields:
        before, after = F.col(f"old.{c}"), F.col(f"new.{c}")
        counts.append(F.struct(F.lit(c.lower()).alias("field"), F.count_if(before.isNull() & after.isNotNull()).alias("filled"),
                               F.count_if(before.isNotNull() & after.isNull()).alias("cleared"),
                               F.count_if(before != after).alias("changed")))
    return (later.groupBy(F.col("ArchiveVersion").alias("archiveversion")).agg(F.count(F.lit(1)).alias("updated"), F.array(*counts).alias("f"))
            .select("archiveversion", "updated", F.inline("f")).where("filled + cleared + changed > 0")
            .select("archiveversion", "field", "updated", "filled", "cleared", "changed"))


def store_daily_responders(posts: DataFrame, out_dir: str) -> None:
    """Add one sketch per archive and day of who answered to the ``daily_responders`` table under ``out_dir``.

    A sketch keeps ``2 ** LOG2_ENTRIES`` hashes at most.  Later posts add
    sketches for their own days only; those stored before stay as they are.
    """
    answers = posts.where((F.col("PostTypeId") == 2) & F.col("OwnerUserId").isNotNull() & F.col("CreationDate").isNotNull())
    daily = (answers.groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("CreationDate").cast("date").alias("day"))
             .agg(F.theta_sketch_agg("OwnerUserId", LOG2_ENTRIES).alias("responders")))
    exists = publication(posts.sparkSession, out_dir, "daily_responders") is not None
    (append_increment if exists else publish)(daily, out_dir, "daily_responders")


def rolling_responders(daily: DataFrame, days: int = 30) -> DataFrame:
    """Different users who answered in the ``days`` up to each day, estimated from stored daily sketches alone.

    Exact up to ``2 ** LOG2_ENTRIES`` users; beyond that the standard error is 1.1 %.
    """
    span = daily.groupBy("archiveversion").agg(F.max("day").alias("last"))
    windows = F.sequence(F.col("day"), F.least(F.col("last"), F.date_add("day", days - 1)))
    counted = (daily.join(span, "archiveversion").select("archiveversion", F.explode(windows).alias("day"), "responders")
               .groupBy("archiveversion", "day").agg(F.theta_union_agg("responders", LOG2_ENTRIES).alias("responders")))
    calendar = (daily.groupBy("archiveversion").agg(F.min("day").alias("first"), F.max("day").alias("last"))
                .select("archiveversion", F.explode(F.sequence("first", "last")).alias("day")))
    return (calendar.join(counted, ["archiveversion", "day"], "left")
            .select("archiveversion", "day", F.coalesce(F.theta_sketch_estimate("responders"), F.lit(0)).cast("long").alias("responders")))


def activity_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return activity_report(current_posts(spark, sf_dir), child_rows(spark, sf_dir, "qa_comments"), child_rows(spark, sf_dir, "qa_votes"))


def bounty_effect_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bounty_effect(child_rows(spark, sf_dir, "qa_votes"), current_posts(spark, sf_dir), child_rows(spark, sf_dir, "qa_comments"),
                         child_rows(spark, sf_dir, "qa_post_history"))


def site_percentiles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return site_percentiles(current_posts(spark, sf_dir))


def preview_posts_incoming_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return preview_posts(read_raw(spark, sf_dir, "qa_posts"), read_raw(spark, sf_dir, "qa_posts_incoming"))


def rolling_active_responders_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    out_dir = new_run_dir(spark, "responders")
    store_daily_responders(current_posts(spark, sf_dir), out_dir)
    return rolling_responders(read_published(spark, out_dir, "daily_responders"))
