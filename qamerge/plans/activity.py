"""Activity analytics: questions, users, votes, badges and edits over time.

All jobs read the current row of each post and user and each child record
once.  Per-entity statistics are aggregations keyed by the entity, so they
shuffle once on that key with a map-side partial aggregate; lookups of a
small, bounded set (a top-N list) are broadcast, everything else is left to
the optimizer's join selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from qamerge.functions import clamp_non_negative, hours_between, micros_between, month_start
from qamerge.operators.keys import spread_nulls
from qamerge.operators.quantiles import exact_quantiles
from qamerge.session import shared_dir
from qamerge.sources.raw import child_rows, current_posts, current_users

QKEY = ["archiveversion", "question_id"]


def _questions(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == 1)


def _answers(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == 2)


def _answer_counts(posts: DataFrame) -> DataFrame:
    """Answers present per question: (archiveversion, question_id, answers)."""
    return (_answers(posts).where(F.col("ParentId").isNotNull())
            .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("ParentId").alias("question_id"))
            .agg(F.count(F.lit(1)).alias("answers")))


def popular_questions(posts: DataFrame, limit: int = 50) -> DataFrame:
    """The most viewed questions with their answers present and whether one was accepted.

    The top ``limit`` questions are chosen first (a per-task top-N), and only
    answers of those questions are counted, through a broadcast of at most
    ``limit`` keys.
    """
    top = (_questions(posts)
           .orderBy(F.col("ViewCount").desc_nulls_last(), F.col("Score").desc(), F.col("ArchiveVersion"), F.col("Id"))
           .limit(limit)
           .select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("question_id"),
                   F.col("Title").alias("title"), F.col("ViewCount").alias("view_count"), F.col("Score").alias("score"),
                   F.col("AcceptedAnswerId").isNotNull().alias("accepted")))
    keys = top.select(*QKEY)
    answer_rows = (_answers(posts).select(F.col("ArchiveVersion").alias("archiveversion"),
                                          F.col("ParentId").alias("question_id"))
                   .join(F.broadcast(keys), QKEY, "left_semi")
                   .groupBy(*QKEY).agg(F.count(F.lit(1)).alias("answers")))
    return (top.join(answer_rows, QKEY, "left")
            .select("archiveversion", "question_id", "title", "view_count", "score",
                    F.coalesce("answers", F.lit(0)).alias("answers"), "accepted"))


def active_users(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct contributors, posts and comments per archive and calendar month."""
    p = posts.where(F.col("CreationDate").isNotNull()).select(
        F.col("ArchiveVersion").alias("archiveversion"), month_start("CreationDate").alias("month"),
        F.col("OwnerUserId").alias("user_id"), F.lit(1).alias("is_post"), F.lit(0).alias("is_comment"))
    c = comments.where(F.col("CreationDate").isNotNull()).select(
        F.col("ArchiveVersion").alias("archiveversion"), month_start("CreationDate").alias("month"),
        F.col("UserId").alias("user_id"), F.lit(0).alias("is_post"), F.lit(1).alias("is_comment"))
    return (p.unionByName(c).groupBy("archiveversion", "month")
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.sum("is_post").cast("long").alias("posts"), F.sum("is_comment").cast("long").alias("comments")))


def question_lifecycle(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One timeline row per question."""
    q = _questions(posts).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("question_id"),
        spread_nulls("AcceptedAnswerId", "Id").alias("answer_id"), F.col("CreationDate").alias("created"),
        F.col("ClosedDate").alias("closed"), F.col("LastActivityDate").alias("last_activity"))
    first_answer = (_answers(posts).where(F.col("ParentId").isNotNull())
                    .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("ParentId").alias("question_id"))
                    .agg(F.min("CreationDate").alias("first_answer")))
    accepted = _answers(posts).select(F.col("ArchiveVersion").alias("archiveversion"),
                                      F.col("Id").alias("answer_id"),
                                      F.col("CreationDate").alias("accepted_answer"))
    first_comment = (comments.where(F.col("PostId").isNotNull())
                     .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("PostId").alias("question_id"))
                     .agg(F.min("CreationDate").alias("first_comment")))
    return (q.join(first_answer, QKEY, "left")
            .join(accepted, ["archiveversion", "answer_id"], "left")
            .join(first_comment, QKEY, "left")
            .select("archiveversion", "question_id", "created", "first_answer", "accepted_answer",
                    "first_comment", "closed", "last_activity"))


def _month_index(month_col) -> F.Column:
    return F.year(month_col) * 12 + F.month(month_col)


def user_retention_cohorts(posts: DataFrame) -> DataFrame:
    """Cohorts by month of first post, with users posting again in each later month."""
    active = (posts.where(F.col("OwnerUserId").isNotNull() & F.col("CreationDate").isNotNull())
              .select(F.col("ArchiveVersion").alias("archiveversion"), F.col("OwnerUserId").alias("user_id"),
                      month_start("CreationDate").alias("month"))
              .distinct())
    cohorts = active.groupBy("archiveversion", "user_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohorts, ["archiveversion", "user_id"])
    counts = (joined.withColumn("months_since", (_month_index("month") - _month_index("cohort")).cast("int"))
              .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_users")))
    return counts.join(sizes, "cohort").select("cohort", "months_since", "active_users", "cohort_size")


def bounty_summary(votes: DataFrame) -> DataFrame:
    """Bounties started and awarded per post, with amounts."""
    v = votes.where(F.col("PostId").isNotNull() & F.col("VoteTypeId").isin(8, 9))
    start, close = F.col("VoteTypeId") == 8, F.col("VoteTypeId") == 9
    return (v.groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("PostId").alias("post_id"))
            .agg(F.count(F.when(start, 1)).alias("bounties_started"),
                 F.count(F.when(close, 1)).alias("bounties_closed"),
                 F.coalesce(F.sum(F.when(start, F.col("BountyAmount"))), F.lit(0)).cast("long").alias("amount_offered"),
                 F.coalesce(F.sum(F.when(close, F.col("BountyAmount"))), F.lit(0)).cast("long").alias("amount_awarded"),
                 F.min("CreationDate").alias("first_bounty")))


def day_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of ``(archiveversion, user_id, ts)`` events within each user's day: start, end, events."""
    user_day = ["archiveversion", "user_id", "day"]
    in_order = Window.partitionBy(*user_day).orderBy("ts")
    return (_numbered(events.withColumn("day", F.col("ts").cast("date")), in_order, "ts", "ts", gap_minutes)
            .groupBy(*user_day, "session_no")
            .agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("events")).drop("session_no"))


def stitch_sessions(local: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Join the ``day_sessions`` of each user that go on across midnight."""
    user = ["archiveversion", "user_id"]
    return (_numbered(local, Window.partitionBy(*user).orderBy("start"), "start", "end", gap_minutes).groupBy(*user, "session_no")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("events").cast("long").alias("events"))
            .select(*user, F.col("session_no").cast("int"), "session_start", "session_end", "events"))


def _numbered(rows: DataFrame, in_order: WindowSpec, start: str, end: str, gap_minutes: int) -> DataFrame:
    """Adds ``session_no``, which grows where a row starts more than the gap after the end of the one before."""
    apart = micros_between(F.lag(end).over(in_order), F.col(start)) > gap_minutes * 60_000_000
    return (rows.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("session_no", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("_new"))


def sessionize(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of ``(archiveversion, user_id, ts)`` events split by gaps above ``gap_minutes``.

    Two passes keep a very active user from becoming one huge task: sessions
    are first formed within each day, and only those are put in order per user.
    """
    return stitch_sessions(day_sessions(events, gap_minutes), gap_minutes)


def user_activity_events(posts: DataFrame, comments: DataFrame) -> DataFrame:
    p = posts.where(F.col("OwnerUserId").isNotNull() & F.col("CreationDate").isNotNull()).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("OwnerUserId").alias("user_id"),
        F.col("CreationDate").alias("ts"))
    c = comments.where(F.col("UserId").isNotNull() & F.col("CreationDate").isNotNull()).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("UserId").alias("user_id"),
        F.col("CreationDate").alias("ts"))
    return p.unionByName(c)


def sessionize_user_activity(posts: DataFrame, comments: DataFrame, gap_minutes: int = 30) -> DataFrame:
    return sessionize(user_activity_events(posts, comments), gap_minutes)


def latest_revision_text(history: DataFrame, posts: DataFrame) -> DataFrame:
    """The latest body revision of each post and whether it equals the stored body."""
    revs = history.where(F.col("PostHistoryTypeId").isin(2, 5) & F.col("PostId").isNotNull()
                         & F.col("Text").isNotNull())
    w = Window.partitionBy("ArchiveVersion", "PostId").orderBy(F.col("CreationDate").desc_nulls_last(),
                                                               F.col("Id").desc())
    latest = (revs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
              .select(F.col("ArchiveVersion").alias("archiveversion"), F.col("PostId").alias("post_id"),
                      F.col("Id").alias("revision_id"), F.col("CreationDate").alias("revision_date"),
                      F.col("Text").alias("revision_text")))
    bodies = posts.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("post_id"),
                          F.col("Body").alias("body"))
    return (latest.join(bodies, ["archiveversion", "post_id"], "left")
            .select("archiveversion", "post_id", "revision_id", "revision_date", "revision_text",
                    (F.col("revision_text") == F.col("body")).alias("matches_body")))


def reputation_band_latency(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Hours to the accepted answer per order of magnitude of the responder's reputation."""
    q = _questions(posts).select(F.col("ArchiveVersion").alias("archiveversion"),
                                 F.col("AcceptedAnswerId").alias("answer_id"), F.col("CreationDate").alias("q_date"))
    a = _answers(posts).select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("answer_id"),
                               F.col("OwnerUserId").alias("user_id"), F.col("CreationDate").alias("a_date"))
    u = users.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("user_id"),
                     F.col("Reputation").alias("reputation"))
    rows = (q.join(a, ["archiveversion", "answer_id"]).join(u, ["archiveversion", "user_id"])
            .select(F.when(F.col("reputation") >= 1, F.floor(F.log10(F.col("reputation").cast("double"))))
                    .otherwise(0).cast("int").alias("band"),
                    clamp_non_negative(hours_between("q_date", "a_date")).alias("hours")))
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint()  # both aggregations below read it
    # There are few bands, so one of them can hold most answers: its median is not left to one task.
    medians = exact_quantiles(rows, ["band"], "hours", [0.5]).select("band", F.col("q0").alias("median_hours"))
    return (rows.groupBy("band").agg(F.count(F.lit(1)).alias("questions"), F.avg("hours").alias("avg_hours"))
            .join(medians, "band", "left"))


def duplicate_question_links(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Duplicate links with both titles, resolved within their archive."""
    d = (links.where((F.col("LinkTypeId") == 3) & F.col("PostId").isNotNull() & F.col("RelatedPostId").isNotNull()
                     & (F.col("PostId") != F.col("RelatedPostId")))
         .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("PostId").alias("post_id"),
                  F.col("RelatedPostId").alias("related_post_id"))
         .agg(F.min("CreationDate").alias("linked_at")))
    titles = posts.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("pid"),
                          F.col("Title").alias("title"))
    dup = titles.select("archiveversion", F.col("pid").alias("post_id"), F.col("title").alias("duplicate_title"))
    can = titles.select("archiveversion", F.col("pid").alias("related_post_id"),
                        F.col("title").alias("canonical_title"))
    return (d.join(dup, ["archiveversion", "post_id"]).join(can, ["archiveversion", "related_post_id"])
            .select("archiveversion", "post_id", "related_post_id", "duplicate_title", "canonical_title",
                    "linked_at"))


def user_activity_summary(users: DataFrame, posts: DataFrame, comments: DataFrame, badges: DataFrame,
                          votes: DataFrame) -> DataFrame:
    """One activity profile per user.

    Each child table is aggregated by (archive, user) first; the profiles are
    then joined on the same key, so the joins meet pre-aggregated rows only.
    """
    key = ["archiveversion", "user_id"]
    owned = posts.where(F.col("OwnerUserId").isNotNull())
    accepted_ids = (_questions(posts).where(F.col("AcceptedAnswerId").isNotNull())
                    .select(F.col("ArchiveVersion"), F.col("AcceptedAnswerId").alias("Id")).distinct())
    accepted = (_answers(owned).join(accepted_ids, ["ArchiveVersion", "Id"], "left_semi")
                .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("OwnerUserId").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("accepted_answers")))
    post_stats = (owned.groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("OwnerUserId").alias("user_id"))
                  .agg(F.count(F.when(F.col("PostTypeId") == 1, 1)).alias("questions"),
                       F.count(F.when(F.col("PostTypeId") == 2, 1)).alias("answers"),
                       F.min("CreationDate").alias("p_first"), F.max("CreationDate").alias("p_last")))
    comment_stats = (comments.where(F.col("UserId").isNotNull())
                     .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("UserId").alias("user_id"))
                     .agg(F.count(F.lit(1)).alias("comments"), F.min("CreationDate").alias("c_first"),
                          F.max("CreationDate").alias("c_last")))
    badge_stats = (badges.where(F.col("UserId").isNotNull())
                   .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("UserId").alias("user_id"))
                   .agg(F.count(F.lit(1)).alias("badges")))
    vote_stats = (votes.where(F.col("UserId").isNotNull())
                  .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("UserId").alias("user_id"))
                  .agg(F.count(F.lit(1)).alias("votes_cast")))
    u = users.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("user_id"))
    joined = (u.join(post_stats, key, "left").join(accepted, key, "left").join(comment_stats, key, "left")
              .join(badge_stats, key, "left").join(vote_stats, key, "left"))
    zero = F.lit(0).cast("long")
    return joined.select(
        "archiveversion", "user_id",
        *[F.coalesce(c, zero).alias(c) for c in
          ("questions", "answers", "accepted_answers", "comments", "badges", "votes_cast")],
        F.least("p_first", "c_first").alias("first_activity"),
        F.greatest("p_last", "c_last").alias("last_activity"))


def monthly_post_volume(posts: DataFrame) -> DataFrame:
    return (posts.where(F.col("CreationDate").isNotNull())
            .groupBy(F.col("ArchiveVersion").alias("archiveversion"), month_start("CreationDate").alias("month"),
                     F.col("PostTypeId").alias("posttypeid"))
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("Score").alias("avg_score")))


def vote_type_daily_counts(votes: DataFrame) -> DataFrame:
    return (votes.groupBy(F.col("ArchiveVersion").alias("archiveversion"),
                          F.col("CreationDate").cast("date").alias("day"),
                          F.col("VoteTypeId").alias("votetypeid"))
            .agg(F.count(F.lit(1)).alias("votes"), F.sum("BountyAmount").cast("long").alias("bounty_total")))


def badge_award_summary(badges: DataFrame) -> DataFrame:
    return (badges.groupBy(F.col("Name").alias("name"), F.col("Class").alias("class"),
                           F.col("TagBased").alias("tagbased"))
            .agg(F.count(F.lit(1)).alias("awards"),
                 F.count_distinct("ArchiveVersion", "UserId").alias("users"),
                 F.min("Date").alias("first_award"), F.max("Date").alias("last_award")))


def edit_history_summary(history: DataFrame) -> DataFrame:
    edit = F.col("PostHistoryTypeId").isin(4, 5, 6)
    return (history.where(F.col("PostId").isNotNull())
            .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("PostId").alias("post_id"))
            .agg(F.count_distinct(F.lower("RevisionGUID")).alias("revisions"),
                 F.count(F.when(F.col("PostHistoryTypeId") == 4, 1)).alias("title_edits"),
                 F.count(F.when(F.col("PostHistoryTypeId") == 5, 1)).alias("body_edits"),
                 F.count(F.when(F.col("PostHistoryTypeId") == 6, 1)).alias("tag_edits"),
                 F.count_distinct("UserId").alias("editors"),
                 F.max(F.when(edit, F.col("CreationDate"))).alias("last_edit")))


def network_accounts(users: DataFrame) -> DataFrame:
    """Network accounts with profiles on at least two archives."""
    u = users.where(F.col("AccountId").isNotNull() & (F.col("AccountId") != -1))
    return (u.groupBy(F.col("AccountId").alias("accountid"))
            .agg(F.count(F.lit(1)).alias("profiles"),
                 F.array_sort(F.collect_set("ArchiveVersion")).alias("archives"),
                 F.sum("Reputation").cast("long").alias("total_reputation"),
                 F.min("CreationDate").alias("first_created"))
            .where(F.size("archives") >= 2))


def first_answer_latency(posts: DataFrame) -> DataFrame:
    """Per answered question: answers present, the first one and the hours until it."""
    firsts = (_answers(posts).where(F.col("ParentId").isNotNull())
              .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("ParentId").alias("question_id"))
              .agg(F.count(F.lit(1)).alias("answers"),
                   F.min(F.struct(F.col("CreationDate").alias("d"), F.col("Id").alias("i"))).alias("first")))
    q = _questions(posts).select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("question_id"),
                                 F.col("CreationDate").alias("q_date"))
    return (q.join(firsts, QKEY)
            .select("archiveversion", "question_id", "answers", F.col("first.i").alias("first_answer_id"),
                    hours_between("q_date", "first.d").alias("hours_to_first_answer")))


# Jobs over a folder of raw tables.

def popular_questions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return popular_questions(current_posts(spark, sf_dir))


def active_users_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return active_users(current_posts(spark, sf_dir), child_rows(spark, sf_dir, "qa_comments"))


def question_lifecycle_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return question_lifecycle(current_posts(spark, sf_dir), child_rows(spark, sf_dir, "qa_comments"))


def user_retention_cohorts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return user_retention_cohorts(current_posts(spark, sf_dir))


def bounty_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bounty_summary(child_rows(spark, sf_dir, "qa_votes"))


def sessionize_user_activity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sessionize_user_activity(current_posts(spark, sf_dir), child_rows(spark, sf_dir, "qa_comments"))


def latest_revision_text_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return latest_revision_text(child_rows(spark, sf_dir, "qa_post_history"), current_posts(spark, sf_dir))


def reputation_band_latency_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reputation_band_latency(current_posts(spark, sf_dir), current_users(spark, sf_dir))


def duplicate_question_links_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return duplicate_question_links(child_rows(spark, sf_dir, "qa_post_links"), current_posts(spark, sf_dir))


def user_activity_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return user_activity_summary(current_users(spark, sf_dir), current_posts(spark, sf_dir),
                                 child_rows(spark, sf_dir, "qa_comments"), child_rows(spark, sf_dir, "qa_badges"),
                                 child_rows(spark, sf_dir, "qa_votes"))


def monthly_post_volume_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return monthly_post_volume(current_posts(spark, sf_dir))


def vote_type_daily_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return vote_type_daily_counts(child_rows(spark, sf_dir, "qa_votes"))


def badge_award_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return badge_award_summary(child_rows(spark, sf_dir, "qa_badges"))


def edit_history_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return edit_history_summary(child_rows(spark, sf_dir, "qa_post_history"))


def network_accounts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return network_accounts(current_users(spark, sf_dir))


def first_answer_latency_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return first_answer_latency(current_posts(spark, sf_dir))
