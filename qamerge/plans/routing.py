"""Whom to ask: the users most experienced with the tags of each open question."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qamerge.functions.tags import clean_tag_set
from qamerge.session import shared_dir
from qamerge.sources.raw import current_posts, read_raw

# Counts kept beside each user of a tag's list; users of a list, and sets of tags, that are compared at a time.
KNOWN, PART, SETS = 64, 64, 8000
NOBODY = pa.table({"archiveversion": pa.array([], pa.int16()), "tags": pa.array([], pa.list_(pa.string())),
                   "user_id": pa.array([], pa.int64()), "known": pa.array([], pa.int64())})


def tag_experience(posts: DataFrame, users: DataFrame) -> DataFrame:
    """(archiveversion, tag, user_id, answers): accepted answers of each user to questions with the tag."""
    accepted = (posts.where((F.col("PostTypeId") == 1) & F.col("AcceptedAnswerId").isNotNull())
                .select("ArchiveVersion", F.col("AcceptedAnswerId").alias("Id"), clean_tag_set("Tags").alias("tags")))
    answers = (posts.where((F.col("PostTypeId") == 2) & F.col("OwnerUserId").isNotNull())
               .select("ArchiveVersion", "Id", F.col("OwnerUserId").alias("user_id")))
    known = users.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("user_id")).distinct()
    return (accepted.join(answers, ["ArchiveVersion", "Id"])
            .select(F.col("ArchiveVersion").alias("archiveversion"), F.explode("tags").alias("tag"), "user_id")
            .groupBy("archiveversion", "tag", "user_id").agg(F.count(F.lit(1)).alias("answers"))
            .join(known, ["archiveversion", "user_id"], "left_semi"))


def tag_rankings(experience: DataFrame) -> DataFrame:
    """``experience`` with each user's place in the list of their tag, most answers first.

    ``largest`` has the user's ``KNOWN`` tags with most answers; no other tag
    of the user has more answers than ``rest``.
    """
    user = ["archiveversion", "user_id"]
    by_answers = Window.partitionBy("archiveversion", "tag").orderBy(F.desc("answers"), "user_id")
    counts = F.sort_array(F.collect_list(F.struct("answers", "tag")), asc=False)
    profiles = (experience.groupBy(*user).agg(counts.alias("counts"))
                .select(*user, F.slice("counts", 1, KNOWN).alias("largest"),
                        F.coalesce(F.get("counts", F.lit(KNOWN))["answers"], F.lit(0)).alias("rest")))
    return experience.withColumn("at", F.row_number().over(by_answers)).join(profiles, user)


def sum_over_sets(sets: pa.Table, users: pa.Table) -> pa.Table:
    """Users whose answers may reach the ``least`` of a set of tags, with what is known of their sum."""
    tags = sets["tags"].combine_chunks()
    sizes = pc.list_value_length(tags).to_numpy(zero_copy_only=False)
    names = pc.unique(tags.flatten())
    code = pc.index_in(tags.flatten(), names).to_numpy(zero_copy_only=False)
    largest = users["largest"].combine_chunks()
    column = pc.index_in(largest.flatten().field("tag"), names)
    found = column.is_valid().to_numpy(zero_copy_only=False)
    place = (column.drop_null().to_numpy(), pc.list_parent_indices(largest).to_numpy()[found])

    def total(otherwise: np.ndarray) -> np.ndarray:
        answers = np.tile(otherwise, (len(names), 1))
        answers[place] = largest.flatten().field("answers").to_numpy()[found]
        return np.add.reduceat(answers[code], np.cumsum(sizes) - sizes, axis=0)

    rest = users["rest"].to_numpy()
    known = total(np.zeros_like(rest))
    most = total(rest) if rest.any() else known
    reached = (most >= sets["least"].to_numpy()[:, None]) & (users["at"].to_numpy() <= sets["depth"].to_numpy()[:, None])
    row, user = np.nonzero(reached)
    return pa.table({"archiveversion": sets["archiveversion"].take(row), "tags": sets["tags"].take(row),
                     "user_id": users["user_id"].take(user), "known": known[reached]}).cast(NOBODY.schema)


def read_rankings(reads: DataFrame, rankings: DataFrame) -> DataFrame:
    """(archiveversion, tags, user_id, known): users in the first ``depth`` places of a tag who may reach ``least`` over the set.

    ``known`` is their sum, as far as it lies in their largest counts.  Users
    of a tag are taken ``PART`` at a time, with ``SETS`` sets or so.
    """
    tag = ["archiveversion", "tag"]
    key = [*tag, "part", "share"]
    part = lambda place: F.floor((F.col(place) - 1) / PART).cast("int")
    wanted = reads.groupBy(*tag).agg(F.max("depth").alias("deepest"), F.ceil(F.count(F.lit(1)) / SETS).cast("int").alias("shares"))
    users = (rankings.join(wanted, tag).where(F.col("at") <= F.col("deepest")).withColumn("part", part("at"))
             .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))))
    sets = (reads.join(wanted, tag).withColumn("share", F.pmod(F.xxhash64("tags"), "shares").cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), part("depth")))))

    def matched(left: pa.Table, right: pa.Table) -> pa.Table:
        return sum_over_sets(left, right) if len(left) and len(right) else NOBODY

    return (sets.select(*key, "tags", "least", "depth").groupBy(*key)
            .cogroup(users.select(*key, "user_id", "at", "largest", "rest").groupBy(*key))
            .applyInArrow(matched, "archiveversion short, tags array<string>, user_id long, known long"))


def reading_depths(tag_sets: DataFrame, rankings: DataFrame, k: int) -> DataFrame:
    """(archiveversion, tag, tags, least, depth): how far down the list of each tag the best ``k`` of a set are found.

    The first ``k`` users of every list give ``least``, a sum that ``k`` users
    reach.  Whoever comes after the first ``depth`` places of all lists stays
    below it, or has answers to one tag only, where ``k`` others precede them.
    """
    tag, tag_set = ["archiveversion", "tag"], ["archiveversion", "tags"]
    depths = [k]
    while depths[-1] < 2**30:
        depths.append(depths[-1] + -(-depths[-1] // 4))
    members = tag_sets.select(*tag_set, F.explode("tags").alias("tag"))
    first = read_rankings(members.withColumns({"least": F.lit(0), "depth": F.lit(k)}), rankings.where(F.col("at") <= k))
    kth = F.get(F.sort_array(F.collect_set(F.struct("known", "user_id")), asc=False), F.lit(k - 1))["known"]
    floors = first.groupBy(*tag_set).agg(F.greatest(kth, F.lit(1)).alias("least"))
    after = F.when(F.col("at").isin([d + 1 for d in depths]), F.struct("at", "answers"))
    lists = (rankings.groupBy(*tag).agg(F.max("at").alias("listed"), F.sort_array(F.collect_list(after)).alias("after"))
             .withColumn("after", F.col("after.answers")))
    # Answers of the first user after each depth, by tag.
    beyond = members.join(lists, tag).groupBy(*tag_set).agg(F.collect_list("after").alias("after"))

    def enough(step: Column) -> Column:
        left = F.array_compact(F.transform("after", lambda answers: F.get(answers, step)))
        return (F.size(left) <= 1) | (F.aggregate(left, F.lit(0).cast("long"), lambda n, a: n + a) < F.col("least"))

    steps = F.sequence(F.lit(0), F.array_max(F.transform("after", F.size)))
    depth = F.get(F.lit(depths), F.get(F.filter(steps, enough), F.lit(0)))
    sets = floors.join(beyond, tag_set).select(*tag_set, "least", depth.alias("depth"))
    return (members.join(sets, tag_set).join(lists, tag)
            .select(*tag, "tags", "least", F.least("depth", "listed").alias("depth")))


def most_experienced(tag_sets: DataFrame, experience: DataFrame, k: int) -> DataFrame:
    """(archiveversion, tags, best): the ``k`` users with the most answers summed over each set of tags, best first.

    The lists of a set's tags are read from the top, only as far as somebody
    new can still be among the best, so the many users with few answers are
    not read for every set.
    """
    tag, tag_set = ["archiveversion", "tag"], ["archiveversion", "tags"]
    rankings = tag_rankings(experience).checkpoint()
    candidates = (read_rankings(reading_depths(tag_sets, rankings, k).checkpoint(), rankings)
                  .select(*tag_set, "user_id").distinct())
    sums = (candidates.withColumn("tag", F.explode("tags")).join(experience, [*tag, "user_id"])
            .groupBy(*tag_set, "user_id").agg(F.sum("answers").alias("experience")))
    by_sum = Window.partitionBy(*tag_set).orderBy(F.desc("experience"), "user_id")
    best = F.array_sort(F.collect_list(F.struct("at", "user_id", "experience")))
    return (sums.withColumn("at", F.row_number().over(by_sum)).where(F.col("at") <= k)
            .groupBy(*tag_set).agg(best.alias("best")))


def route_unanswered(posts: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` users to ask for an answer to each open question without one, the most experienced first.

    Experience is the number of accepted answers a user gave to questions with
    a tag, summed over the question's tags.  Nobody is asked about their own
    question.  Questions with the same tags are looked up once.
    """
    shared_dir(posts.sparkSession)
    experience = tag_experience(posts, users).checkpoint()
    answered = (posts.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
                .select("ArchiveVersion", F.col("ParentId").alias("Id")))
    waiting = (posts.where((F.col("PostTypeId") == 1) & F.col("ClosedDate").isNull()).join(answered, ["ArchiveVersion", "Id"], "left_anti")
               .select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("question_id"), "OwnerUserId",
                       F.array_sort(clean_tag_set("Tags")).alias("tags")).where(F.size("tags") > 0).checkpoint())
    # One more than wanted, as the owner may be among them.
    best = most_experienced(waiting.select("archiveversion", "tags").distinct(), experience, k + 1)
    others = F.filter("best", lambda u: ~u["user_id"].eqNullSafe(F.col("OwnerUserId")))
    return (waiting.join(best, ["archiveversion", "tags"])
            .select("archiveversion", "question_id", F.posexplode(F.slice(others, 1, k)).alias("at", "user"))
            .select("archiveversion", "question_id", (F.col("at") + 1).alias("rank"), "user.user_id", "user.experience"))


def route_unanswered_questions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return route_unanswered(current_posts(spark, sf_dir), read_raw(spark, sf_dir, "qa_users"))
