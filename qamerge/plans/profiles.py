"""One user for each person: profiles of the same network account on several sites are merged.

The merged tables of a migration are read, and written anew to another folder
with every user reference replaced.  Running the merge on its own output
changes nothing, as each account then has one profile left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qamerge.model import TABLES
from qamerge.operators.keys import bounded_broadcast, spread_nulls
from qamerge.plans.migrate import build_key_maps, load_table
from qamerge.session import new_run_dir
from qamerge.sources.published import publish, read_published

NETWORK_ACCOUNT = -1  # account of the system user that every site has; not a person
#: Output count of each table, and the column that says whose row it is.
ACTIVITY = {"posts": ("posts", "owneruserid"), "comments": ("comments", "userid"), "badges": ("badges", "userid"),
            "votes": ("votes", "userid"), "history": ("posthistory", "userid")}


def person_ids(users: DataFrame) -> DataFrame:
    """(old_id, id) of every user: the profile of the same account with the highest reputation, then the lowest id."""
    known = F.col("accountid") != NETWORK_ACCOUNT
    # Users without an account are spread over groups of their own.
    person = Window.partitionBy(F.when(known, F.col("accountid")), F.when(known, F.lit(None)).otherwise(F.col("id")))
    best = person.orderBy(F.desc_nulls_last("reputation"), "id")
    return users.select(F.col("id").alias("old_id"), F.first("id").over(best).alias("id"))


def merged_people(users: DataFrame, ids: DataFrame) -> DataFrame:
    """The kept profile of each person, with the reputation of all, their number and their archives."""
    if "profiles" not in users.columns:
        users = users.withColumns({"profiles": F.lit(1).cast("long"), "archives": F.array("archiveversion")})
    totals = (users.select(F.col("id").alias("old_id"), "reputation", "profiles", "archives").join(ids, "old_id").groupBy("id")
              .agg(F.sum("reputation").alias("reputation"), F.sum("profiles").alias("profiles"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_set("archives")))).alias("archives")))
    return users.drop("reputation", "profiles", "archives").join(totals, "id")


def with_person_ids(rows: DataFrame, columns: list[str], changed: DataFrame) -> DataFrame:
    """``rows`` with the user ids in ``columns`` replaced; ``changed`` has only the (old_id, id) that differ."""
    names = rows.columns
    for column in columns:
        new = changed.select(F.col("old_id").alias("_old"), F.col("id").alias("_new"))
        rows = (rows.join(new, spread_nulls(column, "id") == F.col("_old"), "left")
                .withColumn(column, F.coalesce("_new", column)).select(*names))
    return rows


def merge_profiles(spark: SparkSession, merged_dir: str, out_dir: str) -> DataFrame:
    """Write users, posts, comments, badges, votes and post history with one id per person; returns a row for each person.

    ``out_dir`` also gets ``person_ids``, which maps every former user id to
    the one that replaced it.  The tables in ``merged_dir`` stay as they are.
    """
    if merged_dir.rstrip("/") == out_dir.rstrip("/"):
        raise ValueError("people need a folder of their own")
    users = read_published(spark, merged_dir, "users")
    publish(person_ids(users), out_dir, "person_ids")
    ids = read_published(spark, out_dir, "person_ids")
    publish(merged_people(users, ids), out_dir, "users")
    changed = bounded_broadcast(ids.where("old_id != id"))
    counts = []
    for name, (table, owner) in ACTIVITY.items():
        references = [c.lower for c in TABLES[table].foreign_keys if c.references == "users"]
        publish(with_person_ids(read_published(spark, merged_dir, table), references, changed), out_dir, table)
        counts.append(read_published(spark, out_dir, table).where(F.col(owner).isNotNull()).groupBy(F.col(owner).alias("id"))
                      .agg(F.count(F.lit(1)).alias(name)))
    people = read_published(spark, out_dir, "users").select("id", "displayname", "profiles", "archives", "reputation")
    return reduce(lambda left, right: left.join(right, "id", "left"), counts, people).fillna(0, list(ACTIVITY))


def merge_network_profiles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the tables that name users, then merge the profiles of each person."""
    merged_dir = new_run_dir(spark, "profiles")
    maps = build_key_maps(spark, sf_dir, merged_dir)
    for table in ["users", *(table for table, _owner in ACTIVITY.values())]:
        load_table(spark, sf_dir, merged_dir, table, maps)
    return merge_profiles(spark, merged_dir, new_run_dir(spark, "people"))
