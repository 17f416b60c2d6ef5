"""Merging a newer export of posts into the merged posts table.

Stored rows are never rewritten: a merge appends the rows that are new or newer
than what is stored, and ``read_merged_posts`` takes the latest row of each id.
Rows of one post are ordered by last activity, then score, so an older export
changes nothing and a second merge of the same one writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qamerge.model import CURRENT_ROW_ORDER, POSTS
from qamerge.plans.increment import extend_key_map
from qamerge.plans.migrate import KEYMAP_TABLES, build_key_maps, final_columns, load_table, merged_rows
from qamerge.session import new_run_dir, shared_dir
from qamerge.sources.published import append_increment, publish, read_published
from qamerge.sources.raw import current_rows, first_of, read_raw, version_order

KEY = ["archiveversion", "originalid"]
ORDER = CURRENT_ROW_ORDER["qa_posts"]


def read_merged_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The posts table under ``out_dir`` with all merges: the latest row of each post."""
    return first_of(read_published(spark, out_dir, "posts"), ["id"], [c.lower() for c in ORDER])


def merge_posts(spark: SparkSession, incoming: DataFrame, out_dir: str) -> DataFrame:
    """Merge raw posts into the posts table under ``out_dir``; returns (archiveversion, originalid, change).

    Of several incoming rows of one key the latest counts.  It replaces the
    stored row if it is later (``change`` is 'updated'); a new key is
    'inserted' with the next id, in key order, which the posts key map keeps.
    References resolve within the archive among stored and new rows; one
    without a target becomes null.  A merge that stopped half way can be run
    again: ids are taken from the key map first.
    """
    shared_dir(spark)
    newest = current_rows(incoming, ORDER)
    stored = read_merged_posts(spark, out_dir).select(*KEY, version_order([c.lower() for c in ORDER]).alias("stored"))
    changes = (newest.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("originalid"),
                             version_order(ORDER).alias("version"))
               .join(stored, KEY, "left").where(F.col("stored").isNull() | (F.col("version") > F.col("stored")))
               .select(*KEY, F.when(F.col("stored").isNull(), "inserted").otherwise("updated").alias("change")).checkpoint())
    if changes.isEmpty():
        return changes
    maps = {"users": read_published(spark, out_dir, KEYMAP_TABLES["users"]), "posts": extend_key_map(newest, out_dir, KEYMAP_TABLES["posts"])}
    own = maps["posts"].join(changes, KEY, "left_semi")
    append_increment(final_columns(POSTS, merged_rows(POSTS, newest, own, maps)), out_dir, "posts")
    return changes


def upsert_post_snapshots_incoming_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all posts, merge the newer export, and say of every post what the merge did."""
    out_dir = new_run_dir(spark, "merge_posts")
    load_table(spark, sf_dir, out_dir, "posts", build_key_maps(spark, sf_dir, out_dir))
    changes = merge_posts(spark, read_raw(spark, sf_dir, "qa_posts_incoming"), out_dir)
    posts = read_merged_posts(spark, out_dir)
    return posts.join(changes, KEY, "left").select(*posts.columns, F.coalesce("change", F.lit("unchanged")).alias("change"))


def upsert_post_snapshots_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each post's oldest version, merge the whole export, and report the winners."""
    out_dir = new_run_dir(spark, "upsert_posts")
    raw = read_raw(spark, sf_dir, "qa_posts")
    maps = build_key_maps(spark, sf_dir, out_dir)
    oldest = Window.partitionBy("ArchiveVersion", "Id").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
    first = raw.withColumn("_age", F.row_number().over(oldest)).where(F.col("_age") == 1).drop("_age")
    publish(final_columns(POSTS, merged_rows(POSTS, first, maps["posts"], maps)), out_dir, "posts")
    merge_posts(spark, raw, out_dir)
    row_hash = F.xxhash64(*[F.col(c).isNull() for c in raw.columns], *raw.columns)
    versions = (raw.groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("originalid"))
                .agg(F.count_distinct(row_hash).alias("versions")))
    return (read_merged_posts(spark, out_dir).join(versions, KEY)
            .select("id", "archiveversion", "originalid", "score", "lastactivitydate", "versions"))
