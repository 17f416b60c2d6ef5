"""Merging the raw tables of all archives into one re-keyed set of tables.

Every table load follows one spec-driven plan:

1. pick one current row per natural key ``(ArchiveVersion, Id)``;
2. issue dense new ids for the table's keys (``key_map``);
3. remap every foreign key through the parent's key map, on a narrow
   projection ``(key, references)`` so that only ids travel through the
   remap shuffles; the wide rows (bodies, texts) are shuffled once, by their
   own key, and joined back to the remapped narrow rows on that key;
4. cast to the declared types and publish atomically.

Users and posts key maps are published first and read back by every child
load, so each child reads a persisted, fixed map.  References with no target
in their archive become NULL; they are counted from the reference columns
alone (non-NULL raw references minus non-NULL rewritten ones), which feeds
the per-table report.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.model import POSTS, TABLES, USERS, Table
from qamerge.operators.keys import bounded_broadcast, key_map, remap_reference
from qamerge.sources.published import publication, publish, publish_attempt, read_published, withdraw, write_attempt
from qamerge.sources.raw import child_rows, current_posts, current_users, read_raw
from qamerge.session import new_run_dir

LOAD_ORDER = ["users", "badges", "posts", "tags", "postlinks", "posthistory", "comments", "votes"]
KEYMAP_TABLES = {"users": "keymap_users", "posts": "keymap_posts"}


def current_raw(spark: SparkSession, sf_dir: str, spec: Table) -> DataFrame:
    """One current row per natural key of the raw table behind ``spec``."""
    if spec is POSTS:
        return current_posts(spark, sf_dir)
    if spec is USERS:
        return current_users(spark, sf_dir)
    return child_rows(spark, sf_dir, spec.raw)


def merged_rows(spec: Table, rows: DataFrame, own_keys: DataFrame, key_maps: dict[str, DataFrame],
                self_missing: str = "null", null_values: dict[str, list] | None = None) -> DataFrame:
    """Rows of ``spec`` with new ids and remapped references, old values in ``<fk>__old``.

    ``self_missing`` applies to references into the table itself (posts'
    parent and accepted answer): ``"null"`` or ``"keep"`` the stale value.
    ``null_values`` lists known-bad raw values per column to treat as NULL.
    """
    fks = spec.foreign_keys
    raw_cols = [c for c in spec.xml_fields if c.name != "Id"]
    src = rows
    for name, bad in (null_values or {}).items():
        src = src.withColumn(name, F.when(~F.col(name).isin(bad), F.col(name)))
    narrow = src.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("originalid"),
                        *[F.col(c.name).alias(c.lower) for c in fks])
    narrow = narrow.join(own_keys, ["archiveversion", "originalid"])
    for c in fks:
        missing = self_missing if c.references == spec.key else "null"
        narrow = remap_reference(narrow, key_maps[c.references], c.lower, salt_col="id", on_missing=missing)
    wide = src.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("originalid"),
                      *[F.col(c.name).alias(c.lower) for c in raw_cols if not c.references])
    return wide.join(narrow, ["archiveversion", "originalid"])


def final_columns(spec: Table, merged: DataFrame) -> DataFrame:
    """Declared columns in declared order and types, lineage only where the table keeps it."""
    cols = []
    for c in spec.columns:
        if c.name in ("OriginalId", "ArchiveVersion") and not spec.keeps_lineage:
            continue
        expr = F.col(c.lower)
        if c.sql_type == "uuid":
            expr = F.lower(expr)
        cols.append(expr.cast(c.spark_type()).alias(c.lower))
    return merged.select(*cols)


@dataclass
class LoadResult:
    table: str
    rows_written: int
    orphans: dict[str, int]  # references without a target, per column
    attempt: str

    @property
    def orphan_references(self) -> int:
        return sum(self.orphans.values())


def build_key_maps(spark: SparkSession, sf_dir: str, out_dir: str, resume: bool = False) -> dict[str, DataFrame]:
    """Publish the users and posts key maps and return them read back from storage.

    Maps that are already there are used again only with ``resume``; see
    ``maps_cover_keys`` for whether they still fit the export.
    """
    maps = {}
    for key, spec in (("users", USERS), ("posts", POSTS)):
        name = KEYMAP_TABLES[key]
        if not resume or publication(spark, out_dir, name) is None:
            publish(key_map(read_raw(spark, sf_dir, spec.raw)), out_dir, name)
        maps[key] = read_published(spark, out_dir, name)
    return maps


def maps_cover_keys(spark: SparkSession, sf_dir: str, maps: dict[str, DataFrame]) -> bool:
    """Whether every user and post of the export has an id in the maps."""
    for key, spec in (("users", USERS), ("posts", POSTS)):
        known = maps[key].select("archiveversion", "originalid")
        keys = key_map(read_raw(spark, sf_dir, spec.raw)).select("archiveversion", "originalid")
        if keys.join(known, ["archiveversion", "originalid"], "left_anti").limit(1).count():
            return False
    return True


def load_table(spark: SparkSession, sf_dir: str, out_dir: str, key: str, maps: dict[str, DataFrame],
               self_missing: str = "null", null_values: dict[str, list] | None = None,
               layout: dict | None = None) -> LoadResult:
    """Load one table of the merged model and publish it under ``out_dir``."""
    spec = TABLES[key]
    rows = current_raw(spark, sf_dir, spec)
    own = maps[key] if key in maps else key_map(rows)
    parents = {ref: bounded_broadcast(maps[ref]) for ref in {c.references for c in spec.foreign_keys}}
    merged = merged_rows(spec, rows, own, parents, self_missing, null_values)
    attempt = write_attempt(final_columns(spec, merged), out_dir, key, **(layout or {}))
    # Orphans: non-NULL raw references minus non-NULL rewritten ones; both
    # counts read only the reference columns (the written side from Parquet).
    fks = [c.name for c in spec.foreign_keys]
    written = spark.read.parquet(attempt)
    raw_refs = rows.agg(*[F.count(c) for c in fks]).first() if fks else []
    counts = written.agg(F.count(F.lit(1)), *[F.count(c.lower()) for c in fks]).first()
    orphans = {c.lower(): raw - kept for c, raw, kept in zip(fks, raw_refs, counts[1:], strict=True)}
    result = LoadResult(key, int(counts[0]), orphans, attempt)
    # The counts are published with the data so that a restarted run can report them.
    publish_attempt(spark, out_dir, key, attempt,
                    {"rows_written": result.rows_written, "orphans": orphans})
    return result


def publish_orphan_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write and return (table_name, column_name, required, orphans) of every loaded table.

    An orphan of a required column is a row that should have a parent and now has NULL.
    """
    rows = []
    for key, spec in TABLES.items():
        orphans = (publication(spark, out_dir, key) or {"info": {}})["info"].get("orphans", {})
        rows += [(key, c.lower, bool(c.required), orphans[c.lower]) for c in spec.foreign_keys if c.lower in orphans]
    report = spark.createDataFrame(rows, "table_name string, column_name string, required boolean, orphans long")
    publish(report, out_dir, "orphan_report")
    return report


def load_one(spark: SparkSession, sf_dir: str, key: str, out_dir: str | None = None) -> DataFrame:
    """Run the load of one table (with the key maps it needs) and return the written table."""
    out_dir = out_dir or new_run_dir(spark, f"load_{key}")
    maps = build_key_maps(spark, sf_dir, out_dir)
    load_table(spark, sf_dir, out_dir, key, maps)
    publish_orphan_report(spark, out_dir)
    return read_published(spark, out_dir, key)


def key_maps_table(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both persisted key maps as one table: table_name, archiveversion, originalid, id."""
    out_dir = out_dir or new_run_dir(spark, "key_maps")
    maps = build_key_maps(spark, sf_dir, out_dir)
    return (maps["users"].select(F.lit("users").alias("table_name"), "*")
            .unionByName(maps["posts"].select(F.lit("posts").alias("table_name"), "*"))
            .select("table_name", F.col("archiveversion").cast("smallint"), "originalid", "id"))


def migrate(spark: SparkSession, sf_dir: str, out_dir: str, resume: bool = False, strict: bool = False,
            null_values: dict[str, list] | None = None) -> DataFrame:
    """Load all eight tables (parents first), validate them and report per table.

    With ``resume=True`` tables that already have a completed publication in
    ``out_dir`` are reused; anything else, including a table whose write was
    interrupted, is redone from scratch into a new attempt.  If the export has
    gained users or posts since, ids are given anew and all tables are redone.  Without it every
    table is rewritten and republished, which replaces earlier output.
    One table's failure does not stop the others; it is reported as failed.
    """
    from qamerge.plans.validate import validate_tables

    maps = build_key_maps(spark, sf_dir, out_dir, resume)
    if resume and not maps_cover_keys(spark, sf_dir, maps):
        resume, maps = False, build_key_maps(spark, sf_dir, out_dir)
    report = []
    for key in LOAD_ORDER:
        spec = TABLES[key]
        rows_read = 0
        try:
            rows_read = read_raw(spark, sf_dir, spec.raw).count()
            pub = publication(spark, out_dir, key) if resume else None
            if pub is not None and "rows_written" in pub["info"]:
                report.append((key, rows_read, int(pub["info"]["rows_written"]), sum(pub["info"]["orphans"].values()), "ok"))
                continue
            res = load_table(spark, sf_dir, out_dir, key, maps,
                             null_values=(null_values or {}).get(key))
            report.append((key, rows_read, res.rows_written, res.orphan_references, "ok"))
        except Exception:  # a failed table is reported, the others still load
            logging.getLogger(__name__).exception("loading %s failed", key)
            withdraw(spark, out_dir, key)  # an earlier version may hold ids that no longer fit
            report.append((key, rows_read, 0, 0, "failed"))
    tables = {key: read_published(spark, out_dir, key) for key, *_rest, status in report if status == "ok"}
    violations = validate_tables(tables)
    publish(violations, out_dir, "validation_report")
    publish_orphan_report(spark, out_dir)
    if strict:
        bad = read_published(spark, out_dir, "validation_report").where(F.col("violations") > 0).limit(1).count()
        if bad:
            raise ValueError("migration validation failed; see validation_report")
    return spark.createDataFrame(report, "table_name string, rows_read long, rows_written long, "
                                         "orphan_references long, status string")


def migrate_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return migrate(spark, sf_dir, new_run_dir(spark, "migrate_archives"))


def resume_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Finish a migration that stopped in the middle of writing its third table."""
    out_dir = new_run_dir(spark, "resume_migration")
    maps = build_key_maps(spark, sf_dir, out_dir)
    for key in LOAD_ORDER[:2]:
        load_table(spark, sf_dir, out_dir, key, maps)
    write_attempt(current_raw(spark, sf_dir, TABLES[LOAD_ORDER[2]]).limit(10), out_dir, LOAD_ORDER[2])
    return migrate(spark, sf_dir, out_dir, resume=True)


def load_users_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_one(spark, sf_dir, "users")


def load_badges_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_one(spark, sf_dir, "badges")


def load_posts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_one(spark, sf_dir, "posts")


def load_tags_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_one(spark, sf_dir, "tags")


def load_post_links_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_one(spark, sf_dir, "postlinks")


def load_post_history_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_one(spark, sf_dir, "posthistory")


def load_comments_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_one(spark, sf_dir, "comments")


def load_votes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_one(spark, sf_dir, "votes")


def build_key_maps_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return key_maps_table(spark, sf_dir)


def clustered_posts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load posts, write them in the clustered layout and read them back unchanged."""
    from qamerge.sources.layout import read_clustered_posts, write_clustered_posts

    out_dir = new_run_dir(spark, "clustered_posts")
    posts = load_one(spark, sf_dir, "posts", out_dir)
    write_clustered_posts(posts, out_dir)
    back = read_clustered_posts(spark, out_dir, posts.schema)
    return back.select("id", "originalid", "archiveversion", "posttypeid", "owneruserid", "acceptedanswerid",
                       "creationdate", "score", "tags")


def remap_self_reference_keep(posts: DataFrame, km: DataFrame) -> DataFrame:
    """Parent and accepted-answer ids rewritten to new post ids, stale raw values kept when unmatched.

    Like an in-place update that only rewrites matched rows: a reference
    without a target keeps its old value, which may then equal an unrelated
    new id.  Each reference is rewritten once.
    """
    rows = (posts.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("originalid"),
                         F.col("ParentId").alias("parentid"), F.col("AcceptedAnswerId").alias("acceptedanswerid"))
            .join(km, ["archiveversion", "originalid"]))
    for column in ("parentid", "acceptedanswerid"):
        rows = remap_reference(rows, km, column, salt_col="id", on_missing="keep")
    return rows.select("id", "originalid", "archiveversion", "parentid", "acceptedanswerid")


def remap_self_reference_keep_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    out_dir = new_run_dir(spark, "remap_keep")
    maps = build_key_maps(spark, sf_dir, out_dir)
    return remap_self_reference_keep(current_posts(spark, sf_dir), maps["posts"])
