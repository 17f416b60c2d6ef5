"""Data-quality reports over the raw tables, run before or beside a migration.

* ``raw_table_profile``: rows, exact repeats and distinct natural keys.
* ``check_primary_key``: natural keys that occur more than once.
* ``check_foreign_keys``: references with no target in the same archive.
* ``check_value_domains``: over-long strings and malformed UUIDs.
* ``late_row_report``: children dated before their parent.
* ``answer_count_drift`` / ``comment_count_drift`` / ``score_vote_drift``:
  stored counters that disagree with the rows actually present.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.functions import hours_between
from qamerge.model import FOREIGN_KEYS, TABLES, Table
from qamerge.sources.raw import child_rows, current_posts, current_users, read_raw

UUID_PATTERN = "^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"
RAW_TABLES = [t.raw for t in TABLES.values()]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, distinct rows, distinct natural keys and archives per raw table."""
    frames = []
    for table in RAW_TABLES:
        df = read_raw(spark, sf_dir, table)
        name = F.lit(table).alias("table_name")
        stats = df.groupBy(name).agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct("ArchiveVersion").alias("archives"))
        distinct_rows = df.distinct().groupBy(name).agg(F.count(F.lit(1)).alias("distinct_rows"))
        distinct_keys = (df.select("ArchiveVersion", "Id").distinct().groupBy(name)
                         .agg(F.count(F.lit(1)).alias("distinct_keys")))
        frames.append(stats.join(distinct_rows, "table_name").join(distinct_keys, "table_name")
                      .select("table_name", "rows", "distinct_rows", "distinct_keys", "archives"))
    return _union(frames)


def check_primary_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Natural keys (ArchiveVersion, Id) occurring in more than one raw row.

    ``versions`` counts distinct rows among the copies.  Distinct rows are
    told apart by a 64-bit hash of each row (with a null flag per column, so
    a value moving between columns changes the hash) within its key group;
    the aggregation shuffles only (key, hash), never the text columns.
    """
    frames = []
    for table in RAW_TABLES:
        df = read_raw(spark, sf_dir, table)
        row_hash = F.xxhash64(*[F.col(c).isNull() for c in df.columns], *[F.col(c) for c in df.columns])
        frames.append(df.groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("id"))
                      .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(row_hash).alias("versions"))
                      .where(F.col("copies") > 1)
                      .select(F.lit(table).alias("table_name"), "archiveversion", "id", "copies", "versions"))
    return _union(frames)


def _current_table(spark: SparkSession, sf_dir: str, table: Table) -> DataFrame:
    if table.raw == "qa_posts":
        return current_posts(spark, sf_dir)
    if table.raw == "qa_users":
        return current_users(spark, sf_dir)
    return child_rows(spark, sf_dir, table.raw)


def check_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw reference, of the fifteen declared ones, with no target in its archive.

    Any version of a parent proves that it exists, and copies of a child are
    dropped only from what was found, so no task gathers the keys of a table.
    """
    parents = {key: read_raw(spark, sf_dir, TABLES[key].raw).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("missing_id"))
        for key in ("users", "posts")}
    frames = []
    for child_key, column in FOREIGN_KEYS:
        raw = TABLES[child_key].raw
        child = current_posts(spark, sf_dir) if raw == "qa_posts" else read_raw(spark, sf_dir, raw)
        refs = child.where(F.col(column.name).isNotNull()).select(
            F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("child_id"),
            F.col(column.name).alias("missing_id"))
        frames.append(refs.join(parents[column.references], ["archiveversion", "missing_id"], "left_anti")
                      .select(F.lit(child_key).alias("child_table"), F.lit(column.lower).alias("fk_column"),
                              "archiveversion", "child_id", "missing_id"))
    return _union(frames).dropDuplicates(["child_table", "fk_column", "archiveversion", "child_id"])


def value_domain_violations(df: DataFrame, table: Table, names_lower: bool = False) -> DataFrame:
    """(table_name, column_name, violation, violations) for length and uuid rules of ``table``."""
    rows = []
    for c in table.columns:
        src = c.lower if names_lower else c.name
        if src not in df.columns:
            continue
        if c.max_length:
            rows.append((c, "length", F.char_length(F.col(src)) > c.max_length))
        if c.sql_type == "uuid":
            rows.append((c, "uuid", F.col(src).isNotNull() & ~F.col(src).rlike(UUID_PATTERN)))
    if not rows:
        return None
    counts = df.agg(*[F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(rows)])
    stack = ", ".join(f"'{c.lower}', '{kind}', v{i}" for i, (c, kind, _) in enumerate(rows))
    return counts.select(F.lit(table.key).alias("table_name"),
                         F.expr(f"stack({len(rows)}, {stack}) as (column_name, violation, violations)"))


def check_value_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw values longer than their declared limit, and malformed UUIDs."""
    frames = []
    for table in TABLES.values():
        if table.key in ("votes", "postlinks"):
            continue
        found = value_domain_violations(_current_table(spark, sf_dir, table), table)
        if found is not None:
            frames.append(found)
    return _union(frames).where(F.col("violations") > 0)


def late_row_report(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Answers and comments dated strictly before the post they belong to."""
    parents = posts.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("parent_id"),
                           F.col("CreationDate").alias("parent_date"))
    answers = posts.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull()).select(
        F.lit("posts").alias("child_table"), F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("id"),
        F.col("ParentId").alias("parent_id"), F.col("CreationDate").alias("child_date"))
    comm = comments.where(F.col("PostId").isNotNull()).select(
        F.lit("comments").alias("child_table"), F.col("ArchiveVersion").alias("archiveversion"),
        F.col("Id").alias("id"), F.col("PostId").alias("parent_id"), F.col("CreationDate").alias("child_date"))
    return (answers.unionByName(comm).join(parents, ["archiveversion", "parent_id"])
            .where(F.col("child_date") < F.col("parent_date"))
            .select("child_table", "archiveversion", "id", "parent_id", "child_date", "parent_date",
                    hours_between("child_date", "parent_date").alias("lead_hours")))


def answer_count_drift(posts: DataFrame) -> DataFrame:
    actual = (posts.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
              .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("ParentId").alias("question_id"))
              .agg(F.count(F.lit(1)).alias("actual")))
    q = posts.where(F.col("PostTypeId") == 1).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("question_id"),
        F.coalesce(F.col("AnswerCount"), F.lit(0)).alias("stored"))
    return (q.join(actual, ["archiveversion", "question_id"], "left")
            .select("archiveversion", "question_id", "stored", F.coalesce("actual", F.lit(0)).alias("actual"))
            .where(F.col("stored") != F.col("actual")))


def comment_count_drift(posts: DataFrame, comments: DataFrame) -> DataFrame:
    actual = (comments.where(F.col("PostId").isNotNull())
              .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("PostId").alias("post_id"))
              .agg(F.count(F.lit(1)).alias("actual")))
    p = posts.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("post_id"),
                     F.col("CommentCount").alias("stored"))
    return (p.join(actual, ["archiveversion", "post_id"], "left")
            .select("archiveversion", "post_id", "stored", F.coalesce("actual", F.lit(0)).alias("actual"))
            .where(~F.col("stored").eqNullSafe(F.col("actual"))))


def score_vote_drift(posts: DataFrame, votes: DataFrame) -> DataFrame:
    tally = (votes.where(F.col("PostId").isNotNull() & F.col("VoteTypeId").isin(2, 3))
             .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("PostId").alias("post_id"))
             .agg(F.count(F.when(F.col("VoteTypeId") == 2, 1)).alias("up_votes"),
                  F.count(F.when(F.col("VoteTypeId") == 3, 1)).alias("down_votes")))
    p = posts.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("post_id"),
                     F.col("Score").alias("score"))
    zero = F.lit(0).cast("long")
    return (p.join(tally, ["archiveversion", "post_id"], "left")
            .select("archiveversion", "post_id", "score", F.coalesce("up_votes", zero).alias("up_votes"),
                    F.coalesce("down_votes", zero).alias("down_votes"))
            .where(~F.col("score").eqNullSafe(F.col("up_votes") - F.col("down_votes"))))


# Jobs over a folder of raw tables.

def late_row_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return late_row_report(current_posts(spark, sf_dir), child_rows(spark, sf_dir, "qa_comments"))


def answer_count_drift_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return answer_count_drift(current_posts(spark, sf_dir))


def comment_count_drift_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return comment_count_drift(current_posts(spark, sf_dir), child_rows(spark, sf_dir, "qa_comments"))


def score_vote_drift_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return score_vote_drift(current_posts(spark, sf_dir), child_rows(spark, sf_dir, "qa_votes"))
