"""Atomically published table versions in a shared folder.

A table is written to a fresh attempt folder and only then published by
writing a one-row publication record next to it.  Readers follow the newest
publication, so:

* a job that stops in the middle of a write leaves an attempt without a
  publication, which readers never see and a restart simply redoes;
* a rerun writes a new attempt and publishes it, replacing the table for
  every reader without deleting anything in place;
* a restart can ask whether a table is already complete and reuse it.

Layout::

    <root>/<table>/attempt-<ms>-<uuid>/part-*.parquet
    <root>/<table>/_published/pub-<ms>-<uuid>/part-*.json   {attempt, published_ms, info...}

The publication record is itself written by Spark's commit protocol, so a
publication folder is either complete or ignored (uncommitted files stay in
its hidden ``_temporary`` folder).
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _stamp() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:10]}"


def write_attempt(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None,
                  writer_options: dict | None = None, sort_within: list[str] | None = None) -> str:
    """Write ``df`` into a new, unpublished attempt folder of ``table``; returns its path."""
    attempt = f"{root}/{table}/attempt-{_stamp()}"
    data = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = data.write.mode("errorifexists")
    for key, value in (writer_options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    return attempt


def publish_attempt(spark: SparkSession, root: str, table: str, attempt: str, info: dict | None = None) -> None:
    """Make a completely written attempt the current version of ``table``."""
    previous = publication(spark, root, table)
    stamp = int(time.time() * 1000)
    if previous is not None:
        stamp = max(stamp, previous["published_ms"] + 1)  # publications of one table are strictly ordered
    record = {"attempt": attempt, "published_ms": stamp, "info": json.dumps(info or {})}
    (spark.createDataFrame([record], "attempt string, published_ms long, info string")
     .coalesce(1).write.mode("errorifexists").json(f"{root}/{table}/_published/pub-{_stamp()}"))


def publish(df: DataFrame, root: str, table: str, info: dict | None = None, **layout) -> str:
    """Write ``df`` as a new version of ``<root>/<table>`` and publish it; returns the attempt path."""
    attempt = write_attempt(df, root, table, **layout)
    publish_attempt(df.sparkSession, root, table, attempt, info)
    return attempt


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-compatible store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def publication(spark: SparkSession, root: str, table: str) -> dict | None:
    """The newest publication record of ``table`` or None if it was never completed."""
    if not path_exists(spark, f"{root}/{table}/_published"):
        return None
    try:
        recs = spark.read.schema("attempt string, published_ms long, info string").json(
            f"{root}/{table}/_published/*")
    except AnalysisException:
        return None
    newest = recs.orderBy(F.col("published_ms").desc(), F.col("attempt").desc()).limit(1).collect()
    if not newest:
        return None
    row = newest[0].asDict()
    row["info"] = json.loads(row["info"] or "{}")
    return None if row["info"].get("withdrawn") else row


def withdraw(spark: SparkSession, root: str, table: str) -> None:
    """Make readers find no version of ``table`` until it is published again."""
    if publication(spark, root, table) is not None:
        publish_attempt(spark, root, table, "", {"withdrawn": True})


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current version of a published table."""
    pub = publication(spark, root, table)
    if pub is None:
        raise FileNotFoundError(f"table {table!r} has no completed version under {root}")
    return spark.read.parquet(pub["attempt"], *pub["info"].get("increments", []))


def append_increment(df: DataFrame, root: str, table: str, info: dict | None = None) -> str:
    """Append ``df`` to the current version of ``table`` without rewriting its files.

    The new rows go to their own folder; a new publication lists the base
    attempt plus every increment, so readers see all rows or, until it is
    published, none of the new ones.
    """
    spark = df.sparkSession
    current = publication(spark, root, table)
    if current is None:
        raise FileNotFoundError(f"table {table!r} has no completed version under {root}")
    increment = f"{root}/{table}/increment-{_stamp()}"
    df.write.mode("errorifexists").parquet(increment)
    merged = dict(current["info"])
    merged.update(info or {})
    merged["increments"] = list(current["info"].get("increments", [])) + [increment]
    publish_attempt(spark, root, table, current["attempt"], merged)
    return increment
