"""Reading the raw export tables.

Raw tables carry one row per exported record, with ``(ArchiveVersion, Id)``
as the natural key.  Re-exports repeat rows, either as exact copies or as a
later snapshot of the same record; the helpers here pick exactly one current
row per key so that later joins never fan out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qamerge.model import CURRENT_ROW_ORDER, TABLES, Table
from qamerge.session import table_path

KEY = ["ArchiveVersion", "Id"]


def _raw_schema(spec: Table) -> T.StructType:
    fields = [T.StructField(name, spec.column(name).spark_type()) for name in spec.xml_field_order]
    return T.StructType([fields[0], T.StructField("ArchiveVersion", T.ShortType()), *fields[1:]])


RAW_SCHEMAS = {spec.raw: _raw_schema(spec) for spec in TABLES.values()}


def read_raw(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read one raw table (e.g. ``qa_posts``) from a folder of Parquet tables.

    The tables of the model are read with their declared columns, which saves
    a job that opens files only to find out their types.
    """
    reader = spark.read.schema(RAW_SCHEMAS[table]) if table in RAW_SCHEMAS else spark.read
    return reader.parquet(table_path(sf_dir, table))


def current_rows(df: DataFrame, order: tuple[str, ...], key: list[str] = KEY) -> DataFrame:
    """One row per natural key: the latest by ``order`` (nulls earliest), larger wins.

    Exact repeats collapse too.  Only the key and the ordering columns are
    referenced, so column pruning still reaches the scan (a query that never
    touches ``Body`` does not read it).  The window is partitioned by the
    natural key, so no group is larger than the number of versions of one
    record.
    """
    return first_of(df, key, list(order))


def current_matches(df: DataFrame, condition: Column, order: tuple[str, ...], key: list[str] = KEY) -> DataFrame:
    """Current rows that meet ``condition``, without sorting out the versions of every other key.

    A first scan, which the condition is pushed into, finds the keys with any
    version that meets it.  All versions of those keys are then read, because
    a later one may no longer meet it, and the current one is checked again.
    """
    candidates = df.where(condition).select(*key)
    return current_rows(df.join(candidates, key, "left_semi"), order, key).where(condition)


def version_order(order: tuple[str, ...]) -> Column:
    """The columns that rank the versions of a row as one comparable value (nulls lowest)."""
    return F.struct(*order)


def first_of(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row of each ``key`` with the largest ``order`` values, nulls lowest."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def distinct_keys(df: DataFrame, key: list[str] = KEY) -> DataFrame:
    """One row per natural key of a table whose repeated keys are exact copies."""
    return df.dropDuplicates(key)


def current_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return current_rows(read_raw(spark, sf_dir, "qa_posts"), CURRENT_ROW_ORDER["qa_posts"])


def current_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    return current_rows(read_raw(spark, sf_dir, "qa_users"), CURRENT_ROW_ORDER["qa_users"])


def child_rows(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """A child table with each ``(ArchiveVersion, Id)`` once (its repeats are copies)."""
    return distinct_keys(read_raw(spark, sf_dir, table))
