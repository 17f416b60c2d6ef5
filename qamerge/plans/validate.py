"""Constraint checks over the merged tables.

Parquet tables enforce no keys or NOT NULL, so every declared constraint is a
job that counts its violations:

* ``foreign_key``: a non-NULL reference whose id is missing in the parent
  table (a left anti join per relationship, fifteen in all);
* ``primary_key``: rows whose id is NULL or occurs more than once;
* ``not_null``: NULLs in declared NOT NULL columns;
* ``length``: strings longer than their ``varchar(n)``;
* ``uuid``: revision GUIDs that are not 8-4-4-4-12 hexadecimal.

NOT NULL, length and uuid counts of one table come from a single aggregation
pass; each check yields one row, zero counts included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.model import FOREIGN_KEYS, TABLES
from qamerge.plans.quality import UUID_PATTERN

REPORT_SCHEMA = "check_kind string, table_name string, column_name string, violations long"


def _stacked(df: DataFrame, table: str, checks: list[tuple[str, str, F.Column]]) -> DataFrame:
    counts = df.agg(*[F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks)])
    stack = ", ".join(f"'{kind}', '{column}', v{i}" for i, (kind, column, _) in enumerate(checks))
    return counts.select(F.lit(table).alias("table_name"),
                         F.expr(f"stack({len(checks)}, {stack}) as (check_kind, column_name, violations)"))


def column_checks(table_key: str, df: DataFrame) -> DataFrame:
    """not_null, length and uuid counts of one merged table in one pass."""
    spec = TABLES[table_key]
    checks = []
    for c in spec.columns:
        if c.lower not in df.columns:
            continue
        col = F.col(c.lower)
        if c.required:
            checks.append(("not_null", c.lower, col.isNull()))
        if c.max_length:
            checks.append(("length", c.lower, F.char_length(col) > c.max_length))
        if c.sql_type == "uuid":
            checks.append(("uuid", c.lower, col.isNotNull() & ~col.rlike(UUID_PATTERN)))
    return _stacked(df, table_key, checks)


def primary_key_check(table_key: str, df: DataFrame) -> DataFrame:
    per_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(F.coalesce(F.sum(F.when(F.col("id").isNull() | (F.col("n") > 1), F.col("n"))),
                                 F.lit(0)).cast("long").alias("violations")).select(
        F.lit("primary_key").alias("check_kind"), F.lit(table_key).alias("table_name"),
        F.lit("id").alias("column_name"), "violations")


def foreign_key_checks(tables: dict[str, DataFrame]) -> list[DataFrame]:
    frames = []
    for child_key, column in FOREIGN_KEYS:
        if child_key not in tables or column.references not in tables:
            continue
        refs = tables[child_key].select(F.col(column.lower).alias("ref")).where(F.col("ref").isNotNull())
        parent_ids = tables[column.references].select(F.col("id").alias("ref"))
        missing = refs.join(parent_ids, "ref", "left_anti")
        frames.append(missing.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("foreign_key").alias("check_kind"), F.lit(child_key).alias("table_name"),
            F.lit(column.lower).alias("column_name"), "violations"))
    return frames


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The violation report: one row per (check_kind, table_name, column_name)."""
    frames = foreign_key_checks(tables)
    for key, df in tables.items():
        frames.append(primary_key_check(key, df))
        frames.append(column_checks(key, df).select("check_kind", "table_name", "column_name", "violations"))
    return reduce(lambda a, b: a.unionByName(b), frames).select(
        "check_kind", "table_name", "column_name", F.col("violations").cast("long"))


def not_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per required column of the merged tables, zero counts included."""
    frames = [column_checks(key, df).where(F.col("check_kind") == "not_null")
              .select("table_name", "column_name", F.col("violations").cast("long").alias("null_count"))
              for key, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def migrated_tables(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Run a full migration and return its eight tables read back."""
    from qamerge.plans.migrate import LOAD_ORDER, migrate
    from qamerge.session import new_run_dir
    from qamerge.sources.published import read_published

    out_dir = out_dir or new_run_dir(spark, "migration")
    migrate(spark, sf_dir, out_dir)
    return {key: read_published(spark, out_dir, key) for key in LOAD_ORDER}


def validate_migration_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    from qamerge.session import new_run_dir
    from qamerge.sources.published import read_published

    out_dir = new_run_dir(spark, "validate_migration")
    migrated_tables(spark, sf_dir, out_dir)
    return read_published(spark, out_dir, "validation_report")


def check_not_null_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return not_null_counts(migrated_tables(spark, sf_dir))
