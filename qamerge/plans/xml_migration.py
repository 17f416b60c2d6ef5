"""Merging archives straight from their XML files.

``migrate_xml`` reads ``archive-N/<Table>.xml`` files, types their elements,
and loads all eight tables as ``migrate`` does for raw Parquet tables.
Whatever can't be loaded goes to the published ``quarantine`` table.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.model import TABLES
from qamerge.plans.dump_ingest import conform_types, integer_value, publish_quarantine
from qamerge.plans.increment import one_element_per_key
from qamerge.plans.migrate import migrate
from qamerge.plans.quality import check_foreign_keys
from qamerge.session import new_run_dir, table_path
from qamerge.sources.published import publish, read_published
from qamerge.sources.xml_dump import (PATH_PATTERN, attributes_of, is_well_formed, parse_dump, quarantine, read_elements,
                                      read_xml_files)

FILE = ["table_name", "archiveversion"]


def _by_file(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*FILE).agg(F.count(F.lit(1)).alias(name))


def _file_of_path() -> list[F.Column]:
    return [F.lower(F.regexp_extract("path", PATH_PATTERN, 2)).alias("table_name"),
            F.regexp_extract("path", PATH_PATTERN, 1).cast("smallint").alias("archiveversion")]


def migrate_xml(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load every archive folder under ``folder`` into the merged tables under ``out_dir``.

    Of elements that repeat an Id within a table and archive, the first is
    loaded.  Elements without an integer Id are quarantined.  A rerun replaces
    the tables.  Returns one row per table and archive that has a file.
    """
    staged = new_run_dir(spark, "xml_tables")
    lines = read_xml_files(spark, folder, f"{staged}/lines")
    quarantined = publish_quarantine(quarantine(lines, unusable_id=integer_value(F.col("Id")).isNull()), out_dir)
    read, kept = [], []
    for key, spec in TABLES.items():
        elements = f"{staged}/elements/{key}"
        try:
            conform_types(parse_dump(lines, spec.name), spec.name).write.parquet(elements)
            typed = spark.read.parquet(elements).where(F.col("originalid").isNotNull())
            one_element_per_key(typed, key, keep="first").write.parquet(table_path(staged, spec.raw))
        except Exception:  # ``migrate`` reports the missing table as failed, the others still load
            logging.getLogger(__name__).exception("reading the files of %s failed", key)
            continue
        read.append(typed.select(F.lit(key).alias("table_name"), "archiveversion"))
        kept.append(spark.read.parquet(table_path(staged, spec.raw))
                    .select(F.lit(key).alias("table_name"), F.col("ArchiveVersion").alias("archiveversion")))
    loaded = migrate(spark, staged, out_dir).where("status = 'ok'").select("table_name")
    union = lambda frames: reduce(DataFrame.unionByName, frames)
    orphans = check_foreign_keys(spark, staged).withColumnRenamed("child_table", "table_name")
    files = lines.select("path").distinct().select(*_file_of_path()).where(F.col("table_name").isin(list(TABLES)))
    counts = [_by_file(union(read), "rows_read"),
              _by_file(quarantined.select(*_file_of_path()), "quarantined"),
              _by_file(union(kept).join(loaded, "table_name", "left_semi"), "rows_written"),
              _by_file(orphans.join(loaded, "table_name", "left_semi"), "orphan_references")]
    return reduce(lambda a, b: a.join(b, FILE, "left"), counts, files).fillna(0)


def read_archives(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Every attribute of every element under ``folder``, whatever the layout of the files: path, element_no, field, value.

    Elements are numbered from 1 in each file.  Malformed ones cost only
    themselves: they go to the published ``bad_elements`` table (path,
    element_no, element), and ``bad_element_counts`` says how many each file has.
    """
    elements = read_elements(spark, folder, f"{new_run_dir(spark, 'xml_elements')}/elements")
    judged = elements.withColumn("good", is_well_formed(F.col("element")))
    publish(judged.where(~F.col("good")).drop("good"), out_dir, "bad_elements")
    bad = read_published(spark, out_dir, "bad_elements").groupBy("path").agg(F.count(F.lit(1)).alias("bad"))
    files = elements.groupBy("path").agg(F.count(F.lit(1)).alias("elements")).join(bad, "path", "left").fillna(0, ["bad"])
    publish(files, out_dir, "bad_element_counts")
    return attributes_of(judged.where("good"))
