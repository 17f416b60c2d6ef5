"""Appending newly arrived XML archives to already merged tables.

New archives arrive as XML dump lines.  Their rows are parsed and typed
exactly like a first load (``parse_dump`` + ``conform_types``; malformed
elements go to the quarantine), then:

* the users and posts key maps are extended with the new keys;
* each table's new keys get ids continuing after the current maximum id,
  dense in (archiveversion, original id) order;
* references of the new rows resolve within their archive through the
  extended maps (old and new rows alike); a reference with no target
  becomes NULL;
* the new rows are appended as new files; existing files are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qamerge.model import TABLES
from qamerge.operators.keys import dense_ids, key_map
from qamerge.plans.dump_ingest import conform_types, read_dump_lines
from qamerge.plans.migrate import KEYMAP_TABLES, final_columns, merged_rows, migrate
from qamerge.session import new_run_dir, shared_dir
from qamerge.sources.published import append_increment, publication, publish, read_published
from qamerge.sources.xml_dump import PATH_PATTERN, parse_dump, quarantine

INCREMENT_TABLES = ["users", "posts", "badges", "comments", "votes"]


def one_element_per_key(typed: DataFrame, key: str, keep: str) -> DataFrame:
    """Typed elements of one table under the declared field names.

    Of a key repeated within an archive, the ``"first"`` or ``"last"`` element in file order is kept.
    """
    spec = TABLES[key]
    cols = [F.col("archiveversion").alias("ArchiveVersion"), F.col("originalid").alias("Id")]
    cols += [F.col(spec.column(n).lower).alias(n) for n in spec.xml_field_order if n != "Id"]
    position = F.col("line_no").asc() if keep == "first" else F.col("line_no").desc()
    w = Window.partitionBy("archiveversion", "originalid").orderBy(position)
    ranked = typed.where(F.col("originalid").isNotNull()).withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") == 1).select(*cols)


def typed_dump_rows(lines: DataFrame, key: str) -> DataFrame:
    """Parsed and typed rows of one table from dump lines; a repeated key keeps its last element."""
    name = TABLES[key].name
    return one_element_per_key(conform_types(parse_dump(lines, name), name), key, keep="last")


def _archives_in(spark: SparkSession, out_dir: str, table: str) -> set[int]:
    """The archives that were appended to ``table``, by what its last version says."""
    return set(publication(spark, out_dir, table)["info"].get("archives", []))


def extend_key_map(rows: DataFrame, out_dir: str, table: str) -> DataFrame:
    """Give the keys of ``rows`` that the published map lacks the next ids; returns the whole map."""
    spark, key = rows.sparkSession, ["archiveversion", "originalid"]
    known = read_published(spark, out_dir, table)
    new = (rows.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("originalid")).distinct()
           .join(known, key, "left_anti").checkpoint())
    if not new.isEmpty():
        last = known.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        append_increment(dense_ids(new, key, start=last + 1).select(*known.columns), out_dir, table)
    return read_published(spark, out_dir, table)


def append_archives(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Append the archives in ``lines`` to the merged tables under ``out_dir``; returns the new rows.

    Archives that a table already holds are skipped, so a run that stopped half
    way, or a second run over the same archives, adds nothing twice.
    """
    shared_dir(spark)
    publish(quarantine(lines), out_dir, "quarantine_increment")
    number = F.regexp_extract("path", PATH_PATTERN, 1).try_cast("int")
    # The archives that the merged tables started with, and those that arrive: one row each.
    base = spark.read.parquet(publication(spark, out_dir, KEYMAP_TABLES["users"])["attempt"]).select("archiveversion").distinct()
    arriving = {r[0] for r in lines.select(number).distinct().collect()} - {None} - {r[0] for r in base.collect()}
    rows = {key: typed_dump_rows(lines.where(number.isin(list(arriving))), key) for key in INCREMENT_TABLES}
    maps = {key: extend_key_map(rows[key], out_dir, name) for key, name in KEYMAP_TABLES.items()}
    appended = {}
    for key in INCREMENT_TABLES:
        spec, held = TABLES[key], _archives_in(spark, out_dir, key)
        if not arriving - held:
            continue
        new = rows[key].where(F.col("ArchiveVersion").isin(list(arriving - held)))
        last = read_published(spark, out_dir, key).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        appended[key] = merged_rows(spec, new, maps[key] if key in maps else key_map(new, start=last + 1), maps)
        # One publication adds the rows and names their archives.
        append_increment(final_columns(spec, appended[key]), out_dir, key, {"archives": sorted(arriving | held)})
    return appended


def new_row_orphans(appended: dict[str, DataFrame]) -> DataFrame:
    """References of the appended rows that found no target, per table and column."""
    frames = []
    for key, merged in appended.items():
        for c in TABLES[key].foreign_keys:
            frames.append(merged.agg(F.count_if(F.col(f"{c.lower}__old").isNotNull() & F.col(c.lower).isNull())
                                     .alias("orphans"))
                          .select(F.lit(key).alias("table_name"), F.lit(c.lower).alias("column_name"), "orphans"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def append_archive_increment_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge archives 1-3 from the raw tables, append the dump-line archives, return the new posts."""
    out_dir = new_run_dir(spark, "append_increment")
    migrate(spark, sf_dir, out_dir)
    before = read_published(spark, out_dir, "posts").agg(F.max("id")).first()[0]
    appended = append_archives(spark, read_dump_lines(spark, sf_dir), out_dir)
    publish(new_row_orphans(appended), out_dir, "increment_foreign_keys")
    posts = read_published(spark, out_dir, "posts")
    return (posts.where(F.col("id") > F.lit(before))
            .select("id", "originalid", "archiveversion", "posttypeid", "creationdate", "score", "owneruserid",
                    "parentid", "acceptedanswerid"))
