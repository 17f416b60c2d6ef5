"""Dense surrogate keys and foreign-key remapping.

``dense_ids`` numbers distinct natural keys 1, 2, 3, ... in key order without
ever putting all rows in one partition:

1. range-partition the keys and sort within each partition, so partition
   ``p`` holds a contiguous slice of the global order;
2. tag each row with its position (``monotonically_increasing_id`` encodes
   the partition index and the row's index inside it) and checkpoint, which
   freezes that layout: re-running a task after an executor loss reads the
   same rows in the same order;
3. count rows per partition (a table of at most ``num_partitions`` rows),
   turn the counts into running offsets and broadcast them;
4. id = start + offset(partition) + index within the partition.

The result depends only on the key values, never on file order or the number
of partitions, so reruns issue the same ids.

``remap_reference`` swaps an old reference for the new id through a left
equi-join on ``(archive, old id)``.  NULL references are routed around the
join with a salted archive value that no key map row has, so they neither
match nor pile up in one shuffle partition.  Key maps are broadcast only when
their row count, checked first, is under a bound; beyond it the join is a
shuffle join and adaptive execution splits a skewed reference (such as a
system account that owns a large share of the rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qamerge.session import shared_dir

# A broadcast key map of (archive, old id, new id) costs some tens of bytes
# per row in every executor; above this many rows the join is shuffled.
BROADCAST_MAX_ROWS = 2_000_000
_LOCAL_BITS = 33  # monotonically_increasing_id: partition index above bit 33


def dense_ids(keys: DataFrame, order: list[str], id_col: str = "id", start=1,
              num_partitions: int | None = None) -> DataFrame:
    """Number the distinct rows of ``keys`` densely in ``order``.

    ``keys`` must be unique on ``order``.  ``start`` (an int or a one-value
    Column expression) is the first id; an append passes the current maximum
    plus one.
    """
    spark = keys.sparkSession
    shared_dir(spark)  # make sure a checkpoint folder is configured
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = (keys.repartitionByRange(n, *order).sortWithinPartitions(*order)
                  .withColumn("_pos", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    local = F.col("_pos") - F.shiftleft(part, _LOCAL_BITS)
    tagged = positioned.withColumn("_part", part).withColumn("_local", local)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # At most n rows: the running offset is computed in one small task.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    start_col = start if not isinstance(start, int) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (start_col + F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pos", "_part", "_local", "_offset"))


def key_map(rows: DataFrame, archive_col: str = "ArchiveVersion", id_col: str = "Id", start=1) -> DataFrame:
    """(archiveversion, originalid, id) for every distinct natural key of ``rows``."""
    keys = rows.select(F.col(archive_col).alias("archiveversion"), F.col(id_col).alias("originalid")).distinct()
    return dense_ids(keys, ["archiveversion", "originalid"], start=start)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its checked row count is at most ``max_rows``, else ``df``.

    Meant for persisted key maps, where the count reads file metadata only.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def spread_nulls(reference: str, row_key: str) -> Column:
    """A reference whose NULLs become one of 512 ids far below all real ones.

    They match nothing, as NULL does, but an outer join no longer sends all
    of them to one task.  ``row_key`` is a column unique to each row.
    """
    return F.coalesce(F.col(reference), F.lit(-(2**62)) - F.pmod(F.xxhash64(row_key), F.lit(512)))


def remap_reference(rows: DataFrame, km: DataFrame, column: str, salt_col: str,
                    archive_col: str = "archiveversion", on_missing: str = "null") -> DataFrame:
    """Replace ``column`` (an old id of the same archive) by its new id from ``km``.

    ``on_missing="null"`` turns a reference without a target into NULL (the
    row stays); ``"keep"`` keeps the old value.  The old value is kept in
    ``<column>__old`` so that orphans can be counted.  ``salt_col`` is a
    column unique to each row (the row's own key); it spreads NULL
    references over many shuffle partitions.
    """
    if on_missing not in ("null", "keep"):
        raise ValueError(on_missing)
    m = km.select(F.col("archiveversion").alias("_km_av"), F.col("originalid").alias("_km_old"),
                  F.col("id").alias("_km_new"))
    old = f"{column}__old"
    prepared = (rows.withColumnRenamed(column, old)
                .withColumn("_j_av", F.when(F.col(old).isNull(), -1 - F.pmod(F.xxhash64(salt_col), F.lit(512)))
                            .otherwise(F.col(archive_col)).cast("int"))
                .withColumn("_j_old", F.coalesce(F.col(old), F.lit(0).cast("long"))))
    joined = prepared.join(m, (F.col("_j_av") == F.col("_km_av")) & (F.col("_j_old") == F.col("_km_old")), "left")
    new = F.col("_km_new") if on_missing == "null" else F.coalesce(F.col("_km_new"), F.col(old))
    return joined.withColumn(column, new).drop("_j_av", "_j_old", "_km_av", "_km_old", "_km_new")
