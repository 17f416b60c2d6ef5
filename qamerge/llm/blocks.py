"""Blocks of documents, and finding out which hashes of a block also occur in others.

Documents are gathered in blocks of a few megabytes, in the order of their ids.
A block sends each distinct hash once, packed with all others that go to the
same bucket, and gets back those that other blocks hold as well.  So a passage
shared by a third of all documents costs one entry for each block.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 3 << 20
PACKED = "block long, bucket long, hashes binary"


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(block, doc_id, text) and the number of blocks.

    A block is a range of ids, so a smaller id is in the same block or in one
    with a smaller number.  Rows without an id are spread over blocks with
    negative numbers.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    edges = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 20 * n + 1000)).first()[0]
    edges = np.unique(np.array(edges or [], np.int64)) if n > 1 else np.array([], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(edges)

    @F.pandas_udf("long")
    def block(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, ids.to_numpy(), "left"))

    spread = -1 - F.pmod(F.xxhash64("text"), F.lit(n))
    known = F.coalesce("doc_id", F.lit(0)).cast("long")
    return docs.select(F.when(F.col("doc_id").isNull(), spread).otherwise(block(known)).alias("block"), "doc_id", "text"), n


def pack(values: np.ndarray) -> bytes:
    """Sorted 64-bit values, byte plane by byte plane, which compresses their common leading bytes."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def by_bucket(block: int, values: np.ndarray, buckets: int) -> pa.Table:
    """Rows of PACKED for the sorted distinct hashes of a block."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    parts = np.split(values, np.searchsorted(values, edges))
    rows = [(i, pack(p)) for i, p in enumerate(parts) if len(p)]
    return pa.table({"block": pa.array([block] * len(rows), pa.int64()),
                     "bucket": pa.array([r[0] for r in rows], pa.int64()),
                     "hashes": pa.array([r[1] for r in rows], pa.binary())})


def found_elsewhere(packed: DataFrame, earlier_only: bool = False) -> DataFrame:
    """(block, hashes): for each block the hashes that another block holds, or one with a smaller number.

    Negative block numbers count as one and the same number.
    """

    def compare(rows: pa.Table) -> pa.Table:
        lists = [unpack(h) for h in rows["hashes"].to_pylist()]
        blocks = rows["block"].to_numpy()
        values, row = np.concatenate(lists), np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        rank = np.maximum(blocks, -1)[row]
        order = np.lexsort((rank, values)) if earlier_only else np.argsort(values, kind="stable")
        values, row, rank = values[order], row[order], rank[order]
        new = np.r_[True, values[1:] != values[:-1]]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        hit = rank > rank[first] if earlier_only else ~new | np.r_[~new[1:], False]
        values, row = values[hit], row[hit]
        order = np.argsort(row, kind="stable")
        values, row = values[order], row[order]
        used, start = np.unique(row, return_index=True)
        return pa.table({"block": pa.array(blocks[used], pa.int64()),
                         "hashes": pa.array([pack(v) for v in np.split(values, start[1:])][:len(used)], pa.binary())})

    return packed.groupBy("bucket").applyInArrow(compare, "block long, hashes binary")


def gathered(rows: pa.Table) -> np.ndarray:
    """All hashes of packed rows, sorted."""
    lists = [unpack(h) for h in rows["hashes"].to_pylist()]
    return np.sort(np.concatenate(lists)) if lists else np.zeros(0, np.uint64)


def contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def per_block(blocks: DataFrame, returned: DataFrame | None, function: Callable, schema: str) -> DataFrame:
    """Apply ``function(block, docs, hashes)`` to each block's documents and the rows returned to it."""
    if returned is None:
        return blocks.groupBy("block").applyInArrow(lambda docs: function(docs["block"][0].as_py(), docs, None), schema)

    def both(docs: pa.Table, hashes: pa.Table) -> pa.Table:
        return function(docs["block"][0].as_py(), docs, hashes)

    return blocks.groupBy("block").cogroup(returned.groupBy("block")).applyInArrow(both, schema)
