"""Shared text helpers: words as byte spans, polynomial hashes, and per-row annotations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are maximal runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_WHITE = np.zeros(256, bool)
_WHITE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def annotate(docs: DataFrame, found: Column) -> DataFrame:
    """``docs`` as (doc, found): the whole row as a struct, so no result column can clash with its columns."""
    return docs.select(F.struct("*").alias("doc"), found.alias("found"))


#: Names a row: two rows with one id and different texts have different names.
ROW = ["doc", "text_hash"]


def row_name() -> list[Column]:
    """The columns of ROW; rows without an id share the least id of all."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"), F.xxhash64("text").alias("text_hash")]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (start, end) of the white-space separated words of UTF-8 ``data``."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_WHITE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0x81DADEF4BC2DD44D) ^ (h >> np.uint64(33))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    letters = _BYTE_VALUES[data[within + np.repeat(starts, lengths)]]
    return mix(np.add.reduceat(letters * powers[within], first) + lengths.astype(np.uint64))


def window_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``n`` consecutive 64-bit values.

    The polynomial of a window of 2k values follows from those of its two
    halves, so all windows take about 2 log2(n) passes over the array.
    """
    if len(values) < n:
        return np.zeros(0, np.uint64)
    total, covered = np.zeros(len(values), np.uint64), 0
    block, size, power = values, 1, np.array([_BASE])
    while True:
        if n & size:
            joined = len(values) - covered - size + 1
            # Horner order: what is covered so far moves up by the block's length.
            total = total[:joined] * power + block[covered:covered + joined]
            covered += size
        if covered == n:
            return mix(total)
        block = block[:len(block) - size] * power + block[size:]
        power, size = power * power, size * 2


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null is empty."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))
