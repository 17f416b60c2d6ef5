"""Benchmark decontamination by Wu-Manber multi-pattern search.

Texts and benchmark items are lower-cased and cut into words; the patterns are
windows of ten consecutive item words.  A table of block shifts tells how far
the search may skip, a bucket of suffix blocks names the patterns that may end
at a position, and a direct comparison confirms each occurrence.  Many
positions of a batch of texts advance at the same time, as one array.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.llm.text import annotate, utf8
from qamerge.session import shared_dir, table_path

#: Bytes of words are kept, A-Z become a-z, everything else becomes a blank.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_HASH_BITS = 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 4 << 20  # bytes of text searched at once

FOUND = "struct<n_words long, hits array<int>, items array<string>>"


def fold_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; null has none."""
    return utf8(text).translate(_FOLD).split()


def item_windows(words: list[bytes], size: int = 10) -> set[bytes]:
    """Windows of ``size`` words, blank-enclosed; a shorter item is one window, an empty one none."""
    count = max(1, len(words) - size + 1) if words else 0
    return {b" " + b" ".join(words[i:i + size]) + b" " for i in range(count)}


class WuManber:
    """Shift table and suffix buckets for patterns of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.length = min(map(len, patterns))
        self.block = min(8, self.length)
        self.mask = np.uint64(2 ** (8 * self.block) - 1)
        widest = min(255, self.length - self.block + 1)
        self.shift = np.full(1 << _HASH_BITS, widest, np.uint8)
        self.buckets: dict[int, list[bytes]] = defaultdict(list)
        heads = np.frombuffer(b"".join(p[:self.length] for p in patterns), np.uint8).reshape(len(patterns), -1)
        for end in range(self.block, self.length + 1):
            blocks = np.zeros(len(patterns), np.uint64)
            for k in range(self.block):
                blocks |= heads[:, end - self.block + k].astype(np.uint64) << np.uint64(8 * k)
            np.minimum.at(self.shift, self._slot(blocks), min(255, self.length - end))
        for pattern, block in zip(patterns, blocks.tolist(), strict=True):
            self.buckets[block].append(pattern)

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks * _ODD) >> np.uint64(64 - _HASH_BITS)

    def search(self, text: bytes) -> list[tuple[int, bytes]]:
        """All (position, pattern) occurrences in ``text``."""
        last = len(text) - self.length
        if last < 0:
            return []
        padded = text + bytes(8)
        blocks = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
        offset = self.length - self.block
        lane = 1024
        at = np.arange(0, last + 1, lane)
        stop = np.minimum(at + lane, last + 1)
        found = []
        while len(at):
            seen = blocks[at + offset] & self.mask
            step = self.shift[self._slot(seen)]
            zero = step == 0
            for position, block in zip(at[zero].tolist(), seen[zero].tolist(), strict=True):
                found += [(position, p) for p in self.buckets.get(block, ()) if text.startswith(p, position)]
            at = at + np.maximum(step, 1)
            alive = at < stop
            at, stop = at[alive], stop[alive]
        return found


def _searchers(patterns: dict[bytes, list[str]]) -> list[WuManber]:
    """One search per power of two of the length, so that short patterns don't shorten the skips of long ones."""
    by_length = defaultdict(list)
    for p in sorted(patterns):
        by_length[len(p).bit_length()].append(p)
    return [WuManber(p) for p in by_length.values()]


def search_texts(texts: list[str | None], patterns: dict[bytes, list[str]],
                 searchers: list[WuManber]) -> list[tuple[int, np.ndarray, set[str]]]:
    """For each text: its word count, the indexes of the words inside occurrences, the items they belong to."""
    out, batch, size = [], [], 0

    def flush():
        joined = b"\n".join(batch)
        starts = np.cumsum([0, *(len(t) + 1 for t in batch)])
        hits: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for s in searchers:
            for position, pattern in s.search(joined):
                hits[int(np.searchsorted(starts, position, "right")) - 1].append((position, pattern))
        for i, text in enumerate(batch):
            blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
            n, items = max(0, len(blanks) - 1), set()
            edge = np.zeros(n + 1, np.int32)
            for position, pattern in hits.get(i, ()):
                first = int(np.searchsorted(blanks, position - starts[i]))
                edge[first] += 1
                edge[first + pattern.count(b" ") - 1] -= 1
                items.update(patterns[pattern])
            out.append((n, np.flatnonzero(np.cumsum(edge)[:n]), items))

    for text in texts:
        words = fold_words(text)
        batch.append(b" " + b" ".join(words) + b" " if words else b"")
        size += len(batch[-1])
        if size >= _PIECE:
            flush()
            batch, size = [], 0
    flush()
    return out


def _searching(shared):
    """A vectorised function that searches texts for the broadcast patterns."""
    tables: list = []  # built once by each worker

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        if not tables:
            tables.append(_searchers(shared.value))
        rows = search_texts(texts.tolist(), shared.value, tables[0])
        return pd.DataFrame({"n_words": [r[0] for r in rows], "hits": [r[1].astype("int32") for r in rows],
                             "items": [sorted(r[2]) for r in rows]})

    return search


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window_words: int = 10,
                        windows_per_pass: int = 200_000) -> DataFrame:
    """Search every document for every window of every benchmark item.

    ``docs`` needs a ``text`` column, ``benchmark`` has (item_id, text).
    Returns (doc, found): the document's row and a struct of ``n_words``,
    ``hits`` (0-based indexes of the words inside occurrences) and ``items``
    (sorted ids of the items that occur).  Null and empty texts have no words
    and no hits; without any benchmark words nothing is hit.  Words of an item
    without an id are hit like others, but it is not among ``items``.

    The windows reach the executors in passes of about ``windows_per_pass``,
    so what is broadcast has a fixed bound however large the benchmark is.
    """
    spark = docs.sparkSession
    shared_dir(spark)

    @F.pandas_udf("array<binary>")
    def windows(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted(item_windows(fold_words(text), window_words)))

    all_windows = (benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(windows("text")).alias("w"))
                   .distinct().checkpoint())
    passes = -(-all_windows.count() // windows_per_pass) or 1
    result = None
    for k in range(passes):
        patterns = defaultdict(list)
        for row in all_windows.where(F.pmod(F.xxhash64("w"), F.lit(passes)) == k).collect():
            patterns[bytes(row["w"])] += [row["item"]] if row["item"] is not None else []
        shared = spark.sparkContext.broadcast(dict(patterns))
        search = _searching(shared)
        if result is None:
            result = annotate(docs, search("text"))
        else:
            more = result.select("doc", "found", search("doc.text").alias("more"))
            result = more.select("doc", F.struct(
                F.col("found.n_words").alias("n_words"),
                F.array_sort(F.array_union("found.hits", "more.hits")).alias("hits"),
                F.array_sort(F.array_union("found.items", "more.items")).alias("items")).alias("found"))
        if passes > 1:
            result = result.checkpoint()
    return result


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words and which items stem from the benchmark."""
    found = find_benchmark_text(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"),
                                spark.read.parquet(table_path(folder, "benchmark")))
    hits = F.size("found.hits").cast("long")
    return found.select("doc.doc_id", "found.n_words", hits.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (hits > 0).alias("contaminated"))
