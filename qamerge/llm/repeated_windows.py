"""Substring dedup by Rabin-Karp hashes of every fixed-length word window.

Every window of 13 words is hashed.  A window that also starts in a document
with a smaller id is removed; overlapping windows merge into maximal intervals.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from qamerge.llm.blocks import PACKED, by_bucket, contains, found_elsewhere, gathered, in_blocks, per_block
from qamerge.llm.text import utf8, window_hashes, word_hashes, word_spans
from qamerge.session import table_path

WINDOW = 13
RESULT = "doc_id long, n_words long, removed array<struct<start: int, end: int>>, kept string"


def text_windows(text: str | None, size: int) -> tuple[int, np.ndarray]:
    """The number of words and the hash of every window of ``size`` words."""
    data = np.frombuffer(utf8(text), np.uint8)
    starts, ends = word_spans(data)
    if len(starts) < size:
        return len(starts), np.zeros(0, np.uint64)
    return len(starts), window_hashes(word_hashes(data, starts, ends), size)


def covered(hit: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a window of ``size`` that starts at a hit."""
    edge = np.zeros(length + size + 1, np.int32)
    starts = np.flatnonzero(hit)
    edge[starts] += 1
    edge[starts + size] -= 1
    return np.cumsum(edge)[:length] > 0


def intervals(mask: np.ndarray) -> np.ndarray:
    """(start, end) of the maximal runs of True."""
    return np.flatnonzero(np.diff(np.r_[False, mask, False])).reshape(-1, 2)


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW, digest: bool = False) -> DataFrame:
    """Remove what earlier documents already say.

    ``docs`` has (doc_id, text); more columns are ignored.  Returns (doc_id,
    n_words, removed, kept): word intervals, end exclusive, and the words left,
    joined by blanks, or their SHA-256 with ``digest``.  Null and empty texts
    have no words.  Rows with equal ids don't remove each other's words; rows
    without an id come before all others.
    """
    blocks, n = in_blocks(docs)

    def send(block, rows, _):
        hashes = [text_windows(t, window)[1] for t in rows["text"].to_pylist()]
        return by_bucket(block, np.unique(np.concatenate(hashes)), n)

    def finish(block, rows, returned):
        ids, texts, known = rows["doc_id"].to_pylist(), rows["text"].to_pylist(), gathered(returned)
        found = [text_windows(t, window) for t in texts]
        rank = np.unique([-1 if i is None else i for i in ids], return_inverse=True)[1] if ids else np.zeros(0, int)
        values, back = np.unique(np.concatenate([h for _, h in found] or [known[:0]]), return_inverse=True)
        owner = np.repeat(rank, [len(h) for _, h in found])
        first = np.full(len(values), len(ids))
        np.minimum.at(first, back, owner)
        hit = (first[back] < owner) | contains(known, values)[back]
        out, at = [], 0
        for text, (count, hashes) in zip(texts, found, strict=True):
            gone = covered(hit[at:at + len(hashes)], window, count)
            at += len(hashes)
            words = utf8(text).split()
            if gone.any():
                words = [words[i] for i in np.flatnonzero(~gone)]
            kept = b" ".join(words)
            out.append((count, [{"start": a, "end": b} for a, b in intervals(gone).tolist()],
                        hashlib.sha256(kept).hexdigest() if digest else kept.decode("utf-8", "surrogatepass")))
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_words": pa.array([r[0] for r in out], pa.int64()),
                         "removed": pa.array([r[1] for r in out], pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))),
                         "kept": pa.array([r[2] for r in out], pa.string())})

    returned = found_elsewhere(per_block(blocks, None, send, PACKED), earlier_only=True)
    return per_block(blocks, returned, finish, RESULT)


def repeated_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the rest."""
    found = remove_repeated_windows(spark.read.parquet(table_path(folder, "documents")), digest=True)
    return found.selectExpr("doc_id", "n_words",
                            "aggregate(removed, 0L, (n, r) -> n + r.end - r.start) AS n_removed",
                            "kept AS kept_sha256")
