"""Remove every byte that lies in a long string occurring more than once.

The repeated strings are found by hashes.  A string of 400 bytes contains 201
substrings of 200 bytes; the one with the least hash is its anchor.  Equal
strings have equal anchors, and neighbouring strings mostly share theirs, so a
run of strings with one anchor is compared as one segment.  Only where one
anchor occurs in different segments are their strings compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.llm.blocks import BLOCK_BYTES, PACKED, by_bucket, contains, gathered, in_blocks, pack, per_block, unpack
from qamerge.llm.repeated_windows import covered, intervals
from qamerge.llm.text import mix, utf8, window_hashes
from qamerge.session import shared_dir, table_path

LENGTH, OWN = 400, -1
PIECE = 1 << 15  # strings hashed at a time, so that the arrays stay in the processor's cache
RESULT = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:len(values) - size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted.  Sorting takes a fraction of the time of ``np.unique``, which builds a hash table."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def _hashed(data: np.ndarray, length: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Piece by piece: the strings in it, and hashes of all their substrings of half the length and of themselves."""
    half = -(-length // 2)
    # Two halves, which overlap if the length is odd, tell a string apart.
    apart = length - half
    total, size = max(0, len(data) - length + 1), max(PIECE, length)
    for start in range(0, total, size):
        stop = min(total, start + size)
        anchors = window_hashes(_VALUES[data[start:stop + length - 1]], half)
        yield slice(start, stop), anchors, mix(anchors[:stop - start] * np.uint64(5) + anchors[apart:])


class Segments:
    """The strings of one block of texts, in runs with one anchor: where each run starts, and how many strings it has."""

    def __init__(self, texts: list[bytes], length: int):
        sizes = np.array([len(t) for t in texts], np.int64)
        offsets = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(texts), np.uint8)
        low = np.uint64(2**32 - 1)
        hashes = np.zeros(max(0, len(data) - length + 1), np.uint64)
        at, anchor = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.uint64)
        for piece, anchors, found in _hashed(data, length):
            places = np.arange(len(anchors), dtype=np.uint64)
            least = (_least((anchors & ~low) | places, len(anchors) - len(found) + 1) & low).astype(np.int64)
            hashes[piece], at[piece], anchor[piece] = found, least + piece.start, anchors[least]
        inside = np.zeros(len(hashes) + 1, np.int8)
        long = sizes >= length
        inside[offsets[long]] += 1
        ends = (offsets + sizes - length + 1)[long]
        np.subtract.at(inside, ends, 1)
        valid = np.cumsum(inside[:-1]).astype(bool) if len(hashes) else np.zeros(0, bool)
        new = valid.copy()
        if len(new):
            new[1:] &= (at[1:] != at[:-1]) | ~valid[:-1]
            new[offsets[long]] = True
        self.first = np.flatnonzero(new)
        stop = np.r_[self.first[1:], len(valid)]
        self.count = np.add.reduceat(valid.astype(np.int64), self.first) if len(self.first) else stop[:0]
        last = self.first + self.count - 1
        self.anchor = anchor[self.first]
        self.content = mix(hashes[self.first] * np.uint64(3) + mix(hashes[last])
                           + self.count.astype(np.uint64))


def string_starts(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Start positions of all strings in some segments."""
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


def string_hashes(data: np.ndarray, first: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings in some segments, in order of their places, reading each byte under them once."""
    if not len(first):
        return np.zeros(0, np.uint64)
    end = first + count + length - 1
    new = np.r_[True, first[1:] >= end[:-1]]  # segments whose strings overlap are read as one run
    start, size = first[new], end[np.r_[new[1:], True]] - first[new]
    hashes = np.concatenate([found for _, _, found in _hashed(data[string_starts(start, size)], length)])
    moved = np.cumsum(size) - size - start
    return hashes[string_starts(first + moved[np.cumsum(new) - 1], count)]


def _twice(values: np.ndarray) -> np.ndarray:
    """For each value whether it occurs again."""
    _, back, count = np.unique(values, return_inverse=True, return_counts=True)
    return count[back] > 1


def in_fixed_order(rows: pa.Table) -> pa.Table:
    """Documents of a block in the order that positions refer to; a shuffle may deliver them in any other."""
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _flags_by_bucket(returned: pa.Table) -> np.ndarray:
    """For each distinct string of a block, in order of its hash, whether another block has it."""
    sizes = [np.frombuffer(p, np.int64).tolist() for p in returned["places"].to_pylist()]
    flags = [np.unpackbits(np.frombuffer(h, np.uint8), count=size) for h, (_, size) in zip(returned["hashes"].to_pylist(), sizes, strict=True)]
    order = sorted(range(len(sizes)), key=lambda i: sizes[i][0])
    return np.concatenate([flags[i] for i in order]).astype(bool) if order else np.zeros(0, bool)


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, digest: bool = False,
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` has (doc_id, text); more columns are ignored.  Texts count as
    UTF-8, null as empty; strings never cross documents, and all are judged on
    the input.  Returns (doc_id, n_bytes, removed, kept): byte intervals, end
    exclusive, and the bytes left, or their SHA-256 with ``digest``.  A task
    reads about ``block_bytes`` of text.
    """
    shared_dir(docs.sparkSession)
    blocks, n = in_blocks(docs, block_bytes)

    def send_segments(block, rows, _):
        s = Segments([utf8(t) for t in in_fixed_order(rows)["text"].to_pylist()], length)
        content, index = np.unique(s.content, return_index=True)
        anchor = s.anchor[index]
        order = np.argsort(anchor, kind="stable")
        packed = by_bucket(block, anchor[order], n)
        sizes = np.cumsum([len(h) // 8 for h in packed["hashes"].to_pylist()])[:-1]
        parts = np.split(content[order], sizes) if len(packed) else []
        packed = packed.append_column("contents", pa.array([p.tobytes() for p in parts], pa.binary()))
        # The block keeps its own segments in a last row, so that no later step hashes the texts again.
        own = {"block": [block], "bucket": [OWN], "hashes": [pack(s.content)],
               "contents": [np.stack([s.first, s.count]).astype("<i4").tobytes()]}
        return pa.concat_tables([packed, pa.table(own, packed.schema)])

    def compare_segments(rows: pa.Table) -> pa.Table:
        anchors = [unpack(h) for h in rows["hashes"].to_pylist()]
        contents = np.concatenate([np.frombuffer(c, np.uint64) for c in rows["contents"].to_pylist()])
        row = np.repeat(np.arange(len(anchors)), [len(a) for a in anchors])
        same = _twice(contents)
        _, index, back = np.unique(contents, return_index=True, return_inverse=True)
        mixed = _twice(np.concatenate(anchors)[index])[back]
        pick = lambda k, hit: pack(np.sort(contents[(row == k) & hit]))
        used = np.unique(row[same | mixed]).tolist()
        return pa.table({"block": rows["block"].take(pa.array(used, pa.int64())),
                         "same": pa.array([pick(k, same) for k in used], pa.binary()),
                         "hashes": pa.array([pick(k, mixed) for k in used], pa.binary())})

    def compare_strings(rows: pa.Table) -> pa.Table:
        # A block sends a string once, so a repeated one is in another block.  One bit for each goes back.
        strings = [unpack(h) for h in rows["hashes"].to_pylist()]
        parts = np.split(_twice(np.concatenate(strings)), np.cumsum([len(x) for x in strings])[:-1])
        places = [np.array([b, len(p)], np.int64).tobytes() for b, p in zip(rows["bucket"].to_pylist(), parts, strict=True)]
        return pa.table({"block": rows["block"], "hashes": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary()),
                         "places": pa.array(places, pa.binary())})

    def opened(rows, returned):
        """The texts of a block, and its segments: start, number of strings, content."""
        own = returned.filter(pa.compute.equal(returned["kind"], "own"))
        first, count = np.frombuffer(own["places"][0].as_py(), "<i4").reshape(2, -1).astype(np.int64)
        return [utf8(t) for t in rows["text"].to_pylist()], first, count, unpack(own["hashes"][0].as_py())

    def of_kind(returned, kind):
        return gathered(returned.filter(pa.compute.equal(returned["kind"], kind)))

    def send_strings(block, rows, returned):
        mixed = of_kind(returned, "mixed")
        if not len(rows) or not len(mixed):
            return by_bucket(block, np.zeros(0, np.uint64), n)
        texts, first, count, content = opened(in_fixed_order(rows), returned)
        chosen = contains(mixed, content)
        return by_bucket(block, _distinct(string_hashes(np.frombuffer(b"".join(texts), np.uint8), first[chosen], count[chosen],
                                                        length)), n)

    def finish(block, rows, returned):
        rows = in_fixed_order(rows)
        texts, first, count, content = opened(rows, returned)
        data = np.frombuffer(b"".join(texts), np.uint8)
        hit = np.zeros(len(data), bool)
        same = contains(of_kind(returned, "same"), content) | _twice(content)
        hit[string_starts(first[same], count[same])] = True
        mixed = contains(of_kind(returned, "mixed"), content)
        values = string_hashes(data, first[mixed], count[mixed], length)
        elsewhere = _flags_by_bucket(returned.filter(pa.compute.equal(returned["kind"], "string")))
        _, back, copies = np.unique(values, return_inverse=True, return_counts=True)
        hit[string_starts(first[mixed], count[mixed])[(elsewhere | (copies > 1))[back]]] = True
        sizes = np.array([len(t) for t in texts], np.int64)
        out = []
        for text, start in zip(texts, (np.cumsum(sizes) - sizes).tolist(), strict=True):
            repeated, gone, kept = hit[start:start + max(0, len(text) - length + 1)], [], text
            if repeated.any():
                mask = covered(repeated, length, len(text))
                gone, kept = intervals(mask).tolist(), np.frombuffer(text, np.uint8)[~mask].tobytes()
            out.append((len(text), [{"start": a, "end": b} for a, b in gone],
                        hashlib.sha256(kept).hexdigest().encode() if digest else kept))
        return pa.table({"doc_id": rows["doc_id"].cast(pa.int64()), "n_bytes": pa.array([r[0] for r in out], pa.int64()),
                         "removed": pa.array([r[1] for r in out], pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))),
                         "kept": pa.array([r[2] for r in out], pa.binary())})

    sent = per_block(blocks, None, send_segments, PACKED + ", contents binary").checkpoint()
    segments = (sent.where(F.col("bucket") != OWN).groupBy("bucket")
                .applyInArrow(compare_segments, "block long, same binary, hashes binary").checkpoint())
    kind = lambda frame, name, column="hashes", places=None: frame.select(
        "block", F.lit(name).alias("kind"), F.col(column).alias("hashes"), F.lit(None).cast("binary").alias("places")
        if places is None else F.col(places).alias("places"))
    returned = kind(sent.where(F.col("bucket") == OWN), "own", places="contents").unionByName(kind(segments, "mixed"))
    strings = (per_block(blocks, returned, send_strings, PACKED).groupBy("bucket")
               .applyInArrow(compare_strings, "block long, hashes binary, places binary"))
    returned = returned.unionByName(kind(segments, "same", "same")).unionByName(kind(strings, "string", places="places"))
    return per_block(blocks, returned, finish, RESULT)


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many lie in repeated strings, and a digest of the rest."""
    found = remove_repeated_bytes(spark.read.parquet(table_path(folder, "documents")), digest=True)
    return found.selectExpr("doc_id", "n_bytes",
                            "aggregate(removed, 0L, (n, r) -> n + r.end - r.start) AS n_removed",
                            "CAST(size(removed) AS BIGINT) AS n_spans", "CAST(kept AS STRING) AS kept_sha256")
