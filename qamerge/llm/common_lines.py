"""Line dedup: drop lines that many documents share, keeping them in one document each.

Only hashes of lines are sorted: they are range-partitioned by (hash, document,
line), so a line that a third of all documents hold spreads over many tasks.
Each task streams its sorted slice and meets the keeper of every line first.
What comes back is a compressed bitmap of kept lines for each document that
loses some; texts are not moved until the bitmaps are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qamerge.llm.text import ROW, row_name, utf8
from qamerge.session import shared_dir, table_path

MIN_CHARS, MIN_DOCS = 40, 5
BLANKS = b" \t\n\x0b\x0c\r"


def line_hashes(text: bytes, min_chars: int) -> tuple[list[int], list[int]]:
    """Numbers and hashes of the lines whose key has at least ``min_chars`` characters.

    The key is the line without ASCII white space at its ends and with A-Z in lower case.
    """
    at, hashes = [], []
    for i, line in enumerate(text.split(b"\n")):
        if len(line) >= min_chars:
            key = line.strip(BLANKS).lower()
            if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "surrogatepass")) >= min_chars):
                at.append(i)
                hashes.append(xxhash.xxh3_64_intdigest(key))
    return at, hashes


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(hash, doc, text_hash, line) of every line that is long enough."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):  # bounds what is held beside the batch
                rows = batch.slice(start, 512)
                found = [line_hashes(t or b"", min_chars) for t in rows["text"].to_pylist()]
                owner = pa.array(np.repeat(np.arange(rows.num_rows), [len(at) for at, _ in found]))
                yield pa.RecordBatch.from_pydict({
                    "hash": pa.array(np.array([h for _, hashes in found for h in hashes], np.uint64).view(np.int64)),
                    "doc": rows["doc"].take(owner), "text_hash": rows["text_hash"].take(owner),
                    "line": pa.array([i for at, _ in found for i in at], pa.int32())})

    return (docs.select(*row_name(), F.col("text").cast("binary").alias("text"))
            .mapInArrow(hashed, "hash long, doc long, text_hash long, line int"))


def _dropped_lines(ordered: DataFrame, crossing: dict[int, tuple[bool, int]], min_docs: int) -> DataFrame:
    """(doc, text_hash, line) of the lines to drop, from slices sorted by hash and falling document.

    ``crossing`` says of each hash at the edge of a slice whether it is common, and which document keeps it.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settled, rest = dict(crossing), None

        def decide(rows: pa.Table, at_end: bool) -> tuple[pa.Table, pa.Table]:
            """The lines to drop, and the rows of the last hash if it takes more of them to tell."""
            hashes, docs = rows["hash"].to_numpy(), rows["doc"].to_numpy()
            new_hash = np.r_[True, hashes[1:] != hashes[:-1]]
            first, group = np.flatnonzero(new_hash), np.cumsum(new_hash) - 1
            new_doc = new_hash | np.r_[True, docs[1:] != docs[:-1]]
            common, keeper = np.add.reduceat(new_doc.astype(int), first) >= min_docs, docs[first]
            for g in (0, -1):
                if (known := settled.get(int(hashes[first[g]]))) is not None:
                    common[g], keeper[g] = known
            last, end = int(hashes[-1]), len(rows)
            if not at_end and last not in settled:
                if common[-1]:
                    settled[last] = True, int(keeper[-1])
                else:
                    end = first[-1]
            drop = common[group] & (docs != keeper[group])
            return rows.slice(0, end).filter(pa.array(drop[:end])), rows.slice(end)

        for batch in batches:
            if batch.num_rows:
                rows = pa.Table.from_batches([batch])
                dropped, rest = decide(rows if rest is None else pa.concat_tables([rest, rows]), False)
                yield from dropped.select([*ROW, "line"]).to_batches()
        if rest is not None and len(rest):
            yield from decide(rest, True)[0].select([*ROW, "line"]).to_batches()

    return ordered.mapInArrow(stream, "doc long, text_hash long, line int")


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    """Compressed keep bits up to the last dropped line; lines after it stay."""

    def packed(lines: np.ndarray) -> bytes:
        keep = np.ones((int(lines.max()) // 8 + 1) * 8, bool)
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(packed)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Which lines stay: (doc, text_hash, n_dropped, keep) for each document that loses some.

    Lines that are equal but for ASCII case and white space at their ends are
    the same.  One with at least ``min_chars`` characters in at least
    ``min_docs`` documents is dropped everywhere but in the document with the
    largest id; all its lines there stay.  ``docs`` has (doc_id, text); more
    columns are ignored.  Null and empty texts hold one empty line.  Rows with
    equal ids are one document, and so are those without an id, which comes
    before all others.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    lines = _hashed_lines(docs, min_chars).checkpoint()
    order = ["hash", F.desc("doc"), "text_hash", "line"]
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), lines.rdd.getNumPartitions())
    # The checkpoint fixes the slices for both passes over them.
    ordered = lines.repartitionByRange(slices, *order).sortWithinPartitions(*order).checkpoint()
    edges = ordered.groupBy(F.spark_partition_id()).agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
    edges = edges.select(F.explode(F.array("low", "high")).alias("hash")).distinct()  # two for each slice at most
    crossing = (ordered.select("hash", "doc").join(F.broadcast(edges), "hash").groupBy("hash")
                .agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("keeper")).collect())
    dropped = _dropped_lines(ordered, {r["hash"]: (r["n"] >= min_docs, r["keeper"]) for r in crossing}, min_docs)
    return (dropped.groupBy(*ROW).agg(F.collect_set("line").alias("lines"))
            .select(*ROW, F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines").alias("keep")))


def apply_bitmap(text: str | None, keep: bytes | None) -> bytes:
    """The kept lines of a text, joined by line breaks."""
    data = utf8(text)
    if keep is None:
        return data
    lines = data.split(b"\n")
    stays = np.ones(len(lines), bool)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)].astype(bool)
    stays[:len(bits)] = bits
    return b"\n".join([lines[i] for i in np.flatnonzero(stays)])


def drop_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` as (doc, n_lines, n_dropped, kept), one row per input row; ``keep_bitmaps`` says what goes.

    ``doc`` is the whole row and ``kept`` the UTF-8 bytes of its text without the dropped lines.
    """

    @F.pandas_udf("binary")
    def kept(texts: pd.Series, keep: pd.Series) -> pd.Series:
        return pd.Series([apply_bitmap(t, k) for t, k in zip(texts, keep, strict=True)], dtype=object)

    bitmaps = keep_bitmaps(docs, min_chars, min_docs)
    rows = docs.select(F.struct("*").alias("row"), *row_name())
    text = F.col("row.text")
    return (rows.join(bitmaps, ROW, "left")
            .select(F.col("row").alias("doc"),
                    F.size(F.split(F.coalesce(text, F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
                    F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
                    F.when(F.col("keep").isNull(), F.coalesce(text.cast("binary"), F.lit(b"")))
                    .otherwise(kept(text, F.col("keep"))).alias("kept")))


def common_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many are dropped, and a digest of the rest."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return drop_common_lines(docs).selectExpr("doc.doc_id", "n_lines", "n_dropped",
                                              "sha2(kept, 256) AS kept_sha256")
