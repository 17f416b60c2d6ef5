"""N-gram Jaccard join: pairs of documents that share most of their word n-grams.

MinHash signatures are cut into bands; documents that agree in a band are
candidates.  All documents linked by such agreements meet in one group, where
every pair is compared on its full n-gram sets.  Documents with equal n-gram
sets are one class throughout and are never compared with each other.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.llm.text import ROW, mix, row_name, utf8, window_hashes, word_hashes, word_spans
from qamerge.operators.graph import connected_components
from qamerge.session import shared_dir, table_path

GROUP, GROUP_BYTES = 1000, 8 << 20  # sets, and bytes of text, of one side compared by one task


def shingles(text: str | None, n: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; a shorter text is one n-gram, one without words none."""
    data = np.frombuffer(utf8(text), np.uint8)
    starts, ends = word_spans(data)
    words = word_hashes(data, starts, ends)
    return np.unique(window_hashes(words, min(n, len(words)))) if len(words) else words


def banding(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds a pair of this similarity with the target recall."""
    for rows in range(most_hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity ** rows)) if similarity < 1 else 1
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no banding with so few hashes reaches the recall")


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> list[int]:
    """One hash for each band of the MinHash signature."""
    factors = np.random.default_rng(5).integers(1, 2**62, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for i in range(0, len(grams), 2048):
        least = np.minimum(least, (grams[i:i + 2048, None] * factors).min(axis=0))
    mixed = mix(least + np.arange(bands * rows, dtype=np.uint64)).reshape(bands, rows)
    return mix(mixed.sum(axis=1)).view(np.int64).tolist()


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, doc, text_hash, size, node, bands); node names the n-gram set and is null without words."""

    @F.pandas_udf("struct<node long, bands array<long>>")
    def signature(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            grams = shingles(text, n)
            name = hashlib.blake2b(grams.tobytes(), digest_size=8).digest()
            out.append((int.from_bytes(name, "little", signed=True), band_hashes(grams, bands, rows)) if len(grams)
                       else (None, None))
        return pd.DataFrame({"node": pd.array([x[0] for x in out], "Int64"), "bands": [x[1] for x in out]})

    return (docs.select("doc_id", *row_name(), F.octet_length("text").alias("size"), signature("text").alias("s"))
            .select("doc_id", *ROW, "size", "s.node", "s.bands"))


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set."""
    out = np.zeros((len(left), len(right)), np.float32)
    values, back = np.unique(np.concatenate(left + right), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in left + right])
    shared = np.bincount(back, minlength=len(values)) > 1
    column = (np.cumsum(shared) - 1)[back]
    keep = shared[back]
    column, owner = column[keep], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = 2048
    edges = np.searchsorted(column, np.arange(0, int(shared.sum()) + width, width))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        part = np.zeros((len(left) + len(right), width), np.float32)
        part[owner[a:b], column[a:b] - k * width] = 1
        out += part[:len(left)] @ part[len(left):].T
    return out


def _labels(names: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The least name of each linked component, for a symmetric matrix of links."""
    label = names.copy()
    while True:
        new = np.array([min(label[i], label[row].min()) if row.any() else label[i] for i, row in enumerate(linked)])
        if (new == label).all():
            return label
        label = new


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """(node, candidates): sets that agree in a band, directly or through others, are in one group."""
    banded = sets.select("node", F.posexplode("bands").alias("band", "hash"))
    hubs = banded.groupBy("band", "hash").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub < other")
    # A set has one hub in each band it shares.  It is linked to the least of them, and so are its other hubs.
    linked = banded.join(hubs, ["band", "hash"]).groupBy("node").agg(F.collect_set("hub").alias("hubs"))
    edges = linked.select(F.lit(0).alias("g"), F.explode(F.array_union("hubs", F.array("node"))).alias("src"),
                          F.array_min("hubs").alias("dst")).where("src != dst").distinct()
    return connected_components(edges).select("node", F.col("component").alias("candidates"))


def _linked_classes(compared: DataFrame) -> DataFrame:
    """(node, component) of all linked sets, from labels within blocks and between two of them.

    Blocks are settled first, so between two blocks only their classes are joined.
    """
    inner = compared.where("low = high").select("node", F.col("label").alias("own"))
    outer = compared.where("low != high").select("node", "label")
    nodes = compared.select("node").distinct().join(inner, "node", "left").select("node", F.coalesce("own", "node").alias("own"))
    nodes = nodes.checkpoint()
    ends = nodes.select(F.col("node").alias("label"), F.col("own").alias("dst"))
    edges = (outer.join(nodes, "node").join(ends, "label").select(F.lit(0).alias("g"), F.col("own").alias("src"), "dst")
             .where("src != dst").distinct())
    joined = connected_components(edges).select(F.col("node").alias("own"), "component")
    return nodes.join(joined, "own", "left").select("node", F.coalesce("component", "own").alias("component"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.9995) -> DataFrame:
    """Which documents are near copies: (doc_id, doc, text_hash, class_id, set_id, n_links, first), one row per input row.

    ``docs`` has (doc_id, text); more columns are ignored.  ``n_links`` counts
    the other documents whose n-gram sets have at least this Jaccard
    similarity; ``class_id`` is the least id of all documents connected by
    links, ``set_id`` the least with the same set.  ``first`` marks the row of
    each class that stands for it, the one with the least id; (doc,
    text_hash) names a row, as ids may repeat or be null.  Texts without words
    have no links and are their own class.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    bands, rows = banding(similarity, recall)
    signed = _signatures(docs, n, bands, rows).checkpoint()
    # Rows without an id come last, so that they stand for a class only if no row has one.
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW)
    sets = (signed.where(F.col("node").isNotNull()).groupBy("node")
            .agg(F.min("doc_id").alias("set_id"), F.min(name).alias("name"), F.count(F.lit(1)).alias("copies"),
                 F.first("size").alias("size"), F.first("bands").alias("bands")).checkpoint())
    groups = _candidate_groups(sets).checkpoint()
    sets = sets.drop("bands")
    chosen = groups.join(sets, "node")
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / GROUP, F.sum("size") / GROUP_BYTES)).alias("parts")
    chosen = chosen.join(chosen.groupBy("candidates").agg(parts), "candidates").select("*", "name.doc", "name.text_hash")
    texts = (docs.select(*row_name(), "text").join(chosen.drop("name"), ROW)
             .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("candidates", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"),
                     "part", "node", "copies", "text"))

    def compare(table: pa.Table) -> pa.Table:
        node, index = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(pa.array(index))
        grams = [shingles(t.as_py(), n) for t in table["text"]]
        part, copies = table["part"].to_numpy(), table["copies"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        a, b = np.flatnonzero(part == low), np.flatnonzero(part == high)
        size = np.array([len(g) for g in grams], np.float32)
        linked = np.zeros((len(node), len(node)), bool)
        if len(a) and len(b):
            both = _overlaps([grams[i] for i in a], [grams[i] for i in b])
            linked[np.ix_(a, b)] = both >= similarity * (size[a][:, None] + size[b] - both) - 1e-3
        linked |= linked.T
        np.fill_diagonal(linked, False)
        return pa.table({"node": node, "links": linked @ copies, "label": _labels(node, linked),
                         "low": np.full(len(node), low), "high": np.full(len(node), high)})

    compared = (texts.groupBy("candidates", "low", "high")
                .applyInArrow(compare, "node long, links long, label long, low long, high long").where("links > 0").checkpoint())
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (sets.select("node", "set_id", "name", "copies").join(_linked_classes(compared), "node", "left")
               .join(links, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = classes.groupBy("component").agg(F.min("set_id").alias("class_id"), F.min("name").alias("leader"))
    classes = (classes.join(least, "component")
               .select("node", "class_id", "set_id", "leader", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    own = F.col("node").isNull()
    return (signed.join(classes, "node", "left")
            .select("doc_id", *ROW, F.when(own, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.when(own, F.col("doc_id")).otherwise(F.col("set_id")).alias("set_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), (own | (name == F.col("leader"))).alias("first")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near copies of every document."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents"))).select("doc_id", "class_id", "set_id", "n_links")
