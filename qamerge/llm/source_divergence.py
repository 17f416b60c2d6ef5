"""How far the sources of a language differ in their words, priced on hash-consed segment trees.

The kept terms of a language have dense ids.  Over them every source has a
segment tree of its counts.  Equal subtrees, of any sources, are one shared
node.  Two trees are walked together from their roots: equal pairs of nodes on
a level merge, with the number of places they stand for, so each pair is priced
once.  Trees are cut at a fixed height, and every subtree is a task of its own.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qamerge.operators.keys import dense_ids
from qamerge.session import shared_dir, table_path

MIN_DOCS, TOP_TERMS, UNIT = 3, 200, 1_000_000_000
HEIGHT = 12  # a subtree has 2**12 terms
SOURCES = 128  # sources on one side of a task
HELD = 400_000  # words counted by a task before it sends them on
PIECE = 1 << 20  # bytes of a text split into words at a time

#: Letters stay, A-Z in lower case; every other ASCII character parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in order, a piece of it at a time."""
    text, start = text.translate(_LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term, and documents that hold it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> pa.RecordBatch:
            flat = [(*group, term, n, holders[term]) for group, (all_words, holders) in found.items()
                    for term, n in all_words.items()]
            found.clear()
            lang, source, term, n, held = zip(*flat, strict=True) if flat else [()] * 5
            return pa.RecordBatch.from_pydict({
                "lang": pa.array(lang, pa.string()), "source": pa.array(source, pa.string()),
                "term": pa.array(term, pa.binary()).cast(pa.string()), "n": pa.array(n, pa.int64()),
                "docs": pa.array(held, pa.int64())})

        for batch in batches:
            for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text")), strict=True):
                all_words, holders = found[lang.as_py(), source.as_py()]
                seen = set()
                for words in words_of(text.as_py()):
                    all_words.update(words)
                    seen.update(words)
                holders.update(seen)
                if sum(len(c) for c, _ in found.values()) > HELD:
                    yield rows()
        yield rows()

    return (docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
            .mapInArrow(counted, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


class SharedTrees:
    """Segment trees over rows of 2**k counts; equal subtrees of any rows are one node."""

    def __init__(self, leaves: np.ndarray):
        self.counts, ids = np.unique(leaves, return_inverse=True)
        self.leaves = ids = ids.reshape(leaves.shape)
        self.children: list[np.ndarray] = []  # of every node, for each level from the lowest up
        while ids.shape[1] > 1:
            width = int(ids.max()) + 1
            nodes, ids = np.unique(ids[:, ::2] * width + ids[:, 1::2], return_inverse=True)
            self.children.append(np.stack([nodes // width, nodes % width]))
            ids = ids.reshape(len(leaves), -1)
        self.roots = ids[:, 0]

    def leaf_pairs(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Walk down from two roots together: the different pairs of leaves, and in how many places each occurs."""
        a, b, places = np.array([a]), np.array([b]), np.array([1])
        for children in reversed(self.children):
            a, b = children[:, a].ravel(), children[:, b].ravel()
            width = int(b.max()) + 1
            pairs, back = np.unique(a * width + b, return_inverse=True)
            places = np.bincount(back, np.tile(places, 2)).astype(np.int64)
            a, b = pairs // width, pairs % width
        return a, b, places


def smoothed(counts: np.ndarray, words: int, terms: int) -> np.ndarray:
    """Each count as a share of all words in billionths, one added to every count; exact whole numbers."""
    wide = counts.astype(object) if counts.max(initial=0) >= 2**33 else counts.astype(np.int64)
    return (1 + UNIT * (wide + 1) // max(1, words + terms)).astype(np.int64)


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compare_subtrees(rows: pa.Table, height: int) -> pa.Table:
    """Divergences of all sources of one task over one range of terms.

    Returns (lang, source, other, place, value): sums over the range for pairs
    of sources, and the foremost terms of each source against its language.
    """
    lang, chunk, terms = (rows[c][0].as_py() for c in ("lang", "chunk", "terms"))
    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    source, whole, words, part = (rows[c].to_pylist() for c in ("source", "whole", "words", "part"))
    here = max(0, min(terms - (chunk << height), 1 << height))
    leaves = np.zeros((len(source), 1 << max(0, here - 1).bit_length()), np.int64)
    leaves[:, here:] = -1  # no term
    for i, counts in enumerate(rows["counts"]):
        if counts.is_valid:
            leaves[i, counts.values.field("place").to_numpy()] = counts.values.field("n").to_numpy()
    trees = SharedTrees(leaves)
    share = [smoothed(trees.counts, n, terms) for n in words]
    out = []
    by_root = defaultdict(list)
    for i, root in enumerate(trees.roots.tolist()):
        if not whole[i]:
            by_root[root].append(i)
    for first, second in itertools.combinations_with_replacement(sorted(by_root), 2):
        pairs = [(i, j) for i in by_root[first] for j in by_root[second]
                 if (i < j or first != second) and {part[i], part[j]} == {low, high}]
        if pairs:
            a, b, places = trees.leaf_pairs(first, second)
            real = trees.counts[a] >= 0
            a, b, places = a[real], b[real], places[real]
        for i, j in pairs:
            p, q = share[i][a], share[j][b]
            out.append((source[i], source[j], None, int((price(p, q) * places).sum())))
            out.append((source[j], source[i], None, int((price(q, p) * places).sum())))
    if low == high:
        everything = whole.index(True)
        q = share[everything][trees.leaves[everything]]
        for i in np.flatnonzero(~np.array(whole)).tolist():
            p = share[i][trees.leaves[i]]
            place = np.flatnonzero((leaves[i] > 0) & (p > q))
            value = price(p[place], q[place])
            best = np.lexsort((place, -value))[:TOP_TERMS]
            out += [(source[i], None, (chunk << height) + x, v) for x, v in zip(place[best].tolist(), value[best].tolist(),
                                                                              strict=True)]
    columns = zip(*out, strict=True) if out else [()] * 4
    source, other, place, value = map(list, columns)
    return pa.table({"lang": pa.array([lang] * len(out), pa.string()), "source": pa.array(source, pa.string()),
                     "other": pa.array(other, pa.string()), "place": pa.array(place, pa.int64()),
                     "value": pa.array(value, pa.int64())})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, height: int = HEIGHT,
                      sources: int = SOURCES) -> DataFrame:
    """How each source of a language differs from its other sources, and by which terms from the whole language.

    ``docs`` has (text, lang, source); more columns are ignored and nulls are
    empty.  Terms are runs of letters (A-Z, a-z and everything beyond ASCII),
    only A-Z in lower case, that ``min_docs`` documents of the language hold.
    Shares p and q count one more occurrence of every term, in billionths; a
    term's divergence is (p - q)² / q, all divisions rounded down.  Returns
    (lang, source, part, item, value, rank): part 'pair' has the summed
    divergence from each other source (0 in a language without terms), part
    'term' the 200 terms that stand out most above the language as a whole.
    A task compares up to ``2 * sources`` subtrees of ``2**height`` terms.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = _count_terms(docs).checkpoint()
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    ids = dense_ids(kept.select("lang", "term"), ["lang", "term"])
    langs = ids.groupBy("lang").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("terms"))
    ids = ids.join(langs, "lang").select("lang", "term", (F.col("id") - F.col("first")).alias("place")).checkpoint()
    counts = counts.join(ids, ["lang", "term"]).select("lang", "source", "place", "n", F.lit(False).alias("whole"))
    totals = counts.groupBy("lang", "place").agg(F.sum("n").alias("n"))
    counts = counts.unionByName(totals.select("lang", F.lit("").alias("source"), "place", "n", F.lit(True).alias("whole")))
    tree = ["lang", "source", "whole"]
    subtrees = (counts.groupBy(*tree, F.shiftright("place", height).alias("chunk"))
                .agg(F.sum("n").alias("chunk_words"),
                     F.collect_list(F.struct((F.col("place") % (1 << height)).alias("place"), "n")).alias("counts"))
                .checkpoint())

    groups = docs.select("lang", "source").distinct()
    per_lang = (groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / sources).alias("parts"))
                .join(langs.select("lang", "terms"), "lang", "left").fillna(0, ["terms"]))
    words = subtrees.groupBy(*tree).agg(F.sum("chunk_words").alias("words"))
    roots = groups.withColumn("whole", F.lit(False)).unionByName(
        per_lang.select("lang", F.lit("").alias("source"), F.lit(True).alias("whole")))
    others = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    tasks = (roots.join(words, tree, "left").fillna(0, ["words"]).join(per_lang, "lang")
             .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(
                 F.lit(0), F.shiftright(F.col("terms") - 1, height)))))
             .join(subtrees.drop("chunk_words"), [*tree, "chunk"], "left")
             .withColumn("with", F.explode(others))
             .withColumn("part", F.when(F.col("whole"), F.col("with")).otherwise(F.pmod(F.xxhash64("source"), "parts")))
             .withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with")))
    compared = (tasks.groupBy("lang", "chunk", "low", "high")
                .applyInArrow(lambda rows: _compare_subtrees(rows, height),
                              "lang string, source string, other string, place long, value long")
                .checkpoint())

    pairs = (compared.where(F.col("other").isNotNull()).groupBy("lang", "source", F.col("other").alias("item"))
             .agg(F.sum("value").alias("value")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    terms = (compared.where(F.col("place").isNotNull()).withColumn("rank", F.row_number().over(first))
             .where(F.col("rank") <= TOP_TERMS).join(ids.withColumnRenamed("term", "item"), ["lang", "place"]))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", F.row_number().over(best)).withColumn("part", F.lit("pair")).select(columns)
            .unionByName(terms.withColumn("part", F.lit("term")).select(columns)))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the sources of all documents."""
    return source_divergence(spark.read.parquet(table_path(folder, "documents")))
