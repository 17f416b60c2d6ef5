"""Mix sources to target weights by the cube method of balanced sampling.

Each source gets a target number of words.  A document is repeated as often as
the whole part of its source's target-to-size ratio says; the fraction is a
sampling probability.  The cube method settles these probabilities: it moves
them along directions that leave both the word total and the document total of
a source unchanged until each is 0 or 1.  Blocks of documents are settled in
parallel; the two or fewer that a block leaves open meet in the next pass, and
only the last two of a source are rounded.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.llm.text import WORD
from qamerge.operators.keys import dense_ids
from qamerge.session import shared_dir, table_path

BLOCK = 4096  # documents settled by one group of a pass
WEIGHTS = (3, 1, 2)


def settle(p: np.ndarray, sizes: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Move probabilities to 0 or 1 with sum(p) and sum(p * sizes) unchanged.

    Three open units at a time move along the direction that keeps both sums;
    each move settles at least one.  Up to two stay open unless ``land`` is
    set, which takes those that bring the word total nearest to its target.
    """
    p, rng = p.astype(float).tolist(), np.random.default_rng(seed)
    sizes, draws = sizes.astype(float).tolist(), None
    open_units: list[int] = []
    k = 0
    for i, x in enumerate(p):
        if 1e-9 < x < 1 - 1e-9:
            open_units.append(i)
        else:
            p[i] = round(x)
        while len(open_units) == 3:
            a, b, c = open_units
            u = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
            if u == (0, 0, 0):
                u = (1.0, -1.0, 0.0)
            up = min(((1 - p[j]) / v if v > 0 else p[j] / -v) for j, v in zip(open_units, u, strict=True) if v)
            down = min((p[j] / v if v > 0 else (1 - p[j]) / -v) for j, v in zip(open_units, u, strict=True) if v)
            if draws is None or k == len(draws):
                draws, k = rng.random(1024).tolist(), 0
            step = up if draws[k] * (up + down) < down else -down
            k += 1
            left = []
            for j, v in zip(open_units, u, strict=True):
                p[j] += step * v
                if 1e-9 < p[j] < 1 - 1e-9:
                    left.append(j)
                else:
                    p[j] = round(p[j])
            open_units = left
    if land:
        wanted = sum(p[j] * sizes[j] for j in open_units)
        choices = itertools.product((0.0, 1.0), repeat=len(open_units))
        best = min(choices, key=lambda c: abs(sum(x * sizes[j] for x, j in zip(c, open_units, strict=True)) - wanted))
        for j, x in zip(open_units, best, strict=True):
            p[j] = x
    return np.array(p, float)


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source: (source, n_docs, source_size, target).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words; no target exceeds ``most`` times its source's
    size, and what is cut off is shared again by weight among the others.
    """
    shared_dir(sizes.sparkSession)
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
              .withColumn("absent", F.col("source").isNull()))
    rank = (F.col("rank") - 1) % len(weights)
    totals = (dense_ids(totals, ["absent", "source"], id_col="rank")
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank + 1).cast("int")))
              .select("source", "n_docs", "source_size", "weight").checkpoint())
    limit = F.col("source_size") * most
    level, wanted = 0.0, share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    while True:  # words per unit of weight; it only rises, and every round but the last fills a source
        full = limit <= F.col("weight") * level
        taken, open_weight = totals.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        new = max(level, (wanted - (taken or 0)) / open_weight) if open_weight else level
        if new <= level * (1 + 1e-12):
            break
        level = new
    return totals.select("source", "n_docs", "source_size",
                         F.least(limit.cast("double"), F.col("weight") * F.lit(float(level))).alias("target"))


def balanced_mix(docs: DataFrame, seed: int = 1, **targets) -> DataFrame:
    """How many words the mix takes of each document.

    ``docs`` has (doc_id, text, source); more columns are ignored.  Returns
    (doc_id, size, source_size, target, taken), one row per input row;
    ``taken`` is 0, 1 or 2 times ``size``.  Texts without words (null and
    empty) have size 0 and add nothing.  Equal rows may be taken differently,
    but reruns take the same number of them.  ``targets`` go to
    ``source_targets``.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                        .cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("key")).checkpoint()
    totals = source_targets(sizes, **targets)
    joined = sizes.alias("d").join(totals.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = joined.select("doc_id", "d.source", "size", "key", "n_docs", "source_size", "target",
                          F.floor(ratio + 1e-12).cast("double").alias("whole"),
                          F.greatest(ratio - F.floor(ratio + 1e-12), F.lit(0.0)).alias("p"))
    most = totals.agg(F.max("n_docs")).first()[0] or 0
    schema, settled = state.schema, None
    n = F.col("n_docs")
    while True:
        last = most <= BLOCK

        def one_block(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["size", "key"], ascending=False, kind="stable")  # small ones stay open
            rows["p"] = settle(rows["p"].to_numpy(), rows["size"].to_numpy(),
                               [seed, int(rows["key"].iloc[0]) & (2**63 - 1), most], last)
            return rows[schema.names]

        blocks = F.pmod(F.xxhash64("key", F.lit(most)), F.ceil(n / BLOCK))
        done = (state.groupBy("source", blocks.alias("block")).applyInPandas(one_block, schema)
                .withColumn("n_docs", 2 * F.ceil(n / BLOCK)).checkpoint())
        if last:
            settled = done if settled is None else settled.unionByName(done)
            break
        still_open = (F.col("p") > 0) & (F.col("p") < 1)
        settled = done.where(~still_open) if settled is None else settled.unionByName(done.where(~still_open))
        state, most = done.where(still_open), 2 * math.ceil(most / BLOCK)
    return settled.select("doc_id", "size", "source_size", "target",
                          (F.col("size") * (F.col("whole") + F.col("p")).cast("long")).alias("taken"))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the default weights."""
    return balanced_mix(spark.read.parquet(table_path(folder, "documents")))
