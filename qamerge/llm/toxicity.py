"""Toxicity by compression distance.

Two zstandard dictionaries hold words typical of toxic and of ordinary labelled
texts.  A window is one whole word, written several times in a row: the
dictionary that knows it codes the whole window as one match, the other one has
to spell it out.  A window counts as toxic if the toxic dictionary saves at
least a calibrated share of the word's bytes; a logistic model turns the number
of toxic windows of a text into its score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.llm.scoring import compressor, fit_logistic, labelled_sample, predict
from qamerge.llm.text import annotate, held_out
from qamerge.session import shared_dir, table_path

_MARKS = "".join(c for c in map(chr, range(0x300, 0x20000)) if unicodedata.category(c).startswith("M"))
_WORD = re.compile(rf"[^\W\d_]+(?:[{_MARKS}]+[^\W\d_]*)*")
#: Runs of scripts that put no blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf"
                       "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]+)")
_PIECES = range(1, 4)  # characters in a piece of such a run
_ECHO = 4
_CACHE = 400_000


def distinct_words(text: str | None) -> set[str]:
    """The distinct lower-cased words of a text, whole; of runs without blanks, every piece of up to three characters."""
    text = (text or "").lower()
    found = set(_WORD.findall(text))
    if _UNSPACED.search(text):
        for word in [w for w in found if _UNSPACED.search(w)]:
            found.remove(word)
            parts = _UNSPACED.split(word)
            found.update(filter(None, parts[::2]))
            found.update(run[i:i + n] for run in parts[1::2] for n in _PIECES for i in range(len(run) - n + 1))
    return found


def window_of(word: str) -> bytes:
    """The word several times in a row, each after a blank."""
    return (f" {word}" * _ECHO).encode()


@dataclass
class ToxicityModel:
    """Dictionaries, the share of its word's bytes that a toxic window must save, and the calibration."""

    toxic: bytes
    ordinary: bytes
    saving: float = 0.7
    weights: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, -3.0]))

    def __post_init__(self):
        self._known: dict[str, float] = {}
        self._coders = None

    def __getstate__(self):
        return {"toxic": self.toxic, "ordinary": self.ordinary, "saving": self.saving, "weights": self.weights}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.__post_init__()

    def saved(self, word: str) -> float:
        """Bytes that the toxic dictionary saves over the ordinary one, as a share of the word's; a single byte is none."""
        if word not in self._known:
            if len(self._known) >= _CACHE:
                self._known.clear()
            if self._coders is None:
                self._coders = [compressor(d, 9, source_size=64, min_match=4, search_log=12, hash_log=17, chain_log=21,
                                           window_log=21, strategy=zstandard.STRATEGY_BTOPT).compress
                                for d in (self.toxic, self.ordinary)]
            toxic, ordinary = self._coders
            window = window_of(word)
            saved = len(ordinary(window)) - len(toxic(window))
            self._known[word] = saved * _ECHO / (len(window) - _ECHO) if saved > 1 else 0.0
        return self._known[word]

    def features(self, texts) -> np.ndarray:
        """Per text: the logarithm of its toxic windows, and of all its windows."""
        rows = []
        for text in texts:
            words = distinct_words(text)
            rows.append((sum(self.saved(w) >= self.saving for w in words), len(words)))
        return np.log1p(np.array(rows, float).reshape(-1, 2))

    def score(self, texts) -> np.ndarray:
        return predict(self.features(texts), self.weights)


def count_words(sample: DataFrame) -> DataFrame:
    """(word, toxic, ordinary): how many texts of either label hold the word; an empty word counts texts."""

    def partial(batches):
        for batch in batches:
            counts = Counter(), Counter()
            for text, label in zip(*map(pa.Array.to_pylist, batch.select(["text", "label"]).columns), strict=True):
                counts[label == 0].update(distinct_words(text) | {""})
            keys = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_pydict({"word": pa.array(keys, pa.string()),
                                              "toxic": pa.array([counts[0][k] for k in keys], pa.int64()),
                                              "ordinary": pa.array([counts[1][k] for k in keys], pa.int64())})

    return (sample.mapInArrow(partial, "word string, toxic long, ordinary long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def build_dictionaries(counts: DataFrame, least: int = 3, contrast: float = 5.0,
                       ordinary_words: int = 4000) -> tuple[bytes, bytes]:
    """Dictionary contents, the most typical words last.

    A word is toxic if ``least`` toxic texts hold it, ``contrast`` times as
    large a share as of the others, and its excess there is too large for
    chance: by the Chernoff bound, fewer than one of all words tested would get
    as far.  So a rare language keeps its words, however many toxic
    texts the other ones have.
    """
    totals = counts.where(F.col("word") == "").first()
    n_toxic, n_ordinary = (max(1, totals[c] or 0) if totals else 1 for c in ("toxic", "ordinary"))
    base = n_toxic / (n_toxic + n_ordinary)
    share = F.col("toxic") / (F.col("toxic") + F.col("ordinary"))
    evidence = (F.col("toxic") * F.log(share / base)
                + F.when(F.col("ordinary") > 0, F.col("ordinary") * F.log((1 - share) / (1 - base))).otherwise(0.0))
    excess = (F.col("toxic") / n_toxic) / ((F.col("ordinary") + 0.5) / n_ordinary)
    named = counts.where(F.col("word") != "").withColumn("share", share)
    tested = named.where(F.col("toxic") >= least).withColumn("evidence", evidence)
    typical = tested.where((excess > contrast) & (F.col("evidence") > math.log(max(1, tested.count()))))
    toxic = typical.orderBy("evidence", "word").select("word").collect()
    ordinary = (named.where(F.col("share") < base).orderBy(F.desc("ordinary"), "word").limit(ordinary_words)
                .select("word").collect())
    join = lambda rows: b"\n".join(window_of(r["word"]) for r in rows).rjust(64, b"\n")
    return join(toxic), join(ordinary[::-1])


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn from labelled texts (text, label), of which there should be a bounded number.

    Without toxic examples every text scores low.
    """
    shared_dir(sample.sparkSession)
    sample = sample.checkpoint()
    model = ToxicityModel(*build_dictionaries(count_words(sample).checkpoint()))
    savings = (0.5, 0.6, 0.7, 0.8)

    def measured(batches):
        for batch in batches:
            saved = [[model.saved(w) for w in distinct_words(t)] for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "windows": [len(s) for s in saved]} | {
                f"saved{i}": [sum(x >= k for x in s) for s in saved] for i, k in enumerate(savings)})

    schema = "label int, windows long, " + ", ".join(f"saved{i} long" for i in range(len(savings)))
    rows = sample.mapInPandas(measured, schema).toPandas()
    if rows["label"].nunique() < 2:
        return model
    best = math.inf
    for i, k in enumerate(savings):
        x, y = np.log1p(rows[[f"saved{i}", "windows"]].to_numpy(float)), rows["label"].to_numpy(float)
        weights = fit_logistic(x, y)
        p = np.clip(predict(x, weights), 1e-6, 1 - 1e-6)
        loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
        if loss < best:
            best, model.saving, model.weights = loss, k, weights
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc, found): each row of ``docs`` and the score of its whole text; null and empty texts score low."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return annotate(docs, score("text"))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> ToxicityModel:
    """Fit on at most about ``max_rows`` labelled documents outside the held-out fifth."""
    return fit_toxicity(labelled_sample(docs, labels.where(~held_out()), "toxic", max_rows))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(table_path(folder, "labels")))
    return score_toxicity(docs, model).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), F.col("found").alias("score"),
        (F.col("found") >= 0.5).cast("int").alias("predicted"))
