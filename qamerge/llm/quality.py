"""Text quality by compression with dictionaries of good and bad examples.

Texts are compressed in windows with a dictionary trained on good and one
trained on bad labelled text.  The normalised difference of the two compressed
sizes, and the size itself, are calibrated to a score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.llm.scoring import compressor, fit_logistic, labelled_sample, predict
from qamerge.llm.text import annotate, held_out, utf8
from qamerge.session import shared_dir, table_path

WINDOW = 256  # bytes compressed at once


def windows(text: str | None) -> list[bytes]:
    """The UTF-8 text in pieces of WINDOW bytes; none for null and empty texts."""
    data = utf8(text)
    return [data[i:i + WINDOW] for i in range(0, len(data), WINDOW)]


def train_dictionary(samples: list[bytes], size: int = 65_536) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:].rjust(64, b"\n")


class QualityModel:
    """Two dictionaries and the calibration of their compressed sizes."""

    def __init__(self, good: bytes, bad: bytes, weights: np.ndarray | None = None):
        self.good, self.bad, self.weights, self._coders = good, bad, weights, None

    def __getstate__(self):
        return self.__dict__ | {"_coders": None}

    def features(self, texts) -> np.ndarray:
        """Per text: size difference over size sum, its square and parts, and compressed over plain size."""
        if self._coders is None:
            self._coders = [compressor(d, 3, source_size=WINDOW).compress for d in (self.good, self.bad)]
        good, bad = self._coders
        sizes = np.array([(sum(len(good(w)) for w in ws), sum(len(bad(w)) for w in ws), sum(map(len, ws)))
                          for ws in map(windows, texts)], float).reshape(-1, 3)
        gain = (sizes[:, 1] - sizes[:, 0]) / np.maximum(1, sizes[:, 1] + sizes[:, 0])
        packed = np.minimum(2, sizes[:, 0] / np.maximum(1, sizes[:, 2]))
        return np.column_stack([10 * np.clip(gain, -0.2, 0.2), np.maximum(0, 10 * gain - 0.4), packed, packed ** 2,
                                sizes[:, 2] == 0])

    def score(self, texts) -> np.ndarray:
        if self.weights is None:
            return np.full(len(texts), 0.5)
        return predict(self.features(texts), self.weights)


def fit_quality(sample: DataFrame, dictionary_share: int = 2 << 20) -> QualityModel:
    """Learn from labelled texts (text, label), of which there should be a bounded number.

    Each dictionary is trained on about ``dictionary_share`` bytes of windows
    spread over the sample.  With one label only, all texts score 0.5.
    """
    shared_dir(sample.sparkSession)
    sample = sample.checkpoint()
    size = {r["label"]: r["size"] for r in
            sample.groupBy("label").agg(F.sum(F.octet_length("text")).alias("size")).collect()}

    def pieces(batches):
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                step = max(1, -(-size[label] // dictionary_share))
                kept = [w for i, w in enumerate(windows(text)) if hash((len(text), i * 7919 + w[0])) % step == 0]
                if kept:
                    yield pd.DataFrame({"label": label, "piece": pd.Series(kept, dtype=object)})

    rows = sample.mapInPandas(pieces, "label int, piece binary").toPandas()
    parts = {k: sorted(map(bytes, rows["piece"][rows["label"] == k])) for k in (0, 1)}
    if not parts[0] or not parts[1]:
        return QualityModel(b"\n" * 64, b"\n" * 64)
    shuffled = {k: [v[i] for i in np.random.default_rng(1).permutation(len(v))] for k, v in parts.items()}
    model = QualityModel(train_dictionary(shuffled[1]), train_dictionary(shuffled[0]))

    def measured(batches):
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": model.features(batch["text"]).tolist()})

    rows = sample.mapInPandas(measured, "label int, x array<double>").toPandas()
    model.weights = fit_logistic(np.stack(rows["x"]), rows["label"].to_numpy(float))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc, found): each row of ``docs`` and the score of its whole text; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return annotate(docs, score("text"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction of every document, learnt outside the held-out fifth."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out())
    return score_quality(docs, fit_quality(labelled_sample(docs, labels, "quality"))).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), F.col("found").alias("score"),
        (F.col("found") >= 0.3).cast("int").alias("predicted"))
