"""Labelled samples and calibration shared by the compression classifiers."""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 20_000) -> DataFrame:
    """About ``max_rows`` labelled texts as (text, label), the same ones on every run.

    Rows without text or label are left out; of several labels for one
    document the largest counts.  Only this bounded set of ids is broadcast.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))


def compressor(dictionary: bytes, level: int = 3, **params) -> zstandard.ZstdCompressor:
    """A compressor of short windows whose frames hold no header fields but the data."""
    data = zstandard.ZstdCompressionDict(dictionary)
    settings = zstandard.ZstdCompressionParameters.from_level(
        level, dict_size=max(1, len(dictionary)), write_checksum=False, write_content_size=False,
        write_dict_id=False, **params)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=data)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights (last: intercept) of a ridge-penalised logistic regression by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))]) if len(features) else np.zeros((0, features.shape[1] + 1))
    weights, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(30):
        p = logistic(x @ weights)
        slope = x.T @ (p - labels) + ridge @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
        weights = weights - step * min(1.0, 4 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def predict(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probabilities for rows of features."""
    return logistic(features @ weights[:-1] + weights[-1])


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
