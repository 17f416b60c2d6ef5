"""Quality rules by tokeniser fertility.

A public subword vocabulary shows how usual a text is: characters per token,
the share of tokens that fall back to bytes, and the entropy of the tokens.
Texts outside the band that holds for their language are rejected.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.llm.text import annotate, utf8, window_hashes, word_hashes, word_spans
from qamerge.session import shared_dir, table_path

MEASURES = ("chars_per_token", "byte_share", "entropy")
#: How far below and above the quartiles a measure may lie, in distances between them. Labelled junk has short tokens and
#: low entropy, never the opposite; its byte share does not differ from that of good texts.
WIDTHS = {"chars_per_token": (1.75, 4.0), "byte_share": (4.0, 4.0), "entropy": (1.5, 4.0)}
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CACHE = 300_000


def count_rules(text: str | None) -> tuple[int, ...]:
    """The counts of _COUNTS for a whole text; null counts as empty."""
    raw = utf8(text)
    data = np.frombuffer(raw, np.uint8)
    starts, ends = word_spans(data)
    chars = int(((data & 0xC0) != 0x80).sum()) - (len(data) - int((ends - starts).sum()))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = 0
    if len(starts) >= 3:
        windows = window_hashes(word_hashes(data, starts, ends), 3)
        _, back, count = np.unique(windows, return_inverse=True, return_counts=True)
        hit = np.r_[count[back] > 1, False, False]
        repeated = int((hit | np.r_[False, hit[:-1]] | np.r_[False, False, hit[:-2]]).sum())
    return len(starts), chars, int(_SYMBOLS[data].sum()), len(lines) - len(set(lines)), repeated


class Tokeniser:
    """Token statistics of texts; words are encoded once and remembered."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.IsByte(i) for i in range(self.pieces.GetPieceSize())])
        self.known: dict[bytes, list[int]] = {}

    def measure(self, text: str | None, chars: int) -> tuple[float, float, float]:
        """The values of MEASURES; entropy is relative to that of as many different tokens."""
        words = Counter(utf8(text).split())
        if not words:
            return 0.0, 0.0, 0.0
        if len(self.known) > _CACHE:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        if new:
            self.known.update(zip(new, self.pieces.encode([w.decode("utf-8", "replace") for w in new], num_threads=1),
                                  strict=True))
        ids = [self.known[w] for w in words]
        times = np.repeat(np.fromiter(words.values(), float, len(words)), [len(i) for i in ids])
        tokens, back = np.unique(np.concatenate([np.array(i, np.int64) for i in ids]), return_inverse=True)
        total = times.sum()
        if not total:
            return 0.0, 0.0, 0.0
        counts = np.bincount(back, times)
        share = counts / total
        return (chars / total, float(counts[self.is_byte[tokens]].sum() / total),
                float(-(share * np.log(share)).sum() / np.log(total)) if total > 1 else 1.0)


def read_model(path: str | None = None) -> bytes:
    """The vocabulary file at ``path``; by default the byte-fallback one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def measure_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc, found): each row of ``docs`` with the counts and measures of its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    tokenisers: list = []
    schema = ", ".join([f"{c} long" for c in _COUNTS] + [f"{m} double" for m in MEASURES])

    @F.pandas_udf(f"struct<{schema}>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        if not tokenisers:
            tokenisers.append(Tokeniser(shared.value))
        counts = [count_rules(t) for t in texts]
        rows = [(*c, *tokenisers[0].measure(t, c[1])) for t, c in zip(texts, counts, strict=True)]
        return pd.DataFrame(rows, columns=[*_COUNTS, *MEASURES])

    return annotate(docs, measure("text"))


def judge_fertility(measured: DataFrame, language: str = "lang", widths: dict = WIDTHS) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with the counts, the measures and a language.

    A text fails the base rules with fewer than 50 words or with more than half
    of them in repeated three-word windows.  The others are rejected if a
    measure lies further outside the quartiles of their language than
    ``widths`` (below, above) times the distance between these quartiles.
    Texts without a language are one more language.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    bands = (measured.where(~failed).groupBy(F.col(language).alias("band_of"))
             .agg(*(F.percentile_approx(m, [0.25, 0.75], 10_000).alias(f"{m}_band") for m in MEASURES)))
    outside = F.lit(False)
    for m in MEASURES:
        low, high = F.col(f"{m}_band")[0], F.col(f"{m}_band")[1]
        distance = F.greatest(high - low, F.lit(0.005))
        below, above = widths[m]
        outside = outside | (F.col(m) < low - below * distance) | (F.col(m) > high + above * distance)
    return (measured.join(F.broadcast(bands), F.col(language).eqNullSafe(F.col("band_of")), "left")
            .withColumn("kept", ~failed & ~F.coalesce(outside, F.lit(False)))
            .drop("band_of", *(f"{m}_band" for m in MEASURES)))


def fertility_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, token measures and verdict for every document."""
    shared_dir(spark)
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "lang")
    measured = measure_texts(docs, read_model()).select("doc.doc_id", "doc.lang", "found.*").checkpoint()
    return judge_fertility(measured).select("doc_id", *_COUNTS, "base_failed", "kept", *MEASURES)
