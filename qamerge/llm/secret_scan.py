"""Secret scans: known formats, and strings that look random to a character model.

Two Markov models of neighbouring characters, one of random strings and one of
ordinary identifiers, are learnt from what the known formats mark and leave.
A token is a secret if the random model explains it better by a margin.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.llm.text import annotate
from qamerge.session import table_path

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODE = np.full(128, 0, np.int64)
_CODE[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))
_N = len(_ALPHABET)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all spans in a known format, in order; code points, end exclusive."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), k, m.end()) for k, p in ((1, _ACCESS), (2, _HEX)) for m in p.finditer(text)]
    return sorted(found)


def _split(text: str) -> tuple[list[str], list[tuple[int, int, str]]]:
    """Secret values in known formats, and the other tokens with their places."""
    spans, secrets, others, k = known_secrets(text), [], [], 0
    for m in _TOKEN.finditer(text):
        while k < len(spans) and spans[k][2] <= m.start():
            k += 1
        if k < len(spans) and spans[k][0] < m.end():
            if m.end() - m.start() >= 16:
                secrets.append(m[0])
        else:
            others.append((m.start(), m.end(), m[0]))
    return secrets, others


def _may_be_random(token: str, least: int = 16) -> bool:
    """Shorter tokens, and numbers, can't be told from ordinary ones."""
    return len(token) >= least and not token.isdigit()


def _is_ordinary(token: str) -> bool:
    """Whether the ordinary model learns from a token: long ones with digits may be keys."""
    return not _may_be_random(token) or not any(map(str.isdigit, token))


def count_pairs(docs: DataFrame) -> np.ndarray:
    """How often each character follows each other one in secrets (0) and ordinary tokens (1), over all texts."""

    def partial(batches):
        counts = np.zeros((2, _N * _N), np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                secrets, others = _split(text or "")
                for k, tokens in enumerate((secrets, [t for _, _, t in others if _is_ordinary(t)])):
                    if tokens:
                        data = np.frombuffer("\n".join(tokens).encode(), np.uint8)
                        pairs = _CODE[data[:-1]] * _N + _CODE[data[1:]]
                        inside = (data[:-1] != 10) & (data[1:] != 10)
                        counts[k] += np.bincount(pairs[inside], minlength=_N * _N)
        model, pair = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"model": model, "pair": pair, "n": counts[model, pair]})

    rows = (docs.select("text").mapInArrow(partial, "model long, pair long, n long")
            .groupBy("model", "pair").agg(F.sum("n").alias("n")).collect())  # at most two rows for each pair
    counts = np.zeros((2, _N * _N))
    for r in rows:
        counts[r["model"], r["pair"]] = r["n"]
    return counts.reshape(2, _N, _N)


def log_ratios(counts: np.ndarray, weight: float = 200.0) -> np.ndarray:
    """Log-likelihood ratio, random over ordinary, of each character after each other one.

    Rare contexts lean on how often the character occurs at all.
    """
    alone = counts.sum(axis=1, keepdims=True) + 0.5
    alone = alone / alone.sum(axis=2, keepdims=True)
    chance = (counts + weight * alone) / (counts.sum(axis=2, keepdims=True) + weight)
    return np.log(chance[0]) - np.log(chance[1])


def find_secrets(text: str | None, ratios: np.ndarray, evidence: float = 12.0, margin: float = 0.5) -> list[tuple[int, int, int]]:
    """All secret spans: known formats, and tokens that look random; a null text has none.

    The log-likelihood ratio of a token must reach ``evidence`` nats in all, so
    short ones need more for each character, and ``margin`` a character.
    """
    text = text or ""
    found = known_secrets(text)
    for start, end, token in _split(text)[1]:
        if _may_be_random(token):
            code = _CODE[np.frombuffer(token.encode(), np.uint8)]
            if ratios[code[:-1], code[1:]].sum() > max(evidence, margin * len(code)):
                found.append((start, 3, end))
    return sorted(found)


def scan_secrets(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc, found): each row of ``docs`` and its spans as structs of start, kind (index in KINDS) and end."""

    @F.pandas_udf("array<struct<start int, kind int, end int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in find_secrets(t, ratios)]
                          for t in texts])

    return annotate(docs, scan("text"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with a mark in place of each span, overlapping spans together; null stays null."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for old, marks in zip(texts, found, strict=True):
            parts, at = [], 0
            for s in marks if old is not None else ():
                if s["start"] >= at:
                    parts += [old[at:s["start"]], mark]
                at = max(at, s["end"])
            out.append(None if old is None else "".join(parts) + old[at:])
        return pd.Series(out, dtype=object)

    return F.when(F.size(spans) > 0, replace(text, spans)).otherwise(text)


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets by kind, a digest of those in known formats, and all spans."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = scan_secrets(docs, log_ratios(count_pairs(docs)))
    names = F.array(*map(F.lit, KINDS))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc.doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(told(F.filter("found", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        told(F.col("found")).alias("spans"))
