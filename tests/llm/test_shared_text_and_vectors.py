"""Common lines, source divergence and whitening against brute force, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from qamerge.llm.common_lines import common_lines_job, drop_common_lines
from qamerge.llm.source_divergence import smoothed, source_divergence
from qamerge.llm.whitening import principal_directions, whiten

SCHEMA = "doc_id long, text string, lang string, source string, line string, keep string, value string"


def rows_with(rows):
    """Adds columns whose names clash with those that the operators use."""
    return [(*r, "a", "b", "c") for r in rows]


def expected_lines(rows, min_chars=40, min_docs=5):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-math.inf if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or max(holders[key(x)]) == (-math.inf if doc is None else doc)]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("partitions", [1, 7])
def test_common_lines_match_brute_force(spark, partitions):
    rng = random.Random(4)
    shared = ["A licence line that very many pages repeat word for word", "é" * 39, "é" * 40, "ß short",
              "  Another FOOTER line of more than forty characters\t", "another footer line of more than forty characters",
              "Exactly four documents hold this line, which is one too few"]
    rows = []
    for i in range(300):
        lines = [f"own line {rng.random()} of document {i} with some more words in it" for _ in range(rng.randint(0, 4))]
        lines += [x for x in shared[:-1] if rng.random() < 0.4] + [shared[0]] * rng.randint(0, 3)
        rows.append((i, "\n".join(rng.sample(lines, len(lines)))))
    rows += [(400 + i, shared[-1]) for i in range(4)]
    rows += [(500, None), (501, ""), (502, "\n\n"), (None, shared[0] + "\nx"), (None, shared[4]), (7, rows[7][1]),
             (8, shared[0]), (503, (shared[4] + "\n") * 30_000), (504, "x" * 300_000)]
    docs = spark.createDataFrame(rows_with([(i, t, None, None) for i, t in rows]), SCHEMA).repartition(partitions)
    got = sorted(((r["doc"]["doc_id"], r["n_lines"], r["n_dropped"], r["kept"].decode())
                  for r in drop_common_lines(docs).collect()), key=repr)
    assert got == expected_lines(rows)


def test_common_lines_of_the_test_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    expected = [(d, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, n, gone, kept in expected_lines(rows)]
    assert sorted(map(tuple, common_lines_job(spark, sf0001).collect()), key=repr) == sorted(expected, key=repr)


def expected_divergence(rows, min_docs=3, top=200):
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        groups[lang].add(source)
        counts[lang, source].update(words)
        holders[lang].update(set(words))
    out = []
    for lang, sources in groups.items():
        terms = [t for t, n in holders[lang].items() if n >= min_docs]
        total = Counter()
        for s in sources:
            total.update(counts[lang, s])

        def shares(c):
            n = sum(c[t] for t in terms)
            return {t: 1 + 10**9 * (c[t] + 1) // (n + len(terms)) for t in terms}

        whole = shares(total)
        for s in sources:
            p = shares(counts[lang, s])
            pairs = []
            for other in sources - {s}:
                q = shares(counts[lang, other])
                pairs.append((other, sum((p[t] - q[t]) ** 2 // q[t] for t in terms)))
            found = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in terms if counts[lang, s][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", found, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, v, k + 1) for k, (item, v) in enumerate(items[:most])]
    return sorted(out)


@pytest.mark.parametrize("height, sources", [(12, 128), (3, 2)])
def test_divergence_matches_brute_force(spark, height, sources):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcXYZéß漢😀", k=rng.randint(1, 3))) for _ in range(400)]
    rows = []
    for i in range(200):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "é", None])
        rows.append((lang, source, rng.choice([" ", "1", "_x\n"]).join(rng.choices(vocabulary[:rng.choice([20, 400])], k=60))))
    rows += [("en", "silent", None), ("en", "silent too", "12 34"), ("xx", "only", "one text"), ("xx", "second", ""),
             ("yy", "alone", None), ("en", "a", "word " * 50_000), ("de", "copies", rows[0][2]), ("de", "copies", rows[0][2])]
    docs = spark.createDataFrame(rows_with([(1, t, lang, s) for lang, s, t in rows]), SCHEMA)
    assert sorted(map(tuple, source_divergence(docs, height=height, sources=sources).collect())) == expected_divergence(rows)


def test_smoothed_shares_stay_exact_for_large_counts():
    counts = np.array([0, 10**12 + 7])
    assert smoothed(counts, 3 * 10**12, 5).tolist() == [1 + 10**9 * (c + 1) // (3 * 10**12 + 5) for c in counts.tolist()]


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(0).normal(size=(40, 40)),
    np.random.default_rng(1).normal(size=(30, 30)) * np.logspace(0, -7, 30),
    np.linalg.qr(np.random.default_rng(2).normal(size=(30, 30)))[0] * np.repeat([5, 1, 0.1], 10),
    np.diag([3.0, 3, 0, 2, 2, 0, 1]), np.zeros((4, 4)), np.ones((1, 1))])
def test_directions_match_a_dense_decomposition(matrix):
    values, directions = principal_directions(np.linalg.qr(matrix, "r"), 12)
    exact = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(values, exact[:len(values)], rtol=1e-9, atol=0) and exact[len(values):].sum() < 1e-20
    assert np.allclose(directions.T @ directions, np.eye(directions.shape[1]), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * values[:directions.shape[1]], atol=1e-10 * exact[0] + 1e-300)


def test_whitening_matches_a_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20)) / 4).astype(np.float32)
    rows = [(i, v.tolist(), 1, "z") for i, v in enumerate(good)]
    rows += [(1000 + i, good[5].tolist(), 1, "z") for i in range(150)]  # copies don't count twice
    rows += [(None, good[6].tolist(), 1, "z"), (2000, None, 1, "z"), (2001, [math.nan] * 20, 1, "z"), (2002, [], 1, "z"),
             (2003, [None] + [0.0] * 19, 1, "z"), (2004, [math.inf] * 20, 1, "z"), (2005, [1.0, 2.0], 1, "z")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, x string").repartition(5)
    got = whiten(vectors).collect()
    x = np.floor(good.astype(float) * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    e, v = np.linalg.eigh(np.cov(distinct.T, bias=True))
    e, v = e[::-1], v[:, ::-1]
    assert len(got) == 16 * 551 and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    assert {r.vec_id for r in got if r.vec_id is None or r.vec_id >= 2000} == {None}
    for r in got:
        if r.vec_id is not None and r.vec_id < 400:
            away = n * x[r.vec_id] - sums
            assert r.deviation == (away**2).sum()
            assert math.isclose(abs(r.whitened), abs(away / n @ v[:, r.component - 1]) / math.sqrt(e[r.component - 1]),
                                rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(r.explained, e[r.component - 1] / e.sum(), rel_tol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []


def test_empty_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert drop_common_lines(docs).collect() == []
    assert source_divergence(docs).collect() == []
