"""The corpus jobs over a folder of tables, their digests and totals computed again by plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from qamerge.llm.contamination import contamination_job
from qamerge.llm.mixing import mixing_job
from qamerge.llm.quality import quality_job
from qamerge.llm.repeated_bytes import repeated_bytes_job
from qamerge.llm.repeated_windows import repeated_windows_job
from qamerge.llm.secret_scan import secrets_job
from qamerge.llm.toxicity import toxicity_job
from qamerge.session import table_path

WORD = r"[^\x20\x09-\x0D]+"
ITEM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# All credentials here are made up for this test.
ODD_TEXTS = {
    900_001: None, 900_002: "", 900_003: " \n ", 900_004: "é漢 Password: 'abc123' api-key=zzzzzzz API_KEY = zzzzzzz",
    900_005: "AKIA" + "A1" * 8 + " AKIA123 " + "0a" * 12 + " token=" + "f0" * 15 + " secret:short",
}


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def folder(sf0001, tmp_path_factory) -> str:
    """The smallest tables with odd documents added, one of which repeats a benchmark item between other words."""
    out = str(tmp_path_factory.mktemp("corpus"))
    for table in ("benchmark", "labels"):
        pq.write_table(pq.read_table(table_path(sf0001, table)), table_path(out, table))
    docs = pq.read_table(table_path(sf0001, "documents"))
    odd = ODD_TEXTS | {900_006: "before " + pq.read_table(table_path(sf0001, "benchmark"))["text"][0].as_py() + " after"}
    rows = [{"doc_id": doc_id, "text": text, "lang": None, "source": None} for doc_id, text in odd.items()]
    pq.write_table(pa.concat_tables([docs, pa.Table.from_pylist(rows, docs.schema)]), table_path(out, "documents"))
    return out


@pytest.fixture(scope="module")
def documents(folder) -> list[dict]:
    return pq.read_table(table_path(folder, "documents")).to_pylist()


def results(job, spark, folder, *columns: str) -> dict:
    rows = job(spark, folder).select("doc_id", *columns).collect()
    found = {row[0]: tuple(row[1:]) for row in rows}
    assert len(found) == len(rows)
    return found


def covered(length: int, starts: list[int], width: int) -> list[bool]:
    out = [False] * length
    for start in starts:
        out[start:start + width] = [True] * width
    return out


def test_repeated_bytes(spark, folder, documents):
    data = {d["doc_id"]: (d["text"] or "").encode() for d in documents}
    times = Counter(text[i:i + 400] for text in data.values() for i in range(len(text) - 399))
    expected = {}
    for doc_id, text in data.items():
        gone = covered(len(text), [i for i in range(len(text) - 399) if times[text[i:i + 400]] > 1], 400)
        spans = sum(now and not before for before, now in zip([False, *gone], gone, strict=False))
        expected[doc_id] = (len(text), sum(gone), spans, sha(bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    assert results(repeated_bytes_job, spark, folder, "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_repeated_windows(spark, folder, documents):
    words = {d["doc_id"]: re.findall(WORD, d["text"] or "") for d in documents}
    first, expected = {}, {}
    for doc_id in sorted(words):
        text = words[doc_id]
        windows = [tuple(text[i:i + 13]) for i in range(len(text) - 12)]
        gone = covered(len(text), [i for i, w in enumerate(windows) if first.setdefault(w, doc_id) < doc_id], 13)
        kept = " ".join(w for w, g in zip(text, gone, strict=True) if not g)
        expected[doc_id] = (len(text), sum(gone), sha(kept))
    assert results(repeated_windows_job, spark, folder, "n_words", "n_removed", "kept_sha256") == expected


def test_benchmark_passages(spark, folder, documents):
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    items = defaultdict(set)
    for item in pq.read_table(table_path(folder, "benchmark")).to_pylist():
        words = re.findall(ITEM_WORD, lower(item["text"]))
        for i in range(max(len(words) - 9, min(len(words), 1))):
            items[tuple(words[i:i + 10])].add(str(item["item_id"]))
    sizes, expected = {len(window) for window in items}, {}
    for d in documents:
        words, hit, found = re.findall(ITEM_WORD, lower(d["text"])), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if here := items.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= here
        expected[d["doc_id"]] = (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    assert expected[900_006][4]
    assert results(contamination_job, spark, folder, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_secrets_in_known_formats(spark, folder, documents):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    expected = {}
    for d in documents:
        text = d["text"] or ""
        kinds = {"assign": [m.span() for m in assign.finditer(text) if len(m[2]) >= 6],
                 "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]}
        spans = sorted((start, i, f"{kind}:{start}:{end}") for i, (kind, found) in enumerate(kinds.items()) for start, end in found)
        expected[d["doc_id"]] = (*map(len, kinds.values()), sha(",".join(s[2] for s in spans)))
    assert expected[900_005][:3] == (1, 1, 2)
    assert results(secrets_job, spark, folder, "n_assign", "n_access", "n_hex", "base_sha256") == expected


@pytest.mark.parametrize("job, threshold", [(toxicity_job, 0.5), (quality_job, 0.3)])
def test_scores_of_every_document(spark, folder, documents, job, threshold):
    found = results(job, spark, folder, "held_out", "score", "predicted")
    assert set(found) == {d["doc_id"] for d in documents}
    for doc_id, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= threshold)


def test_mix_of_sources(spark, folder, documents):
    size = {d["doc_id"]: len(re.findall(WORD, d["text"] or "")) for d in documents}
    of_source = Counter()
    for d in documents:
        of_source[d["source"]] += size[d["doc_id"]]
    order = sorted(of_source, key=lambda s: (s is None, s or ""))
    weight = {source: (3, 1, 2)[i % 3] for i, source in enumerate(order)}
    target, free = {}, set(order)
    while True:
        left = 1.5 * sum(of_source.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 2 * of_source[s]}
        if not full:
            break
        target |= {s: 2 * of_source[s] for s in full}
        free -= full
    target |= share
    found = results(mixing_job, spark, folder, "size", "source_size", "target", "taken")
    taken = Counter()
    for d in documents:
        words, in_source, wanted, took = found[d["doc_id"]]
        assert (words, in_source) == (size[d["doc_id"]], of_source[d["source"]])
        assert wanted == pytest.approx(target[d["source"]]) and 0 <= took <= 2 * words
        taken[d["source"]] += took
    largest = max(size.values())
    assert all(abs(taken[s] - target[s]) <= 2 * largest for s in order)
