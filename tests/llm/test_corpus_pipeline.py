"""Every stage of the corpus pipeline on small and odd tables, and all of them in a row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from qamerge.session import table_path

STAGES = dict(corpus_pipeline.STAGES)
FILTERS = [name for name, _ in corpus_pipeline.STAGES[:-1]]


@pytest.fixture(scope="module")
def documents(spark, sf0001):
    return spark.read.parquet(table_path(sf0001, "documents"))


def with_texts(documents, texts: dict):
    """A row for each id and text, shaped like ``documents``; all other columns are null."""
    spark = documents.sparkSession
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    return spark.createDataFrame([tuple(row.get(c) for c in documents.columns) for row in rows], documents.schema)


@pytest.mark.parametrize("name", STAGES)
def test_a_stage_takes_an_empty_table(spark, sf0001, documents, name):
    assert STAGES[name](spark, documents.limit(0), sf0001).collect() == []


@pytest.mark.parametrize("name", FILTERS)
def test_a_filter_keeps_rows_without_text_and_all_columns(spark, sf0001, documents, name):
    odd = with_texts(documents, {-1: None, -2: "", -3: " \n", None: None})
    docs = documents.unionByName(odd)
    for clash in ("found", "doc", "node", "text_hash", "first"):
        docs = docs.withColumn(clash, F.lit(7))
    kept = STAGES[name](spark, docs, sf0001)
    assert kept.columns == docs.columns
    ids = [row.doc_id for row in kept.where("doc_id is null or doc_id < 0").select("doc_id").collect()]
    assert sorted(ids, key=str) == [-1, -2, -3, None]


def test_one_near_copy_stays(spark, sf0001, documents):
    words = [f"word{i}" for i in range(200)]
    texts = {5: " ".join(words), 3: " ".join([*words[:-1], "end"]), 9: " ".join(words), 4: " ".join(reversed(words))}
    kept = STAGES["near copies"](spark, with_texts(documents, texts), sf0001)
    assert sorted(row.doc_id for row in kept.collect()) == [3, 4]


def test_documents_with_benchmark_passages_go(spark, sf0001, documents):
    passage = spark.read.parquet(table_path(sf0001, "benchmark")).where("length(text) > 80").first().text
    texts = {1: f"some words before {passage} and after", 2: "some words before and after"}
    kept = STAGES["benchmark text"](spark, with_texts(documents, texts), sf0001)
    assert [row.doc_id for row in kept.collect()] == [2]


def test_secrets_are_masked_and_their_documents_stay(spark, sf0001, documents):
    # The password is made up for this test.
    made_up = with_texts(documents, {-1: "before password = hunter22hunter after"})
    kept = STAGES["secrets"](spark, documents.unionByName(made_up), sf0001)
    assert kept.count() == documents.count() + 1
    text = kept.where("doc_id = -1").first().text
    assert "hunter22" not in text and text.startswith("before ") and text.endswith(" after")


def test_the_whole_chain(spark, sf0001, documents):
    mixed = corpus_pipeline.run(spark, sf0001).toPandas()
    assert mixed.doc_id.is_unique and set(mixed.doc_id) <= {row.doc_id for row in documents.select("doc_id").collect()}
    assert len(mixed) > documents.count() / 2
    assert (mixed["taken"] <= 2 * mixed["size"]).all()
