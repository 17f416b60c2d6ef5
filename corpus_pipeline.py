"""Turn a table of documents into a training mix, stage by stage.

``run(spark, folder)`` applies all stages to the ``documents`` table of a
folder.  Each stage takes (spark, docs, folder) and works on what the one
before it kept; its result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.llm.contamination import find_benchmark_text
from qamerge.llm.mixing import balanced_mix
from qamerge.llm.near_duplicates import near_duplicates
from qamerge.llm.secret_scan import count_pairs, log_ratios, redact, scan_secrets
from qamerge.llm.text import ROW, row_name
from qamerge.llm.toxicity import score_toxicity, train_toxicity
from qamerge.session import new_run_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = train_toxicity(docs, spark.read.parquet(table_path(folder, "labels")))
    return score_toxicity(docs, model).where("found < 0.5").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the least id; exact repeats of its row go too."""
    firsts = near_duplicates(docs).where("first").select(*ROW)
    named = docs.select("*", *(c.alias(f"_{key}") for key, c in zip(ROW, row_name(), strict=True)))
    kept = named.join(firsts, [named[f"_{key}"] == firsts[key] for key in ROW], "left_semi")
    return kept.dropDuplicates([f"_{key}" for key in ROW]).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    found = find_benchmark_text(docs, spark.read.parquet(table_path(folder, "benchmark")))
    return found.where(F.size("found.hits") == 0).select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    text = redact(F.col("doc.text"), F.col("found"))
    found = scan_secrets(docs, log_ratios(count_pairs(docs)))
    return found.select(*(text.alias(c) if c == "text" else
                          F.char_length(text).cast("long").alias(c) if c == "n_chars" else F.col("doc")[c].alias(c)
                          for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words the mix takes of each document."""
    return balanced_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    out = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
