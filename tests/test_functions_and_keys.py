"""Column helpers, dense ids and reference remapping on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from qamerge.functions import clean_tag_set, hours_between, raw_tag_tokens, round_half_away, tag_token_count, text_preview
from qamerge.operators.keys import dense_ids, remap_reference


def test_tag_tokens_keep_empty_and_repeated_tokens(spark):
    df = spark.createDataFrame([("|a||a| |",), ("",), (None,), ("||",), ("|PostgreSQL|postgresql|",)], "t string")
    rows = df.select(raw_tag_tokens("t").alias("raw"), tag_token_count("t").alias("n"),
                     clean_tag_set("t").alias("clean")).collect()
    assert [r.raw for r in rows] == [["a", "", "a", " "], None, None, None, ["PostgreSQL", "postgresql"]]
    assert [r.n for r in rows] == [4, 0, 0, 0, 2]
    assert [r.clean for r in rows] == [["a"], None, None, None, ["PostgreSQL", "postgresql"]]


def test_preview_counts_code_points(spark):
    body = "é" * 100
    df = spark.createDataFrame([(body,), (body + "😀",), (None,)], "b string")
    got = [r.p for r in df.select(text_preview("b").alias("p")).collect()]
    assert got == [body, body + "...", None]


def test_hours_are_wall_clock_whatever_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2020, 3, 8, 1, 30), dt.datetime(2020, 3, 8, 3, 45))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert df.select(hours_between("a", "b")).first()[0] == 2.25
        assert df.select(hours_between("b", "a")).first()[0] == -2.25
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 2)).collect()] == [1.01, -1.01, 2.68, 0.13]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    rows = [(a, i) for a in (2, 1, 3) for i in (-1, 7, 3, 10**12, 5)]
    df = spark.createDataFrame(rows, "archiveversion smallint, originalid bigint")
    expected = [(a, i, n + 1) for n, (a, i) in enumerate(sorted(rows))]
    for parts in (1, 3, 7):
        got = sorted(tuple(r) for r in dense_ids(df.repartition(parts), ["archiveversion", "originalid"],
                                                 num_partitions=parts).collect())
        assert got == expected
    started = dense_ids(df, ["archiveversion", "originalid"], start=101).agg(F.min("id"), F.max("id")).first()
    assert tuple(started) == (101, 115)


def test_remap_nulls_orphans_and_archives(spark):
    km = spark.createDataFrame([(1, 5, 100), (2, 5, 200)], "archiveversion smallint, originalid bigint, id bigint")
    rows = spark.createDataFrame([(1, 1, 5), (2, 2, 5), (3, 1, None), (4, 1, 6), (5, 3, 5)],
                                 "id bigint, archiveversion smallint, ref bigint")
    null_mode = {r.id: r.ref for r in remap_reference(rows, km, "ref", salt_col="id").collect()}
    assert null_mode == {1: 100, 2: 200, 3: None, 4: None, 5: None}
    keep_mode = {r.id: r.ref for r in remap_reference(rows, km, "ref", salt_col="id", on_missing="keep").collect()}
    assert keep_mode == {1: 100, 2: 200, 3: None, 4: 6, 5: 5}
