"""Migration runs: reruns replace output, restarts finish like one run, validation finds nothing."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from qamerge.model import POSTS
from qamerge.plans.migrate import LOAD_ORDER, build_key_maps, load_one, load_table, migrate
from qamerge.plans.profiles import merge_profiles
from qamerge.plans.upsert import merge_posts, read_merged_posts
from qamerge.sources.published import publication, publish, read_published, withdraw, write_attempt
from qamerge.sources.raw import read_raw


def _snapshot(spark, out):
    return {key: sorted(tuple(r) for r in read_published(spark, out, key).collect()) for key in LOAD_ORDER}


def test_rerun_and_restart_give_the_tables_of_one_run(spark, sf0001):
    first = tempfile.mkdtemp(prefix="qamerge-mig-")
    report = {r.table_name: r for r in migrate(spark, sf0001, first).collect()}
    assert all(r.status == "ok" for r in report.values())
    assert report["users"].rows_read == read_raw(spark, sf0001, "qa_users").count()
    once = _snapshot(spark, first)
    migrate(spark, sf0001, first)  # a rerun replaces, never duplicates
    assert _snapshot(spark, first) == once

    stopped = tempfile.mkdtemp(prefix="qamerge-stop-")
    migrate(spark, sf0001, stopped)
    # Simulate a stop in the middle of a later write: an unpublished, partial attempt.
    partial = read_published(spark, stopped, "votes").limit(3)
    write_attempt(partial, stopped, "votes")
    resumed = {r.table_name: r for r in migrate(spark, sf0001, stopped, resume=True).collect()}
    assert _snapshot(spark, stopped) == once
    assert {k: (r.rows_written, r.orphan_references) for k, r in resumed.items()} == \
        {k: (r.rows_written, r.orphan_references) for k, r in report.items()}

    violations = read_published(spark, first, "validation_report")
    fk = violations.where(F.col("check_kind") == "foreign_key").agg(F.sum("violations")).first()[0]
    pk = violations.where(F.col("check_kind") == "primary_key").agg(F.sum("violations")).first()[0]
    assert fk == 0 and pk == 0
    assert publication(spark, first, "keymap_posts") is not None


def test_a_grown_export_loads_into_the_same_folder(spark, sf0001):
    part, out = tempfile.mkdtemp(prefix="qamerge-part-"), tempfile.mkdtemp(prefix="qamerge-grown-")
    for table in ("qa_users", "qa_posts"):
        read_raw(spark, sf0001, table).where("ArchiveVersion = 1").write.parquet(f"{part}/{table}.parquet")
    keys = lambda folder: read_raw(spark, folder, "qa_users").select("ArchiveVersion", "Id").distinct().count()
    assert load_one(spark, part, "users", out).count() == keys(part)
    assert load_one(spark, sf0001, "users", out).count() == keys(sf0001) > keys(part)


def test_merging_posts_never_goes_back(spark, tmp_path):
    """Made-up posts: an older, an equal, a newer and a new one, whose parent is new as well."""
    out, folder = str(tmp_path / "merged"), str(tmp_path / "raw")
    schema = "Id long, ArchiveVersion smallint, PostTypeId smallint, Score int, LastActivityDate timestamp_ntz, ParentId long, OwnerUserId long"
    day = lambda d: datetime(2020, 1, d)

    def posts(rows):
        frame = spark.createDataFrame(rows, schema)
        missing = [c for c in POSTS.xml_fields if c.name not in frame.columns]
        return frame.select("*", *[F.lit(None).cast(c.spark_type()).alias(c.name) for c in missing])

    stored = posts([(5, 1, 1, 3, day(5), None, 9), (6, 1, 2, 3, day(5), 5, 8), (7, 1, 2, 0, None, 5, None)])
    stored.write.parquet(f"{folder}/qa_posts.parquet")
    spark.createDataFrame([(9, 1)], "Id long, ArchiveVersion smallint").write.parquet(f"{folder}/qa_users.parquet")
    load_table(spark, folder, out, "posts", build_key_maps(spark, folder, out))
    incoming = posts([(5, 1, 1, 9, day(1), None, None), (6, 1, 2, 3, day(5), 5, 9), (7, 1, 2, 1, day(2), 3, 9), (3, 1, 1, 4, day(2), 77, 9),
                      (3, 1, 1, 2, day(1), None, 9)])
    assert sorted(map(tuple, merge_posts(spark, incoming, out).collect())) == [(1, 3, "inserted"), (1, 7, "updated")]
    table = lambda: sorted((r.id, r.originalid, r.score, r.parentid, r.owneruserid) for r in read_merged_posts(spark, out).collect())
    assert table() == [(1, 5, 3, None, 1), (2, 6, 3, 1, None), (3, 7, 1, 4, 1), (4, 3, 4, None, 1)]
    before = publication(spark, out, "posts"), publication(spark, out, "keymap_posts")
    assert merge_posts(spark, incoming, out).count() == 0
    assert (publication(spark, out, "posts"), publication(spark, out, "keymap_posts")) == before


def test_orphans_are_reported_per_column_and_failed_tables_withdrawn(spark, sf0001, tmp_path):
    out, folder = str(tmp_path / "out"), str(tmp_path / "raw")
    comments = read_raw(spark, sf0001, "qa_comments").limit(50)
    comments.withColumn("PostId", F.lit(-5).cast("long")).write.parquet(f"{folder}/qa_comments.parquet")
    for table in ("qa_users", "qa_posts"):
        read_raw(spark, sf0001, table).write.parquet(f"{folder}/{table}.parquet")
    load_one(spark, folder, "comments", out)
    report = {(r.table_name, r.column_name): (r.required, r.orphans) for r in read_published(spark, out, "orphan_report").collect()}
    assert report["comments", "postid"] == (True, read_published(spark, out, "comments").count())
    withdraw(spark, out, "comments")
    assert publication(spark, out, "comments") is None


def test_merging_people_loses_no_row_and_is_stable(spark, tmp_path):
    """Made-up users: account 7 on two sites, a tie on account 8, the system user and one without an account."""
    merged, people, again = (str(tmp_path / name) for name in ("merged", "people", "again"))
    user = "id long, archiveversion smallint, reputation int, displayname string, accountid long"
    publish(spark.createDataFrame([(1, 1, 5, "a", 7), (2, 2, 9, "b", 7), (3, 1, 4, "c", 8), (4, 2, 4, "d", 8), (5, 1, 1, "e", -1),
                                   (6, 2, 1, "f", -1), (7, 2, None, None, None)], user), merged, "users")
    publish(spark.createDataFrame([(1, 1, 4), (2, None, 1), (3, 6, None)], "id long, owneruserid long, lasteditoruserid long"), merged, "posts")
    for table in ("comments", "badges", "votes", "posthistory"):
        publish(spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, 7)], "id long, userid long"), merged, table)
    first = sorted(map(tuple, merge_profiles(spark, merged, people).collect()))
    assert first == [(2, "b", 2, [1, 2], 14, 1, 2, 2, 2, 2), (3, "c", 2, [1, 2], 8, 0, 0, 0, 0, 0), (5, "e", 1, [1], 1, 0, 0, 0, 0, 0),
                     (6, "f", 1, [2], 1, 1, 0, 0, 0, 0), (7, None, 1, [2], None, 0, 1, 1, 1, 1)]
    rows = lambda folder, table: sorted(map(tuple, read_published(spark, folder, table).collect()))
    assert rows(people, "posts") == [(1, 2, 3), (2, None, 2), (3, 6, None)]
    assert rows(people, "person_ids") == [(1, 2), (2, 2), (3, 3), (4, 3), (5, 5), (6, 6), (7, 7)]
    assert sorted(map(tuple, merge_profiles(spark, people, again).collect())) == first
    assert all(rows(again, table) == rows(people, table) for table in ("posts", "comments", "badges", "votes", "posthistory"))
