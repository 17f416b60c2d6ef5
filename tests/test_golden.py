"""The hand-worked archives: ids, remaps, tag pairs and both headline reports."""

from __future__ import annotations

from golden import MERGED_POSTS, POSTS, posts_df, users_df
from pyspark.sql import functions as F

from qamerge.model import POSTS as POSTS_SPEC
from qamerge.operators.keys import key_map
from qamerge.plans.migrate import final_columns, merged_rows
from qamerge.plans.tag_pairs import lowest_scored_accepted_answers, tag_cooccurrence, tag_pair_reputation


def test_user_ids_follow_archive_then_original_id(spark):
    km = key_map(users_df(spark)).orderBy("id").collect()
    assert [(r.archiveversion, r.originalid, r.id) for r in km] == [
        (1, -1, 1), (1, 1, 2), (2, -1, 3), (2, 1, 4), (2, 2, 5), (2, 5, 6)]


def test_posts_remap_every_reference_within_its_archive(spark):
    posts = posts_df(spark)
    maps = {"users": key_map(users_df(spark)), "posts": key_map(posts)}
    merged = final_columns(POSTS_SPEC, merged_rows(POSTS_SPEC, posts, maps["posts"], maps))
    got = {(r.archiveversion, r.originalid): (r.id, r.owneruserid, r.parentid, r.acceptedanswerid)
           for r in merged.collect()}
    expected = {(p[0], p[1]): m for p, m in zip(POSTS, MERGED_POSTS)}
    assert got == expected


def test_keep_mode_leaves_the_stale_accepted_answer(spark):
    posts = posts_df(spark)
    maps = {"users": key_map(users_df(spark)), "posts": key_map(posts)}
    merged = merged_rows(POSTS_SPEC, posts, maps["posts"], maps, self_missing="keep")
    row = merged.where((F.col("archiveversion") == 2) & (F.col("originalid") == 40)).first()
    assert row.acceptedanswerid == 7  # a stale id that now names an unrelated post


def test_tag_cooccurrence(spark):
    got = [tuple(r) for r in tag_cooccurrence(posts_df(spark)).collect()]
    assert got == [("postgresql", "index", 3), ("postgresql", "json", 2)]


def test_tag_pair_reputation_weighted_by_tag_rows(spark):
    got = [tuple(r)[1:] for r in tag_pair_reputation(posts_df(spark), users_df(spark)).collect()]
    assert got == [("json", 5, 3.6, 6.0, 380.0, 300.0, -1.0), ("index", 5, 4.4, 6.0, 220.0, 300.0, 1.0)]


def test_tag_pair_reputation_counting_each_question_once(spark):
    got = [tuple(r)[1:] for r in tag_pair_reputation(posts_df(spark), users_df(spark), weighting="question",
                                                     min_count=2).collect()]
    assert got == [("json", 2, 3.0, 3.0, 400.0, 400.0, -1.0), ("index", 2, 4.0, 4.0, 200.0, 200.0, 1.0)]


def test_lowest_scored_accepted_answers(spark):
    got = [(r.answer_id, r.score, r.user_name, r.reputation, r.question_id)
           for r in lowest_scored_accepted_answers(posts_df(spark), users_df(spark)).collect()]
    # Raw ids; answer 31 has no owner row and drops out.
    assert got == [(11, -2, "Bob", 300, 10), (21, 0, "Cy", 500, 20), (2, 5, "Ann", 100, 1)]
