"""Plan shape: pushed filters, pruned columns, no nested loops and no Python in the hot path."""

from __future__ import annotations

import re

from qamerge.plans import activity, quality, tag_pairs, tag_stats


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _explained(df) -> str:
    """The formatted plan, with every scan's filters and columns."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_question_filters_reach_the_scan(spark, sf001):
    for job in (tag_pairs.tag_pair_reputation_job, tag_pairs.lowest_scored_accepted_answers_job):
        df = job(spark, sf001)
        assert "NestedLoop" not in _plan(df) and "CartesianProduct" not in _plan(df)
        filters = re.findall(r"PushedFilters: (.*)", _explained(df))
        assert any("EqualTo(PostTypeId,1)" in f and "IsNotNull(AcceptedAnswerId)" in f
                   and "StringContains(Tags,|postgresql|)" in f for f in filters)


def test_bodies_are_read_once_and_only_for_previews(spark, sf001):
    schemas = lambda job: re.findall(r"ReadSchema: (.*)", _explained(job(spark, sf001)))
    assert sum("Body" in s for s in schemas(tag_pairs.tag_pair_reputation_job)) == 0
    q2 = tag_pairs.lowest_scored_accepted_answers_job
    assert sum("Body" in s for s in schemas(q2)) == 1
    assert "TakeOrderedAndProject" in _plan(q2(spark, sf001))


def test_no_python_evaluation_in_the_analytics(spark, sf001):
    jobs = [tag_pairs.tag_pair_reputation_job, tag_stats.tag_pair_counts_job, activity.sessionize_user_activity_job,
            quality.check_foreign_keys, activity.user_activity_summary_job]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_foreign_key_check_drops_copies_only_from_what_it_finds(spark, sf001):
    plan = quality.check_foreign_keys(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1
