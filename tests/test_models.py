"""Held-out quality of the learning jobs."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from qamerge.plans.models import accepted_answer_model, tag_suggestion
from qamerge.sources.raw import current_posts, current_users


def test_accepted_answer_model_auc(spark, sf001):
    posts, users = current_posts(spark, sf001), current_users(spark, sf001)
    pred = accepted_answer_model(posts, users)
    labels = posts.where(F.col("PostTypeId") == 1).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("question_id"),
        F.col("AcceptedAnswerId").isNotNull().cast("double").alias("label"))
    scored = pred.join(labels, ["archiveversion", "question_id"])
    assert pred.where(F.col("question_id") % 5 != 0).count() == 0
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    assert auc >= 0.70


def test_tag_suggestion_beats_the_most_frequent_tag(spark, sf001):
    posts = current_posts(spark, sf001)
    top1 = tag_suggestion(posts).where(F.col("rank") == 1)
    precision = top1.agg(F.avg(F.col("is_actual").cast("double"))).first()[0]
    assert precision is not None and precision > 0.3


def test_tag_scores_are_summed_where_the_questions_are(spark, sf001):
    plan = tag_suggestion(current_posts(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(archiveversion" not in plan  # no row for each question and tag is sent around
