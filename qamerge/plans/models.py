"""Learning jobs: will a question get an accepted answer, and which tags fit a question.

Both are trained and scored with Spark: features are built with joins and
aggregations keyed by question, the classifier is Spark ML's distributed
logistic regression, and tag suggestion is a word-tag association model
learned from counts.  Questions whose Id is divisible by 5 are held out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.functions import clean_tag_set, hours_between
from qamerge.session import shared_dir
from qamerge.sources.raw import current_posts, current_users

QKEY = ["archiveversion", "question_id"]


def _log1p(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))


def question_features(posts: DataFrame, users: DataFrame) -> DataFrame:
    """One feature row per question from the question, its asker and the answers present.

    The accepted-answer id is never used.
    """
    q = posts.where(F.col("PostTypeId") == 1).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("question_id"),
        F.col("AcceptedAnswerId").isNotNull().cast("double").alias("label"),
        F.col("OwnerUserId").alias("asker"), F.col("CreationDate").alias("q_date"),
        _log1p(F.col("Score") + 20).alias("score"), _log1p(F.col("ViewCount")).alias("views"),
        _log1p(F.col("AnswerCount")).alias("answer_count"), _log1p(F.col("CommentCount")).alias("comment_count"),
        _log1p(F.col("FavoriteCount")).alias("favorites"),
        _log1p(F.char_length("Body")).alias("body_len"), _log1p(F.char_length("Title")).alias("title_len"),
        F.coalesce(F.size(clean_tag_set("Tags")), F.lit(0)).cast("double").alias("tags"),
        F.coalesce(F.col("Body").contains("<code>"), F.lit(False)).cast("double").alias("has_code"),
        F.col("ClosedDate").isNotNull().cast("double").alias("closed"),
        F.col("CommunityOwnedDate").isNotNull().cast("double").alias("community"))
    a = (posts.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
         .groupBy(F.col("ArchiveVersion").alias("archiveversion"), F.col("ParentId").alias("question_id"))
         .agg(F.count(F.lit(1)).alias("n_answers"), F.max("Score").alias("best_answer"),
              F.sum("Score").alias("answer_score"), F.min("CreationDate").alias("first_answer"),
              F.count_distinct("OwnerUserId").alias("responders")))
    u = users.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("asker"),
                     _log1p("Reputation").alias("asker_rep"), _log1p("Views").alias("asker_views"),
                     F.col("CreationDate").alias("asker_since"))
    f = q.join(a, QKEY, "left").join(u, ["archiveversion", "asker"], "left")
    return f.select(
        *QKEY, "label", "score", "views", "answer_count", "comment_count", "favorites", "body_len", "title_len",
        "tags", "has_code", "closed", "community",
        _log1p("n_answers").alias("answers_present"), (F.coalesce("n_answers", F.lit(0)) > 0).cast("double")
        .alias("any_answer"),
        F.coalesce(F.col("best_answer"), F.lit(0)).cast("double").alias("best_answer"),
        F.coalesce(F.col("answer_score"), F.lit(0)).cast("double").alias("answer_score"),
        _log1p(F.col("responders")).alias("responders"),
        _log1p(F.greatest(hours_between("q_date", "first_answer"), F.lit(0.0))).alias("first_answer_hours"),
        F.coalesce(F.col("asker_rep"), F.lit(0.0)).alias("asker_rep"),
        F.coalesce(F.col("asker_views"), F.lit(0.0)).alias("asker_views"),
        F.col("asker").isNotNull().cast("double").alias("has_asker"),
        _log1p(hours_between("asker_since", "q_date") / 24).alias("asker_age_days"))


FEATURES = ["score", "views", "answer_count", "comment_count", "favorites", "body_len", "title_len", "tags",
            "has_code", "closed", "community", "answers_present", "any_answer", "best_answer", "answer_score",
            "responders", "first_answer_hours", "asker_rep", "asker_views", "has_asker", "asker_age_days"]


def held_out(df: DataFrame) -> F.Column:
    return F.col("question_id") % 5 == 0


def accepted_answer_model(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Train on questions with Id not divisible by 5; probability of an accepted answer for the rest."""
    feats = question_features(posts, users).fillna(0.0, FEATURES)
    train, test = feats.where(~held_out(feats)), feats.where(held_out(feats))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(*QKEY, vector_to_array("probability")[1].alias("probability"))


BLOCK = 5000  # questions scored together

# Words of any script and length, with inner dots and hyphens and closing signs: "c", "c++", "node.js".
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+(?:[.\-][\p{L}\p{M}\p{N}_]+)*[+#]*"


def question_words(posts: DataFrame) -> DataFrame:
    """(archiveversion, question_id, tags, words): the tags of each question, and the distinct lower-case
    words of its title and whole body (HTML tags removed)."""
    text = F.lower(F.concat_ws(" ", F.col("Title"), F.regexp_replace(F.coalesce("Body", F.lit("")), "<[^>]*>", " ")))
    return (posts.where(F.col("PostTypeId") == 1)
            .select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("question_id"),
                    F.coalesce(clean_tag_set("Tags"), F.expr("cast(array() as array<string>)")).alias("tags"),
                    F.array_distinct(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)).alias("words")))


def _best_tags(questions: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """The ``k`` tags of each question with the highest score: archiveversion, question_id, rank, tag, score, is_actual.

    Questions are scored in blocks.  A block fetches the weights of each of
    its words once, however many of its questions have the word.
    """
    blocks = -(-questions.count() // BLOCK) or 1
    questions = questions.withColumn("block", F.pmod(F.xxhash64(*QKEY), F.lit(blocks)))
    fetched = (questions.select(F.col("block").alias("for_block"), F.explode("words").alias("word")).distinct()
               .join(weights, "word"))

    def score(asked: pa.Table, known: pa.Table) -> pa.Table:
        rows = []
        if len(asked) and len(known):
            tags, tag = np.unique(known["tag"].to_numpy(), return_inverse=True)
            prior = np.zeros(len(tags))
            prior[tag] = known["prior"].to_numpy()
            order = np.argsort(word := known["word"].to_numpy(), kind="stable")
            tag, w = tag[order], known["w"].to_numpy()[order]
            names, start = np.unique(word[order], return_index=True)
            span = dict(zip(names, zip(start, [*start[1:], len(order)])))
            for archive, question, actual, words in zip(*(asked[c].to_pylist() for c in (*QKEY, "tags", "words"))):
                found = [slice(*span[x]) for x in words if x in span]
                if found:
                    linked = np.concatenate([tag[x] for x in found])
                    evidence = np.bincount(linked, np.concatenate([w[x] for x in found]), len(tags))
                    some = np.flatnonzero(evidence)
                    value = evidence[some] / len(words) + prior[some]
                    for rank, i in enumerate(np.lexsort((some, -value))[:k], 1):
                        name = tags[some[i]]
                        rows.append((archive, question, rank, name, float(value[i]), name in actual))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, (
            pa.int16(), pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.bool_()))],
            names=[*QKEY, "rank", "tag", "score", "is_actual"])

    return questions.groupBy("block").cogroup(fetched.groupBy("for_block")).applyInArrow(
        score, "archiveversion smallint, question_id long, rank int, tag string, score double, is_actual boolean")


def tag_suggestion(posts: DataFrame, k: int = 5) -> DataFrame:
    """Suggest ``k`` tags per held-out question from the words of its title and body.

    Training counts, over tagged training questions, how often each word
    occurs with each tag.  A (word, tag) pair scores its pointwise mutual
    information where positive, discounted by n / (n + 1) for a pair seen n
    times.  A question's tag score is the tag's log prior frequency plus the mean over
    its words; the top ``k`` are returned with whether the question actually
    carries the tag.
    """
    shared_dir(posts.sparkSession)
    questions = question_words(posts).checkpoint()
    train = questions.where(~held_out(questions) & (F.size("tags") > 0))
    n = train.count()
    count = F.count(F.lit(1))
    tag_n = train.select(F.explode("tags").alias("tag")).groupBy("tag").agg(count.alias("tag_n"))
    word_n = train.select(F.explode("words").alias("word")).groupBy("word").agg(count.alias("word_n"))
    pair_n = (train.select("tags", F.explode("words").alias("word")).select("word", F.explode("tags").alias("tag"))
              .groupBy("word", "tag").agg(count.alias("pair_n")))
    weights = (pair_n.join(word_n, "word").join(tag_n, "tag")
               .select("word", "tag", (F.log(F.col("pair_n") * F.lit(n) / (F.col("word_n") * F.col("tag_n")))
                                       * F.col("pair_n") / (F.col("pair_n") + 1)).alias("w"),
                       F.log(F.col("tag_n") / F.lit(n)).alias("prior"))
               .where(F.col("w") > 0))
    return _best_tags(questions.where(held_out(questions)), weights, k)


def accepted_answer_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return accepted_answer_model(current_posts(spark, sf_dir), current_users(spark, sf_dir))


def tag_suggestion_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tag_suggestion(current_posts(spark, sf_dir))
