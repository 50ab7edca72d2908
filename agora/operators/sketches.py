"""Estimates with stated error bounds, computed in one pass with mergeable sketches.

Distinct counts use HyperLogLog sketches, which stay a few bytes for small groups
and are exact there, and quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are partial
aggregates, so every task summarizes its own rows and only the small
summaries cross the network, however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.operators.metrics import _users, author_karma_parts
from agora.sources.tables import ForumTables

# 2^14 registers at most give a relative standard deviation of 0.8%.
LOG_REGISTERS = 14
# Accuracy of the quantile summary: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(LOG_REGISTERS)))


def approx_distinct_likers(t: ForumTables) -> DataFrame:
    """Estimated number of distinct likers per liked question id."""
    return (
        t.questions_like.where(F.col("question_id").isNotNull())
        .groupBy("question_id")
        .agg(_distinct("user_id").alias("n"))
        .select("question_id", F.greatest(F.col("n"), F.lit(1)).cast("double").alias("est_likers"))
    )


def approx_like_count_quantiles(t: ForumTables) -> DataFrame:
    """Quantiles of the number of stored likes per liked question id."""
    per_question = t.questions_like.groupBy("question_id").agg(F.count(F.lit(1)).alias("c"))
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    summary = per_question.agg(
        F.percentile_approx("c", probs, QUANTILE_ACCURACY).alias("v")
    )
    return summary.select(
        F.posexplode(F.arrays_zip(probs.alias("quantile"), F.col("v").alias("value")))
    ).select(
        F.col("col.quantile").cast("double").alias("quantile"),
        F.col("col.value").cast("long").alias("value"),
    )


def approx_heavy_liked_questions(t: ForumTables, min_share: float = 0.01) -> DataFrame:
    """Questions holding at least ``min_share`` of all stored likes, with their share.

    Counts per question are exact partial aggregates; only the total, one
    number, is read back to fix the threshold.
    """
    likes = t.questions_like
    total = likes.agg(F.count(F.lit(1))).first()[0]
    if not total:
        return likes.sparkSession.createDataFrame([], "question_id bigint, est_share double")
    counts = likes.groupBy("question_id").agg(F.count(F.lit(1)).alias("c"))
    return counts.where(F.col("c") >= F.lit(min_share * total)).select(
        "question_id", (F.col("c") / F.lit(float(total))).alias("est_share")
    )


def approx_distinct_title_karma(t: ForumTables) -> DataFrame:
    """Karma with the distinct-title count estimated; the likes received are exact."""
    likes = author_karma_parts(t).select("author", "likes_received")
    titles = t.questions.groupBy(F.col("associated_author").alias("author")).agg(
        _distinct("title").alias("est_titles")
    )
    users = _users(t)
    parts = likes.join(titles, "author")
    return users.join(parts, users["user_id"] == parts["author"], "left").select(
        "user_id",
        F.try_divide(
            F.col("likes_received").cast("double"), F.col("est_titles").cast("double")
        ).alias("est_karma"),
    )
