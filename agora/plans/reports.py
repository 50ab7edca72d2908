"""Runnable batch jobs: each reads a dataset folder and returns one report.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
forum tables as ``<name>.parquet``, plus optional parameters with defaults
that make it a useful stand-alone report (the hot question, a prolific
author, a top-10 list).  Jobs return lazy DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import (
    activity,
    graph,
    insert_log,
    integrity,
    lookups,
    metrics,
    names,
    neighbors,
    relations,
    similarity,
    sketches,
    threads,
    timing,
)
from agora.plans import importer
from agora.sources.tables import load_tables, read_insert_log

# Parameters used when a job is run without arguments.
DEFAULT_QUESTION = 7
DEFAULT_USER = 11
DEFAULT_REPLY = 32
DEFAULT_LIKE = 7
DEFAULT_FOLLOW = 7
DEFAULT_NAME = ("Дота", "Dellenañlis")
DEFAULT_TOP_N = 10
DEFAULT_LIKE_BATCH = 7
DEFAULT_SINCE = "2026-01-01"


def load_forum_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored in each forum table, read under the declared schemas, which every file must have."""
    return integrity.table_row_counts(load_tables(spark, root))


def user_by_id(spark: SparkSession, root: str, k: int | None = DEFAULT_USER) -> DataFrame:
    return lookups.user_by_id(load_tables(spark, root), k)


def question_by_id(spark: SparkSession, root: str, k: int | None = DEFAULT_QUESTION) -> DataFrame:
    return lookups.question_by_id(load_tables(spark, root), k)


def reply_by_id(spark: SparkSession, root: str, k: int | None = DEFAULT_REPLY) -> DataFrame:
    return lookups.reply_by_id(load_tables(spark, root), k)


def like_by_id(spark: SparkSession, root: str, k: int | None = DEFAULT_LIKE) -> DataFrame:
    return lookups.like_by_id(load_tables(spark, root), k)


def follow_by_id(spark: SparkSession, root: str, k: int | None = DEFAULT_FOLLOW) -> DataFrame:
    return lookups.follow_by_id(load_tables(spark, root), k)


def users_by_name(
    spark: SparkSession, root: str, fname: str | None = DEFAULT_NAME[0],
    lname: str | None = DEFAULT_NAME[1],
) -> DataFrame:
    return lookups.users_by_name(load_tables(spark, root), fname, lname)


def questions_by_author(spark: SparkSession, root: str, k: int | None = DEFAULT_USER) -> DataFrame:
    return lookups.questions_by_author(load_tables(spark, root), k)


def replies_by_user(spark: SparkSession, root: str, k: int | None = DEFAULT_USER) -> DataFrame:
    return lookups.replies_by_user(load_tables(spark, root), k)


def replies_by_question(
    spark: SparkSession, root: str, k: int | None = DEFAULT_QUESTION
) -> DataFrame:
    return lookups.replies_by_question(load_tables(spark, root), k)


def child_replies(spark: SparkSession, root: str, k: int | None = DEFAULT_REPLY) -> DataFrame:
    return lookups.child_replies(load_tables(spark, root), k)


def likers(spark: SparkSession, root: str) -> DataFrame:
    return relations.likers(load_tables(spark, root))


def liked_questions(spark: SparkSession, root: str) -> DataFrame:
    return relations.liked_questions(load_tables(spark, root))


def followers(spark: SparkSession, root: str) -> DataFrame:
    return relations.followers(load_tables(spark, root))


def followed_questions(spark: SparkSession, root: str) -> DataFrame:
    return relations.followed_questions(load_tables(spark, root))


def question_author(spark: SparkSession, root: str) -> DataFrame:
    return relations.question_author(load_tables(spark, root))


def reply_author(spark: SparkSession, root: str) -> DataFrame:
    return relations.reply_author(load_tables(spark, root))


def reply_question(spark: SparkSession, root: str) -> DataFrame:
    return relations.reply_question(load_tables(spark, root))


def reply_parent(spark: SparkSession, root: str) -> DataFrame:
    return relations.reply_parent(load_tables(spark, root))


def num_likes(spark: SparkSession, root: str) -> DataFrame:
    return metrics.num_likes(load_tables(spark, root))


def num_follows(spark: SparkSession, root: str) -> DataFrame:
    return metrics.num_follows(load_tables(spark, root))


def average_karma(spark: SparkSession, root: str) -> DataFrame:
    return metrics.average_karma(load_tables(spark, root))


def author_likes_received(spark: SparkSession, root: str) -> DataFrame:
    return metrics.author_likes_received(load_tables(spark, root))


def karma_inflation(spark: SparkSession, root: str) -> DataFrame:
    return metrics.karma_inflation(load_tables(spark, root))


def karma_leaderboard(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    return metrics.karma_leaderboard(load_tables(spark, root), n)


def most_liked(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    return metrics.most_liked(load_tables(spark, root), n)


def most_followed(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    return metrics.most_followed(load_tables(spark, root), n)


def most_replied_questions(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    return metrics.most_replied_questions(load_tables(spark, root), n)


def top_repliers(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    return metrics.top_repliers(load_tables(spark, root), n)


def top_question_per_author(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_question_per_author(load_tables(spark, root))


def question_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.question_summary(load_tables(spark, root))


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.user_summary(load_tables(spark, root))


def like_count_discrepancy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.like_count_discrepancy(load_tables(spark, root))


def unliked_questions(spark: SparkSession, root: str) -> DataFrame:
    return metrics.unliked_questions(load_tables(spark, root))


def users_without_questions(spark: SparkSession, root: str) -> DataFrame:
    return metrics.users_without_questions(load_tables(spark, root))


def self_likes(spark: SparkSession, root: str) -> DataFrame:
    return metrics.self_likes(load_tables(spark, root))


def like_follow_overlap(spark: SparkSession, root: str) -> DataFrame:
    return metrics.like_follow_overlap(load_tables(spark, root))


def repeated_likes(spark: SparkSession, root: str) -> DataFrame:
    return metrics.repeated_likes(load_tables(spark, root))


def repeated_follows(spark: SparkSession, root: str) -> DataFrame:
    return metrics.repeated_follows(load_tables(spark, root))


def shared_name_groups(spark: SparkSession, root: str) -> DataFrame:
    return metrics.shared_name_groups(load_tables(spark, root))


def reused_titles(spark: SparkSession, root: str) -> DataFrame:
    return metrics.reused_titles(load_tables(spark, root))


def cross_question_parents(spark: SparkSession, root: str) -> DataFrame:
    return metrics.cross_question_parents(load_tables(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_not_null(load_tables(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_primary_key(load_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(load_tables(spark, root))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return integrity.integrity_report(load_tables(spark, root))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return integrity.exact_duplicate_rows(load_tables(spark, root))


def reply_depth(spark: SparkSession, root: str) -> DataFrame:
    return threads.reply_depth(load_tables(spark, root))


def reply_ancestors(spark: SparkSession, root: str) -> DataFrame:
    return threads.reply_ancestors(load_tables(spark, root))


def reply_cycles(spark: SparkSession, root: str) -> DataFrame:
    return threads.reply_cycles(load_tables(spark, root))


def reply_descendant_counts(spark: SparkSession, root: str) -> DataFrame:
    return threads.reply_descendant_counts(load_tables(spark, root))


def question_thread_stats(spark: SparkSession, root: str) -> DataFrame:
    return threads.question_thread_stats(load_tables(spark, root))


def question_thread_view(
    spark: SparkSession, root: str, k: int | None = DEFAULT_QUESTION
) -> DataFrame:
    return threads.question_thread_view(load_tables(spark, root), k)


def duplicate_batch_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return insert_log.duplicate_batch_deliveries(read_insert_log(spark, root))


def late_batches(spark: SparkSession, root: str) -> DataFrame:
    return insert_log.late_batches(read_insert_log(spark, root))


def hourly_insert_counts(spark: SparkSession, root: str) -> DataFrame:
    return insert_log.hourly_insert_counts(read_insert_log(spark, root))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids the logged like rows take when appended after the stored likes."""
    t = load_tables(spark, root)
    return insert_log.assign_like_ids(t.questions_like, read_insert_log(spark, root))


def import_insert_batches(spark: SparkSession, root: str) -> DataFrame:
    return importer.import_insert_batches(spark, root)


def append_rows(spark: SparkSession, root: str, batch_id: int = DEFAULT_LIKE_BATCH) -> DataFrame:
    return importer.append_like_batch(spark, root, batch_id)


def co_liked_question_pairs(spark: SparkSession, root: str, m: int = 20) -> DataFrame:
    return similarity.co_liked_question_pairs(load_tables(spark, root).questions_like, m)


def approx_liker_similarity(spark: SparkSession, root: str) -> DataFrame:
    return similarity.similar_liker_sets(load_tables(spark, root).questions_like)


def near_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    return similarity.near_duplicate_titles(load_tables(spark, root).questions)


def approx_distinct_likers(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_likers(load_tables(spark, root))


def approx_like_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_like_count_quantiles(load_tables(spark, root))


def approx_heavy_liked_questions(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_heavy_liked_questions(load_tables(spark, root))


def approx_distinct_title_karma(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_title_karma(load_tables(spark, root))


def user_like_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.user_like_components(load_tables(spark, root))


def author_like_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return graph.author_like_pagerank(load_tables(spark, root))


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    return metrics.name_variants(load_tables(spark, root))


def unanswered_questions(spark: SparkSession, root: str) -> DataFrame:
    return metrics.unanswered_questions(load_tables(spark, root))


def question_thread_order(spark: SparkSession, root: str) -> DataFrame:
    return threads.question_thread_order(load_tables(spark, root))


def _times(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {clock: activity.read_times(spark, root, clock) for _, _, clock in activity.ACTIONS}


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_activity(load_tables(spark, root), _times(spark, root))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_retention(load_tables(spark, root), _times(spark, root))


def time_to_first_reply(spark: SparkSession, root: str) -> DataFrame:
    return activity.time_to_first_reply(load_tables(spark, root), _times(spark, root))


def user_visits(spark: SparkSession, root: str, gap: int = 30) -> DataFrame:
    return activity.user_visits(load_tables(spark, root), _times(spark, root), gap)


def follow_digest(spark: SparkSession, root: str, since: str = DEFAULT_SINCE) -> DataFrame:
    return activity.follow_digest(load_tables(spark, root), _times(spark, root), since)


def author_follow_graph_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.author_follow_components(load_tables(spark, root))


def likes_when_replied(spark: SparkSession, root: str) -> DataFrame:
    return timing.likes_when_replied(load_tables(spark, root), _times(spark, root))


def coordinated_likers(spark: SparkSession, root: str, minutes: int = 30, m: int = 2) -> DataFrame:
    return timing.coordinated_likers(load_tables(spark, root), _times(spark, root), minutes, m)


def similar_user_names(spark: SparkSession, root: str) -> DataFrame:
    return names.similar_user_names(load_tables(spark, root))


def user_core_numbers(spark: SparkSession, root: str) -> DataFrame:
    return neighbors.user_core_numbers(load_tables(spark, root))


def like_triangles(spark: SparkSession, root: str) -> DataFrame:
    return neighbors.like_triangles(load_tables(spark, root))


def user_reach(spark: SparkSession, root: str, steps: int = 3) -> DataFrame:
    return neighbors.user_reach(load_tables(spark, root), steps)


def liker_samples(spark: SparkSession, root: str, n: int = 100, seed: int = 1) -> DataFrame:
    return neighbors.liker_samples(load_tables(spark, root), n, seed)
