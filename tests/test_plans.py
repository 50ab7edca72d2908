"""Plan shape: pushdown, pruning, top-n without a global sort, no Python in hot paths;
and the key forms of operators agree with each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agora.functions.keys import ALL
from agora.operators import lookups, metrics, relations
from agora.sources.tables import load_tables
from forum_data import data_dir, rows_of_spark


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, data_dir("sf0.001"))


def test_key_filter_reaches_the_scan(t):
    p = plan(lookups.question_by_id(t, 7))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,7)]" in p
    p = plan(relations.likers(t, 7))
    assert "EqualTo(question_id,7)" in p


def test_columns_are_pruned(t):
    p = plan(metrics.most_liked(t, 10))
    # The likes scan reads only the column it groups by.
    assert "ReadSchema: struct<question_id:bigint>" in p


def test_top_n_has_no_global_sort(t):
    p = plan(metrics.most_liked(t, 10))
    assert "TakeOrderedAndProject" in p


def test_no_python_or_cartesian_in_core_reports(t):
    for df in (
        metrics.num_likes(t), metrics.average_karma(t), metrics.question_summary(t),
        metrics.user_summary(t), relations.reply_parent(t), metrics.most_followed(t, -1),
    ):
        p = plan(df)
        assert "Python" not in p and "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_null_key_matches_nothing(t):
    assert lookups.user_by_id(t, None).count() == 0
    assert lookups.child_replies(t, None).count() == 0
    assert lookups.users_by_name(t, None, "x").count() == 0


@pytest.mark.parametrize(
    "op, key_col",
    [
        (relations.likers, "question_id"),
        (relations.liked_questions, "user_id"),
        (relations.followers, "question_id"),
        (relations.followed_questions, "user_id"),
        (relations.question_author, "question_id"),
        (relations.reply_author, "reply_id"),
        (relations.reply_question, "reply_id"),
        (relations.reply_parent, "reply_id"),
        (metrics.num_likes, "question_id"),
        (metrics.average_karma, "user_id"),
    ],
)
def test_key_frame_equals_union_of_single_keys(spark, t, op, key_col):
    keys = [7, 11, 3, 999999999]
    frame = spark.createDataFrame([(k,) for k in keys], "k bigint")
    bulk = rows_of_spark(op(t, frame))
    singles = []
    for k in keys:
        singles.extend(rows_of_spark(op(t, k)))
    assert bulk == sorted(singles, key=lambda r: tuple((x is None, str(x)) for x in r)) or sorted(
        map(repr, bulk)) == sorted(map(repr, singles))
    whole = op(t, ALL).where(F.col(key_col).isin(keys))
    if op not in (metrics.num_likes, metrics.average_karma):
        assert sorted(map(repr, rows_of_spark(whole))) == sorted(map(repr, bulk))


def test_single_key_count_for_a_non_question(t):
    # An id that is no question still gets its user-checked like count.
    dangling = t.questions_like.join(t.questions, t.questions_like["question_id"] == t.questions["id"], "left_anti")
    row = dangling.select("question_id").first()
    if row is None:
        pytest.skip("no dangling like")
    got = metrics.num_likes(t, row[0]).collect()
    assert len(got) == 1 and got[0]["question_id"] == row[0]


def test_top_n_is_a_prefix(t):
    for n in (1, 3, 10):
        a = [r["id"] for r in metrics.most_liked(t, n).collect()]
        b = [r["id"] for r in metrics.most_liked(t, n + 1).collect()]
        assert b[: len(a)] == a
    assert metrics.most_liked(t, 0).count() == 0
    assert metrics.most_liked(t, -1).count() == metrics.most_liked(t, 10**9).count()
