"""Visits and reposted questions against reference SQL, and what must hold after merging."""

from __future__ import annotations

import pytest
from forum_data import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

from agora.operators import activity
from agora.operators.metrics import average_karma
from agora.functions.keys import ALL
from agora.plans import reports, reposts
from agora.sources.tables import load_tables, tables_from_rows


@pytest.mark.parametrize("gap", [0, 30, 1440])
def test_user_visits(spark, gap):
    root = data_dir()
    found = rows_of_spark(reports.user_visits(spark, root, gap))
    assert_same_rows(found, rows_of_duck(duck(root), activity.USER_VISITS_SQL.format(gap=gap)))


def test_an_action_exactly_one_gap_later_belongs_to_the_visit(spark):
    t = tables_from_rows(spark, {"users": [(1, "a", "b")] * 2, "questions_like": [(i, 1, 1) for i in range(4)] + [(9, 1, 2)]})
    clock = spark.sql("SELECT id, timestamp_seconds(s) AS created_at FROM VALUES (0L, -10), (1L, 1790), (2L, 3591), (3L, 3591), (9L, 5) AS v(id, s)")
    visits = activity.user_visits(t, {name: clock for _, _, name in activity.ACTIONS}).selectExpr(
        "user_id", "unix_seconds(started_at)", "unix_seconds(ended_at)", "n_actions"
    )
    assert sorted(map(tuple, visits.collect())) == [(1, -10, 1790, 2), (1, 3591, 3591, 2)]


def test_merge_reposted_questions(spark, tmp_path):
    root = data_dir()
    found = rows_of_spark(reposts.merge_reposted_questions(spark, root, str(tmp_path / "merged")))
    assert found
    assert_same_rows(found, rows_of_duck(duck(root), reposts.MERGE_REPOSTED_QUESTIONS_SQL))


def test_merging_keeps_karma_and_leaves_nothing_to_merge(spark, tmp_path):
    rows = {
        "users": [(1, "a", "b"), (2, "c", "d")],
        "questions": [(5, "t", "x", 1), (3, "t", "y", 1), (4, "T", "z", 1), (6, "t", "x", 2), (7, "t", "", 1), (8, "t", "", 1), (8, "u", "", 1)],
        "replies": [(1, 5, None, 2, "r"), (2, 8, 1, 2, "r"), (3, None, None, 2, "r")],
        "questions_like": [(1, 5, 2), (2, 5, 2), (3, 3, 2), (4, 7, 1)],
        "question_follows": [(1, 7, 1), (2, 2, 7)],
    }
    t, folder = tables_from_rows(spark, rows), str(tmp_path)
    assert sorted(map(tuple, reposts.merge_reposts(t, folder).collect())) == [(5, 3, 1, 2, 0), (7, 3, 0, 1, 1)]
    t.users.write.parquet(f"{folder}/users.parquet")
    merged = load_tables(spark, folder)
    assert sorted(r["id"] for r in merged.questions.collect()) == [3, 4, 6, 8, 8]
    assert sorted(map(tuple, merged.questions_like.collect())) == [(1, 3, 2), (2, 3, 2), (3, 3, 2), (4, 3, 1)]
    assert sorted((r["id"], r["subject_question_id"]) for r in merged.replies.where("id < 3").collect()) == [(1, 3), (2, 8)]
    assert reposts.reposted_questions(merged).count() == 0
    assert rows_of_spark(average_karma(merged, ALL)) == rows_of_spark(average_karma(t, ALL))
