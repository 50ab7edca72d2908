"""Golden answers on two small forums: edge cases that satisfy every constraint, and
the same plus rows that break them."""

from __future__ import annotations

import pytest

from agora.operators import integrity, lookups, metrics, relations
from agora.sources.tables import tables_from_rows

# Made-up edge cases: shared and case-different names, a reused title, an
# unliked question, repeated likes and follows, a grandchild, a reply under
# another question's reply and a reply that is its own parent.
EDGE = {
    "users": [(1, "Ada", "Lee"), (2, "Ada", "Lee"), (3, "ada", "Lee"), (4, "Max", "Roe"),
              (5, "Zoë", "O'Neil")],
    "questions": [(10, "Same", "a", 1), (11, "Same", "b", 1), (12, "same", "c", 1),
                  (13, "Quiet", "", 2), (14, "Other", "e", 3)],
    "question_follows": [(1, 4, 13), (2, 4, 13), (3, 1, 12)],
    "replies": [(100, 10, None, 2, "root"), (101, 10, 100, 1, "child"),
                (102, 10, 101, 2, "grandchild"), (103, 11, 100, 3, "other question"),
                (104, 14, 104, 4, "own parent")],
    "questions_like": [(1, 10, 2), (2, 10, 2), (3, 10, 1), (4, 11, 3), (5, 11, 4), (6, 14, 1),
                       (7, 14, 4)],
}

# Made-up rows that break the constraints: a repeated user id, a missing name,
# a question by a missing user, a reply under a missing parent, likes of a
# missing user and of a missing question.
DIRTY = {
    "users": EDGE["users"] + [(5, "Dup", "Key"), (6, None, "Nameless")],
    "questions": EDGE["questions"] + [(15, "Lost", "f", 99)],
    "question_follows": EDGE["question_follows"],
    "replies": EDGE["replies"] + [(105, 10, 97, 1, "lost parent")],
    "questions_like": EDGE["questions_like"] + [(8, 10, 99), (9, 98, 1)],
}


@pytest.fixture(scope="module")
def forums(spark):
    return {name: tables_from_rows(spark, rows) for name, rows in
            (("edge", EDGE), ("dirty", DIRTY))}


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


LOOKUPS = [
    ("edge", lookups.user_by_id, 2, [2]), ("edge", lookups.user_by_id, 9, []),
    ("edge", lookups.question_by_id, 10, [10]), ("edge", lookups.question_by_id, 9, []),
    ("edge", lookups.reply_by_id, 102, [102]), ("edge", lookups.reply_by_id, None, []),
    ("edge", lookups.like_by_id, 5, [5]), ("edge", lookups.like_by_id, 8, []),
    ("edge", lookups.follow_by_id, 3, [3]), ("edge", lookups.follow_by_id, 5, []),
    ("edge", lookups.questions_by_author, 1, [10, 11, 12]), ("edge", lookups.questions_by_author, 4, []),
    ("edge", lookups.replies_by_user, 2, [100, 102]), ("edge", lookups.replies_by_user, 5, []),
    ("edge", lookups.replies_by_question, 13, []), ("edge", lookups.child_replies, 102, []),
    ("edge", lookups.replies_by_question, 10, [100, 101, 102]),
    ("edge", lookups.child_replies, 100, [101, 103]), ("edge", lookups.child_replies, 104, [104]),
    ("edge", lookups.child_replies, None, []),
]


@pytest.mark.parametrize("forum, op, key, want", LOOKUPS)
def test_lookups(forums, forum, op, key, want):
    assert ids(op(forums[forum], key)) == want


def test_names(forums):
    assert ids(lookups.users_by_name(forums["edge"], "Max", "Roe")) == [4]
    assert ids(lookups.users_by_name(forums["edge"], "max", "Roe")) == []
    assert ids(lookups.users_by_name(forums["edge"], "Ada", "Lee")) == [1, 2]
    assert ids(lookups.users_by_name(forums["edge"], "Zoë", "O'Neil")) == [5]


RELATIONS = [
    ("edge", relations.likers, 11, [3, 4]), ("edge", relations.liked_questions, 1, [10, 14]),
    ("edge", relations.followers, 12, [1]), ("edge", relations.followed_questions, 1, [12]),
    ("edge", relations.question_author, 10, [1]), ("edge", relations.question_author, 13, [2]),
    ("edge", relations.reply_author, 100, [2]), ("edge", relations.reply_author, 103, [3]),
    ("edge", relations.reply_question, 100, [10]), ("edge", relations.reply_question, 103, [11]),
    ("edge", relations.reply_parent, 102, [101]),
    ("edge", relations.likers, 10, [1, 2, 2]), ("edge", relations.likers, 13, []),
    ("edge", relations.liked_questions, 2, [10, 10]), ("edge", relations.liked_questions, 5, []),
    ("edge", relations.followers, 13, [4, 4]), ("edge", relations.followed_questions, 4, [13, 13]),
    ("edge", relations.reply_parent, 100, []), ("edge", relations.reply_parent, 103, [100]),
    ("edge", relations.reply_parent, 104, [104]),
    ("dirty", relations.question_author, 15, []), ("dirty", relations.reply_parent, 105, []),
]


@pytest.mark.parametrize("forum, op, key, want", RELATIONS)
def test_relations(forums, forum, op, key, want):
    assert ids(op(forums[forum], key)) == want


COUNTS = [
    ("edge", 9, 0), ("edge", 11, 2),
    ("edge", 10, 3), ("edge", 12, 0),
    ("dirty", 10, 3), ("dirty", 98, 1),
]


@pytest.mark.parametrize("forum, key, want", COUNTS)
def test_num_likes(forums, forum, key, want):
    rows = metrics.num_likes(forums[forum], key).collect()
    assert [(r["question_id"], r["num_likes"]) for r in rows] == [(key, want)]


KARMA = [
    ("edge", 5, None),
    ("edge", 1, 2.5), ("edge", 2, 0.0), ("edge", 3, 2.0), ("edge", 4, None),
    ("dirty", 1, 3.0), ("dirty", 99, 0.0),
]


@pytest.mark.parametrize("forum, key, want", KARMA)
def test_average_karma(forums, forum, key, want):
    rows = metrics.average_karma(forums[forum], key).collect()
    assert [(r["user_id"], r["average_karma"]) for r in rows] == [(key, want)]


LEADERBOARDS = [
    ("edge", metrics.most_liked, 0, []), ("edge", metrics.most_liked, 1, [10]), ("edge", metrics.most_followed, 1, [13]),
    ("edge", metrics.most_liked, 2, [10, 11]), ("edge", metrics.most_liked, 10, [10, 11, 14]),
    ("edge", metrics.most_liked, -1, [10, 11, 14]), ("edge", metrics.most_followed, 10, [13, 12]),
    ("dirty", metrics.most_liked, 10, [10, 11, 14]),
]


@pytest.mark.parametrize("forum, op, n, want", LEADERBOARDS)
def test_leaderboards(forums, forum, op, n, want):
    assert [r["id"] for r in op(forums[forum], n).collect()] == want


def test_dirty_question_scores_its_extra_like(forums):
    top = metrics.most_liked(forums["dirty"], 1).collect()[0]
    assert (top["id"], top["num_likes"]) == (10, 4)


def test_checks_pass_on_a_valid_forum(forums):
    t = forums["edge"]
    assert integrity.check_not_null(t).count() == 0
    assert integrity.check_primary_key(t).count() == 0
    assert integrity.check_foreign_keys(t).count() == 0


def test_checks_on_dirty_forum(forums):
    t = forums["dirty"]
    assert [tuple(r) for r in integrity.check_not_null(t).collect()] == [("users", "fname", 6)]
    assert [tuple(r) for r in integrity.check_primary_key(t).collect()] == [("users", 5, 2)]
    assert sorted(tuple(r) for r in integrity.check_foreign_keys(t).collect()) == sorted([
        ("questions", "associated_author", 15, 99),
        ("replies", "parent_reply", 105, 97),
        ("questions_like", "user_id", 8, 99),
        ("questions_like", "question_id", 9, 98),
    ])
