"""Relations: one hop from a row to the rows it points to.

Every relation is an inner equi-join that keeps the multiset semantics of the
stored tables: a repeated like gives its own row, and a repeated parent id
multiplies.  Each result starts with the key it was asked for, so results for
many keys can be told apart, followed by the columns of the target row.

Only the side that holds the asked-for key is filtered, so with one key the
filter reaches that table's Parquet scan.  Joins are left to Catalyst: a
small side is broadcast by size, a large one is sort-merge joined, and
adaptive execution splits hot keys (a popular question) across tasks.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import ALL, select_by_key
from agora.sources.tables import ForumTables

_USER_COLS = ("id", "fname", "lname")
_QUESTION_COLS = ("id", "title", "body", "associated_author")
_REPLY_COLS = ("id", "subject_question_id", "parent_reply", "writer", "body")


def _hop(
    edges: DataFrame,
    key_col: str,
    key_alias: str,
    target_ref: str,
    target: DataFrame,
    target_cols: tuple[str, ...],
    key: Any,
) -> DataFrame:
    edges = select_by_key(edges, key_col, key).where(F.col(target_ref).isNotNull())
    left = edges.select(F.col(key_col).alias(key_alias), F.col(target_ref).alias("__ref"))
    right = target.select(*[F.col(c).alias(f"__t_{c}") for c in target_cols])
    return left.join(right, left["__ref"] == right["__t_id"], "inner").select(
        key_alias, *[F.col(f"__t_{c}").alias(c) for c in target_cols]
    )


def likers(t: ForumTables, key: Any = ALL) -> DataFrame:
    """One user row per like of a question: ``(question_id, id, fname, lname)``."""
    return _hop(t.questions_like, "question_id", "question_id", "user_id", t.users, _USER_COLS, key)


def liked_questions(t: ForumTables, key: Any = ALL) -> DataFrame:
    """One question row per like by a user: ``(user_id, <question columns>)``."""
    return _hop(
        t.questions_like, "user_id", "user_id", "question_id", t.questions, _QUESTION_COLS, key
    )


def followers(t: ForumTables, key: Any = ALL) -> DataFrame:
    """One user row per follow of a question: ``(question_id, id, fname, lname)``."""
    return _hop(
        t.question_follows, "questions_id", "question_id", "users_id", t.users, _USER_COLS, key
    )


def followed_questions(t: ForumTables, key: Any = ALL) -> DataFrame:
    """One question row per follow by a user: ``(user_id, <question columns>)``."""
    return _hop(
        t.question_follows, "users_id", "user_id", "questions_id", t.questions, _QUESTION_COLS, key
    )


def question_author(t: ForumTables, key: Any = ALL) -> DataFrame:
    """The author's user row for each question: ``(question_id, id, fname, lname)``."""
    return _hop(t.questions, "id", "question_id", "associated_author", t.users, _USER_COLS, key)


def reply_author(t: ForumTables, key: Any = ALL) -> DataFrame:
    """The writer's user row for each reply: ``(reply_id, id, fname, lname)``."""
    return _hop(t.replies, "id", "reply_id", "writer", t.users, _USER_COLS, key)


def reply_question(t: ForumTables, key: Any = ALL) -> DataFrame:
    """The question row each reply belongs to: ``(reply_id, <question columns>)``."""
    return _hop(
        t.replies, "id", "reply_id", "subject_question_id", t.questions, _QUESTION_COLS, key
    )


def reply_parent(t: ForumTables, key: Any = ALL) -> DataFrame:
    """The parent reply's row, one hop up: ``(reply_id, <reply columns>)``.

    Top-level replies and replies whose parent is missing give no row; a
    reply that is its own parent gives itself.
    """
    return _hop(t.replies, "id", "reply_id", "parent_reply", t.replies, _REPLY_COLS, key)


LIKERS_SQL = """
SELECT l.question_id, u.id, u.fname, u.lname
FROM questions_like l JOIN users u ON u.id = l.user_id
"""
LIKED_QUESTIONS_SQL = """
SELECT l.user_id, q.id, q.title, q.body, q.associated_author
FROM questions_like l JOIN questions q ON q.id = l.question_id
"""
FOLLOWERS_SQL = """
SELECT f.questions_id AS question_id, u.id, u.fname, u.lname
FROM question_follows f JOIN users u ON u.id = f.users_id
"""
FOLLOWED_QUESTIONS_SQL = """
SELECT f.users_id AS user_id, q.id, q.title, q.body, q.associated_author
FROM question_follows f JOIN questions q ON q.id = f.questions_id
"""
QUESTION_AUTHOR_SQL = """
SELECT q.id AS question_id, u.id, u.fname, u.lname
FROM questions q JOIN users u ON u.id = q.associated_author
"""
REPLY_AUTHOR_SQL = """
SELECT r.id AS reply_id, u.id, u.fname, u.lname
FROM replies r JOIN users u ON u.id = r.writer
"""
REPLY_QUESTION_SQL = """
SELECT r.id AS reply_id, q.id, q.title, q.body, q.associated_author
FROM replies r JOIN questions q ON q.id = r.subject_question_id
"""
REPLY_PARENT_SQL = """
SELECT c.id AS reply_id, p.id, p.subject_question_id, p.parent_reply, p.writer, p.body
FROM replies c JOIN replies p ON p.id = c.parent_reply
"""
