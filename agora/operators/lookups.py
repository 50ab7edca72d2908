"""Lookups: rows of one table selected by one column.

Each returns every stored row that matches, with all its columns: repeated
ids and exact copies each appear, and no match gives an empty DataFrame.
``key`` may be one value, a DataFrame of keys or ``ALL`` (see
``agora.functions.keys``).  A ``None`` key matches nothing.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import ALL, select_by_key
from agora.sources.tables import ForumTables


def user_by_id(t: ForumTables, key: Any = ALL) -> DataFrame:
    """Users stored under an id."""
    return select_by_key(t.users, "id", key)


def question_by_id(t: ForumTables, key: Any = ALL) -> DataFrame:
    """Questions stored under an id."""
    return select_by_key(t.questions, "id", key)


def reply_by_id(t: ForumTables, key: Any = ALL) -> DataFrame:
    """Replies stored under an id."""
    return select_by_key(t.replies, "id", key)


def like_by_id(t: ForumTables, key: Any = ALL) -> DataFrame:
    """Likes stored under an id."""
    return select_by_key(t.questions_like, "id", key)


def follow_by_id(t: ForumTables, key: Any = ALL) -> DataFrame:
    """Follows stored under an id."""
    return select_by_key(t.question_follows, "id", key)


def users_by_name(t: ForumTables, fname: str | None, lname: str | None) -> DataFrame:
    """Users whose first and last names equal the given ones exactly.

    The comparison is on code points: no trimming, case folding or Unicode
    normalization, so a lookup finds only the spelling it was given.
    """
    return t.users.where((F.col("fname") == F.lit(fname)) & (F.col("lname") == F.lit(lname)))


def questions_by_author(t: ForumTables, key: Any = ALL) -> DataFrame:
    """Questions a user wrote; the user need not exist."""
    return select_by_key(t.questions, "associated_author", key)


def replies_by_user(t: ForumTables, key: Any = ALL) -> DataFrame:
    """Replies a user wrote."""
    return select_by_key(t.replies, "writer", key)


def replies_by_question(t: ForumTables, key: Any = ALL) -> DataFrame:
    """All replies to a question at every depth, as one flat list."""
    return select_by_key(t.replies, "subject_question_id", key)


def child_replies(t: ForumTables, key: Any = ALL) -> DataFrame:
    """Direct children of a reply, one level down only.

    With ``ALL`` these are all replies that have a parent.  A reply that is
    its own parent is its own child.
    """
    if key is ALL:
        return t.replies.where(F.col("parent_reply").isNotNull())
    return select_by_key(t.replies, "parent_reply", key)


USER_BY_ID_SQL = "SELECT * FROM users WHERE id = {k}"
QUESTION_BY_ID_SQL = "SELECT * FROM questions WHERE id = {k}"
REPLY_BY_ID_SQL = "SELECT * FROM replies WHERE id = {k}"
LIKE_BY_ID_SQL = "SELECT * FROM questions_like WHERE id = {k}"
FOLLOW_BY_ID_SQL = "SELECT * FROM question_follows WHERE id = {k}"
USERS_BY_NAME_SQL = "SELECT * FROM users WHERE fname = '{f}' AND lname = '{l}'"
QUESTIONS_BY_AUTHOR_SQL = "SELECT * FROM questions WHERE associated_author = {k}"
REPLIES_BY_USER_SQL = "SELECT * FROM replies WHERE writer = {k}"
REPLIES_BY_QUESTION_SQL = "SELECT * FROM replies WHERE subject_question_id = {k}"
CHILD_REPLIES_SQL = "SELECT * FROM replies WHERE parent_reply = {k}"
