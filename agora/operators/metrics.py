"""Counts, karma, leaderboards and per-row summaries.

Every metric aggregates the large edge tables (likes, follows, replies) on
their own key before any join.  Aggregation is map-side combined, so a hot
question that holds a tenth of all likes costs one partial row per task, and
the join afterwards sees one row per question on each side.

The counts keep the stored multiset semantics: repeated likes and exact
copies count, and where a count pairs rows of two tables (a like with the
users rows of its liker, or with the question rows of its question) a
repeated id multiplies.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import ALL, key_frame, select_by_key
from agora.functions.ranking import TOP_N_IN_ONE_TASK, ranked_top_n, top_n
from agora.sources.tables import ForumTables


def _rows_per_id(df: DataFrame, alias: str = "id", name: str = "n") -> DataFrame:
    """Number of stored rows per id value (repeated ids give counts above one)."""
    return df.groupBy(F.col("id").alias(alias)).agg(F.count(F.lit(1)).alias(name))


def _likes_per_question(t: ForumTables) -> DataFrame:
    """Stored like rows per question_id, the liker need not exist: ``(qid, n_likes)``."""
    return t.questions_like.groupBy(F.col("question_id").alias("qid")).agg(
        F.count(F.lit(1)).alias("n_likes")
    )


def user_checked_likes(t: ForumTables) -> DataFrame:
    """Per question_id, pairs of a like and a users row of its liker: ``(qid, n)``.

    Users are counted per id, so a repeated id multiplies exactly and the
    join keeps one row per like; the count per question is then combined
    map-side, so the likes table is shuffled at most once (by liker, when
    the users side is too large to broadcast).
    """
    likes = t.questions_like.select("question_id", "user_id")
    users = _rows_per_id(t.users, "uid", "u")
    return (
        likes.join(users, likes["user_id"] == users["uid"])
        .groupBy(F.col("question_id").alias("qid"))
        .agg(F.sum("u").alias("n"))
    )


def num_likes(t: ForumTables, key: Any = ALL) -> DataFrame:
    """Likes given by existing users per question, 0 when none.

    With ``ALL``, one row per distinct questions.id.  A single key that is
    no question still gets its count, as an ungrouped SQL count would.
    """
    keys = key_frame(t.questions, "id", key, "question_id")
    likes = t.questions_like if key is ALL else select_by_key(t.questions_like, "question_id", key)
    counts = user_checked_likes(t.replace(questions_like=likes))
    return keys.join(counts, keys["question_id"] == counts["qid"], "left").select(
        "question_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("num_likes")
    )


def num_follows(t: ForumTables) -> DataFrame:
    """Follows per question, 0 for questions nobody follows; non-questions are ignored."""
    keys = t.questions.select(F.col("id").alias("question_id")).distinct()
    counts = t.question_follows.groupBy(F.col("questions_id").alias("qid")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return keys.join(counts, keys["question_id"] == counts["qid"], "left").select(
        "question_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("num_follows")
    )


def author_karma_parts(t: ForumTables) -> DataFrame:
    """Per author: question rows, distinct exact titles and likes received.

    ``(author, n_questions, n_titles, likes_received)``; only authors with at
    least one stored question row appear.  Likes received pairs every stored
    question row with the stored likes of its id, so a question row stored
    twice counts its likes twice.
    """
    likes = _likes_per_question(t)
    q = t.questions.select("id", "title", "associated_author")
    return (
        q.join(likes, q["id"] == likes["qid"], "left")
        .groupBy(F.col("associated_author").alias("author"))
        .agg(
            F.count(F.lit(1)).alias("n_questions"),
            F.count_distinct("title").alias("n_titles"),
            F.coalesce(F.sum("n_likes"), F.lit(0)).cast("long").alias("likes_received"),
        )
    )


def _users(t: ForumTables, key: Any = ALL) -> DataFrame:
    return key_frame(t.users, "id", key, "user_id")


def author_likes_received(t: ForumTables) -> DataFrame:
    """Per distinct users.id, the parts of karma, 0 for users without questions."""
    users = _users(t)
    parts = author_karma_parts(t)
    return users.join(parts, users["user_id"] == parts["author"], "left").select(
        "user_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("n_questions", "n_titles", "likes_received")
        ],
    )


def average_karma(t: ForumTables, key: Any = ALL) -> DataFrame:
    """Likes received per distinct title used, per user.

    The denominator counts distinct exact titles, not questions, so reusing a
    title raises karma.  0.0 for an author without likes; null for a user
    without questions (the ratio 0/0).
    """
    users = _users(t, key)
    questions = t.questions if key is ALL else select_by_key(t.questions, "associated_author", key)
    parts = author_karma_parts(t.replace(questions=questions))
    return users.join(parts, users["user_id"] == parts["author"], "left").select(
        "user_id",
        F.try_divide(
            F.col("likes_received").cast("double"), F.col("n_titles").cast("double")
        ).alias("average_karma"),
    )


def karma_leaderboard(t: ForumTables, n: int) -> DataFrame:
    """The ``n`` users with the highest karma, ranked 1, 2, 3, ... ties by smaller id."""
    karma = average_karma(t).where(F.col("average_karma").isNotNull())
    return ranked_top_n(karma, [F.desc("average_karma"), F.asc("user_id")], n).select(
        "user_id", "average_karma", F.col("rank").cast("int")
    )


def karma_inflation(t: ForumTables) -> DataFrame:
    """Users whose karma is raised by dividing by distinct titles instead of questions."""
    parts = author_karma_parts(t)
    users = _users(t)
    rows = users.join(parts, users["user_id"] == parts["author"])
    return rows.where((F.col("n_titles") > 0) & (F.col("n_titles") < F.col("n_questions"))).select(
        "user_id",
        "n_questions",
        "n_titles",
        "likes_received",
        (F.col("likes_received") / F.col("n_titles")).cast("double").alias("karma_by_title"),
        (F.col("likes_received") / F.col("n_questions")).cast("double").alias("karma_by_question"),
    )


def _question_leaderboard(
    t: ForumTables, edge_counts: DataFrame, count_name: str, n: int
) -> DataFrame:
    """Rank questions by ``edge_counts`` times their stored rows; one row per id.

    Ids are ranked first, and only the winners' titles and bodies are read into the result.
    """
    copies = t.questions.groupBy(F.col("id").alias("qid2")).agg(F.count(F.lit(1)).alias("copies"))
    scored = edge_counts.join(copies, edge_counts["qid"] == copies["qid2"]).select(
        F.col("qid").alias("id"), (F.col("n") * F.col("copies")).cast("long").alias(count_name)
    )
    order = [F.desc(count_name), F.asc("id")]
    winners = top_n(scored, order, n)
    if 0 <= n <= TOP_N_IN_ONE_TASK:
        winners = F.broadcast(winners)
    rows = (
        t.questions.join(winners, "id")
        .groupBy("id", count_name)
        .agg(F.min(F.struct("title", "body", "associated_author")).alias("q"))
    )
    return rows.select("id", "q.title", "q.body", "q.associated_author", count_name).orderBy(*order)


def most_liked(t: ForumTables, n: int) -> DataFrame:
    """The ``n`` most liked questions with their like counts, ties by smaller id.

    The liker need not exist; likes of ids that are no question are dropped.
    ``n < 0`` means all questions with a like, ``n = 0`` none.
    """
    counts = _likes_per_question(t).withColumnRenamed("n_likes", "n")
    return _question_leaderboard(t, counts, "num_likes", n)


def most_followed(t: ForumTables, n: int) -> DataFrame:
    """The ``n`` most followed questions with their follow counts, ties by smaller id."""
    counts = t.question_follows.groupBy(F.col("questions_id").alias("qid")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return _question_leaderboard(t, counts, "num_follows", n)


def most_replied_questions(t: ForumTables, n: int) -> DataFrame:
    """The ``n`` questions with the most replies at any depth, ties by smaller id."""
    counts = t.replies.groupBy(F.col("subject_question_id").alias("id")).agg(
        F.count(F.lit(1)).alias("num_replies")
    )
    counts = counts.join(t.questions.select("id"), "id", "left_semi")
    return top_n(counts, [F.desc("num_replies"), F.asc("id")], n)


def top_repliers(t: ForumTables, n: int) -> DataFrame:
    """The ``n`` users who wrote the most replies, ties by smaller user id."""
    counts = t.replies.groupBy(F.col("writer").alias("user_id")).agg(
        F.count(F.lit(1)).alias("num_replies")
    )
    counts = counts.join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return top_n(counts, [F.desc("num_replies"), F.asc("user_id")], n)


def top_question_per_author(t: ForumTables) -> DataFrame:
    """Each author's most liked question (smallest id among ties), unliked ones included."""
    likes = _likes_per_question(t)
    authored = (
        t.questions.where(F.col("associated_author").isNotNull() & F.col("id").isNotNull())
        .select("associated_author", "id")
        .distinct()
    )
    scored = authored.join(likes, authored["id"] == likes["qid"], "left").select(
        "associated_author", "id", F.coalesce(F.col("n_likes"), F.lit(0)).alias("n")
    )
    best = scored.groupBy(F.col("associated_author").alias("author_id")).agg(
        F.min(F.struct(F.negative(F.col("n")).alias("neg"), F.col("id"))).alias("b")
    )
    return best.select(
        "author_id",
        F.col("b.id").alias("question_id"),
        F.negative(F.col("b.neg")).cast("long").alias("num_likes"),
    )


def question_summary(t: ForumTables) -> DataFrame:
    """One row per question: likes from existing users, follows, replies, author exists."""
    keys = t.questions.select(F.col("id").alias("question_id")).distinct()
    likes = user_checked_likes(t).withColumnRenamed("n", "num_likes")
    follows = t.question_follows.groupBy(F.col("questions_id").alias("qid")).agg(
        F.count(F.lit(1)).alias("num_follows")
    )
    replies = t.replies.groupBy(F.col("subject_question_id").alias("qid")).agg(
        F.count(F.lit(1)).alias("num_replies")
    )
    users = t.users.select(F.col("id").alias("uid")).distinct()
    with_author = (
        t.questions.join(users, t.questions["associated_author"] == users["uid"], "left_semi")
        .select(F.col("id").alias("qid"))
        .distinct()
        .withColumn("author_exists", F.lit(True))
    )
    out = keys
    for part in (likes, follows, replies, with_author):
        out = out.join(part, out["question_id"] == part["qid"], "left").drop("qid")
    return out.select(
        "question_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("num_likes", "num_follows", "num_replies")
        ],
        F.coalesce(F.col("author_exists"), F.lit(False)).alias("author_exists"),
    )


def user_summary(t: ForumTables) -> DataFrame:
    """One row per user: questions, replies, likes given, follows and karma."""
    users = _users(t)
    parts = author_karma_parts(t)
    replies = t.replies.groupBy(F.col("writer").alias("uid")).agg(
        F.count(F.lit(1)).alias("n_replies")
    )
    likes = t.questions_like.groupBy(F.col("user_id").alias("uid")).agg(
        F.count(F.lit(1)).alias("n_likes_given")
    )
    follows = t.question_follows.groupBy(F.col("users_id").alias("uid")).agg(
        F.count(F.lit(1)).alias("n_follows")
    )
    out = users.join(parts, users["user_id"] == parts["author"], "left").drop("author")
    for part in (replies, likes, follows):
        out = out.join(part, out["user_id"] == part["uid"], "left").drop("uid")
    return out.select(
        "user_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("n_questions", "n_replies", "n_likes_given", "n_follows")
        ],
        F.try_divide(
            F.col("likes_received").cast("double"), F.col("n_titles").cast("double")
        ).alias("average_karma"),
    )


def like_count_discrepancy(t: ForumTables) -> DataFrame:
    """Questions whose like count differs between the user-checked and question-checked count."""
    user_checked = user_checked_likes(t).select(F.col("qid").alias("k"), F.col("n").alias("uc"))
    likes = _likes_per_question(t)
    copies = _rows_per_id(t.questions, "qid2", "copies")
    question_checked = likes.join(copies, likes["qid"] == copies["qid2"]).select(
        F.col("qid").alias("k"), (F.col("n_likes") * F.col("copies")).alias("qc")
    )
    keys = (
        t.questions.select(F.col("id").alias("k"))
        .union(t.questions_like.select(F.col("question_id").alias("k")))
        .distinct()
    )
    both = keys.join(user_checked, "k", "left").join(question_checked, "k", "left")
    return both.select(
        F.col("k").alias("question_id"),
        F.coalesce(F.col("uc"), F.lit(0)).cast("long").alias("user_checked"),
        F.coalesce(F.col("qc"), F.lit(0)).cast("long").alias("question_checked"),
    ).where(F.col("user_checked") != F.col("question_checked"))


def unliked_questions(t: ForumTables) -> DataFrame:
    """Questions that no stored like points to."""
    ids = t.questions.select(F.col("id").alias("question_id")).distinct()
    liked = t.questions_like.select(F.col("question_id").alias("qid")).distinct()
    return ids.join(liked, ids["question_id"] == liked["qid"], "left_anti")


def users_without_questions(t: ForumTables) -> DataFrame:
    """Users who never wrote a question (their karma is null)."""
    ids = t.users.select(F.col("id").alias("user_id")).distinct()
    authors = t.questions.select(F.col("associated_author").alias("a")).distinct()
    return ids.join(authors, ids["user_id"] == authors["a"], "left_anti")


def self_likes(t: ForumTables) -> DataFrame:
    """Likes that authors gave to their own questions (multiset)."""
    likes = t.questions_like.select(
        F.col("id").alias("like_id"), "question_id", "user_id"
    )
    q = t.questions.select(F.col("id").alias("qid"), F.col("associated_author").alias("a"))
    return likes.join(
        q, (likes["question_id"] == q["qid"]) & (likes["user_id"] == q["a"])
    ).select("like_id", "question_id", "user_id")


def like_follow_overlap(t: ForumTables) -> DataFrame:
    """Per question, the number of distinct users who both liked and followed it."""
    liked = t.questions_like.select(F.col("question_id").alias("q"), F.col("user_id").alias("u"))
    followed = t.question_follows.select(
        F.col("questions_id").alias("q"), F.col("users_id").alias("u")
    )
    both = liked.where(F.col("u").isNotNull()).intersect(followed)
    return both.groupBy(F.col("q").alias("question_id")).agg(
        F.count(F.lit(1)).alias("n_both")
    ).where(F.col("question_id").isNotNull())


def repeated_likes(t: ForumTables) -> DataFrame:
    """(question, user) pairs liked more than once, with the ids of those likes."""
    return (
        t.questions_like.groupBy("question_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n_likes"), F.sort_array(F.collect_set("id")).alias("like_ids"))
        .where(F.col("n_likes") >= 2)
    )


def repeated_follows(t: ForumTables) -> DataFrame:
    """(user, question) pairs followed more than once, with the ids of those follows."""
    return (
        t.question_follows.groupBy(
            F.col("users_id").alias("user_id"), F.col("questions_id").alias("question_id")
        )
        .agg(
            F.count(F.lit(1)).alias("n_follows"),
            F.sort_array(F.collect_set("id")).alias("follow_ids"),
        )
        .where(F.col("n_follows") >= 2)
    )


def shared_name_groups(t: ForumTables) -> DataFrame:
    """Exact (fname, lname) pairs held by two or more distinct user ids."""
    return (
        t.users.where(F.col("fname").isNotNull() & F.col("lname").isNotNull())
        .where(F.col("id").isNotNull())
        .groupBy("fname", "lname")
        .agg(
            F.count_distinct("id").alias("n_users"),
            F.sort_array(F.collect_set("id")).alias("user_ids"),
        )
        .where(F.col("n_users") >= 2)
    )


def reused_titles(t: ForumTables) -> DataFrame:
    """Authors who used one exact title for two or more distinct questions."""
    return (
        t.questions.where(F.col("associated_author").isNotNull() & F.col("title").isNotNull())
        .where(F.col("id").isNotNull())
        .groupBy(F.col("associated_author").alias("author_id"), "title")
        .agg(
            F.count_distinct("id").alias("n_questions"),
            F.sort_array(F.collect_set("id")).alias("question_ids"),
        )
        .where(F.col("n_questions") >= 2)
    )


def cross_question_parents(t: ForumTables) -> DataFrame:
    """Replies whose parent reply belongs to a different question."""
    c = t.replies.select(
        F.col("id").alias("reply_id"),
        F.col("subject_question_id").alias("question_id"),
        F.col("parent_reply").alias("pr"),
    ).where(F.col("pr").isNotNull())
    p = t.replies.select(
        F.col("id").alias("parent_id"), F.col("subject_question_id").alias("parent_question_id")
    )
    return c.join(p, c["pr"] == p["parent_id"]).where(
        F.col("question_id") != F.col("parent_question_id")
    ).select("reply_id", "question_id", "parent_id", "parent_question_id")


NUM_LIKES_SQL = """
SELECT q.id AS question_id, CAST(COALESCE(c.n, 0) AS BIGINT) AS num_likes
FROM (SELECT DISTINCT id FROM questions) q
LEFT JOIN (SELECT l.question_id, COUNT(*) AS n
           FROM questions_like l JOIN users u ON u.id = l.user_id
           GROUP BY l.question_id) c ON c.question_id = q.id
"""

NUM_FOLLOWS_SQL = """
SELECT q.id AS question_id, CAST(COALESCE(c.n, 0) AS BIGINT) AS num_follows
FROM (SELECT DISTINCT id FROM questions) q
LEFT JOIN (SELECT questions_id, COUNT(*) AS n FROM question_follows GROUP BY 1) c
  ON c.questions_id = q.id
"""

_KARMA_PARTS_SQL = """
SELECT q.associated_author AS author, COUNT(*) AS n_questions,
       COUNT(DISTINCT q.title) AS n_titles,
       CAST(COALESCE(SUM(l.n), 0) AS BIGINT) AS likes_received
FROM questions q
LEFT JOIN (SELECT question_id, COUNT(*) AS n FROM questions_like GROUP BY 1) l
  ON l.question_id = q.id
GROUP BY q.associated_author
"""

AVERAGE_KARMA_SQL = f"""
SELECT u.id AS user_id,
       CAST(p.likes_received AS DOUBLE) / NULLIF(p.n_titles, 0) AS average_karma
FROM (SELECT DISTINCT id FROM users) u
LEFT JOIN ({_KARMA_PARTS_SQL}) p ON p.author = u.id
"""

AUTHOR_LIKES_RECEIVED_SQL = f"""
SELECT u.id AS user_id,
       CAST(COALESCE(p.n_questions, 0) AS BIGINT) AS n_questions,
       CAST(COALESCE(p.n_titles, 0) AS BIGINT) AS n_titles,
       CAST(COALESCE(p.likes_received, 0) AS BIGINT) AS likes_received
FROM (SELECT DISTINCT id FROM users) u
LEFT JOIN ({_KARMA_PARTS_SQL}) p ON p.author = u.id
"""

KARMA_INFLATION_SQL = f"""
SELECT u.id AS user_id, CAST(p.n_questions AS BIGINT) AS n_questions,
       CAST(p.n_titles AS BIGINT) AS n_titles, p.likes_received,
       CAST(p.likes_received AS DOUBLE) / p.n_titles AS karma_by_title,
       CAST(p.likes_received AS DOUBLE) / p.n_questions AS karma_by_question
FROM (SELECT DISTINCT id FROM users) u
JOIN ({_KARMA_PARTS_SQL}) p ON p.author = u.id
WHERE p.n_titles > 0 AND p.n_titles < p.n_questions
"""

KARMA_LEADERBOARD_SQL = f"""
SELECT user_id, average_karma,
       CAST(ROW_NUMBER() OVER (ORDER BY average_karma DESC, user_id) AS INTEGER) AS rank
FROM ({AVERAGE_KARMA_SQL}) k
WHERE average_karma IS NOT NULL
ORDER BY average_karma DESC, user_id
LIMIT {{n}}
"""

MOST_LIKED_SQL = """
SELECT q.id, q.title, q.body, q.associated_author, CAST(l.n * q.copies AS BIGINT) AS num_likes
FROM (SELECT question_id, COUNT(*) AS n FROM questions_like GROUP BY 1) l
JOIN (SELECT id, copies, title, body, associated_author FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY id) AS copies,
               ROW_NUMBER() OVER (PARTITION BY id ORDER BY title NULLS FIRST,
                 body NULLS FIRST, associated_author NULLS FIRST) AS rn
        FROM questions) x WHERE rn = 1) q ON q.id = l.question_id
ORDER BY num_likes DESC, q.id
LIMIT {n}
"""

MOST_FOLLOWED_SQL = """
SELECT q.id, q.title, q.body, q.associated_author, CAST(f.n * q.copies AS BIGINT) AS num_follows
FROM (SELECT questions_id, COUNT(*) AS n FROM question_follows GROUP BY 1) f
JOIN (SELECT id, copies, title, body, associated_author FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY id) AS copies,
               ROW_NUMBER() OVER (PARTITION BY id ORDER BY title NULLS FIRST,
                 body NULLS FIRST, associated_author NULLS FIRST) AS rn
        FROM questions) x WHERE rn = 1) q ON q.id = f.questions_id
ORDER BY num_follows DESC, q.id
LIMIT {n}
"""

MOST_REPLIED_QUESTIONS_SQL = """
SELECT r.subject_question_id AS id, COUNT(*) AS num_replies
FROM replies r
WHERE r.subject_question_id IN (SELECT id FROM questions)
GROUP BY 1
ORDER BY num_replies DESC, id
LIMIT {n}
"""

TOP_REPLIERS_SQL = """
SELECT r.writer AS user_id, COUNT(*) AS num_replies
FROM replies r
WHERE r.writer IN (SELECT id FROM users)
GROUP BY 1
ORDER BY num_replies DESC, user_id
LIMIT {n}
"""

TOP_QUESTION_PER_AUTHOR_SQL = """
WITH a AS (SELECT DISTINCT associated_author, id FROM questions
           WHERE associated_author IS NOT NULL),
     s AS (SELECT a.associated_author, a.id, COALESCE(l.n, 0) AS n
           FROM a LEFT JOIN (SELECT question_id, COUNT(*) AS n FROM questions_like GROUP BY 1) l
             ON l.question_id = a.id)
SELECT associated_author AS author_id, id AS question_id, CAST(n AS BIGINT) AS num_likes
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY associated_author ORDER BY n DESC, id) AS rn
      FROM s) x
WHERE rn = 1
"""

QUESTION_SUMMARY_SQL = """
SELECT q.id AS question_id,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS num_likes,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS num_follows,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS num_replies,
       q.id IN (SELECT q2.id FROM questions q2 JOIN users u ON u.id = q2.associated_author)
         AS author_exists
FROM (SELECT DISTINCT id FROM questions) q
LEFT JOIN (SELECT l.question_id, COUNT(*) AS n FROM questions_like l
           JOIN users u ON u.id = l.user_id GROUP BY 1) l ON l.question_id = q.id
LEFT JOIN (SELECT questions_id, COUNT(*) AS n FROM question_follows GROUP BY 1) f
  ON f.questions_id = q.id
LEFT JOIN (SELECT subject_question_id, COUNT(*) AS n FROM replies GROUP BY 1) r
  ON r.subject_question_id = q.id
"""

USER_SUMMARY_SQL = f"""
SELECT u.id AS user_id,
       CAST(COALESCE(p.n_questions, 0) AS BIGINT) AS n_questions,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS n_replies,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS n_likes_given,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS n_follows,
       CAST(p.likes_received AS DOUBLE) / NULLIF(p.n_titles, 0) AS average_karma
FROM (SELECT DISTINCT id FROM users) u
LEFT JOIN ({_KARMA_PARTS_SQL}) p ON p.author = u.id
LEFT JOIN (SELECT writer, COUNT(*) AS n FROM replies GROUP BY 1) r ON r.writer = u.id
LEFT JOIN (SELECT user_id, COUNT(*) AS n FROM questions_like GROUP BY 1) l ON l.user_id = u.id
LEFT JOIN (SELECT users_id, COUNT(*) AS n FROM question_follows GROUP BY 1) f
  ON f.users_id = u.id
"""

LIKE_COUNT_DISCREPANCY_SQL = """
WITH k AS (SELECT id AS k FROM questions UNION SELECT question_id FROM questions_like),
     uc AS (SELECT l.question_id AS k, COUNT(*) AS n FROM questions_like l
            JOIN users u ON u.id = l.user_id GROUP BY 1),
     qc AS (SELECT l.question_id AS k, COUNT(*) AS n FROM questions_like l
            JOIN questions q ON q.id = l.question_id GROUP BY 1)
SELECT k.k AS question_id, CAST(COALESCE(uc.n, 0) AS BIGINT) AS user_checked,
       CAST(COALESCE(qc.n, 0) AS BIGINT) AS question_checked
FROM k LEFT JOIN uc ON uc.k = k.k LEFT JOIN qc ON qc.k = k.k
WHERE COALESCE(uc.n, 0) <> COALESCE(qc.n, 0)
"""

UNLIKED_QUESTIONS_SQL = """
SELECT DISTINCT id AS question_id FROM questions
WHERE id NOT IN (SELECT question_id FROM questions_like WHERE question_id IS NOT NULL)
"""

USERS_WITHOUT_QUESTIONS_SQL = """
SELECT DISTINCT id AS user_id FROM users
WHERE id NOT IN (SELECT associated_author FROM questions WHERE associated_author IS NOT NULL)
"""

SELF_LIKES_SQL = """
SELECT l.id AS like_id, l.question_id, l.user_id
FROM questions_like l JOIN questions q ON q.id = l.question_id AND q.associated_author = l.user_id
"""

LIKE_FOLLOW_OVERLAP_SQL = """
SELECT question_id, COUNT(*) AS n_both FROM (
  SELECT question_id, user_id FROM questions_like WHERE user_id IS NOT NULL
  INTERSECT
  SELECT questions_id, users_id FROM question_follows
) x WHERE question_id IS NOT NULL GROUP BY 1
"""

REPEATED_LIKES_SQL = """
SELECT question_id, user_id, COUNT(*) AS n_likes, list_sort(list_distinct(list(id))) AS like_ids
FROM questions_like GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

REPEATED_FOLLOWS_SQL = """
SELECT users_id AS user_id, questions_id AS question_id, COUNT(*) AS n_follows,
       list_sort(list_distinct(list(id))) AS follow_ids
FROM question_follows GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

SHARED_NAME_GROUPS_SQL = """
SELECT fname, lname, COUNT(DISTINCT id) AS n_users, list_sort(list_distinct(list(id))) AS user_ids
FROM users WHERE fname IS NOT NULL AND lname IS NOT NULL AND id IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT id) >= 2
"""

REUSED_TITLES_SQL = """
SELECT associated_author AS author_id, title, COUNT(DISTINCT id) AS n_questions,
       list_sort(list_distinct(list(id))) AS question_ids
FROM questions
WHERE associated_author IS NOT NULL AND title IS NOT NULL AND id IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT id) >= 2
"""

CROSS_QUESTION_PARENTS_SQL = """
SELECT c.id AS reply_id, c.subject_question_id AS question_id, p.id AS parent_id,
       p.subject_question_id AS parent_question_id
FROM replies c JOIN replies p ON p.id = c.parent_reply
WHERE p.subject_question_id <> c.subject_question_id
"""


def name_variants(t: ForumTables) -> DataFrame:
    """Names that differ only in case, white space or Unicode form.

    Exact lookups treat such spellings as different people; this groups
    them by their normalized form and reports the groups with two or more
    exact spellings.
    """
    from agora.functions.text import with_normalized

    users = t.users.where(F.col("fname").isNotNull() & F.col("lname").isNotNull())
    users = with_normalized(users, "fname", "norm_fname")
    users = with_normalized(users, "lname", "norm_lname")
    return (
        users.groupBy("norm_fname", "norm_lname")
        .agg(
            F.count_distinct("fname", "lname").alias("n_variants"),
            F.count_distinct("id").alias("n_users"),
        )
        .where(F.col("n_variants") >= 2)
    )


def unanswered_questions(t: ForumTables) -> DataFrame:
    """Questions that no stored reply answers, with their author and like count.

    ``(question_id, associated_author, num_likes)``; the like count is the
    stored likes of the id, as in the leaderboards.  One row per distinct
    question id; when copies disagree on the author, the smallest is shown.
    """
    ids = t.questions.groupBy(F.col("id").alias("question_id")).agg(
        F.min("associated_author").alias("associated_author")
    ).where(F.col("question_id").isNotNull())
    replied = t.replies.select(F.col("subject_question_id").alias("q")).distinct()
    open_questions = ids.join(replied, ids["question_id"] == replied["q"], "left_anti")
    likes = _likes_per_question(t)
    return open_questions.join(likes, open_questions["question_id"] == likes["qid"], "left").select(
        "question_id",
        "associated_author",
        F.coalesce(F.col("n_likes"), F.lit(0)).cast("long").alias("num_likes"),
    )


UNANSWERED_QUESTIONS_SQL = """
SELECT q.id AS question_id, MIN(q.associated_author) AS associated_author,
       CAST(COALESCE(MIN(l.n), 0) AS BIGINT) AS num_likes
FROM questions q
LEFT JOIN (SELECT question_id, COUNT(*) AS n FROM questions_like GROUP BY 1) l
  ON l.question_id = q.id
WHERE q.id IS NOT NULL
  AND q.id NOT IN (SELECT subject_question_id FROM replies WHERE subject_question_id IS NOT NULL)
GROUP BY q.id
"""
