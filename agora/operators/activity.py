"""When things happened: activity by day, waiting times, retention and digests.

The forum tables hold no times; ``question_times``, ``reply_times``, ``like_times`` and
``follow_times`` say when the row of an id was created.  Rows without a time are left
out.  Days and months are those of UTC, whatever the session's time zone.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.sources.tables import ForumTables

# Table, the column naming who acted, and the table of times.
ACTIONS = (
    ("questions", "associated_author", "question_times"),
    ("replies", "writer", "reply_times"),
    ("questions_like", "user_id", "like_times"),
    ("question_follows", "users_id", "follow_times"),
)


TIMES_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("created_at", T.TimestampType())])


def read_times(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Creation times by id, without the unknown ones."""
    times = spark.read.schema(TIMES_SCHEMA).parquet(os.path.join(root, f"{name}.parquet"))
    return times.where(F.col("created_at").isNotNull())


def utc_day(at: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int"))


def _actions(t: ForumTables, times: dict[str, DataFrame]) -> DataFrame:
    """Everything users created, per user and day: ``(user_id, day, questions, replies, ...)`` counts."""
    parts = []
    for table, actor, clock in ACTIONS:
        rows = t.table(table).select("id", F.col(actor).alias("user_id")).join(times[clock], "id")
        counts = [F.lit(int(name == table)).alias(name) for name, _, _ in ACTIONS]
        parts.append(rows.select("user_id", utc_day(F.col("created_at")).alias("day"), *counts))
    return reduce(DataFrame.unionByName, parts).groupBy("user_id", "day").agg(
        *[F.sum(name).alias(name) for name, _, _ in ACTIONS]
    )


def _known_users(t: ForumTables) -> DataFrame:
    return t.users.select(F.col("id").alias("user_id")).distinct()


def daily_activity(t: ForumTables, times: dict[str, DataFrame]) -> DataFrame:
    """Rows created per day and how many stored users created one."""
    known = _known_users(t).withColumn("known", F.lit(1))
    return (
        _actions(t, times)
        .join(known, "user_id", "left")
        .groupBy("day")
        .agg(
            F.sum("questions").alias("n_questions"),
            F.sum("replies").alias("n_replies"),
            F.sum("questions_like").alias("n_likes"),
            F.sum("question_follows").alias("n_follows"),
            F.count("known").alias("active_users"),
        )
    )


def user_retention(t: ForumTables, times: dict[str, DataFrame]) -> DataFrame:
    """Of the users first active in a month, how many are active in each month."""
    months = (
        _actions(t, times)
        .join(_known_users(t), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.collect_set(F.trunc("day", "month")).alias("months"))
    )
    return (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("active_month"))
        .groupBy("cohort_month", "active_month")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def time_to_first_reply(t: ForumTables, times: dict[str, DataFrame]) -> DataFrame:
    """By month of asking: questions, those with a reply, and the median seconds until the first."""
    first = (
        t.replies.select("id", "subject_question_id")
        .join(times["reply_times"], "id")
        .groupBy(F.col("subject_question_id").alias("question_id"))
        .agg(F.min("created_at").alias("replied_at"))
    )
    asked = t.questions.select("id").distinct().join(times["question_times"], "id")
    delay = (F.unix_micros("replied_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return (
        asked.join(first, asked["id"] == first["question_id"], "left")
        .groupBy(F.trunc(utc_day(F.col("created_at")), "month").alias("asked_month"))
        .agg(
            F.count(F.lit(1)).alias("n_questions"),
            F.count("replied_at").alias("n_replied"),
            F.median(delay).alias("median_seconds"),
        )
    )


def user_visits(t: ForumTables, times: dict[str, DataFrame], gap: int = 30) -> DataFrame:
    """Each user's actions in visits: ``(user_id, started_at, ended_at, n_actions)``.

    An action more than ``gap`` minutes after the one before it starts a new visit.  Actions
    within the same stretch of ``gap`` minutes on the clock always share a visit, so they are
    added up before the shuffle, and a user who acts all the time costs a row per stretch.
    """
    micros = gap * 60_000_000
    parts = [
        t.table(table).select("id", F.col(actor).alias("user_id")).join(times[clock], "id").select("user_id", F.unix_micros("created_at").alias("at"))
        for table, actor, clock in ACTIONS
    ]
    stretches = (
        reduce(DataFrame.union, parts)
        .groupBy("user_id", F.expr(f"at - pmod(at, {max(micros, 1)})").alias("stretch"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"))
        .join(_known_users(t), "user_id", "left_semi")
    )
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    opens = F.col("first") - F.lag("last").over(in_order) > micros
    return (
        stretches.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int"))
        .withColumn("visit", F.sum("opens").over(in_order))
        .groupBy("user_id", "visit")
        .agg(
            F.timestamp_micros(F.min("first")).alias("started_at"),
            F.timestamp_micros(F.max("last")).alias("ended_at"),
            F.sum("n").alias("n_actions"),
        )
        .drop("visit")
    )


def unanswered_after_a_day(
    questions: DataFrame, question_times: DataFrame, replies: DataFrame, reply_times: DataFrame
) -> DataFrame:
    """Questions that no reply reached within 24 hours, if that time is over: ``(question_id, asked_at)``.

    The present is the latest time known.  A reply dated before its question counts.
    """
    latest = question_times.union(reply_times).agg(F.max("created_at").alias("now"))
    asked = questions.select("id").distinct().join(question_times.where("created_at IS NOT NULL").distinct(), "id")
    first = (
        replies.join(reply_times, "id")
        .groupBy(F.col("subject_question_id").alias("id"))
        .agg(F.min("created_at").alias("replied_at"))
    )
    due = F.col("created_at") + F.expr("INTERVAL 24 HOURS")
    # The latest time is a single row.
    waiting = asked.join(first, "id", "left").join(F.broadcast(latest), due <= F.col("now"))
    late = F.col("replied_at").isNull() | (F.col("replied_at") > due)
    return waiting.where(late).select(F.col("id").alias("question_id"), F.col("created_at").alias("asked_at"))


def follow_digest(t: ForumTables, times: dict[str, DataFrame], since: str) -> DataFrame:
    """For each user and followed question, the replies others wrote at or after ``since``.

    Replies are added up per question first and the follower's own taken off, so a busy
    question costs one row per follower, not one per follower and reply.
    """
    at = datetime.fromisoformat(since)
    at = at if at.tzinfo else at.replace(tzinfo=timezone.utc)
    new = t.replies.select("id", F.col("subject_question_id").alias("question_id"), "writer").join(
        times["reply_times"].where(F.col("created_at") >= F.lit(at)), "id"
    )
    by_writer = new.groupBy("question_id", "writer").agg(
        F.count(F.lit(1)).alias("n"), F.max("created_at").alias("at")
    )
    per_question = by_writer.groupBy("question_id").agg(
        F.sum("n").alias("total"), F.max(F.struct("at", "writer")).alias("last")
    )
    others = (
        by_writer.join(per_question, "question_id")
        .where(F.col("writer") != F.col("last.writer"))
        .groupBy("question_id")
        .agg(F.max("at").alias("last_of_others"))
    )
    own = by_writer.select("question_id", F.col("writer").alias("user_id"), F.col("n").alias("own"))
    follows = (
        t.question_follows.select(F.col("users_id").alias("user_id"), F.col("questions_id").alias("question_id"))
        .distinct()
        .join(_known_users(t), "user_id", "left_semi")
    )
    return (
        follows.join(per_question, "question_id")
        .join(others, "question_id", "left")
        .join(own, ["question_id", "user_id"], "left")
        .select(
            "user_id",
            "question_id",
            (F.col("total") - F.coalesce("own", F.lit(0))).alias("n_replies"),
            F.when(F.col("last.writer") == F.col("user_id"), F.col("last_of_others"))
            .otherwise(F.col("last.at"))
            .alias("latest_reply_at"),
        )
        .where("n_replies > 0")
    )


_ACTIONS_SQL = """
WITH a AS (
  SELECT associated_author AS u, CAST(created_at AS DATE) AS day, 'q' AS k FROM questions JOIN question_times USING (id)
  UNION ALL SELECT writer, CAST(created_at AS DATE), 'r' FROM replies JOIN reply_times USING (id)
  UNION ALL SELECT user_id, CAST(created_at AS DATE), 'l' FROM questions_like JOIN like_times USING (id)
  UNION ALL SELECT users_id, CAST(created_at AS DATE), 'f' FROM question_follows JOIN follow_times USING (id))
"""

DAILY_ACTIVITY_SQL = _ACTIONS_SQL + """
SELECT day, COUNT(*) FILTER (k = 'q') AS n_questions, COUNT(*) FILTER (k = 'r') AS n_replies,
       COUNT(*) FILTER (k = 'l') AS n_likes, COUNT(*) FILTER (k = 'f') AS n_follows,
       COUNT(DISTINCT u) FILTER (u IN (SELECT id FROM users)) AS active_users
FROM a WHERE day IS NOT NULL GROUP BY day
"""

USER_RETENTION_SQL = _ACTIONS_SQL + """
, m AS (SELECT DISTINCT u, CAST(date_trunc('month', day) AS DATE) AS month FROM a
        WHERE day IS NOT NULL AND u IN (SELECT id FROM users)),
c AS (SELECT u, MIN(month) AS cohort_month FROM m GROUP BY u)
SELECT cohort_month, month AS active_month, COUNT(*) AS active_users FROM m JOIN c USING (u) GROUP BY 1, 2
"""

TIME_TO_FIRST_REPLY_SQL = """
WITH f AS (SELECT subject_question_id AS id, MIN(created_at) AS first FROM replies JOIN reply_times USING (id) GROUP BY 1),
q AS (SELECT id, created_at FROM (SELECT DISTINCT id FROM questions) d JOIN question_times USING (id)
      WHERE created_at IS NOT NULL)
SELECT CAST(date_trunc('month', q.created_at) AS DATE) AS asked_month, COUNT(*) AS n_questions,
       COUNT(f.first) AS n_replied, MEDIAN((epoch_us(f.first) - epoch_us(q.created_at)) / 1000000.0) AS median_seconds
FROM q LEFT JOIN f USING (id) GROUP BY 1
"""

FOLLOW_DIGEST_SQL = """
SELECT f.u AS user_id, f.q AS question_id, COUNT(*) AS n_replies, MAX(t.created_at) AS latest_reply_at
FROM (SELECT DISTINCT users_id AS u, questions_id AS q FROM question_follows WHERE users_id IN (SELECT id FROM users)) f
JOIN replies r ON r.subject_question_id = f.q AND r.writer <> f.u
JOIN reply_times t ON t.id = r.id AND t.created_at >= TIMESTAMPTZ '{since} 00:00:00+00'
GROUP BY 1, 2
"""

UNANSWERED_AFTER_A_DAY_SQL = """
WITH now AS (SELECT MAX(created_at) AS now FROM (SELECT created_at FROM question_times UNION ALL SELECT created_at FROM reply_times))
SELECT id AS question_id, created_at AS asked_at
FROM (SELECT DISTINCT id FROM questions) q JOIN question_times t USING (id)
WHERE created_at + INTERVAL 24 HOURS <= (SELECT now FROM now) AND NOT EXISTS (
  SELECT 1 FROM replies r JOIN reply_times rt ON rt.id = r.id
  WHERE r.subject_question_id = q.id AND rt.created_at <= t.created_at + INTERVAL 24 HOURS)
"""

USER_VISITS_SQL = """
WITH actions AS (
  SELECT associated_author AS user_id, created_at FROM questions JOIN question_times USING (id)
  UNION ALL SELECT writer, created_at FROM replies JOIN reply_times USING (id)
  UNION ALL SELECT user_id, created_at FROM questions_like JOIN like_times USING (id)
  UNION ALL SELECT users_id, created_at FROM question_follows JOIN follow_times USING (id)),
marked AS (
  SELECT *, COALESCE(created_at - LAG(created_at) OVER w > INTERVAL {gap} MINUTE, TRUE) AS opens
  FROM actions WHERE created_at IS NOT NULL AND user_id IN (SELECT id FROM users)
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at)),
numbered AS (
  SELECT *, SUM(opens::INT) OVER (PARTITION BY user_id ORDER BY created_at) AS visit FROM marked)
SELECT user_id, MIN(created_at) AS started_at, MAX(created_at) AS ended_at, COUNT(*) AS n_actions
FROM numbered GROUP BY user_id, visit
"""
