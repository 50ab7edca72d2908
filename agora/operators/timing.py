"""What happened before, after or close to something else on the same question.

A question can hold a large share of all likes, so nothing here gathers one question in one
task: its likes are counted or compared within stretches of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.activity import utc_day
from agora.sources.tables import ForumTables


def likes_when_replied(t: ForumTables, times: dict[str, DataFrame]) -> DataFrame:
    """How many likes from existing users a question had when each of its replies was written.

    Likes are added up per question and moment, then over the moments of each day and over
    the days before it.  A like counts from its own moment on; one without a time never does.
    A reply without a time gets null, one before all likes 0.
    """
    likers = t.users.where("id IS NOT NULL").groupBy(F.col("id").alias("user_id")).agg(F.count("*").alias("n"))
    likes = t.questions_like.join(times["like_times"], "id").join(likers, "user_id")
    likes = likes.groupBy("question_id", "created_at").agg(F.sum("n").alias("n"))
    replies = t.replies.select(F.col("id").alias("reply_id"), F.col("subject_question_id").alias("question_id"))
    replies = replies.join(times["reply_times"].withColumnRenamed("id", "reply_id"), "reply_id", "left")
    moments = replies.where("created_at IS NOT NULL").select("question_id", "created_at").distinct().withColumn("n", F.lit(0))
    both = likes.unionByName(moments).withColumn("day", utc_day(F.col("created_at")))

    earlier_days = Window.partitionBy("question_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("question_id", "day").agg(F.sum("n").alias("n"))
    days = days.select("question_id", "day", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("before"))
    that_day = Window.partitionBy("question_id", "day").orderBy("created_at")
    totals = (
        both.withColumn("so_far", F.sum("n").over(that_day))
        .join(days, ["question_id", "day"])
        .groupBy("question_id", "created_at")
        .agg(F.max(F.col("before") + F.col("so_far")).alias("num_likes"))
    )
    known = F.when(F.col("created_at").isNotNull(), F.coalesce("num_likes", F.lit(0)))
    return replies.join(totals, ["question_id", "created_at"], "left").select("reply_id", "question_id", known.alias("num_likes"))


def coordinated_likers(t: ForumTables, times: dict[str, DataFrame], minutes: int = 30, m: int = 2) -> DataFrame:
    """Pairs of users who liked ``m`` or more of the same questions within ``minutes`` of each other.

    Likes meet in stretches of that length: each looks for earlier ones in its own stretch
    and the one before.  Two users who meet at ``m`` questions meet at one besides the ``m - 1``
    most liked, so likes of those are never paired; they are only looked up for the pairs
    found elsewhere.
    """
    width = max(minutes * 60_000_000, 1)
    likes = t.questions_like.join(times["like_times"], "id").where("question_id IS NOT NULL AND user_id IS NOT NULL")
    likes = likes.select("question_id", "user_id", F.unix_micros("created_at").alias("at")).distinct()
    by_likes = t.questions_like.where("question_id IS NOT NULL").groupBy("question_id").count()
    popular = [r["question_id"] for r in by_likes.orderBy(F.desc("count"), "question_id").limit(max(m - 1, 0)).collect()]

    others = likes.where(~F.col("question_id").isin(*popular)) if popular else likes
    stretch = F.floor(F.col("at") / width)
    earlier = others.select("question_id", F.col("user_id").alias("one"), F.col("at").alias("at_one"), stretch.alias("stretch"))
    later = others.select("question_id", F.col("user_id").alias("other"), "at", F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
    users = F.least("one", "other").alias("user_a"), F.greatest("one", "other").alias("user_b")
    close = (F.col("one") != F.col("other")) & (F.col("at") - F.col("at_one")).between(0, minutes * 60_000_000)
    met = earlier.join(later, ["question_id", "stretch"]).where(close).select("question_id", *users).distinct()
    pairs = met.groupBy("user_a", "user_b").agg(F.count("*").alias("n_questions"))

    if popular:
        liked = likes.where(F.col("question_id").isin(*popular))
        one = liked.select("question_id", F.col("user_id").alias("user_a"), F.col("at").alias("at_a"))
        other = liked.select("question_id", F.col("user_id").alias("user_b"), F.col("at").alias("at_b"))
        again = pairs.join(one, "user_a").join(other, ["question_id", "user_b"])
        again = again.where(F.abs(F.col("at_a") - F.col("at_b")) <= minutes * 60_000_000)
        again = again.groupBy("user_a", "user_b").agg(F.count_distinct("question_id").alias("n_popular"))
        pairs = pairs.join(again, ["user_a", "user_b"], "left")
        pairs = pairs.select("user_a", "user_b", (F.col("n_questions") + F.coalesce("n_popular", F.lit(0))).alias("n_questions"))
    return pairs.where(F.col("n_questions") >= m)


LIKES_WHEN_REPLIED_SQL = """
SELECT r.id AS reply_id, r.subject_question_id AS question_id,
       CASE WHEN rt.created_at IS NOT NULL THEN COUNT(u.id) END AS num_likes
FROM replies r LEFT JOIN reply_times rt ON rt.id = r.id
LEFT JOIN (questions_like l JOIN like_times lt ON lt.id = l.id JOIN users u ON u.id = l.user_id)
  ON l.question_id = r.subject_question_id AND lt.created_at <= rt.created_at
GROUP BY r.id, r.subject_question_id, rt.created_at
"""

COORDINATED_LIKERS_SQL = """
WITH l AS (SELECT DISTINCT question_id AS q, user_id AS u, epoch_us(created_at) AS at
           FROM questions_like JOIN like_times USING (id) WHERE created_at IS NOT NULL)
SELECT a.u AS user_a, b.u AS user_b, COUNT(DISTINCT a.q) AS n_questions
FROM l a JOIN l b ON a.q = b.q AND a.u < b.u AND ABS(a.at - b.at) <= {minutes} * 60000000
GROUP BY 1, 2 HAVING COUNT(DISTINCT a.q) >= {m}
"""
