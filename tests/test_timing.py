"""Time-based joins against plain comparisons of every pair."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from agora.operators.timing import coordinated_likers, likes_when_replied
from agora.sources.tables import tables_from_rows

START = datetime(2025, 5, 1, 22)
TIMES = "id long, created_at timestamp"


def made_up_likes(draw: random.Random):
    """Likes of a few questions within two days; question 1 gets a third of them."""
    likes = [(i, draw.choice([1, 1, 1, *range(2, 8)]), draw.randrange(1, 15)) for i in range(300)]
    times = [(i, START + timedelta(minutes=draw.randrange(2880))) for i in range(300) if i % 50]
    return likes + likes[:4], times


@pytest.mark.parametrize("minutes, m", [(30, 1), (30, 2), (0, 1), (45, 3), (300, 6)])
def test_coordinated_likers(spark, minutes, m):
    likes, times = made_up_likes(random.Random(minutes + m))
    at, met = dict(times), defaultdict(set)
    for (i, q, u), (j, p, v) in combinations(likes, 2):
        if q == p and u != v and i in at and j in at and abs(at[i] - at[j]) <= timedelta(minutes=minutes):
            met[min(u, v), max(u, v)].add(q)
    found = coordinated_likers(tables_from_rows(spark, {"questions_like": likes}), {"like_times": spark.createDataFrame(times, TIMES)}, minutes, m)
    assert sorted(map(tuple, found.collect())) == sorted((*pair, len(qs)) for pair, qs in met.items() if len(qs) >= m)


def test_likes_when_replied(spark):
    draw = random.Random(1)
    likes, times = made_up_likes(draw)
    users = [(u, "a", "b") for u in range(1, 12)] + [(3, "c", "d")]
    replies = [(i, draw.randrange(1, 10), None, 1, "x") for i in range(100)]
    reply_times = [(i, START + timedelta(minutes=draw.randrange(-100, 3000))) for i in range(90)]
    at, replied = dict(times), dict(reply_times)
    expected = []
    for i, q, *_ in replies:
        known = [u for j, p, u in likes if i in replied and p == q and j in at and at[j] <= replied[i]]
        expected.append((i, q, sum(row[0] == u for u in known for row in users) if i in replied else None))
    t = tables_from_rows(spark, {"users": users, "replies": replies, "questions_like": likes})
    clocks = {"like_times": spark.createDataFrame(times, TIMES), "reply_times": spark.createDataFrame(reply_times, TIMES)}
    assert sorted(map(tuple, likes_when_replied(t, clocks).collect())) == expected


def test_digest_starts_at_utc_whatever_the_time_zone(spark):
    from agora.operators.activity import follow_digest

    t = tables_from_rows(spark, {"users": [(1, "a", "b")], "question_follows": [(1, 1, 5)], "replies": [(1, 5, None, 2, "x")]})
    times = {"reply_times": spark.createDataFrame([(1,)], "id long").selectExpr("id", "timestamp_micros(1746136800000000) AS created_at")}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # The reply was written on 1 May 2025 at 22:00 UTC.
        assert follow_digest(t, times, "2025-05-01 22:00:00").count() == 1
        assert follow_digest(t, times, "2025-05-01 22:00:01").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
