"""Distributed numbering and top-n against a plain Python sort, on random inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agora.functions.ranking import number_rows, ranked_top_n, top_n

rows_strategy = st.lists(
    st.tuples(st.integers(min_value=-5, max_value=5), st.one_of(st.none(), st.floats(-3, 3))),
    min_size=0,
    max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=6), n=st.integers(-1, 12))
def test_numbering_matches_a_sort(spark, rows, parts, n):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "uid long, g int, v double").repartition(parts)
    order = [F.desc("g"), F.asc("uid")]
    want = [r[0] for r in sorted(data, key=lambda r: (-r[1], r[0]))]

    numbered = {r["uid"]: r["rn"] for r in number_rows(df, order, "rn").collect()}
    assert [u for u, _ in sorted(numbered.items(), key=lambda kv: kv[1])] == want
    assert sorted(numbered.values()) == list(range(1, len(data) + 1))

    expected = want if n < 0 else want[:n]
    assert [r["uid"] for r in top_n(df, order, n).collect()] == expected
    ranked = ranked_top_n(df, order, n).collect()
    assert [(r["uid"], r["rank"]) for r in sorted(ranked, key=lambda r: r["rank"])] == [
        (u, i + 1) for i, u in enumerate(expected)
    ]


def test_large_n_path_matches_the_limit_path(spark, monkeypatch):
    import agora.functions.ranking as ranking

    data = [(i, i % 4) for i in range(30)]
    df = spark.createDataFrame(data, "uid long, g int").repartition(4)
    order = [F.desc("g"), F.asc("uid")]
    small = [r["uid"] for r in ranking.top_n(df, order, 7).collect()]
    monkeypatch.setattr(ranking, "TOP_N_IN_ONE_TASK", 3)
    assert [r["uid"] for r in ranking.top_n(df, order, 7).collect()] == small
    ranked = ranking.ranked_top_n(df, order, 7).collect()
    assert sorted((r["rank"], r["uid"]) for r in ranked) == list(zip(range(1, 8), small))
