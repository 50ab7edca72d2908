"""Estimates against exact answers, within the stated error bounds."""

from __future__ import annotations

import pytest

from agora.plans import reports
from forum_data import data_dir, duck


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_likers_within_bounds(spark, dataset):
    root = data_dir(dataset)
    exact = dict(duck(root).sql(
        "SELECT question_id, COUNT(DISTINCT user_id) FROM questions_like "
        "WHERE question_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in reports.approx_distinct_likers(spark, root).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[q] - d) / max(d, 1) for q, d in exact.items()]
    assert all(e <= 0.15 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(v >= 1 for v in got.values())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, dataset):
    root = data_dir(dataset)
    counts = sorted(c for (c,) in duck(root).sql(
        "SELECT COUNT(*) FROM questions_like GROUP BY question_id").fetchall())
    n = len(counts)
    rows = reports.approx_like_count_quantiles(spark, root).orderBy("quantile").collect()
    assert [r["quantile"] for r in rows] == [0.5, 0.9, 0.99, 0.999]
    values = [r["value"] for r in rows]
    assert values == sorted(values)
    for r in rows:
        positions = [i + 1 for i, c in enumerate(counts) if c == r["value"]]
        assert any(abs(pos - r["quantile"] * n) <= 0.01 * n + 1 for pos in positions)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heavy_questions(spark, dataset):
    root = data_dir(dataset)
    con = duck(root)
    total = con.sql("SELECT COUNT(*) FROM questions_like").fetchall()[0][0]
    share = {q: c / total for q, c in con.sql(
        "SELECT question_id, COUNT(*) FROM questions_like GROUP BY 1").fetchall()}
    got = {r[0]: r[1] for r in reports.approx_heavy_liked_questions(spark, root).collect()}
    assert {q for q, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[q] >= 0.009 and abs(got[q] - share[q]) <= 0.0005 for q in got)


def test_distinct_title_karma(spark):
    root = data_dir("sf0.01")
    exact = {r[0]: r[1] for r in reports.average_karma(spark, root).collect()}
    got = {r[0]: r[1] for r in reports.approx_distinct_title_karma(spark, root).collect()}
    assert set(got) == set(exact)
    for u, k in exact.items():
        if k is None:
            assert got[u] is None
        elif k == 0:
            assert got[u] == 0.0
        else:
            assert abs(got[u] - k) / k <= 0.15
