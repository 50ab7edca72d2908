"""Like-graph jobs against a plain Python union-find and power iteration."""

from __future__ import annotations

import numpy as np
import pytest
from agora.plans import reports
from forum_data import data_dir, duck

EDGES_SQL = """
SELECT l.user_id AS src, q.associated_author AS dst, COUNT(*) AS w
FROM questions_like l JOIN questions q ON q.id = l.question_id
WHERE l.user_id <> q.associated_author
  AND l.user_id IN (SELECT id FROM users) AND q.associated_author IN (SELECT id FROM users)
GROUP BY 1, 2
"""


def _graph(root):
    con = duck(root)
    nodes = sorted(r[0] for r in con.sql("SELECT DISTINCT id FROM users WHERE id IS NOT NULL").fetchall())
    return nodes, con.sql(EDGES_SQL).fetchall()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_components_match_union_find(spark, dataset):
    nodes, edges = _graph(data_dir(dataset))
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in nodes:
        members.setdefault(find(v), []).append(v)
    want = {v: min(vs) for vs in members.values() for v in vs}
    got = dict(reports.user_like_components(spark, data_dir(dataset)).collect())
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_pagerank_matches_power_iteration(spark, dataset):
    nodes, edges = _graph(data_dir(dataset))
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[index[a], index[b]] += w
    out = m.sum(axis=1)
    x = np.full(n, 1.0 / n)
    for _ in range(300):
        dangling = x[out == 0].sum()
        flow = (x[out > 0] / out[out > 0]) @ m[out > 0]
        x = 0.15 / n + 0.85 * (flow + dangling / n)
    got = dict(reports.author_like_pagerank(spark, data_dir(dataset)).collect())
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v, i in index.items():
        assert abs(got[v] - x[i]) <= 1e-9 * max(1.0, x[i] * n)
