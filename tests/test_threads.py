"""Reply walks against a plain Python walk over the same rows."""

from __future__ import annotations

from collections import Counter

import pytest

from agora.operators import threads
from agora.plans import reports
from agora.sources.tables import load_tables, tables_from_rows
from forum_data import data_dir


def brute_walks(rows):
    parent = {r[0]: r[2] for r in rows}
    out = {}
    for rid in parent:
        seen = [rid]
        cur = rid
        while True:
            p = parent[cur]
            if p is None:
                out[rid] = ("root", cur, len(seen) - 1, seen[1:])
                break
            if p not in parent:
                out[rid] = ("missing", None, None, seen[1:])
                break
            if p in seen:
                out[rid] = ("cycle", None, None, seen[1:])
                break
            seen.append(p)
            cur = p
    return out


# Made-up replies for the test: trees, a self-parent, a loop of three with a
# tail leading into it, a missing parent and a parent under another question.
ODD_REPLIES = [
    (1, 10, None, 1, "root"),
    (2, 10, 1, 2, "child"),
    (3, 10, 2, 1, "grandchild"),
    (4, 11, 3, 3, "under another question"),
    (5, 10, 5, 1, "own parent"),
    (6, 12, 8, 1, "loop"),
    (7, 12, 6, 1, "loop"),
    (8, 12, 7, 1, "loop"),
    (9, 12, 6, 2, "tail into loop"),
    (10, 12, 9, 2, "tail into loop"),
    (11, 13, 999, 1, "missing parent"),
    (12, 13, 11, 1, "under missing"),
    (13, 14, 14, 1, "two-loop"),
    (14, 14, 13, 1, "two-loop"),
]


def _check(t, rows):
    want = brute_walks(rows)
    got = {r["id"]: r for r in threads.reply_walks(t).collect()}
    assert set(got) == set(want)
    for rid, (chain, root_id, depth, ancestors) in want.items():
        g = got[rid]
        assert (g["chain"], g["root_id"], g["depth"]) == (chain, root_id, depth), rid
        assert list(g["ancestors"]) == ancestors, rid

    cycles = {r["id"]: (r["cycle_id"], r["cycle_length"]) for r in threads.reply_cycles(t).collect()}
    parent = {r[0]: r[2] for r in rows}
    want_cycles = {}
    for rid in parent:
        seen, cur = [], rid
        while cur in parent and parent[cur] is not None and cur not in seen:
            seen.append(cur)
            cur = parent[cur]
        if cur == rid and seen:
            want_cycles[rid] = (min(seen), len(seen))
    assert cycles == want_cycles

    counts = {r["id"]: (r["n_children"], r["n_descendants"]) for r in threads.reply_descendant_counts(t).collect()}
    kids = Counter(p for (i, _, p, _, _) in rows if p is not None and p != i)
    desc = Counter(a for v in want.values() for a in v[3])
    for rid in parent:
        assert counts[rid] == (kids.get(rid, 0), desc.get(rid, 0)), rid


def test_odd_threads(spark):
    t = tables_from_rows(spark, {"replies": ODD_REPLIES})
    _check(t, ODD_REPLIES)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_stored_threads(spark, dataset):
    import os

    root = data_dir(dataset)
    if not os.path.isdir(root):
        pytest.skip("no dataset")
    t = load_tables(spark, root)
    rows = [tuple(r) for r in t.replies.collect()]
    _check(t, rows)


def test_thread_stats_and_view(spark):
    t = tables_from_rows(
        spark,
        {"replies": ODD_REPLIES, "users": [(1, "Ann", "Lee"), (1, "Ann", "Lee2"), (2, "Bo", "Ng")]},
    )
    stats = {r["question_id"]: tuple(r)[1:] for r in threads.question_thread_stats(t).collect()}
    assert stats[10] == (4, 1, 2, 1)
    assert stats[11] == (1, 0, 3, 0)
    assert stats[12] == (5, 0, None, 5)
    view = threads.question_thread_view(t, 10).collect()
    # reply 1 and 3 have a writer stored twice; reply 5 is its own parent.
    assert Counter(r["reply_id"] for r in view) == Counter({1: 2, 3: 2, 2: 1, 5: 2})
    assert {r["reply_id"]: r["depth"] for r in view}[3] == 2
    assert threads.question_thread_view(t, None).count() == 0


def test_reports_run(spark):
    root = data_dir("sf0.001")
    assert reports.question_thread_stats(spark, root).count() > 0


def test_thread_order(spark):
    t = tables_from_rows(spark, {"replies": ODD_REPLIES})
    want = brute_walks(ODD_REPLIES)
    rows = threads.question_thread_order(t).collect()
    got = {r["reply_id"]: list(r["thread_path"]) for r in rows}
    expected = {rid: list(reversed(v[3])) + [rid] for rid, v in want.items() if v[0] == "root"}
    assert got == expected
    # Sorting by the path puts every parent before its children.
    order = [r["reply_id"] for r in sorted(rows, key=lambda r: list(r["thread_path"]))]
    parent = {r[0]: r[2] for r in ODD_REPLIES}
    for rid in order:
        if parent[rid] is not None:
            assert order.index(parent[rid]) < order.index(rid)


def test_depth_of_a_chain_of_thousands(spark):
    n = 3000
    rows = [(i, 1, i - 1 if i > 1 else None, 1, "") for i in range(1, n + 1)]
    loop = [(n + 1, 1, n + 3, 1, ""), (n + 2, 1, n + 1, 1, ""), (n + 3, 1, n + 2, 1, ""), (n + 4, 1, n + 3, 1, "")]
    found = {r["id"]: tuple(r)[1:] for r in threads.reply_depth(tables_from_rows(spark, {"replies": rows + loop})).collect()}
    assert all(found[i] == ("root", 1, i - 1) for i in range(1, n + 1))
    assert all(found[n + i] == ("cycle", None, None) for i in range(1, 5))
