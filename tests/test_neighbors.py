"""Core numbers, triangles, reach, samples and similar names against plain versions."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from agora.functions.text import normalize_name_text
from agora.operators.names import similar_user_names
from agora.sources.tables import tables_from_rows


def cores_by_peeling(nodes, links) -> dict[int, int]:
    """Takes away the user with the fewest links, one by one."""
    left, found, core = {v: set(links.get(v, ())) for v in nodes}, {}, 0
    while left:
        v = min(left, key=lambda u: len(left[u]))
        core = found[v] = max(core, len(left[v]))
        for u in left.pop(v):
            left[u].discard(v)
    return found


def test_similar_names(spark):
    names = ["Ann", "Anna", "ann ", "Hanna", "Bob", "Bo", "B", "", "An🙂", "Nan", "Aan", "Zoë", "Zoë", "Zoe", "aaaa", "aaaaa", "x" * 300, "x" * 301]
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in names for b in ("Lee", "lee", "Li", "", None, "Le e"))] + [(0, "Ann", "Lee"), (0, "Ann", "Lea")]
    ids = defaultdict(set)
    for i, a, b in rows:
        if a is not None and b is not None:
            ids[normalize_name_text(a), normalize_name_text(b)].add(i)

    def one_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    want = [
        (*a, *b, len(ids[a]), len(ids[b]))
        for a, b in combinations(sorted(ids), 2)
        if a[0] == b[0] and one_apart(a[1], b[1]) or a[1] == b[1] and one_apart(a[0], b[0])
    ]
    assert sorted(map(tuple, similar_user_names(tables_from_rows(spark, {"users": rows})).collect())) == sorted(want)
