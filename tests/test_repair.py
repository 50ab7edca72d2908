"""Repaired tables obey every constraint and keep every row they can."""

from __future__ import annotations

import random

from agora.operators import integrity
from agora.plans.repair import repair_tables
from agora.sources.tables import FORUM_TABLES, load_tables, tables_from_rows


def largest_good_set(rows: dict[str, list]) -> dict[str, set]:
    """Drops rows that break a rule until none does."""
    good = {name: set(rows[name]) for name in FORUM_TABLES}
    conflicts = {n: {r[0] for r in good[n] if sum(q[0] == r[0] for q in good[n]) > 1} for n in FORUM_TABLES}
    refs = {"users": {}, "questions": {3: "users"}, "question_follows": {1: "users", 2: "questions"},
            "replies": {1: "questions", 2: "replies", 3: "users"}, "questions_like": {1: "questions", 2: "users"}}
    while True:
        ids = {name: {r[0] for r in good[name]} for name in FORUM_TABLES}
        bad = [
            (name, r)
            for name in FORUM_TABLES
            for r in good[name]
            if r[0] is None
            or r[0] in conflicts[name]
            or any(v is None and (name, i) != ("replies", 2) for i, v in enumerate(r))
            or any(r[i] is not None and r[i] not in ids[parent] for i, parent in refs[name].items())
        ]
        if not bad:
            return good
        for name, r in bad:
            good[name].discard(r)


def made_up_forum(draw: random.Random) -> dict[str, list]:
    key = lambda n: draw.choice([*range(1, n), draw.choice([None, n + 50])]) if draw.random() < 0.1 else draw.randrange(1, n)
    text = lambda: None if draw.random() < 0.03 else draw.choice(["", "a", "b"])
    rows = {
        "users": [(i, text(), text()) for i in range(1, 40)],
        "questions": [(i, text(), text(), key(40)) for i in range(1, 60)],
        "question_follows": [(i, key(40), key(60)) for i in range(1, 60)],
        "replies": [(i, key(60), draw.choice([None, key(120)]), key(40), text()) for i in range(1, 120)],
        "questions_like": [(i, key(60), key(40)) for i in range(1, 80)],
    }
    for name in FORUM_TABLES:
        rows[name] += draw.sample(rows[name], 3) + [(draw.randrange(1, 30), *draw.choice(rows[name])[1:]), (None, *rows[name][0][1:])]
    return rows


def test_good_rows_are_the_largest_valid_set(spark, tmp_path):
    rows = made_up_forum(random.Random(4))
    # A chain of 40 replies below a missing parent, one below a loop, and users whose nulls stand in different places.
    rows["replies"] += [(1000 + i, 1, 999 + i, 1, "x") for i in range(40)] + [(2000, 1, 2001, 1, "x"), (2001, 1, 2000, 1, "x"), (2002, 1, 2001, 1, "x")]
    rows["users"] += [(500, None, "a"), (500, "a", None)]
    rows["users"][0], rows["questions"][0] = (1, "a", "b"), (1, "a", "b", 1)
    good = largest_good_set(rows)
    bad = {(r["table_name"], r["id"]): r["reason"] for r in repair_tables(tables_from_rows(spark, rows), str(tmp_path / "a")).collect()}
    repaired = load_tables(spark, str(tmp_path / "a" / "good"))
    for name in FORUM_TABLES:
        assert sorted(map(tuple, repaired.table(name).collect()), key=repr) == sorted(good[name], key=repr)
        assert {i for table, i in bad if table == name} == {r[0] for r in set(rows[name]) - good[name]}
    assert bad["users", 500] == "conflict" and bad["users", None] == "null" and bad["replies", 1039] == "reference"
    assert integrity.integrity_report(repaired).where("NOT valid").count() == 0
    assert repair_tables(repaired, str(tmp_path / "b")).count() == 0
