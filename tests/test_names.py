"""Name variants against a plain Python grouping of the same rows."""

from __future__ import annotations

import pytest

from agora.functions.text import normalize_name_text
from agora.operators import metrics
from agora.plans import reports
from agora.sources.tables import tables_from_rows
from forum_data import data_dir, duck


def brute(rows):
    groups = {}
    for i, f, l in rows:
        if f is None or l is None:
            continue
        key = (normalize_name_text(f), normalize_name_text(l))
        g = groups.setdefault(key, (set(), set()))
        g[0].add((f, l))
        if i is not None:
            g[1].add(i)
    return {k: (len(v[0]), len(v[1])) for k, v in groups.items() if len(v[0]) >= 2}


def test_normalize_name_text():
    # Made-up spellings: decomposed e-acute, tabs, doubled and outer blanks, case.
    assert normalize_name_text("  Zélie\tDU  Pont ") == "zélie du pont"
    assert normalize_name_text("ÉLODIE") == "élodie"
    assert normalize_name_text(None) is None


def test_made_up_variants(spark):
    rows = [
        (1, "Ann", "Lee"), (2, "ann", "Lee"), (3, " Ann ", "LEE"), (3, " Ann ", "LEE"),
        (4, "Zoë", "Roe"), (5, "Zoë", "Roe"), (6, "Max", None), (7, "Max", "Ng"),
    ]
    t = tables_from_rows(spark, {"users": rows})
    got = {(r[0], r[1]): (r[2], r[3]) for r in metrics.name_variants(t).collect()}
    assert got == brute(rows)
    assert got[("ann", "lee")] == (3, 3)
    assert got[("zoë", "roe")] == (2, 2)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stored_variants(spark, dataset):
    root = data_dir(dataset)
    rows = duck(root).sql("SELECT id, fname, lname FROM users").fetchall()
    got = {(r[0], r[1]): (r[2], r[3]) for r in reports.name_variants(spark, root).collect()}
    assert got == brute(rows)
