"""The batch importer against a plain sequential Python importer."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from agora.plans import importer
from agora.sources.tables import FORUM_TABLES, INSERT_LOG_SCHEMA, tables_from_rows
from forum_data import data_dir, duck

NOON = datetime(2026, 3, 1, 12)
REQUIRED = {
    "users": ("fname", "lname"),
    "questions": ("title", "body", "associated_author"),
    "question_follows": ("users_id", "questions_id"),
    "replies": ("subject_question_id", "writer", "body"),
    "questions_like": ("question_id", "user_id"),
}
REFS = {
    "users": (),
    "questions": (("associated_author", "users"),),
    "question_follows": (("users_id", "users"), ("questions_id", "questions")),
    "replies": (("subject_question_id", "questions"), ("parent_reply", "replies"), ("writer", "users")),
    "questions_like": (("question_id", "questions"), ("user_id", "users")),
}


def sequential_import(root, only_batch=None, order="batch_id"):
    con = duck(root)
    ids = {t: {r[0] for r in con.sql(f"SELECT id FROM {t} WHERE id IS NOT NULL").fetchall()} for t in FORUM_TABLES}
    top = {t: con.sql(f"SELECT COALESCE(MAX(id), 0) FROM {t}").fetchall()[0][0] for t in FORUM_TABLES}
    cols = [c[0] for c in con.sql("DESCRIBE insert_batches").fetchall()]
    rows = con.sql(
        "SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, seq ORDER BY arrived_at) rn "
        "FROM insert_batches) WHERE rn = 1"
    ).fetchall()
    batches = {}
    for r in rows:
        d = dict(zip(cols, r))
        batches.setdefault(d["batch_id"], []).append(d)
    if only_batch is not None:
        batches = {b: [d for d in v if d["target_table"] == "questions_like"]
                   for b, v in batches.items() if b == only_batch}
        batches = {b: v for b, v in batches.items() if v}
    keyed = sorted(batches, key=lambda b: (min(d["arrived_at"] for d in batches[b]), b) if order == "arrival" else b)
    out = {}
    for b in keyed:
        drows = sorted(batches[b], key=lambda d: d["seq"])
        table = min(d["target_table"] for d in drows)
        ok = True
        for d in drows:
            if any(d[c] is None for c in REQUIRED[d["target_table"]]):
                ok = False
            for c, parent in REFS[d["target_table"]]:
                if d[c] is not None and d[c] not in ids[parent]:
                    ok = False
        if ok:
            first = top[table] + 1
            for d in drows:
                top[table] += 1
                ids[table].add(top[table])
            out[b] = (table, len(drows), True, first, top[table])
        else:
            out[b] = (table, len(drows), False, None, None)
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_import_matches_sequential(spark, dataset):
    root = data_dir(dataset)
    if not os.path.isdir(root):
        pytest.skip("no dataset")
    folder = tempfile.mkdtemp(prefix="import-")
    got = {r["batch_id"]: tuple(r)[1:] for r in importer.import_insert_batches(spark, root, folder).collect()}
    want = sequential_import(root)
    assert got == want
    # A rerun finds every batch applied and appends nothing.
    again = importer.import_insert_batches(spark, root, folder)
    assert {r["batch_id"]: tuple(r)[1:] for r in again.collect()} == want


def _write_forum(spark, folder, stored, log):
    """Store made-up tables and log rows, given as dicts with a number and a table."""
    tables = tables_from_rows(spark, stored)
    for name in FORUM_TABLES:
        tables.table(name).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    names = [f.name for f in INSERT_LOG_SCHEMA.fields]
    rows = [tuple((dict(seq=1, sent_at=NOON, arrived_at=NOON) | row).get(name) for name in names) for row in log]
    spark.createDataFrame(rows, INSERT_LOG_SCHEMA).write.mode("overwrite").parquet(f"{folder}/insert_batches.parquet")


def test_chain_that_breaks(spark):
    """Each reply answers the one before; one names a reply that does not exist yet."""
    folder = tempfile.mkdtemp(prefix="replies-")
    log = [dict(batch_id=i, target_table="replies", subject_question_id=1, writer=1, body="r", parent_reply=i - 1 or None) for i in range(1, 51)]
    log[45]["parent_reply"] = 50
    _write_forum(spark, folder, {"users": [(1, "a", "b")], "questions": [(1, "t", "b", 1)]}, log)
    found = {r["batch_id"]: r["first_id"] for r in importer.import_insert_batches(spark, folder, f"{folder}/state").collect()}
    # After the failure ids lag by one, so each later reply names an id that would be its own.
    want, top = {}, 0
    for row in log:
        known = row["parent_reply"] is None or row["parent_reply"] <= top
        top += known
        want[row["batch_id"]] = top if known else None
    assert found == want and found[45] == 45 and found[46] is None


def test_long_valid_chain_takes_few_passes(spark, monkeypatch):
    folder, passes, settle = tempfile.mkdtemp(prefix="replies-"), [], importer._settle
    monkeypatch.setattr(importer, "_settle", lambda *args: passes.append(1) or settle(*args))
    log = [dict(batch_id=i, target_table="replies", subject_question_id=1, writer=1, body="r", parent_reply=i - 1 or None) for i in range(1, 51)]
    _write_forum(spark, folder, {"users": [(1, "a", "b")], "questions": [(1, "t", "b", 1)]}, log)
    found = importer.import_insert_batches(spark, folder, f"{folder}/state").collect()
    assert {r["batch_id"]: r["first_id"] for r in found} == {i: i for i in range(1, 51)}
    assert len(passes) <= 3


def test_new_export_starts_afresh(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    log = [dict(batch_id=1, target_table="users", fname="new", lname="user")]
    for top in (1, 7):
        _write_forum(spark, folder, {"users": [(i, "a", "b") for i in range(1, top + 1)]}, log)
        for _ in range(2):
            assert [r["first_id"] for r in importer.import_insert_batches(spark, folder).collect()] == [top + 1]


def test_batches_that_refer_to_rows_of_the_same_log(spark):
    """Users, then their questions, then likes of those, with rejected batches in between."""
    folder = tempfile.mkdtemp(prefix="chain-")
    stored = {"users": [(10, "a", "b")], "questions": [(20, "t", "b", 10)]}
    tables = tables_from_rows(spark, stored)
    for name in FORUM_TABLES:
        tables.table(name).write.parquet(f"{folder}/in/{name}.parquet")
    names = [f.name for f in INSERT_LOG_SCHEMA.fields]
    log = []

    def batch(number, table, *rows):
        for seq, values in enumerate(rows, 1):
            row = dict(batch_id=number, seq=seq, target_table=table, sent_at=NOON, arrived_at=NOON) | values
            log.append(tuple(row.get(name) for name in names))

    batch(1, "users", dict(fname="c", lname="d"), dict(fname="e", lname="f"))  # ids 11, 12
    batch(2, "users", dict(fname="g"))  # rejected
    batch(3, "questions", dict(title="t", body="b", associated_author=12))  # id 21
    batch(4, "questions", dict(title="t", body="b", associated_author=13))  # rejected: nobody has id 13 yet
    batch(5, "users", dict(fname="h", lname="i"))  # id 13
    batch(6, "questions", dict(title="t", body="b", associated_author=13))  # id 22
    batch(7, "questions_like", dict(question_id=22, user_id=13), dict(question_id=21, user_id=11))
    batch(8, "questions_like", dict(question_id=23, user_id=13))  # rejected
    batch(9, "replies", dict(subject_question_id=22, writer=12, body="r"))
    batch(10, "replies", dict(subject_question_id=22, writer=12, body="r", parent_reply=1))
    spark.createDataFrame(log, INSERT_LOG_SCHEMA).write.parquet(f"{folder}/in/insert_batches.parquet")
    for name in (*FORUM_TABLES, "insert_batches"):
        spark.read.parquet(f"{folder}/in/{name}.parquet").toPandas().to_parquet(f"{folder}/{name}.parquet")
    want = sequential_import(folder)
    assert [b for b in sorted(want) if not want[b][2]] == [2, 4, 8]
    found = importer.import_insert_batches(spark, f"{folder}/in", f"{folder}/state").collect()
    assert {r["batch_id"]: tuple(r)[1:] for r in found} == want


def test_append_like_batch(spark):
    root = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="append-")
    con = duck(root)
    stored = con.sql("SELECT COUNT(*), MAX(id) FROM questions_like").fetchall()[0]
    want = sequential_import(root, only_batch=7)
    after = importer.append_like_batch(spark, root, 7, folder)
    n_new = want[7][1] if want.get(7, (None, 0, False))[2] else 0
    assert after.count() == stored[0] + n_new
    if n_new:
        ids = sorted(r["id"] for r in after.where(f"id > {stored[1]}").collect())
        assert ids == list(range(stored[1] + 1, stored[1] + n_new + 1))
    # Appending the same batch again changes nothing.
    assert importer.append_like_batch(spark, root, 7, folder).count() == stored[0] + n_new


def test_refresh_like_counts(spark):
    from agora.operators import metrics
    from agora.plans import refresh
    from agora.sources.store import ForumStore
    from forum_data import rows_of_spark

    root = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="refresh-")
    got = refresh.refresh_like_counts(spark, root, folder)
    after = ForumStore(spark, root, os.path.join(folder, "store")).tables()
    want = metrics.num_likes(after)
    assert rows_of_spark(got) == rows_of_spark(want)
    # A second refresh finds every import run merged and changes nothing.
    assert rows_of_spark(refresh.refresh_like_counts(spark, root, folder)) == rows_of_spark(want)


def test_append_rows_general(spark):
    from agora.plans.importer import append_rows
    from agora.sources.store import ForumStore
    from agora.sources.tables import tables_from_rows

    folder = tempfile.mkdtemp(prefix="seed-")
    base = os.path.join(folder, "base")
    # Made-up starting tables: two users and one question.
    t = tables_from_rows(spark, {"users": [(1, "Ann", "Lee"), (2, "Bo", "Ng")],
                                 "questions": [(1, "How?", "Help", 1)]})
    for name in FORUM_TABLES:
        t.table(name).write.parquet(os.path.join(base, f"{name}.parquet"))
    store = ForumStore(spark, base, os.path.join(folder, "store"))
    replies = spark.createDataFrame(
        [(1, 1, None, 2, "root"), (2, 1, 1, 1, "child of the first new reply")],
        "k int, subject_question_id bigint, parent_reply bigint, writer bigint, body string",
    )
    after = append_rows(store, "replies", replies, "k")
    got = sorted(tuple(r) for r in after.collect())
    assert got == [(1, 1, None, 2, "root"), (2, 1, 1, 1, "child of the first new reply")]
    # A missing user, or a parent that only comes later in the batch, refuses the whole batch.
    for bad_rows in (
        [(1, 1, None, 99, "missing writer"), (2, 1, None, 1, "fine")],
        [(1, 1, 4, 1, "parent comes later"), (2, 1, None, 1, "fine")],
    ):
        bad = spark.createDataFrame(
            bad_rows, "k int, subject_question_id bigint, parent_reply bigint, writer bigint, body string"
        )
        assert append_rows(store, "replies", bad, "k").count() == 2


def test_assign_ids_ignores_partitioning(spark):
    from agora.operators.insert_log import assign_like_ids
    from agora.sources.tables import load_tables, read_insert_log

    root = data_dir("sf0.001")
    t = load_tables(spark, root)
    log = read_insert_log(spark, root)
    a = sorted(tuple(r) for r in assign_like_ids(t.questions_like, log).collect())
    b = sorted(tuple(r) for r in assign_like_ids(t.questions_like.repartition(7), log.repartition(5, "seq")).collect())
    assert a == b
    ids = sorted(r[2] for r in a)
    assert ids == list(range(ids[0], ids[0] + len(ids)))
