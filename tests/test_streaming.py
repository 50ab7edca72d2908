"""Streaming jobs end equal to their batch counterparts, and a rerun adds nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from agora.operators import insert_log, metrics
from agora.plans import importer
from agora.sources.tables import load_tables, read_insert_log
from agora.streaming import jobs
from forum_data import data_dir, rows_of_spark


def _same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


def test_stream_counts_match_batch(spark):
    root = data_dir("sf0.001")
    t = load_tables(spark, root)
    folder = tempfile.mkdtemp(prefix="stream-")
    likes = jobs.stream_num_likes(spark, root, folder + "/likes")
    want = metrics.user_checked_likes(t).select(
        F.col("qid").alias("question_id"), F.col("n").cast("long").alias("num_likes")
    )
    _same(likes, want)
    # Running again over the same checkpoint finds nothing new and counts nothing twice.
    _same(jobs.stream_num_likes(spark, root, folder + "/likes"), want)

    follows = jobs.stream_num_follows(spark, root, folder + "/follows")
    _same(follows, t.question_follows.groupBy(F.col("questions_id").alias("question_id")).agg(
        F.count(F.lit(1)).alias("num_follows")))

    replies = jobs.stream_reply_counts(spark, root, folder + "/replies")
    _same(replies, t.replies.groupBy(F.col("subject_question_id").alias("question_id")).agg(
        F.count(F.lit(1)).alias("num_replies"),
        F.count(F.when(F.col("parent_reply").isNull(), 1)).alias("num_top_level")))


def test_stream_most_liked_matches_batch(spark):
    root = data_dir("sf0.001")
    t = load_tables(spark, root)
    folder = tempfile.mkdtemp(prefix="stream-")
    for n in (10, -1):
        got = jobs.stream_most_liked(spark, root, n, f"{folder}/{n}")
        want = metrics.most_liked(t, n).select("id", "num_likes")
        assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_stream_dedup_matches_batch(spark):
    root = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="stream-")
    got = jobs.stream_dedup_inserts(spark, root, folder)
    _same(got, insert_log.batch_rows(read_insert_log(spark, root)))


def test_stream_import_matches_batch(spark):
    root = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="stream-")
    got = jobs.stream_import_batches(spark, root, folder + "/s")
    # With the whole log in one micro-batch, arrival order and batch order
    # agree on this data, so the outcomes equal the batch importer's.
    want = importer.import_insert_batches(spark, root, folder + "/b")
    _same(got, want)
    _same(jobs.stream_import_batches(spark, root, folder + "/s"), want)


def test_stream_hourly_counts_close_hours(spark):
    root = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="stream-")
    got = {(r["target_table"], r["window_start"]): r["n_rows"]
           for r in jobs.stream_hourly_insert_counts(spark, root, folder).collect()}
    full = {(r["target_table"], r["window_start"]): r["n_rows"]
            for r in insert_log.hourly_insert_counts(read_insert_log(spark, root)).collect()}
    # Every closed hour is final and equals the batch count; only the last
    # hour, within the lateness allowance, may still be open.
    assert got and len(full) - len(got) <= 1
    for key, n in got.items():
        assert full[key] == n


def _split_dataset(spark, src_root, folder, table, order_col, parts, key=None):
    """Copy a dataset, writing ``table`` as ``parts`` files that arrive in ``order_col`` order.

    ``key``, if given, is the column expression to split on instead of ``order_col``.
    """
    import os
    import time

    from agora.sources.tables import FORUM_TABLES, read_table

    for name in FORUM_TABLES + ("insert_batches",):
        if name != table:
            read_table(spark, src_root, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    df = read_table(spark, src_root, table)
    if key is None:
        key = F.col(order_col)
        if dict(df.dtypes)[order_col] == "timestamp":
            key = F.unix_micros(key)
    df = df.withColumn("__o", key)
    order_col = "__o"
    target = os.path.join(folder, f"{table}.parquet")
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    stamp = time.time() - 10_000
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        piece = df
        if lo is not None:
            piece = piece.where(F.col(order_col) > lo)
        if hi is not None:
            piece = piece.where(F.col(order_col) <= hi)
        before = set(os.listdir(target)) if os.path.isdir(target) else set()
        piece.drop("__o").coalesce(1).write.mode("append").parquet(target)
        for f in set(os.listdir(target)) - before:
            os.utime(os.path.join(target, f), (stamp + 100 * i, stamp + 100 * i))


def test_streams_over_several_micro_batches(spark, monkeypatch):
    from agora.sources.tables import read_insert_log

    monkeypatch.setattr(jobs, "FILES_PER_TRIGGER", 1)
    src = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="split-")
    _split_dataset(spark, src, folder + "/likes", "questions_like", "id", 3)
    _split_dataset(spark, src, folder + "/log", "insert_batches", "arrived_at", 3)

    t = load_tables(spark, src)
    likes = jobs.stream_num_likes(spark, folder + "/likes", folder + "/s1")
    _same(likes, metrics.user_checked_likes(t).select(
        F.col("qid").alias("question_id"), F.col("n").cast("long").alias("num_likes")))
    for n in (5, -1):
        board = jobs.stream_most_liked(spark, folder + "/likes", n, f"{folder}/s2{n}")
        want = metrics.most_liked(t, n).select("id", "num_likes")
        assert [tuple(r) for r in board.collect()] == [tuple(r) for r in want.collect()]

    dedup = jobs.stream_dedup_inserts(spark, folder + "/log", folder + "/s3")
    _same(dedup, insert_log.batch_rows(read_insert_log(spark, src)))


def test_log_streams_do_not_depend_on_how_the_log_is_split(spark, monkeypatch):
    from test_importer import sequential_import

    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="split-")
    # Rows are dealt to files by a hash, so batches and copies are spread over files read in any order.
    _split_dataset(spark, src, folder + "/log", "insert_batches", "seq", 4, key=F.xxhash64("seq", "arrived_at"))
    want = sequential_import(src, order="arrival")
    rows = insert_log.batch_rows(read_insert_log(spark, src))
    for files in (1, 64):
        monkeypatch.setattr(jobs, "FILES_PER_TRIGGER", files)
        for _ in range(2):  # the second run resumes and finds nothing new
            got = jobs.stream_import_batches(spark, folder + "/log", f"{folder}/import-{files}")
            assert {r["batch_id"]: tuple(r)[1:] for r in got.collect()} == want
            _same(jobs.stream_dedup_inserts(spark, folder + "/log", f"{folder}/dedup-{files}"), rows)
        assert jobs.late_import_rows(spark, folder + "/log", f"{folder}/import-{files}").isEmpty()


def test_rows_that_come_after_their_batch_are_listed(spark):
    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="late-")
    _split_dataset(spark, src, folder + "/log", "insert_batches", "seq", 2)
    log = read_insert_log(spark, src)
    jobs.stream_import_batches(spark, folder + "/log", folder + "/s")
    late = log.limit(1).withColumn("seq", F.lit(999))
    late.write.mode("append").parquet(folder + "/log/insert_batches.parquet")
    outcomes = jobs.stream_import_batches(spark, folder + "/log", folder + "/s")
    assert outcomes.count() == log.select("batch_id").distinct().count()
    assert [r["seq"] for r in jobs.late_import_rows(spark, folder + "/log", folder + "/s").collect()] == [999]


def test_hourly_stream_over_several_micro_batches(spark, monkeypatch):
    from agora.sources.tables import read_insert_log

    monkeypatch.setattr(jobs, "FILES_PER_TRIGGER", 1)
    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="split-")
    _split_dataset(spark, src, folder + "/log", "insert_batches", "arrived_at", 3)
    got = {(r["target_table"], r["window_start"]): r["n_rows"]
           for r in jobs.stream_hourly_insert_counts(spark, folder + "/log", folder + "/s").collect()}
    full = {(r["target_table"], r["window_start"]): r["n_rows"]
            for r in insert_log.hourly_insert_counts(read_insert_log(spark, src)).collect()}
    # Rows later than the allowance are left out, so a closed hour never counts more.
    assert got
    assert all(key in full and n <= full[key] for key, n in got.items())


def test_unanswered_questions_however_the_streams_are_split(spark, monkeypatch):
    """Half of the replies and times arrive in a second run, after a restart."""
    from agora.operators.activity import read_times, unanswered_after_a_day

    src = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="split-")
    t = load_tables(spark, src)
    tables = {name: t.table(name) for name in ("questions", "replies")}
    tables |= {name: read_times(spark, src, name) for name in ("question_times", "reply_times")}
    want = unanswered_after_a_day(*(tables[n] for n in ("questions", "question_times", "replies", "reply_times")))
    assert not want.isEmpty()
    monkeypatch.setattr(jobs, "FILES_PER_TRIGGER", 1)
    for half in (0, 1):
        for name, df in tables.items():
            part = df.where(F.pmod(F.xxhash64("id", F.lit(name)), F.lit(2)) == half)
            part.repartition(3, "id").write.mode("append").parquet(f"{folder}/in/{name}.parquet")
        got = jobs.stream_unanswered_questions(spark, folder + "/in", folder + "/s")
    _same(got, want)
    _same(jobs.stream_unanswered_questions(spark, folder + "/in", folder + "/s"), want)
