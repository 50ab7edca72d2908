"""Structured Streaming jobs over the forum tables and the insert log.

Each job reads one stored table as a stream (a single file or a folder of
part files, which arrive as successive micro-batches), keeps its running state
in Spark's checkpointed state store, and hands every micro-batch to
``foreachBatch``, which writes the changed rows under the micro-batch id.
Progress and output live in a folder under the session's checkpoint folder
keyed by the input, so a restarted job resumes from its checkpoint and a
replayed micro-batch rewrites the same part instead of counting twice.

The jobs here run with ``availableNow``: they process everything present and
stop, then return the table they maintain.  The same queries run
continuously with any other trigger.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.ranking import top_n
from agora.operators.activity import TIMES_SCHEMA, unanswered_after_a_day
from agora.operators.insert_log import batch_rows
from agora.plans.importer import APPLIED_ROWS, APPLIED_ROWS_SCHEMA, OUTCOME_SCHEMA, OUTCOMES, apply_batches
from agora.sources.changelog import ChangelogTable
from agora.sources.storage import job_folder
from agora.sources.store import ForumStore
from agora.sources.tables import FORUM_SCHEMAS, INSERT_LOG_SCHEMA, export_folder, read_table

FILES_PER_TRIGGER = 64


def read_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table of ``root`` read as a stream under its declared schema."""
    schema = {"insert_batches": INSERT_LOG_SCHEMA, **FORUM_SCHEMAS}.get(name, TIMES_SCHEMA)
    # A stream may only start from a single file if its path is a pattern; this one matches
    # nothing but the table itself, be it a file or a folder of part files.
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", FILES_PER_TRIGGER)
        .parquet(os.path.join(root, f"{name}.parque[t]"))
    )


def _run(
    stream: DataFrame,
    folder: str,
    handle: Callable[[DataFrame, int], None],
    mode: str = "update",
) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _counts_table(spark: SparkSession, folder: str, key: str, values: list[str]) -> ChangelogTable:
    schema = T.StructType(
        [T.StructField(key, T.LongType())] + [T.StructField(v, T.LongType()) for v in values]
    )
    return ChangelogTable(spark, os.path.join(folder, "table"), schema, [key])


def stream_num_likes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running like counts from existing users, per question_id, as likes arrive.

    Users are a fixed table, counted per id so a repeated id multiplies.
    """
    folder = folder or job_folder(spark, "stream_num_likes", root)
    table = _counts_table(spark, folder, "question_id", ["num_likes"])
    users = read_table(spark, root, "users").groupBy(F.col("id").alias("uid")).agg(
        F.count(F.lit(1)).alias("u")
    )
    likes = read_stream(spark, root, "questions_like")
    running = (
        likes.join(users, likes["user_id"] == users["uid"])
        .groupBy("question_id")
        .agg(F.sum("u").alias("num_likes"))
    )
    _run(running, folder, lambda df, bid: table.write(bid, df))
    return table.current()


def stream_num_follows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running follow counts per questions_id as follows arrive."""
    folder = folder or job_folder(spark, "stream_num_follows", root)
    table = _counts_table(spark, folder, "question_id", ["num_follows"])
    follows = read_stream(spark, root, "question_follows")
    running = follows.groupBy(F.col("questions_id").alias("question_id")).agg(
        F.count(F.lit(1)).alias("num_follows")
    )
    _run(running, folder, lambda df, bid: table.write(bid, df))
    return table.current()


def stream_reply_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running reply and top-level reply counts per question as replies arrive."""
    folder = folder or job_folder(spark, "stream_reply_counts", root)
    table = _counts_table(spark, folder, "question_id", ["num_replies", "num_top_level"])
    replies = read_stream(spark, root, "replies")
    running = replies.groupBy(F.col("subject_question_id").alias("question_id")).agg(
        F.count(F.lit(1)).alias("num_replies"),
        F.count(F.when(F.col("parent_reply").isNull(), 1)).alias("num_top_level"),
    )
    _run(running, folder, lambda df, bid: table.write(bid, df))
    return table.current()


def stream_most_liked(
    spark: SparkSession, root: str, n: int = 10, folder: str | None = None
) -> DataFrame:
    """The most-liked leaderboard, rewritten after every micro-batch of likes.

    A question's count pairs each like with the stored rows of its id.
    Counts only grow, so a question can enter the top ``n`` only in a
    micro-batch that changed its count: the new board is the best ``n`` of
    the old board and the changed counts, and no full ranking is redone.
    """
    folder = folder or job_folder(spark, "stream_most_liked", root, str(n))
    counts = _counts_table(spark, folder, "id", ["num_likes"])
    board = ChangelogTable(
        spark,
        os.path.join(folder, "board"),
        T.StructType([T.StructField("id", T.LongType()), T.StructField("num_likes", T.LongType())]),
        ["id"],
    )
    copies = read_table(spark, root, "questions").groupBy(F.col("id").alias("qid")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    likes = read_stream(spark, root, "questions_like")
    running = (
        likes.join(copies, likes["question_id"] == copies["qid"])
        .groupBy(F.col("question_id").alias("id"))
        .agg(F.sum("copies").alias("num_likes"))
    )
    order = [F.desc("num_likes"), F.asc("id")]

    def handle(changed: DataFrame, bid: int) -> None:
        counts.write(bid, changed)
        if n < 0:
            new_board = counts.current(before=bid + 1)
        else:
            old = board.snapshot(before=bid)
            kept = old.join(changed.select("id"), "id", "left_anti")
            new_board = top_n(kept.unionByName(changed.select("id", "num_likes")), order, n)
        board.write(bid, new_board)

    _run(running, folder, handle)
    return board.snapshot().orderBy(*order)


def land_insert_log(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Store every log row that has arrived, once each, and return all rows stored so far.

    How the log is split into files and micro-batches leaves no trace in the result, so
    jobs that must see a batch or the copies of a row together read this table after the
    run has taken in everything there is.
    """
    return _land(read_stream(spark, root, "insert_batches"), folder, "landed", "checkpoint")


def _land(stream: DataFrame, folder: str, name: str, progress: str) -> DataFrame:
    """Append what has arrived to the table ``name`` in ``folder``, once, and return the table."""
    landed = os.path.join(folder, name)
    query = (
        stream.writeStream.format("parquet")
        .option("path", landed)
        .option("checkpointLocation", os.path.join(folder, progress))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(landed)


def stream_unanswered_questions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Questions without a reply within a day of being asked, as known from all that has arrived.

    Questions, replies and the times of both arrive as four streams, in any order and however
    late, so no watermark may drop a row.  What a decision needs of each (ids and times) is
    stored once; the questions are judged after a run has read everything there is, and a
    question reported earlier disappears if its reply turns up.
    """
    folder = folder or job_folder(spark, "stream_unanswered_questions", root)
    needed = {
        "questions": ["id"],
        "question_times": ["id", "created_at"],
        "replies": ["id", "subject_question_id"],
        "reply_times": ["id", "created_at"],
    }
    arrived = [
        _land(read_stream(spark, root, name).select(*columns), folder, name, f"{name}-checkpoint")
        for name, columns in needed.items()
    ]
    return unanswered_after_a_day(*arrived)


def stream_dedup_inserts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each logged (batch_id, seq) passed on once, from its earliest arrival.

    Arriving rows are stored first.  Once a run has read all there is, the rows not yet
    passed on are reduced to their earliest arrival and appended as one version, so the
    choice does not depend on the order in which files were read.
    """
    folder = folder or job_folder(spark, "stream_dedup_inserts", root)
    out = ChangelogTable(spark, os.path.join(folder, "table"), INSERT_LOG_SCHEMA, ["batch_id", "seq"])
    landed = land_insert_log(spark, root, folder)
    new = batch_rows(landed.join(out.written_keys(), ["batch_id", "seq"], "left_anti"))
    if not new.isEmpty():
        out.write(1 + max((version for version, _ in out.committed()), default=-1), new)
    return out.current()


def stream_hourly_insert_counts(
    spark: SparkSession, root: str, folder: str | None = None
) -> DataFrame:
    """Logged rows per target table and UTC hour sent, each hour closed after an hour's lateness.

    Repeated deliveries carry the row's original ``sent_at``, so they fall
    in the same hour and are dropped while that hour is open; rows arriving
    after their hour closed are left out, as the lateness allowance says.
    Closed hours are appended to a Parquet sink whose own log makes the
    output exactly-once.
    """
    folder = folder or job_folder(spark, "stream_hourly_insert_counts", root)
    log = read_stream(spark, root, "insert_batches")
    counts = (
        log.withWatermark("sent_at", "1 hour")
        .dropDuplicatesWithinWatermark(["batch_id", "seq"])
        .groupBy("target_table", F.window("sent_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("target_table", F.col("window.start").alias("window_start"), "n_rows")
    )
    output = os.path.join(folder, "output")
    query = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output)


def stream_import_batches(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply logged batches as they arrive, in order of first arrival, once each.

    Arriving rows are stored first; the log does not say how many rows a batch has.  A
    batch is applied whole when a run has read everything there is, so stop feeding the
    log, or feed it whole batches, before a run.  Later deliveries of an applied batch are
    skipped because its outcome is stored.  Rows of an applied batch that were not there
    when it was applied are never dropped silently: ``late_import_rows`` lists them.
    """
    folder = folder or export_folder(spark, "stream_import_batches", root)
    store = ForumStore(spark, root, os.path.join(folder, "store"))
    landed = land_insert_log(spark, root, folder)
    first = landed.groupBy("batch_id").agg(F.min("arrived_at").alias("first_arrival"))
    apply_batches(store, batch_rows(landed).join(first, "batch_id"), ["first_arrival", "batch_id"])
    return store.appended(OUTCOMES, OUTCOME_SCHEMA)


def late_import_rows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stored log rows whose batch was applied before they arrived, once each."""
    folder = folder or export_folder(spark, "stream_import_batches", root)
    store = ForumStore(spark, root, os.path.join(folder, "store"))
    landed = spark.read.schema(INSERT_LOG_SCHEMA).parquet(os.path.join(folder, "landed"))
    applied = store.appended(OUTCOMES, OUTCOME_SCHEMA).select("batch_id")
    seen = store.appended(APPLIED_ROWS, APPLIED_ROWS_SCHEMA)
    late = landed.join(applied, "batch_id", "left_semi").join(seen, ["batch_id", "seq"], "left_anti")
    return batch_rows(late)


STREAM_NUM_LIKES_SQL = """
SELECT l.question_id, COUNT(*) AS num_likes
FROM questions_like l JOIN users u ON u.id = l.user_id
GROUP BY l.question_id
"""

STREAM_NUM_FOLLOWS_SQL = """
SELECT questions_id AS question_id, COUNT(*) AS num_follows FROM question_follows GROUP BY 1
"""

STREAM_REPLY_COUNTS_SQL = """
SELECT subject_question_id AS question_id, COUNT(*) AS num_replies,
       COUNT(*) FILTER (WHERE parent_reply IS NULL) AS num_top_level
FROM replies GROUP BY 1
"""

STREAM_MOST_LIKED_SQL = """
SELECT q.id, CAST(l.n * q.copies AS BIGINT) AS num_likes
FROM (SELECT question_id, COUNT(*) AS n FROM questions_like GROUP BY 1) l
JOIN (SELECT id, COUNT(*) AS copies FROM questions GROUP BY id) q ON q.id = l.question_id
ORDER BY num_likes DESC, q.id
LIMIT {n}
"""

STREAM_DEDUP_INSERTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, seq ORDER BY arrived_at) AS rn
  FROM insert_batches) x
WHERE rn = 1
"""
