"""Keeping a stored table of like counts current as insert batches are appended.

The counts table starts as ``num_likes`` over the stored tables.  After each
import, only the questions whose count can have changed are recounted: those
named by appended likes, those liked by a user who was just appended (a like
that pointed to a missing user starts to count), and appended questions,
which get a row of their own.  The recounted rows are merged in as a new
version; every other row keeps its stored value.  Each version records the
import runs it absorbed, so a restarted refresh merges every run exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.operators import metrics
from agora.operators.insert_log import batch_rows
from agora.plans.importer import apply_batches
from agora.sources.changelog import ChangelogTable
from agora.sources.store import ForumStore
from agora.sources.tables import FORUM_SCHEMAS, export_folder, load_tables, read_insert_log

COUNTS_SCHEMA = T.StructType(
    [T.StructField("question_id", T.LongType()), T.StructField("num_likes", T.LongType())]
)
_AFFECTING = ("questions_like", "users", "questions")


def merge_appended_likes(store: ForumStore, counts: ChangelogTable) -> None:
    """Merge the effect of every committed, not yet merged import run into ``counts``."""
    spark = store.spark
    merged = {run for _, note in counts.committed() for run in note.split(",") if run}
    runs = [
        run
        for run, tables in store.commits()
        if run not in merged and any(t in tables for t in _AFFECTING)
    ]
    if not runs:
        return

    def appended(name: str) -> DataFrame:
        paths = [store.part_path(name, run) for run, tables in store.commits()
                 if run in runs and name in tables]
        if not paths:
            return spark.createDataFrame([], FORUM_SCHEMAS[name])
        return spark.read.schema(FORUM_SCHEMAS[name]).parquet(*paths)

    after = store.tables()
    new_users = appended("users").select(F.col("id").alias("uid")).distinct()
    touched = (
        appended("questions_like").select(F.col("question_id").alias("k"))
        .union(
            after.questions_like.join(
                new_users, after.questions_like["user_id"] == new_users["uid"], "left_semi"
            ).select(F.col("question_id").alias("k"))
        )
        .union(appended("questions").select(F.col("id").alias("k")))
        .distinct()
        .join(after.questions.select(F.col("id").alias("k")), "k", "left_semi")
    )
    likes = after.questions_like.join(
        touched, after.questions_like["question_id"] == touched["k"], "left_semi"
    )
    recount = metrics.user_checked_likes(after.replace(questions_like=likes))
    rows = touched.join(recount, touched["k"] == recount["qid"], "left").select(
        F.col("k").alias("question_id"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("num_likes"),
    )
    version = max(v for v, _ in counts.committed()) + 1
    counts.write(version, rows, note=",".join(runs))


def refresh_like_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Like counts per question after importing the insert log of ``root``."""
    folder = folder or export_folder(spark, "refresh_like_counts", root)
    store = ForumStore(spark, root, os.path.join(folder, "store"))
    counts = ChangelogTable(spark, os.path.join(folder, "counts"), COUNTS_SCHEMA, ["question_id"])
    if not counts.committed():
        counts.write(0, metrics.num_likes(load_tables(spark, root)))
    apply_batches(store, batch_rows(read_insert_log(spark, root)), ["batch_id"])
    merge_appended_likes(store, counts)
    return counts.current()
