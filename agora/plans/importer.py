"""Appending logged insert batches to the forum tables, all or nothing.

A batch is its distinct (batch_id, seq) rows taken from their earliest
arrival.  It is rejected when a row lacks a required value or references an
id that exists neither in the referenced table nor among rows appended by an
earlier accepted batch.  Accepted rows get ids after the largest id of their
table, in batch order and then seq order, as the database numbers inserts
without an id.

The whole log is validated in a few distributed passes instead of one batch
at a time.  Most references resolve against the tables as they stand.  A
reference can only point to a row appended earlier in the same run if its
value lies just above the table's largest id, within the number of logged
rows for that table; only those references wait for the outcome of earlier
batches.  Undecided batches count as accepted until a reference fails even so;
then what follows is checked again, so a long chain of replies to new replies
takes no more passes than a short one, unless its batches fail one by one.
Outcomes and appended rows are written as parts of a ``ForumStore`` and
published by one commit record, so a stopped run appends nothing and a rerun
skips every batch an earlier run committed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.ranking import number_rows, running_totals
from agora.operators.insert_log import batch_rows, max_id
from agora.sources.storage import cut_lineage
from agora.sources.store import ForumStore
from agora.sources.tables import FORUM_TABLES, REQUIRED_COLUMNS, export_folder, read_insert_log

# References a logged row may hold, per target table: (column, referenced table).
LOG_REFERENCES: dict[str, tuple[tuple[str, str], ...]] = {
    "users": (),
    "questions": (("associated_author", "users"),),
    "question_follows": (("users_id", "users"), ("questions_id", "questions")),
    "replies": (
        ("subject_question_id", "questions"),
        ("parent_reply", "replies"),
        ("writer", "users"),
    ),
    "questions_like": (("question_id", "questions"), ("user_id", "users")),
}

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
    ]
)
OUTCOMES = "import_outcomes"
# The log rows that each applied batch consisted of.
APPLIED_ROWS_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("seq", T.IntegerType())]
)
APPLIED_ROWS = "import_rows"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_checks(rows: DataFrame) -> DataFrame:
    """Per logged row: does it lack a required value?  ``(batch_id, seq, missing)``."""
    missing = F.lit(False)
    for table, columns in REQUIRED_COLUMNS.items():
        lacks = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
        missing = F.when(F.col("target_table") == table, lacks).otherwise(missing)
    return rows.select("batch_id", "seq", F.coalesce(missing, F.lit(True)).alias("missing"))


def _references(rows: DataFrame) -> DataFrame:
    """Non-null references of logged rows: ``(batch_id, seq, ref_table, v)``."""
    frames = []
    for table, refs in LOG_REFERENCES.items():
        for column, parent in refs:
            frames.append(
                rows.where((F.col("target_table") == table) & F.col(column).isNotNull()).select(
                    "batch_id", "seq", F.lit(parent).alias("ref_table"), F.col(column).alias("v")
                )
            )
    return _union(frames)


def apply_batches(
    store: ForumStore, rows: DataFrame, order: list[str], run_id: str | None = None
) -> DataFrame:
    """Validate, number and append the batches in ``rows``; return their outcomes.

    ``rows`` are deduplicated batch rows (see ``batch_rows``) carrying the
    columns named in ``order``, which order batches (constant within a batch,
    ending with ``batch_id``).  Batches with a committed outcome are skipped.
    Nothing is visible to readers until the final commit.
    """
    spark = store.spark
    if run_id is not None and any(run == run_id for run, _ in store.commits()):
        # This run was committed before a restart; applying it again would append twice.
        return store.appended(OUTCOMES, OUTCOME_SCHEMA)
    run_id = run_id or store.new_run_id()
    done = store.appended(OUTCOMES, OUTCOME_SCHEMA).select("batch_id")
    rows = rows.join(done, "batch_id", "left_anti")
    rows = cut_lineage(rows)

    current = store.tables()
    top = {name: max_id(current.table(name)) for name in FORUM_TABLES}
    logged = {
        r["target_table"]: r["n"]
        for r in rows.groupBy("target_table").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    top_col = F.lit(None).cast("long")
    room_col = F.lit(None).cast("long")
    for name in FORUM_TABLES:
        top_col = F.when(F.col("ref_table") == name, F.lit(top[name])).otherwise(top_col)
        room_col = F.when(
            F.col("ref_table") == name, F.lit(top[name] + logged.get(name, 0))
        ).otherwise(room_col)

    ids = _union(
        [
            current.table(name).select(F.lit(name).alias("ref_table"), F.col("id").alias("v"))
            for name in ("users", "questions", "replies")
        ]
    ).distinct()
    refs = _references(rows).join(ids.withColumn("found", F.lit(True)), ["ref_table", "v"], "left")
    refs = refs.withColumn(
        "ref_state",
        F.when(F.col("found"), F.lit("ok"))
        .when((F.col("v") <= top_col) | (F.col("v") > room_col), F.lit("bad"))
        .otherwise(F.lit("pending")),
    ).select("batch_id", "seq", "ref_table", "v", "ref_state")

    batch_order = rows.groupBy("batch_id").agg(
        F.min("target_table").alias("target_table"),
        F.count_distinct("seq").alias("n_rows"),
        *[F.min(c).alias(c) for c in order if c != "batch_id"],
    )
    missing = _row_checks(rows).groupBy("batch_id").agg(F.max("missing").alias("missing"))
    batches = batch_order.join(missing, "batch_id")

    def statuses(refs: DataFrame) -> DataFrame:
        per_batch = refs.groupBy("batch_id").agg(
            F.max((F.col("ref_state") == "bad").cast("int")).alias("bad"),
            F.max((F.col("ref_state") == "pending").cast("int")).alias("pending"),
        )
        b = batches.join(per_batch, "batch_id", "left")
        status = (
            F.when(F.col("missing") | (F.coalesce(F.col("bad"), F.lit(0)) == 1), F.lit("rejected"))
            .when(F.coalesce(F.col("pending"), F.lit(0)) == 1, F.lit("pending"))
            .otherwise(F.lit("accepted"))
        )
        return b.withColumn("status", status).drop("bad", "pending")

    status, rejected = cut_lineage(statuses(refs)), None
    while True:
        counts = {r["status"]: r["count"] for r in status.groupBy("status").count().collect()}
        if "pending" not in counts:
            break
        if counts.get("rejected", 0) == rejected:
            # Nothing fails if all undecided batches are accepted, so each of them in turn is.
            decided = F.when(F.col("status") == "pending", "accepted").otherwise(F.col("status"))
            status = status.withColumn("status", decided)
            break
        rejected = counts.get("rejected", 0)
        refs = cut_lineage(_settle(refs, status, order, top_col))
        status = cut_lineage(statuses(refs))

    accepted = status.where(F.col("status") == "accepted").select("batch_id")
    new_rows = rows.join(accepted, "batch_id", "left_semi")
    # One distributed numbering over all tables; each table then starts after its own top.
    numbered = number_rows(
        new_rows,
        [F.col("target_table").asc()] + [F.col(c).asc() for c in order] + [F.col("seq").asc()],
        "pos",
    )
    starts = numbered.groupBy("target_table").agg(F.min("pos").alias("first_pos"))
    top_of_table = F.lit(None).cast("long")
    for name in FORUM_TABLES:
        top_of_table = F.when(F.col("target_table") == name, F.lit(top[name])).otherwise(
            top_of_table
        )
    # At most five rows, one per table.
    numbered = numbered.join(F.broadcast(starts), "target_table").withColumn(
        "id", (top_of_table + F.col("pos") - F.col("first_pos") + 1).cast("long")
    )
    numbered = cut_lineage(numbered.drop("pos", "first_pos"))
    written = sorted(
        r["target_table"] for r in numbered.select("target_table").distinct().collect()
    )
    if written:
        store.write_parts(run_id, numbered, "target_table")
    ranges = numbered.groupBy("batch_id").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    outcomes = status.join(ranges, "batch_id", "left").select(
        "batch_id",
        "target_table",
        F.col("n_rows").cast("long"),
        (F.col("status") == "accepted").alias("accepted"),
        "first_id",
        "last_id",
    )
    store.write_part(OUTCOMES, run_id, outcomes)
    store.write_part(APPLIED_ROWS, run_id, rows.select("batch_id", "seq"))
    store.commit(run_id, written + [OUTCOMES, APPLIED_ROWS])
    return store.appended(OUTCOMES, OUTCOME_SCHEMA)


def _settle(refs: DataFrame, status: DataFrame, order: list[str], top_col) -> DataFrame:
    """Decide pending references from the batches ordered before theirs.

    A pending reference to table T in batch b is valid if its value is at
    most T's largest id plus the rows of accepted T batches before b, and
    invalid if it exceeds that plus the rows of still-pending T batches
    before b.  Both sums are running totals over the batches in order, so
    each reference only looks up its own batch.
    """
    parents = sorted({parent for refs_of in LOG_REFERENCES.values() for _, parent in refs_of})
    counted = status
    for parent in parents:
        rows = F.when(F.col("target_table") == parent, F.col("n_rows")).otherwise(0)
        counted = counted.withColumn(
            f"lo_{parent}", F.when(F.col("status") == "accepted", rows).otherwise(0)
        ).withColumn(f"hi_{parent}", F.when(F.col("status") != "rejected", rows).otherwise(0))
    sums = [f"{bound}_{parent}" for parent in parents for bound in ("lo", "hi")]
    before = running_totals(
        counted.select(*order, *sums), [F.col(c).asc() for c in order], sums
    ).select("batch_id", *sums)
    lo, hi = F.lit(0), F.lit(0)
    for parent in parents:
        lo = F.when(F.col("ref_table") == parent, F.col(f"lo_{parent}")).otherwise(lo)
        hi = F.when(F.col("ref_table") == parent, F.col(f"hi_{parent}")).otherwise(hi)
    settled = (
        F.when(F.col("ref_state") != "pending", F.col("ref_state"))
        .when(F.col("v") <= top_col + lo, F.lit("ok"))
        .when(F.col("v") > top_col + hi, F.lit("bad"))
        .otherwise(F.lit("pending"))
    )
    return refs.join(before, "batch_id").select(
        "batch_id", "seq", "ref_table", "v", settled.alias("ref_state")
    )


def import_insert_batches(
    spark: SparkSession, root: str, folder: str | None = None
) -> DataFrame:
    """Apply the whole insert log of ``root`` in ascending batch_id; per-batch outcomes.

    ``folder`` holds the appended parts and outcomes; by default a folder
    under the session's checkpoint folder for this export of ``root``, so a rerun
    resumes instead of appending again, and a new export starts afresh.
    """
    store = ForumStore(spark, root, folder or export_folder(spark, "import_insert_batches", root))
    rows = batch_rows(read_insert_log(spark, root))
    return apply_batches(store, rows, ["batch_id"])


def append_like_batch(
    spark: SparkSession, root: str, batch_id: int, folder: str | None = None
) -> DataFrame:
    """Append one logged batch of likes to questions_like; the table after the append.

    Only the batch itself is validated: its rows need a question_id and a
    user_id that exist.  A rejected or unknown batch writes nothing.
    """
    store = ForumStore(
        spark, root, folder or export_folder(spark, "append_rows", root, str(batch_id))
    )
    log = read_insert_log(spark, root)
    rows = batch_rows(
        log.where((F.col("batch_id") == F.lit(batch_id)) & (F.col("target_table") == "questions_like"))
    )
    apply_batches(store, rows, ["batch_id"])
    return store.table("questions_like")


def append_rows(
    store: ForumStore, table: str, rows: DataFrame, order_by: str, run_id: str | None = None
) -> DataFrame:
    """Append ``rows`` (without ids) to ``table`` as one batch, or write nothing.

    Rows are numbered after the table's largest id in ``order_by`` order (a
    unique, non-null column of ``rows``).  The batch is rejected if a
    required value is missing or a reference matches no row; a reply may
    name as parent a reply of the same batch with a smaller position, as
    sequential inserts allow.  Returns the table as it stands afterwards.
    """
    spark = store.spark
    current = store.tables()
    top = max_id(current.table(table))
    numbered = assign_ids_after(current.table(table), rows, order_by)
    problems = []
    for column in REQUIRED_COLUMNS[table]:
        problems.append(numbered.where(F.col(column).isNull()).select(F.lit(1).alias("bad")))
    for column, parent in LOG_REFERENCES[table]:
        targets = current.table(parent).select(F.col("id").alias("__t"))
        if parent == table:
            # Earlier rows of this batch may be referenced, as sequential inserts see them.
            own = numbered.select(F.col("id").alias("__t"))
            targets = targets.union(own)
        refs = numbered.where(F.col(column).isNotNull()).select("id", column)
        missing = refs.join(targets, refs[column] == targets["__t"], "left_anti")
        if parent == table:
            later = refs.where((F.col(column) > top) & (F.col(column) > F.col("id")))
            missing = missing.unionByName(later)
        problems.append(missing.select(F.lit(1).alias("bad")))
    if _union(problems).limit(1).count() > 0:
        return current.table(table)
    run_id = run_id or store.new_run_id()
    store.write_parts(run_id, numbered.withColumn("__table", F.lit(table)), "__table")
    store.commit(run_id, [table])
    return store.table(table)


def assign_ids_after(existing: DataFrame, rows: DataFrame, order_by: str) -> DataFrame:
    """``rows`` with ``id`` = largest existing id + 1, 2, ... in ``order_by`` order."""
    from agora.operators.insert_log import assign_ids

    return assign_ids(rows, max_id(existing), [order_by]).drop(order_by)
