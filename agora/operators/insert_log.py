"""The insert log: batches of rows sent to be appended to the forum tables.

A batch can be delivered more than once and single rows can be stored twice;
rows equal in (batch_id, seq, arrived_at) are copies.  The logical batch is
its distinct (batch_id, seq) rows, each taken from its earliest-arriving
stored row.  All operators here are aggregations keyed by batch, so a batch
never needs more than one task and nothing reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.ranking import number_rows
from agora.sources.tables import INSERT_LOG_SCHEMA

LOG_COLUMNS = [f.name for f in INSERT_LOG_SCHEMA.fields]


def batch_rows(log: DataFrame) -> DataFrame:
    """One row per distinct (batch_id, seq): the values of its earliest arrival.

    ``min`` over a struct led by ``arrived_at`` is combined map-side, so
    repeated deliveries collapse before the shuffle.  Rows tied on
    ``arrived_at`` are copies, so the choice is fixed.
    """
    rest = [c for c in LOG_COLUMNS if c not in ("batch_id", "seq", "arrived_at")]
    first = log.groupBy("batch_id", "seq").agg(F.min(F.struct("arrived_at", *rest)).alias("r"))
    return first.select(
        "batch_id",
        "seq",
        *[F.col(f"r.{c}").alias(c) for c in LOG_COLUMNS if c not in ("batch_id", "seq")],
    ).select(*LOG_COLUMNS)


def duplicate_batch_deliveries(log: DataFrame) -> DataFrame:
    """Batches stored more than once (repeated deliveries or copied rows)."""
    per_batch = log.groupBy("batch_id").agg(
        F.min("target_table").alias("target_table"),
        F.count_distinct("seq").alias("n_rows"),
        F.count(F.lit(1)).alias("n_stored"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return per_batch.where(F.col("n_stored") > F.col("n_rows"))


def late_batches(log: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Batches first received more than ``threshold_seconds`` after they were sent."""
    per_batch = log.groupBy("batch_id").agg(
        F.min("target_table").alias("target_table"),
        F.min("sent_at").alias("sent_at"),
        F.min("arrived_at").alias("first_arrival"),
    )
    lag = (F.unix_micros("first_arrival") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    return (
        per_batch.withColumn("lag_seconds", lag.cast("double"))
        .where(F.col("lag_seconds") > threshold_seconds)
        .select("batch_id", "target_table", "sent_at", "first_arrival", "lag_seconds")
    )


def hourly_insert_counts(log: DataFrame) -> DataFrame:
    """Logged rows per target table and UTC hour sent, each row counted once.

    ``window`` buckets on epoch time, so the hours are UTC whatever the
    session time zone.
    """
    first = F.min(F.struct("arrived_at", "target_table", "sent_at")).alias("r")
    rows = log.groupBy("batch_id", "seq").agg(first).select("batch_id", "r.target_table", "r.sent_at")
    return (
        rows.groupBy("target_table", F.window("sent_at", "1 hour").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("batch_id").alias("n_batches"),
        )
    )


def max_id(df: DataFrame) -> int:
    """Largest id of a table, 0 when it is empty (a single number)."""
    value = df.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def assign_ids(rows: DataFrame, start_after: int, order: list[str], name: str = "id") -> DataFrame:
    """Number ``rows`` consecutively after ``start_after`` in ``order`` (a total order).

    The numbering is distributed (see ``number_rows``) and depends only on
    the values of ``order``, not on how the input is split or stored.
    """
    numbered = number_rows(rows, [F.col(c).asc() for c in order], "__pos")
    return numbered.withColumn(name, (F.lit(start_after) + F.col("__pos")).cast("long")).drop(
        "__pos"
    )


def assign_like_ids(likes: DataFrame, log: DataFrame) -> DataFrame:
    """Ids the logged like rows would get, valid or not, after the largest stored id."""
    new_rows = (
        log.where(F.col("target_table") == "questions_like").select("batch_id", "seq").distinct()
    )
    return assign_ids(new_rows, max_id(likes), ["batch_id", "seq"]).select(
        "batch_id", "seq", "id"
    )


DUPLICATE_BATCH_DELIVERIES_SQL = """
SELECT batch_id, MIN(target_table) AS target_table, COUNT(DISTINCT seq) AS n_rows,
       COUNT(*) AS n_stored, MIN(arrived_at) AS first_arrival, MAX(arrived_at) AS last_arrival
FROM insert_batches GROUP BY batch_id HAVING COUNT(*) > COUNT(DISTINCT seq)
"""

LATE_BATCHES_SQL = """
SELECT batch_id, target_table, sent_at, first_arrival,
       (epoch_us(first_arrival) - epoch_us(sent_at)) / 1000000.0 AS lag_seconds
FROM (SELECT batch_id, MIN(target_table) AS target_table, MIN(sent_at) AS sent_at,
             MIN(arrived_at) AS first_arrival
      FROM insert_batches GROUP BY batch_id) b
WHERE (epoch_us(first_arrival) - epoch_us(sent_at)) / 1000000.0 > 3600
"""

HOURLY_INSERT_COUNTS_SQL = """
WITH r AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, seq ORDER BY arrived_at) AS rn
                 FROM insert_batches) x WHERE rn = 1
)
SELECT target_table, date_trunc('hour', sent_at) AS window_start, COUNT(*) AS n_rows,
       COUNT(DISTINCT batch_id) AS n_batches
FROM r GROUP BY 1, 2
"""

ASSIGN_IDS_SQL = """
SELECT batch_id, seq,
       (SELECT COALESCE(MAX(id), 0) FROM questions_like)
         + ROW_NUMBER() OVER (ORDER BY batch_id, seq) AS id
FROM (SELECT DISTINCT batch_id, seq FROM insert_batches WHERE target_table = 'questions_like') n
"""
