"""Ordering helpers: top-n and consecutive numbering over a whole table.

A window with no ``partitionBy`` moves every row into one task.  These
helpers avoid that: a top-n with a modest ``n`` is a ``TakeOrderedAndProject``
(each task keeps its own best ``n``), and numbering all rows uses a range
partitioned sort, a per-partition count (one row per partition) and a
numbering inside each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.sources.storage import cut_lineage

# Above this many rows a top-n is numbered with the distributed method.
TOP_N_IN_ONE_TASK = 100_000


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``; ``n < 0`` keeps all rows, sorted.

    A modest ``n`` keeps ``n`` rows per task; a very large one would make
    every task hold that many, so it numbers the rows instead and keeps the
    first ``n`` (``order`` must then be a total order).
    """
    if n < 0:
        return df.orderBy(*order)
    if n <= TOP_N_IN_ONE_TASK:
        return df.orderBy(*order).limit(n)
    numbered = number_rows(df, order, "__rn")
    return numbered.where(F.col("__rn") <= n).drop("__rn").orderBy(*order)


def number_rows(df: DataFrame, order: list[Column], name: str = "rn") -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... in ``order`` over the whole of ``df``.

    ``order`` must be a total order (end with a unique key).  The sort range
    partitions the rows; each partition is numbered on its own and shifted by
    the number of rows in earlier partitions.  Only one number per partition
    is read back to compute the offsets.
    """
    spark = df.sparkSession
    # Materialized once, so the sizes and the numbering see the same partitions.
    sorted_df = cut_lineage(df.orderBy(*order).withColumn("__part", F.spark_partition_id()))
    sizes = sorted(
        (r["__part"], r["__n"])
        for r in sorted_df.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).collect()
    )
    running, rows = 0, []
    for part, size in sizes:
        rows.append((part, running))
        running += size
    offsets = spark.createDataFrame(rows, "__part int, __offset long")
    local = sorted_df.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    )
    return (
        local.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("long"))
        .drop("__part", "__offset", "__local")
    )


def running_totals(df: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """Replace each of ``columns`` by its sum over all earlier rows in ``order``.

    ``order`` must be a total order.  As in ``number_rows``, each range partition is summed
    on its own and shifted by the totals of earlier partitions, one row per partition.
    """
    spark = df.sparkSession
    sorted_df = cut_lineage(df.orderBy(*order).withColumn("__part", F.spark_partition_id()))
    totals = sorted_df.groupBy("__part").agg(*[F.sum(c).cast("long").alias(c) for c in columns])
    running, rows = [0] * len(columns), []
    for part, *sums in sorted(tuple(r) for r in totals.collect()):
        rows.append((part, *running))
        running = [a + b for a, b in zip(running, sums)]
    fields = "".join(f", __before_{i} long" for i in range(len(columns)))
    offsets = spark.createDataFrame(rows, f"__part int{fields}")
    earlier = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sorted_df.withColumns({c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in columns})
    return (
        local.join(F.broadcast(offsets), "__part")
        .withColumns({c: F.col(c) + F.col(f"__before_{i}") for i, c in enumerate(columns)})
        .drop("__part", *[f"__before_{i}" for i in range(len(columns))])
    )


def ranked_top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """``top_n`` plus a 1-based integer rank column (no shared ranks)."""
    if 0 <= n <= TOP_N_IN_ONE_TASK:
        head = df.orderBy(*order).limit(n)
        return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    numbered = number_rows(df, order, name)
    if n >= 0:
        numbered = numbered.where(F.col(name) <= n)
    return numbered.withColumn(name, F.col(name).cast("int"))
