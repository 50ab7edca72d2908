"""Key selection shared by the lookup, relation and count operators.

An operator can be asked about one key, about every key in a DataFrame of
keys, or about the whole table.  One key becomes an equality filter, which
Catalyst pushes into the Parquet scan; a DataFrame of keys becomes a left
semi join; ``ALL`` leaves the table as it is.  ``None`` is an ordinary key
that matches nothing, exactly as ``col = NULL`` does in SQL.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class _All:
    """Sentinel: do not restrict by key."""

    def __repr__(self) -> str:
        return "ALL"


ALL = _All()


def select_by_key(df: DataFrame, column: str | Column, key: Any) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals ``key`` (see module docstring)."""
    if key is ALL:
        return df
    col = F.col(column) if isinstance(column, str) else column
    if isinstance(key, DataFrame):
        keys = key.select(F.col(key.columns[0]).alias("__key")).where(F.col("__key").isNotNull())
        return df.join(keys, col == keys["__key"], "left_semi")
    return df.where(col == F.lit(key))


def key_frame(df: DataFrame, column: str, key: Any, alias: str) -> DataFrame:
    """The distinct keys an aggregate answers for, as one column ``alias``.

    With ``ALL`` these are the distinct values of ``df[column]``; with a key
    DataFrame its distinct values; with one key, that key alone (even if it is
    absent from ``df``, as an ungrouped SQL aggregate still answers it).
    """
    spark = df.sparkSession
    if key is ALL:
        return df.select(F.col(column).alias(alias)).distinct()
    if isinstance(key, DataFrame):
        return key.select(F.col(key.columns[0]).cast("bigint").alias(alias)).distinct()
    return spark.range(1).select(F.lit(key).cast("bigint").alias(alias))
