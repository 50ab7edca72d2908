"""Bounded samples of labelled rows for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def hashed_sample(rows: DataFrame, size: int, key: str) -> DataFrame:
    """About ``size`` rows, all of them if there are fewer; the same ones on every run.

    Rows are taken by a hash of ``key``, so no sort is needed and the share of every
    kind of row is kept.
    """
    total = rows.count()
    if total <= size:
        return rows
    at = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30))
    return rows.where(at < int((1 << 30) * size / total))
