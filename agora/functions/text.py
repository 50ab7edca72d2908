"""Text normalization helpers.

Spark has no built-in Unicode normalization, so names are normalized by a
vectorized pandas UDF.  It is applied to distinct values only: names come
from small pools, so the Python work grows with the number of different
spellings, not with the number of rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE_RUN = re.compile(r"\s+")


def normalize_name_text(value: str | None) -> str | None:
    """NFC, trim, collapse inner white space to one space, then lower-case."""
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value).strip()
    return _SPACE_RUN.sub(" ", text).lower()


def _normalize_series(values: pd.Series) -> pd.Series:
    return values.map(normalize_name_text, na_action="ignore")


def normalize_name(column: Column) -> Column:
    """Arrow-batched normalization of a string column (see ``normalize_name_text``)."""
    return F.pandas_udf(_normalize_series, "string")(column)


def with_normalized(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``, the normalized form of ``column``, computed once per distinct value."""
    distinct = df.select(F.col(column).alias("__raw")).where(F.col("__raw").isNotNull()).distinct()
    mapping = distinct.select("__raw", normalize_name(F.col("__raw")).alias(name))
    return df.join(mapping, df[column] == mapping["__raw"], "left").drop("__raw")
