"""Where the forum tables for tests are, and how results are compared.

Tests read the forum tables from the folder named by TEST_DATA_DIR, which
holds the sf0.001, sf0.01 and sf0.1 datasets.
"""

from __future__ import annotations

import math
import os

import duckdb

FORUM_AND_LOG = (
    "users",
    "questions",
    "question_follows",
    "replies",
    "questions_like",
    "insert_batches",
    "question_times",
    "reply_times",
    "like_times",
    "follow_times",
)


def data_dir(name: str = "sf0.001") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(root: str):
    """A DuckDB connection with the forum tables of ``root`` as views."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in FORUM_AND_LOG:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same_rows(spark_rows, duck_rows):
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    for a, b in zip(spark_rows, duck_rows):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (a, b)
            else:
                assert x == y, (a, b)
