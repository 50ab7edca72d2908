"""Forum tables: declared schemas, loading and schema enforcement.

Every table is read with its declared ``StructType``.  All columns are
nullable because Parquet exports do not carry the database's constraints;
nothing is repaired or deduplicated on read, so integrity checks see the data
exactly as stored.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from agora.sources.storage import job_folder, stored_version

FORUM_SCHEMAS: dict[str, T.StructType] = {
    "users": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("fname", T.StringType()),
            T.StructField("lname", T.StringType()),
        ]
    ),
    "questions": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("body", T.StringType()),
            T.StructField("associated_author", T.LongType()),
        ]
    ),
    "question_follows": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("users_id", T.LongType()),
            T.StructField("questions_id", T.LongType()),
        ]
    ),
    "replies": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("subject_question_id", T.LongType()),
            T.StructField("parent_reply", T.LongType()),
            T.StructField("writer", T.LongType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "questions_like": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("question_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
        ]
    ),
}

# Forum tables in the order their rows must be loaded: parents first.
FORUM_TABLES: tuple[str, ...] = (
    "users",
    "questions",
    "question_follows",
    "replies",
    "questions_like",
)

INSERT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("fname", T.StringType()),
        T.StructField("lname", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("associated_author", T.LongType()),
        T.StructField("users_id", T.LongType()),
        T.StructField("questions_id", T.LongType()),
        T.StructField("subject_question_id", T.LongType()),
        T.StructField("parent_reply", T.LongType()),
        T.StructField("writer", T.LongType()),
        T.StructField("question_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
    ]
)

# Columns that the database declared NOT NULL, apart from the ids.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("fname", "lname"),
    "questions": ("title", "body", "associated_author"),
    "question_follows": ("users_id", "questions_id"),
    "replies": ("subject_question_id", "writer", "body"),
    "questions_like": ("question_id", "user_id"),
}

# Foreign keys: (child table, column, parent table).  Every parent key is ``id``.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("questions", "associated_author", "users"),
    ("question_follows", "users_id", "users"),
    ("question_follows", "questions_id", "questions"),
    ("replies", "subject_question_id", "questions"),
    ("replies", "parent_reply", "replies"),
    ("replies", "writer", "users"),
    ("questions_like", "question_id", "questions"),
    ("questions_like", "user_id", "users"),
)


# How many files have their footers read at the same time.
FOOTERS_AT_ONCE = 32


class SchemaMismatch(ValueError):
    """A stored file lacks a declared column or stores it with another type."""


class ForumTables:
    """The five forum tables as lazy DataFrames; a stored table is opened when it is first used."""

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        if not isinstance(self._tables[name], DataFrame):
            self._tables[name] = self._tables[name]()
        return self._tables[name]

    users = property(lambda self: self.table("users"))
    questions = property(lambda self: self.table("questions"))
    question_follows = property(lambda self: self.table("question_follows"))
    replies = property(lambda self: self.table("replies"))
    questions_like = property(lambda self: self.table("questions_like"))

    def replace(self, **tables: DataFrame) -> "ForumTables":
        return ForumTables(**{**self._tables, **tables})


def table_path(root: str, name: str) -> str:
    """Location of one table below a dataset folder."""
    return os.path.join(root, f"{name}.parquet")


def check_stored_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail unless the file at ``path`` has every declared column with its declared type.

    Reading with a user schema alone would silently fill a missing column with
    nulls, so the footer schema is compared first.  Only Parquet metadata is read.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def check_every_file(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail if any part file of a table lacks a declared column or stores it with another type.

    Spark takes a table's schema from one file, reads columns that others lack as null and
    widens narrower types, so every file's own footer is compared.  Footers are read by
    Spark, wherever the files lie, and many at a time; no data is.
    """
    files = spark.read.schema(declared).parquet(path).inputFiles()
    if len(files) < 2:
        check_stored_schema(spark, path, declared)
        return
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for _ in pool.map(lambda file: check_stored_schema(spark, unquote(file), declared), files):
            pass


def read_table(
    spark: SparkSession, root: str, name: str, *, verify_schema: bool = True
) -> DataFrame:
    """Read one forum table (or the insert log) under its declared schema."""
    schema = INSERT_LOG_SCHEMA if name == "insert_batches" else FORUM_SCHEMAS[name]
    path = table_path(root, name)
    if verify_schema:
        check_every_file(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def export_version(spark: SparkSession, root: str) -> str:
    """Changes whenever one of the five stored forum tables is replaced."""
    return stored_version(spark, *[table_path(root, name) for name in FORUM_TABLES])


def export_folder(spark: SparkSession, job: str, root: str, *parts: str) -> str:
    """``job_folder`` for jobs that add to the stored tables.

    A new export at the same place gets a folder of its own, so nothing is appended to it
    that belonged to the old one.  The insert log may grow without changing the folder.
    """
    return job_folder(spark, job, root, export_version(spark, root), *parts)


def load_tables(spark: SparkSession, root: str, *, verify_schema: bool = True) -> ForumTables:
    """Read the five forum tables of a dataset folder."""
    return ForumTables(
        **{
            name: partial(read_table, spark, root, name, verify_schema=verify_schema)
            for name in FORUM_TABLES
        }
    )


def read_insert_log(spark: SparkSession, root: str, *, verify_schema: bool = True) -> DataFrame:
    """Read the log of insert batches under its declared schema."""
    return read_table(spark, root, "insert_batches", verify_schema=verify_schema)


def tables_from_rows(spark: SparkSession, rows: dict[str, list]) -> ForumTables:
    """Build a ``ForumTables`` from Python rows, one list per table (missing tables are empty)."""
    return ForumTables(
        **{
            name: spark.createDataFrame(rows.get(name, []), FORUM_SCHEMAS[name])
            for name in FORUM_TABLES
        }
    )
