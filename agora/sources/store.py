"""Appendable forum tables: a read-only export plus committed appended parts.

The exported tables are never modified.  Rows appended by a job are written
as a new part folder for each table it touches, and become visible only once
the job writes a commit record naming its run.  A job that stops before its
commit leaves parts that no reader ever sees, and a rerun writes fresh parts
under a new run id, so no row is appended twice.  Commit records are a small
table of their own, one row per committed run; its size grows with the
number of runs, not with the data.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.sources.tables import FORUM_SCHEMAS, FORUM_TABLES, ForumTables, read_table

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class ForumStore:
    """The forum tables of ``root`` as they stand after the runs committed in ``folder``."""

    def __init__(self, spark: SparkSession, root: str, folder: str):
        self.spark = spark
        self.root = root
        self.folder = folder
        self._commits: list[tuple[str, list[str]]] | None = None
        # An empty write creates the commit table, so readers never meet a missing path.
        spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").json(self._commits_path())

    # Layout -------------------------------------------------------------
    def _commits_path(self) -> str:
        return os.path.join(self.folder, "commits")

    def part_path(self, name: str, run_id: str) -> str:
        return os.path.join(self.folder, "parts", f"run={run_id}", f"table={name}")

    def new_run_id(self) -> str:
        return uuid.uuid4().hex

    # Reading --------------------------------------------------------------
    def commits(self) -> list[tuple[str, list[str]]]:
        """Committed runs and the tables each appended to (one entry per run).

        Read once per store object and refreshed by its own commits; a store
        has a single writer, so nothing else adds runs meanwhile.
        """
        if self._commits is None:
            rows = self.spark.read.schema(COMMIT_SCHEMA).json(self._commits_path()).collect()
            self._commits = [(r["run_id"], list(r["tables"] or [])) for r in rows]
        return list(self._commits)

    def parts(self, name: str) -> list[str]:
        return [self.part_path(name, run) for run, tables in self.commits() if name in tables]

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Stored rows plus every committed appended part."""
        schema = schema or FORUM_SCHEMAS[name]
        if name in FORUM_SCHEMAS or name == "insert_batches":
            base = read_table(self.spark, self.root, name)
        else:
            base = self.spark.createDataFrame([], schema)
        paths = self.parts(name)
        if not paths:
            return base
        return base.unionByName(self.spark.read.schema(schema).parquet(*paths))

    def appended(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Only the rows appended by committed runs."""
        schema = schema or FORUM_SCHEMAS[name]
        paths = self.parts(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def tables(self) -> ForumTables:
        return ForumTables(**{name: self.table(name) for name in FORUM_TABLES})

    # Writing --------------------------------------------------------------
    def write_part(self, name: str, run_id: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.part_path(name, run_id))

    def write_parts(self, run_id: str, rows: DataFrame, table_column: str) -> None:
        """Write rows for several tables in one pass, split by ``table_column``.

        Each table's part holds the union of columns; readers select the
        table's own columns by its schema.
        """
        rows.withColumnRenamed(table_column, "table").write.mode("overwrite").partitionBy(
            "table"
        ).parquet(os.path.join(self.folder, "parts", f"run={run_id}"))

    def commit(self, run_id: str, tables: list[str]) -> None:
        """Make the parts of ``run_id`` visible; the only step that publishes rows."""
        record = self.spark.createDataFrame(
            [(run_id, tables)], "run_id string, tables array<string>"
        ).withColumn("committed_at", F.current_timestamp())
        record.coalesce(1).write.mode("append").json(self._commits_path())
        self._commits = None
