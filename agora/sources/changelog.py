"""Keyed tables kept current by appending changed rows.

Each update writes only the rows whose value changed, as a part named by
its version (a streaming micro-batch id, or a refresh number), and then a
commit record.  A key's current row is the one from its highest committed
version.  Rewriting a version writes the same part again, so a micro-batch
that Structured Streaming replays after a failure changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)


class ChangelogTable:
    """A table of ``schema`` keyed by ``keys``, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, keys: list[str]):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = keys
        spark.createDataFrame([], _COMMIT_SCHEMA).write.mode("append").json(self._commits())

    def _commits(self) -> str:
        return os.path.join(self.folder, "commits")

    def _part(self, version: int) -> str:
        return os.path.join(self.folder, "parts", f"version-{version:020d}")

    def committed(self) -> list[tuple[int, str]]:
        """Committed versions and their notes (one row per update)."""
        rows = self.spark.read.schema(_COMMIT_SCHEMA).json(self._commits()).distinct().collect()
        return sorted((r["version"], r["note"]) for r in rows)

    def write(self, version: int, rows: DataFrame, note: str = "") -> None:
        """Record ``rows`` as the new values of their keys at ``version``."""
        rows.select(*self.schema.fieldNames()).withColumn("__version", F.lit(version).cast("long")).write.mode(
            "overwrite"
        ).parquet(self._part(version))
        self.spark.createDataFrame([(version, note)], _COMMIT_SCHEMA).coalesce(1).write.mode(
            "append"
        ).json(self._commits())

    def _rows(self, versions: list[int]) -> DataFrame:
        stored = T.StructType(self.schema.fields + [T.StructField("__version", T.LongType())])
        rows = self.spark.read.schema(stored).parquet(os.path.join(self.folder, "parts", "*"))
        # One row per committed update: small next to the rows themselves.
        committed = self.spark.createDataFrame([(v,) for v in versions], "__version long")
        return rows.join(F.broadcast(committed), "__version")

    def written_keys(self, before: int | None = None) -> DataFrame:
        """Key columns of every committed row (below version ``before`` if given).

        For tables whose keys are written once (append-only output), this is
        a column-pruned read with no aggregation.
        """
        versions = [v for v, _ in self.committed() if before is None or v < before]
        if not versions:
            key_fields = [f for f in self.schema.fields if f.name in self.keys]
            return self.spark.createDataFrame([], T.StructType(key_fields))
        return self._rows(versions).select(*self.keys)

    def snapshot(self, before: int | None = None) -> DataFrame:
        """All rows of the highest committed version (below ``before`` if given)."""
        versions = [v for v, _ in self.committed() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self._rows([max(versions)]).select(*self.schema.fieldNames())

    def current(self, before: int | None = None) -> DataFrame:
        """Each key's row from its highest committed version (below ``before`` if given)."""
        versions = [v for v, _ in self.committed() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        rows = self._rows(versions)
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("__version")).alias("__row")
        )
        return latest.select(*self.keys, *[F.col(f"__row.{c}").alias(c) for c in values])
