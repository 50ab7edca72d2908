"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that write tables, keep streaming progress or cut lineage use the
folder named by ``spark.checkpoint.dir`` (or set with
``SparkContext.setCheckpointDir``), which on a cluster is shared storage that
survives the loss of any executor.  On a cluster no job falls back to a
machine-local temporary folder; only a ``local[...]`` session without a
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import __version__


class NoSharedFolder(RuntimeError):
    """The session names no checkpoint folder to write to."""


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            value = None
    if not value and _runs_on_one_machine(spark):
        # A single-machine session has no shared storage to name; a fresh
        # folder of its own serves, and is recorded on the session.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="agora-"))
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise NoSharedFolder(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return str(value)


def _runs_on_one_machine(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def job_folder(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for one job's state and output, keyed by its inputs.

    The same job over the same inputs gets the same folder, so a restarted
    job finds its own progress; different inputs, or another version of the
    library, never share state.
    """
    digest = hashlib.sha1("\x00".join((__version__, *parts)).encode()).hexdigest()[:16]
    return os.path.join(shared_folder(spark), "agora", job, digest)


def stored_version(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and times of the files behind ``paths``.

    Jobs that append to stored tables name their folder by it, so a new export at the
    same place starts afresh instead of mixing with rows appended to the old one.
    """
    meta = [F.col(f"_metadata.{name}") for name in ("file_path", "file_size", "file_modification_time")]
    # No column is read, so the scan only opens the files' footers.
    files = spark.read.schema("id bigint").parquet(*paths).select(F.xxhash64(*meta).alias("file")).distinct()
    total = files.agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]
    return hashlib.sha1(str(total).encode()).hexdigest()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared checkpoint folder and cut its lineage.

    Used by iterative jobs so that plans stay small and a lost executor does
    not force recomputation of every earlier iteration.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
