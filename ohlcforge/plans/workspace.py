"""Where jobs that write tables put them when the caller names no folder.

Jobs write below the cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach and which outlives a lost executor. Nothing here falls back to a machine-local
folder: set ``spark.checkpoint.dir`` (or pass explicit output paths) when it is unset.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to storage every executor can reach"
        )
    return d.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's output below the shared folder: ``<shared>/ohlcforge/<parts...>``."""
    return "/".join([shared_dir(spark), "ohlcforge", *parts])


def input_output_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """``output_path`` kept apart for each input ``folder``, so that jobs over different inputs
    share neither results nor checkpoints."""
    return output_path(spark, f"input-{sha256(folder.rstrip('/').encode()).hexdigest()[:16]}", *parts)
