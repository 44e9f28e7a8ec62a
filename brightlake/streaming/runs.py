"""Triggered streaming runs and batch-keyed outputs.

Every stream here runs with ``trigger(availableNow=True)``: it processes what
has arrived, commits its checkpoint and stops, so a scheduler can rerun it.
``foreachBatch`` sinks write batch *n* to ``<target>/batch=<n>`` with
overwrite, so a replayed batch rewrites its own output and never a path it
is reading; readers take the newest completed batch.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def run_available_now(writer: DataStreamWriter, path: str | None = None) -> None:
    """Start a triggered run, wait until it has caught up, and surface its failure."""
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def latest_batch(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Newest batch id with committed files under ``root`` (optionally below ``below``).

    A batch without rows counts: it has a file too, with the schema alone.
    """
    try:
        files = spark.read.parquet(root).inputFiles()
    except AnalysisException:
        return None
    batches = {int(m[1]) for f in files if (m := re.search(r"/batch=(\d+)/", f))}
    return max((b for b in batches if below is None or b < below), default=None)


def read_batch(spark: SparkSession, root: str, batch: int) -> DataFrame:
    return spark.read.parquet(f"{root}/batch={batch}")


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    n = latest_batch(spark, root)
    return None if n is None else read_batch(spark, root, n)


def write_batch(df: DataFrame, root: str, batch: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch={batch}")
