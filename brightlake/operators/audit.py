"""Run audit: one row per job run, appended once per run id.

Counts come from the run itself: ``Observation`` metrics attached to the
input as it flows through the job (no extra pass), plus the row counts of
the tables it wrote.  Appending is keyed by run id, so a replayed run does
not add a second row.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_SCHEMA = ("run_id string, target string, last_version bigint, started_at timestamp, "
                "duration_ms bigint, status string, error string, rows_read bigint, rows_written bigint, "
                "rows_rejected bigint")

#: Row hashes are reduced to this range, so that their sum cannot overflow.
CONTENT_RANGE = 1 << 31


def new_run_id() -> str:
    return uuid.uuid4().hex


def replayable_run_id(target: str, rows: int, content: int | None) -> str:
    """The same id for every run that applies the same rows to the same target."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{target}/{rows}/{content}").hex


def audit_row(spark: SparkSession, run_id: str, target: str, started_at: dt.datetime, duration_ms: int,
              status: str, error: str | None, last_version: int | None, rows_read: int | None,
              rows_written: int | None, rows_rejected: int | None) -> DataFrame:
    return spark.createDataFrame([(run_id, target, last_version, started_at, duration_ms, status, error,
                                   rows_read, rows_written, rows_rejected)], AUDIT_SCHEMA)


def append_new(rows: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Append those ``rows`` whose ``keys`` the table at ``path`` does not hold yet; return the table."""
    spark = rows.sparkSession
    try:
        known = spark.read.parquet(path).select(*(F.col(k).alias(f"known_{k}") for k in keys))
    except AnalysisException:
        known = None
    if known is not None:
        rows = rows.join(known, [rows[k].eqNullSafe(known[f"known_{k}"]) for k in keys], "left_anti")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def replace_batch(rows: DataFrame, run_id: str, path: str) -> None:
    """Add a run's ``rows`` to the table at ``path``, in a folder of their own that the same run replaces if repeated."""
    rows.write.mode("overwrite").parquet(f"{path}/run_id={run_id}")


def record_run(spark: SparkSession, row: DataFrame, audit_path: str) -> DataFrame:
    """Append ``row`` to the audit table unless its run id is already there; return the table."""
    return append_new(row, ["run_id"], audit_path)
