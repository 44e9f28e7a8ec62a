"""Running aggregates over an append-only stream.

Lateness of landed sale lines per sale day: the aggregate state lives in the
stream's checkpoint, so counts do not depend on batching or arrival order,
and each batch publishes the complete table to ``<target>/batch=<n>``.
There is no event-time watermark: late lines are exactly what is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.functions.time import micros_between, utc_date, utc_midnight
from brightlake.streaming.runs import read_latest, run_available_now, write_batch


def late_lines_by_day(lines: DataFrame, grace_days: int = 1) -> DataFrame:
    """Per UTC sale date: rows, rows ingested after the day plus grace, and the greatest lag."""
    day = utc_date("sale_ts")
    dated = lines.where(F.col("sale_ts").isNotNull()).select(
        day.alias("sale_date"),
        (F.col("_ingested_at") >= utc_midnight(F.date_add(day, grace_days + 1))).alias("_late"),
        F.floor(micros_between("_ingested_at", "sale_ts") / F.lit(1_000_000)).cast("bigint").alias("_lag"),
    )
    return dated.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_late").alias("late_rows"),
        F.max("_lag").alias("max_lag_seconds"),
    )


def stream_late_lines(spark: SparkSession, lines: DataFrame, target: str, checkpoint: str, grace_days: int = 1) -> DataFrame:
    """Run the lateness aggregate over everything new in ``lines`` and return the published table."""
    agg = late_lines_by_day(lines, grace_days)
    writer = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, n: write_batch(df, target, n)))
    run_available_now(writer)
    return read_latest(spark, target)
