"""Checkpointed append-only copies: table to table and change-feed archive.

A restart after a crash neither drops nor repeats rows, and a run with no new
input appends nothing.  Table copies use the Parquet file sink, which records
committed files in its own log.  The archive writes each batch to a folder of
its own, which a replayed batch replaces, and can be completed by other jobs.
Only valid for append-only sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.functions.time import utc_date
from brightlake.streaming.runs import run_available_now


def append_stream(stream: DataFrame, target: str, checkpoint: str, partition_by: Sequence[str] = ()) -> None:
    """Copy everything new in ``stream`` to the Parquet table at ``target``, then stop."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available_now(writer, target)


def write_changes(rows: DataFrame, target: str, load: str) -> None:
    """Add change ``rows`` to the archive at ``target``, by UTC commit date, in a folder that the same load replaces if repeated.

    Each date goes to one task, or to several if it is large, so that a load leaves few files.
    """
    dated = rows.withColumn("commit_date", utc_date("_commit_timestamp"))
    dated.hint("rebalance", "commit_date").write.mode("overwrite").partitionBy("commit_date").parquet(f"{target}/table/load={load}")


def archive_changes(feed: DataFrame, target: str) -> None:
    """Land every change row of the stream unchanged, pre-images too, in the archive at ``target``, then stop."""
    def write(batch: DataFrame, number: int) -> None:
        # The id belongs to the checkpoint: a stream that starts anew never replaces what an earlier one wrote.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_changes(batch, target, f"{stream}-{number}")

    run_available_now(feed.writeStream.option("checkpointLocation", f"{target}/checkpoint").foreachBatch(write))


def read_archive(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(f"{target}/table").select(*columns, F.col("commit_date").cast("date"))
