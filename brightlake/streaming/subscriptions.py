"""Consumers of a change stream, each with a starting point and progress of its own.

A consumer's folder holds the first version it asked for and the checkpoint of
its stream.  The start is chosen, and checked against what the feed still
retains, on the first run only.  Later runs go on from the checkpoint, even
after the start has expired.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.streaming.append import append_stream

#: The start of a consumer that takes everything.
FROM_THE_FIRST = -(1 << 63)


class VersionExpired(RuntimeError):
    """The requested start version is older than what the feed still retains."""


def check_retained(start: int, earliest: int | None) -> int:
    """``start``, if the feed still holds it."""
    if earliest is not None and start < earliest:
        raise VersionExpired(f"change feed starting at version {start} is gone: earliest retained version is {earliest}")
    return start


def version_at(feed: DataFrame, instant: dt.datetime) -> int:
    """The smallest version with a commit at or after ``instant``; beyond the newest if there is none."""
    row = feed.agg(F.min(F.when(F.col("_commit_timestamp") >= F.lit(instant), F.col("_commit_version"))), F.max("_commit_version") + 1).first()
    return next((v for v in row if v is not None), FROM_THE_FIRST)


def start_of(spark: SparkSession, consumer: str, choose: Callable[[], int]) -> int:
    """The first version that the consumer at folder ``consumer`` takes; ``choose`` names it if it is new."""
    try:
        stored = spark.read.schema("start long").parquet(f"{consumer}/start").first()
    except AnalysisException:
        stored = None
    if stored:
        return stored[0]
    start = choose()
    spark.createDataFrame([(start,)], "start long").coalesce(1).write.mode("overwrite").parquet(f"{consumer}/start")
    return start


def consume(stream: DataFrame, consumer: str, choose: Callable[[], int]) -> DataFrame:
    """Append all that is new for a consumer to its table, then stop; return the table.

    It receives each row at or above its start as often as the stream does.
    """
    spark = stream.sparkSession
    start = start_of(spark, consumer, choose)
    append_stream(stream.where(F.col("_commit_version") >= start), f"{consumer}/table", f"{consumer}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{consumer}/table")
