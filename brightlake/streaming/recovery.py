"""Completing an archive of changes whose record of progress was lost, perhaps in the middle of a write.

A row count and a sum of row hashes for each version show where archive and
feed differ.  Versions that the archive lacks are taken whole; only for those
it holds in part are rows compared one by one, with their repetitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightlake.operators.audit import CONTENT_RANGE
from brightlake.session import run_folder
from brightlake.streaming.append import write_changes
from brightlake.streaming.subscriptions import VersionExpired, start_of

VERSION = "_commit_version"


def version_digests(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per version, the number of rows and a sum that depends on their content but not on their order."""
    return rows.groupBy(VERSION).agg(F.count("*").alias("rows"), F.sum(F.pmod(F.xxhash64(*columns), F.lit(CONTENT_RANGE))).alias("content"))


def missing_changes(archived: DataFrame, feed: DataFrame) -> DataFrame:
    """The rows of ``feed`` that ``archived`` does not hold, or not as often."""
    columns, spark = feed.columns, feed.sparkSession
    known = version_digests(archived, columns).select(VERSION, F.struct("rows", "content").alias("held"))
    compared = version_digests(feed, columns).join(known, VERSION, "left").where("held is null or held.rows != rows or held.content != content")
    path = run_folder(spark, "differing-versions")
    compared.select(VERSION, F.col("held").isNotNull().alias("partly")).write.parquet(path)
    differing = spark.read.schema(f"{VERSION} long, partly boolean").parquet(path)
    partly, lacking = differing.where("partly"), differing.where("not partly")

    def of(rows: DataFrame, versions: DataFrame) -> DataFrame:
        return rows.join(versions.select(VERSION), VERSION, "left_semi").select(*columns)

    return of(feed, lacking).unionByName(of(feed, partly).exceptAll(of(archived, partly)))


def recover_archive(feed: DataFrame, target: str) -> int:
    """Complete the archive at ``target`` from the retained ``feed`` and return the number of rows added.

    Refuses before any write if the feed no longer holds the newest archived
    version, as changes after it may be lost.  The archiving stream then goes
    on behind the newest recovered version, with a new checkpoint.  Recovering
    again adds nothing.
    """
    archived = feed.sparkSession.read.parquet(f"{target}/table").select(*feed.columns)
    newest = archived.agg(F.max(VERSION)).first()[0]
    earliest, latest = feed.agg(F.min(VERSION), F.max(VERSION)).first()
    if earliest is not None and newest is not None and newest < earliest:
        raise VersionExpired(f"the archive ends at version {newest}, the feed starts at {earliest}: changes between them may be lost")
    path = run_folder(feed.sparkSession, "missing-changes")
    missing_changes(archived, feed).write.parquet(path)
    missing = feed.sparkSession.read.schema(feed.schema).parquet(path)
    added = missing.count()
    if added:
        write_changes(missing, target, f"recovered-{uuid.uuid4().hex}")
    start_of(feed.sparkSession, target, lambda: max(v for v in (newest, latest, -1) if v is not None) + 1)
    return added
