"""Erasing personal values of deleted entities from the append-only archive of changes.

Only folders (one load and date each) with something to erase are written
again.  Their new content is first written beside the archive and a log entry
made; only then are the folders replaced.  A run that is cut short while
replacing them is finished by the next one from that copy, so no row is lost
or doubled.  The copy holds no erased value, and the next erasure replaces it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.operators.cdc import DELETE, UPSERT, EntitySpec, operation_of
from brightlake.session import run_folder

FOLDER = ["load", "commit_date"]


def last_deletes(changes: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per deleted key, ``_deleted``, the sequence of its last delete that no upsert of equal sequence overrules."""
    at = changes.withColumn("_operation", operation_of(spec)).where("_operation is not null").groupBy(*spec.keys, *spec.sequence_by).agg(
        F.max(F.col("_operation") == UPSERT).alias("_upsert"), F.max(F.col("_operation") == DELETE).alias("_delete"))
    return at.where("_delete and not _upsert").groupBy(*spec.keys).agg(F.max(F.struct(*spec.sequence_by)).alias("_deleted"))


class _Log:
    """Which erasures began to replace folders, and which are done."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        try:
            entries = spark.read.schema("number long, done boolean").parquet(path).groupBy("number").agg(F.max("done")).orderBy(F.desc("number")).first()
        except AnalysisException:
            entries = None
        self.number, self.done = entries or (0, True)

    def add(self, number: int, done: bool) -> None:
        self.spark.createDataFrame([(number, done)], "number long, done boolean").coalesce(1).write.mode("append").parquet(self.path)


def _replace_folders(spark: SparkSession, target: str, schema) -> None:
    """Put the prepared folders in the place of the archive's."""
    ready = spark.read.schema(schema).parquet(f"{target}/erased")
    (ready.hint("rebalance", *FOLDER).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*FOLDER).parquet(f"{target}/table"))


def erase_deleted(spark: SparkSession, target: str, spec: EntitySpec, personal: Sequence[str], columns: Sequence[str]) -> int:
    """Set the ``personal`` columns to null in all archived changes up to their key's last delete; return the number of folders rewritten.

    Rows of a key that was inserted again keep what they hold since then.  Run
    it while nothing else writes to the archive.
    """
    log = _Log(spark, f"{target}/erasures")
    archived = spark.read.option("basePath", f"{target}/table").parquet(f"{target}/table")
    archived = archived.select(*columns, F.col("load").cast("string"), F.col("commit_date").cast("date"))
    if not log.done:
        _replace_folders(spark, target, archived.schema)
        log.add(log.number, True)
        spark.catalog.refreshByPath(f"{target}/table")
        return erase_deleted(spark, target, spec, personal, columns)

    path = run_folder(spark, "deleted-keys")
    last_deletes(archived, spec).write.parquet(path)
    deleted = spark.read.parquet(path)
    gone = F.coalesce(F.struct(*spec.sequence_by) <= F.col("_deleted"), F.lit(False))
    held = F.coalesce(*(F.col(c).cast("string") for c in personal)).isNotNull()
    folders = [tuple(r) for r in archived.where(held).join(deleted, list(spec.keys)).where(gone).select(*FOLDER).distinct().collect()]
    if not folders:
        return 0
    # A plain condition on the folders' names lets Spark read no others.
    touched = F.lit(False)
    for load in {load for load, _ in folders}:
        touched = touched | ((F.col("load") == load) & F.col("commit_date").isin([date for of, date in folders if of == load]))
    erased = archived.where(touched).join(deleted, list(spec.keys), "left")
    erased = erased.select(*(F.when(~gone, F.col(c)).alias(c) if c in personal else F.col(c) for c in archived.columns))
    erased.write.mode("overwrite").parquet(f"{target}/erased")
    log.add(log.number + 1, False)
    _replace_folders(spark, target, archived.schema)
    log.add(log.number + 1, True)
    spark.catalog.refreshByPath(f"{target}/table")
    return len(folders)
