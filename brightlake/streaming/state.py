"""Keyed current state (SCD type 1) maintained from a change stream over triggered runs.

Each micro-batch, inside ``foreachBatch``, checks the entity's rules, fails
the run before any write if one is broken, and is merged into the state: the
winning change of every key, deletes included, in buckets that split as the
state grows.  A batch rewrites only its own keys' buckets.  A replayed batch
finds its changes applied and changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.operators.cdc import UPSERT, EntitySpec, split_valid, update_state
from brightlake.operators.keyed_table import KeyedTable
from brightlake.operators.quality import expect_or_fail
from brightlake.streaming.runs import run_available_now


def apply_change_batch(batch: DataFrame, spec: EntitySpec, target: str, rules: Mapping[str, str]) -> None:
    batch = batch.persist()
    try:
        if rules:
            expect_or_fail(batch, rules, source=spec.source)
        valid, _ = split_valid(batch, spec)
        update_state(valid, spec, target)
    finally:
        batch.unpersist()


def stream_current_state(feed: DataFrame, spec: EntitySpec, target: str, checkpoint: str, rules: Mapping[str, str]) -> None:
    """Apply everything new in the change stream ``feed`` to the current table at ``target``, then stop."""
    writer = (feed.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, n: apply_change_batch(df, spec, target, rules)))
    run_available_now(writer)


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    """The live rows of a state table, or None before its first batch."""
    table = KeyedTable(spark, target, ())
    return table.rows().where(F.col("operation") == UPSERT) if table.exists else None
