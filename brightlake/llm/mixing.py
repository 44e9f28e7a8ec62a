"""Interleaving sources so that every stretch of a corpus has the target mix.

Each source is cut into blocks of equal size.  Its target weight gives every
block a release time and a deadline, and earliest deadline first decides which
source fills the next slot.  Until a source runs out, none is then ever a whole
block ahead of or behind its target, however long the corpus is.  One task
schedules the blocks, not their rows; rows find their slot through a join.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.llm.staging import staged
from brightlake.sources.tables import read_table

#: Weights are whole multiples of one part in so many, which keeps release times and deadlines exact.
PARTS = 1 << 50
#: Scheduled blocks handed to Spark at a time.
BATCH_BLOCKS = 1 << 16
BLOCK_ROWS = 16
#: Target shares follow the sources' sizes raised to this power: large sources lead, small ones are favoured.
SIZE_POWER = 0.5
#: Rows numbered together; larger sources are split.
SHARD_ROWS = 8192
ADDED = ("mix_block", "mix_slot", "mix_row")


def whole_shares(weights: list[float]) -> list[int]:
    """The weights in proportion as whole numbers, at least one each."""
    total = sum(weights) or 1
    return [max(1, round(w / total * PARTS)) for w in weights]


def schedule(shares: list[int], blocks: list[int] | None = None) -> Iterator[int]:
    """The source of each slot, until each source has placed its ``blocks``; without them, as many as its share."""
    blocks, total, now = blocks or shares, sum(shares), 0
    waiting = [(0, -(-total // share), source, 0) for source, share in enumerate(shares) if blocks[source]]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    while waiting or ready:
        if not ready:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, deadline, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source, block))
        _, source, block = heapq.heappop(ready)
        yield source
        now += 1
        if (block := block + 1) < blocks[source]:
            heapq.heappush(waiting, (block * total // shares[source], -(-(block + 1) * total // shares[source]), source, block))


def _scheduled(spark: SparkSession, shares: list[int], blocks: list[int]) -> DataFrame:
    """``(of_number, block, slot)`` for every block of every source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            order, done, slot = schedule(shares, blocks), [0] * len(shares), 0
            while sources := list(islice(order, BATCH_BLOCKS)):
                numbers = []
                for source in sources:
                    numbers.append(done[source])
                    done[source] += 1
                yield pa.RecordBatch.from_arrays([pa.array(sources, pa.int32()), pa.array(numbers, pa.int64()), pa.array(range(slot, slot + len(sources)), pa.int64())],
                                                 ["of_number", "block", "slot"])
                slot += len(sources)

    return spark.range(0, 1, 1, 1).mapInArrow(run, "of_number int, block long, slot long")


def _in_slots(docs: DataFrame, weights: dict[str | None, float] | None, block_rows: int) -> DataFrame:
    """``(doc, mix_block, mix_slot, mix_row)``; ``doc`` holds the row, so its columns may have any names."""
    spark = docs.sparkSession
    order_key = F.xxhash64(*(F.to_json(F.struct(c)) if "map<" in docs.schema[c].dataType.simpleString() else F.col(c) for c in docs.columns))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "source", order_key.alias("key"))
    sizes = sorted(docs.groupBy("source").count().collect(), key=lambda r: (r["source"] is not None, r["source"]))
    if not sizes:
        return rows.select("doc", *(F.lit(0).cast("long").alias(c) for c in ADDED))
    total = sum(r["count"] ** SIZE_POWER for r in sizes)
    shares = whole_shares([(weights or {}).get(r["source"], r["count"] ** SIZE_POWER / total) for r in sizes])
    order = _scheduled(spark, shares, [-(-r["count"] // block_rows) for r in sizes])
    plan = F.broadcast(spark.createDataFrame(
        [(r["source"], i, -(-r["count"] // SHARD_ROWS)) for i, r in enumerate(sizes)],
        f"of_source {docs.schema['source'].dataType.simpleString()}, source_number int, shards long"))

    sharded = (rows.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("shard", F.pmod("key", "shards"))
               .select("doc", "key", "source_number", "shard"))
    before = F.sum("count").over(Window.partitionBy("source_number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = staged(sharded.groupBy("source_number", "shard").count().select(
        F.col("source_number").alias("of_number"), F.col("shard").alias("of_shard"), "count", F.coalesce(before, F.lit(0)).alias("offset")), "mix-shards")
    first, last = F.floor(F.col("offset") / block_rows), F.floor((F.col("offset") + F.col("count") - 1) / block_rows)
    places = staged(offsets.select("of_number", "of_shard", "offset", F.explode(F.sequence(first, last)).alias("block")).join(order, ["of_number", "block"])
                    .groupBy("of_number", "of_shard", "offset").agg(F.sort_array(F.collect_list("slot")).alias("places")), "mix-places")
    number = F.row_number().over(Window.partitionBy("source_number", "shard").orderBy("key"))
    numbered = sharded.withColumn("number", number - 1).join(
        places, (F.col("source_number") == F.col("of_number")) & (F.col("shard") == F.col("of_shard")))
    row = F.col("offset") + F.col("number")
    return numbered.withColumn("mix_block", F.floor(row / block_rows)).select(
        "doc", "mix_block", F.get("places", (F.col("mix_block") - first).cast("int")).alias("mix_slot"), (row % block_rows).alias("mix_row"))


def interleave(docs: DataFrame, weights: dict[str | None, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` with ``mix_block``, ``mix_slot`` and ``mix_row``; ordered by the last two, the mix holds.

    ``weights`` gives the target share of each ``source``; without it, or for
    sources it leaves out, shares follow the sources' sizes by ``SIZE_POWER``.
    Every row is placed once.  When a source has run out, the others go on and
    keep their proportions.  Rows without a source form a
    source of their own.  The sources themselves are few, and are listed on
    the driver.  Columns that already have one of the new names are replaced.
    """
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ADDED]
    return _in_slots(docs, weights, block_rows).select(*kept, *ADDED)


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """All rows of ``docs``, laid out so that each file and each stretch of a file has the target mix."""
    return (_in_slots(docs, weights, BLOCK_ROWS).repartitionByRange("mix_slot", "mix_row").sortWithinPartitions("mix_slot", "mix_row")
            .select("doc.*"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Block and slot of every document in the mixed corpus."""
    return interleave(read_table(spark, root, "documents").select("doc_id", "source"))
