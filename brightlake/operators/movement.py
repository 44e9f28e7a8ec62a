"""How a population moves between groups from day to day, in one sweep over its changes.

A key's changes of one day are first reduced to the greatest.  The running
maximum over its days is then its state at the end of each, and only days on
which that state changes count: as one who joined, was lost or moved.  Running
sums of these counts give the size of each group on every day, so no day's
full state is ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brightlake.functions.time import utc_date
from brightlake.operators.cdc import UPSERT, EntitySpec

FLOWS = ["joined", "lost", "moved_in", "moved_out"]


def daily_movement(changes: DataFrame, spec: EntitySpec, group: str, time: str) -> DataFrame:
    """``(snapshot_date, <group>, customers, joined, lost, moved_in, moved_out)`` for each day with changes and each group in use.

    ``changes`` carry their ``operation``.  A null group is a group of its own.
    """
    state = F.struct(*(c.alias(f"_{i}") for i, c in enumerate(spec.order)), F.col("operation"), F.col(group).alias("group"))
    daily = changes.groupBy(*spec.keys, utc_date(time).alias("day")).agg(F.max(state).alias("state"))
    days = Window.partitionBy(*spec.keys).orderBy("day")
    at_end = daily.select(*spec.keys, "day", F.max("state").over(days).alias("now"))
    steps = at_end.select("day", "now", F.lag("now").over(days).alias("old"))
    live, was_live = (F.coalesce(F.col(f"{when}.operation") == UPSERT, F.lit(False)) for when in ("now", "old"))
    same = F.col("now.group").eqNullSafe(F.col("old.group"))

    def flow(when: str, name: str) -> Column:
        return F.struct(F.col(f"{when}.group").alias("group"), F.lit(name).alias("flow"))

    flows = (F.when(live & ~was_live, F.array(flow("now", "joined"))).when(was_live & ~live, F.array(flow("old", "lost")))
             .when(live & was_live & ~same, F.array(flow("now", "moved_in"), flow("old", "moved_out"))))
    counted = steps.select("day", F.explode(flows).alias("f")).groupBy("day", "f.group").agg(*(F.count_if(F.col("f.flow") == name).alias(name) for name in FLOWS))
    # Every later day with changes has a row for the group too; the days come to the driver, groups and counts do not.
    listed = [r[0] for r in daily.select("day").distinct().orderBy("day").collect()]
    if not listed:
        return counted.select(F.col("day").alias("snapshot_date"), F.col("group").alias(group), F.lit(0).cast("long").alias("customers"), *FLOWS)
    later = counted.groupBy("group").agg(F.min("day").alias("first")).select(
        "group", F.explode(F.filter(F.array(*map(F.lit, listed)), lambda d: d >= F.col("first"))).alias("day"))
    full = later.unionByName(counted, allowMissingColumns=True).groupBy("day", "group").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in FLOWS))
    size = F.sum(F.col("joined") - F.col("lost") + F.col("moved_in") - F.col("moved_out")).over(Window.partitionBy("group").orderBy("day"))
    return (full.select(F.col("day").alias("snapshot_date"), F.col("group").alias(group), size.alias("customers"), *FLOWS)
            .where(F.greatest("customers", *FLOWS) > 0))
