"""Ordered neighbours and exact order statistics without single-task hot spots.

``with_next`` / ``with_previous`` give each row the next (or previous) row of
its key in sequence order.  A plain window puts every row of a key in one
task; with ``spread`` the key is further split into ranges of its leading
sequence column, neighbours are found within each range, and the gaps
between ranges are bridged through a small per-range summary.  A key holding
a third of all rows is then handled by many tasks.

``values_at_positions`` finds the k-th smallest distinct values exactly: one
summary pass, then a single ordered collect when there are at most
``max_collect`` distinct values, else a histogram narrowed over value
ranges.  The driver only ever sees bounded histograms and at most
``max_collect`` values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, TimestampNTZType, TimestampType


def value_spread(df: DataFrame, col: str, buckets: int) -> Column | None:
    """A monotone bucket number of ``col`` splitting its observed range into ``buckets`` ranges.

    Instants are split by their microseconds and dates by their days.  Values
    that are not numbers either, such as texts, are not split: None.
    """
    kind = df.schema[col].dataType
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        value = F.unix_micros(F.col(col).cast("timestamp"))
    elif isinstance(kind, DateType):
        value = F.unix_date(col)
    elif isinstance(kind, (IntegralType, DecimalType)):
        value = F.floor(col).cast("decimal(38,0)")
    else:
        return None
    lo, hi = df.agg(F.min(value), F.max(value)).first()
    if lo is None or hi == lo:
        return None
    width = max(1, -(-(int(hi) - int(lo) + 1) // buckets))
    return F.floor((value - F.lit(lo)) / F.lit(width)).cast("int")


def _neighbour(df: DataFrame, keys: Sequence[str], seq: Sequence[str], carry: Sequence[str],
               name: str, forward: bool, spread: Column | None) -> DataFrame:
    value = F.struct(*[F.col(c) for c in (*seq, *carry)])
    shift = F.lead if forward else F.lag
    if spread is None:
        return df.withColumn(name, shift(value).over(Window.partitionBy(*keys).orderBy(*seq)))
    b = df.withColumn("_range", spread)
    inner = b.withColumn(name, shift(value).over(Window.partitionBy(*keys, "_range").orderBy(*seq)))
    edge = F.min(value) if forward else F.max(value)
    edges = b.groupBy(*keys, "_range").agg(edge.alias("_edge"))
    bridge = edges.select(*keys, "_range",
                          shift("_edge").over(Window.partitionBy(*keys).orderBy("_range")).alias("_bridge"))
    return (inner.join(bridge, [*keys, "_range"], "left")
            .withColumn(name, F.coalesce(F.col(name), F.col("_bridge")))
            .drop("_range", "_bridge"))


def with_next(df: DataFrame, keys: Sequence[str], seq: Sequence[str], carry: Sequence[str] = (),
              name: str = "_next", spread: Column | None = None) -> DataFrame:
    """Add struct ``name`` = (seq..., carry...) of the key's next row in ``seq`` order; null for the last.

    Keys must be non-null.  ``spread`` must be non-decreasing in ``seq`` order.
    """
    return _neighbour(df, keys, seq, carry, name, True, spread)


def with_previous(df: DataFrame, keys: Sequence[str], seq: Sequence[str], carry: Sequence[str] = (),
                  name: str = "_previous", spread: Column | None = None) -> DataFrame:
    """Add struct ``name`` of the key's previous row in ``seq`` order; null for the first."""
    return _neighbour(df, keys, seq, carry, name, False, spread)


def greatest_so_far(df: DataFrame, keys: Sequence[str], time: str, value: str, name: str, spread: Column | None = None) -> DataFrame:
    """Add ``name``: the greatest non-null ``value`` among the key's rows at or before a row's ``time``.

    ``spread`` must be non-decreasing in ``time``, and not null.
    """
    ranged = df.withColumn("_range", F.lit(0) if spread is None else spread)
    within = F.max(value).over(Window.partitionBy(*keys, "_range").orderBy(time))
    tops = ranged.where(F.col(value).isNotNull()).groupBy(*keys, "_range").agg(F.max(value).alias("_top"))
    ranges = ranged.select(*keys, "_range").distinct().join(tops, [*keys, "_range"], "left")
    earlier = F.max("_top").over(Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    before = ranges.select(*keys, "_range", earlier.alias("_before"))
    return (ranged.withColumn("_within", within).join(before, [*keys, "_range"])
            .withColumn(name, F.greatest("_within", "_before")).drop("_range", "_within", "_before"))


def values_at_positions(df: DataFrame, col: str, positions_of: Callable[[int], Sequence[int]],
                        max_collect: int = 100_000, buckets: int = 1024) -> list[int]:
    """The distinct integer values of ``col`` at the 1-based positions ``positions_of(n)``, exactly.

    ``n`` is the number of distinct non-null values.  One aggregate gives the
    range and ``n``; when ``n`` is at most ``max_collect`` the ordered values
    are collected once for every position, otherwise each position narrows
    a histogram over value ranges until its window is small enough.
    """
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull()).distinct()
    lo, hi, n = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    positions = list(positions_of(n or 0))
    for position in positions:
        if not 1 <= position <= (n or 0):
            raise ValueError(f"position {position} outside 1..{n}")
    if n <= max_collect:
        ordered = [r[0] for r in values.orderBy("v").collect()]
        return [ordered[p - 1] for p in positions]
    return [_narrow(values, position, lo, hi, max_collect, buckets) for position in positions]


def _narrow(values: DataFrame, position: int, lo: int, hi: int, max_collect: int, buckets: int) -> int:
    before = 0
    while True:
        window = values.where(F.col("v").between(lo, hi))
        size = window.count()
        if size <= max_collect:
            ordered = [r[0] for r in window.orderBy("v").collect()]
            return ordered[position - before - 1]
        width = max(1, -(-(hi - lo + 1) // buckets))
        hist = (window.groupBy(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).alias("b")).count()
                .orderBy("b").collect())
        for row in hist:
            if before + row["count"] >= position:
                lo, hi = lo + row["b"] * width, min(hi, lo + (row["b"] + 1) * width - 1)
                break
            before += row["count"]


def value_at_position(df: DataFrame, col: str, position: int, max_collect: int = 100_000,
                      buckets: int = 1024) -> int:
    """The ``position``-th smallest distinct integer value of ``col`` (1-based), exactly."""
    return values_at_positions(df, col, lambda n: [position], max_collect, buckets)[0]
