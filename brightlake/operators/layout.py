"""Table layout jobs: clustering on a key, multi-key (Z-order) clustering, skipping reports.

Clustering is expressed with Spark's own range partitioner: rows are
range-partitioned on the clustering key and sorted within each partition, so
every written file holds a disjoint, sorted key range and Parquet min/max
statistics let readers skip files.  For several keys with no precedence, each
key is mapped to its rank bucket (boundaries from a bounded sample, found by
a binary search inside generated code) and the bucket bits are interleaved
into one Z-value that is clustered instead.
Boundaries come from a bounded sample, so the driver never holds more than
that sample.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DateType, IntegerType, LongType, TimestampNTZType,
                               TimestampType)


def clustered(df: DataFrame, keys: Sequence[str], files: int | None = None) -> DataFrame:
    """``df`` range-partitioned into ``files`` disjoint key ranges, sorted within each.

    Without ``files``, adaptive execution merges ranges to its advised size.
    """
    ranged = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def write_clustered(df: DataFrame, keys: Sequence[str], path: str, files: int | None = None) -> None:
    """Write ``df`` clustered on ``keys``: one file per disjoint key range, sorted within."""
    clustered(df, keys, files).write.mode("overwrite").parquet(path)


def files_for(df: DataFrame, rows_per_file: int) -> int:
    """Number of files so that each holds about ``rows_per_file`` rows."""
    return max(1, -(-df.count() // rows_per_file))


def order_value(df: DataFrame, key: str) -> tuple[Column, DataType]:
    """``key`` as a value with the same order that the driver can hold exactly: instants and
    dates become their epoch micros and days, other types stay as they are."""
    t = df.schema[key].dataType
    if isinstance(t, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(key).cast("timestamp")), LongType()
    if isinstance(t, DateType):
        return F.unix_date(F.col(key)), IntegerType()
    return F.col(key), t


def _json_array(values: list) -> str:
    """JSON text of ``values``, decimals written as exact numbers."""
    return "[" + ",".join(str(v) if isinstance(v, Decimal) else json.dumps(v) for v in values) + "]"


def key_boundaries(df: DataFrame, keys: Sequence[str], buckets: int, total: int,
                   sample_rows: int = 32_768) -> dict[str, list]:
    """About ``buckets - 1`` ascending boundaries per key, in order-value form, all from one
    bounded random sample.

    About ``sample_rows`` rows of the key columns reach the driver, whatever
    the table's size, drawn from all of it.
    """
    fraction = min(1.0, sample_rows / max(total, 1))
    order = [order_value(df, k)[0].alias(k) for k in keys]
    rows = df.select(*order).sample(fraction=fraction, seed=7).collect()
    out = {}
    for i, key in enumerate(keys):
        values = sorted(r[i] for r in rows if r[i] is not None and r[i] == r[i])
        out[key] = sorted({values[(j * len(values)) // buckets] for j in range(1, buckets)}) if values else []
    return out


def with_z_value(df: DataFrame, keys: Sequence[str], total: int, bits: int = 8, name: str = "_z",
                 bounds: Mapping[str, list] | None = None) -> DataFrame:
    """``df`` plus column ``name``: the ``bits``-bit rank buckets of each key interleaved (Z-order).

    A key's rank bucket is the number of its sampled boundaries at or below the
    value (nulls rank 0), found by a branchless binary search: one array lookup
    and one comparison per bit.  Each boundary array is a single folded
    literal and each search step its own small projection, so generated code
    stays compact however wide the rows are.  Given ``bounds``, ascending and
    fewer than ``1 << bits`` for each key, are used instead of a sample.
    """
    bounds = bounds or key_boundaries(df, keys, 1 << bits, total)
    order = [order_value(df, k) for k in keys]
    arrays = [F.from_json(F.lit(_json_array(bounds[k])), ArrayType(t)) for k, (_, t) in zip(keys, order)]
    ranks = [f"_rank{i}" for i in range(len(keys))]
    ranked = df.select("*", *[F.lit(0).alias(r) for r in ranks])
    for level in reversed(range(bits)):
        step = F.lit(1 << level)
        steps = [(F.col(r) + F.when(F.try_element_at(arr, F.col(r) + step) <= value, step).otherwise(F.lit(0))).alias(r)
                 for r, arr, (value, _) in zip(ranks, arrays, order)]
        ranked = ranked.select(*[F.col(f"`{c}`") for c in df.columns], *steps)
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for i, r in enumerate(ranks):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(F.col(r), bit).bitwiseAND(1).cast("long"), bit * len(keys) + i))
    return ranked.withColumn(name, z).drop(*ranks)


def recluster(df: DataFrame, keys: Sequence[str], path: str, rows_per_file: int) -> None:
    """Rewrite ``df`` at ``path`` clustered on up to four keys together; rows unchanged.

    One count sizes the files and the sample; one sample gives every key's
    boundaries; the rewrite is one range shuffle on the Z-value.
    """
    if not 1 <= len(keys) <= 4:
        raise ValueError("cluster on one to four keys")
    total = df.count()
    files = max(1, -(-total // rows_per_file))
    clustered(with_z_value(df, keys, total), ["_z"], files).drop("_z").write.mode("overwrite").parquet(path)


def file_ranges(df: DataFrame, file_col: Column, columns: Sequence[str]) -> DataFrame:
    """Per file: row count and the min and max of each column (nulls ignored)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(file_col.alias("file")).agg(*aggs)


def skipping_report(ranges: DataFrame, filters: Mapping[str, tuple[str, object, object]]) -> DataFrame:
    """Files and rows each filter can skip using per-file min/max.

    ``filters`` maps a name to (column, low, high): the filter keeps values
    ``low <= v < high`` (a ``None`` bound is open; ``low == high`` means equality).
    A file is skipped when its non-null range cannot hold a match, or has no
    non-null value at all.
    """
    parts = []
    for name, (col, low, high) in filters.items():
        lo, hi = F.col(f"min_{col}"), F.col(f"max_{col}")
        if low is not None and high is not None and low == high:
            cannot = (hi < F.lit(low)) | (lo > F.lit(low))
        else:
            cannot = F.lit(False)
            if low is not None:
                cannot = cannot | (hi < low)
            if high is not None:
                cannot = cannot | (lo >= high)
        skip = lo.isNull() | cannot
        parts.append(ranges.agg(
            F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"),
            F.count_if(skip).alias("files_skipped"),
            F.coalesce(F.sum(F.when(skip, F.col("rows"))), F.lit(0)).alias("rows_skipped"),
        ).select(F.lit(name).alias("filter"), *[F.col(c).cast("bigint") for c in
                                               ("files", "rows", "files_skipped", "rows_skipped")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def physical_file_ranges(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Per written file of the table at ``path``: row count and column min/max."""
    df = spark.read.parquet(path)
    return file_ranges(df, F.col("_metadata.file_path"), columns)
