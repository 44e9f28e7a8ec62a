"""What searches over embedding tables share: which vectors count, and packing them into blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: str = "embedding") -> Column:
    """True for vectors with at least one component, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """The vector with each component times ``scale``, rounded down; kept as doubles, which hold every such number exactly."""
    def scaled(x: Column) -> Column:
        x = x.cast("double") * scale
        return F.when(F.abs(x) < float(1 << 52), F.floor(x).cast("double")).otherwise(x)
    return F.transform(vector, scaled)


def whole_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles; those beyond 64 bits become the nearest 64-bit number."""
    greatest = np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * len(query)
    if greatest < 1 << 53:
        return (vectors @ query).astype(np.int64)
    factors = [int(x) for x in query]
    totals = (sum(int(x) * y for x, y in zip(row, factors)) for row in vectors)
    return np.array([min(max(t, -(1 << 63)), (1 << 63) - 1) for t in totals], np.int64)


def packed(rows: DataFrame, keys: list[str], values: list[str], block_rows: int) -> DataFrame:
    """``rows`` gathered into blocks of about ``block_rows`` that agree in ``keys``; each value becomes an array.

    A large group is dealt over as many blocks as its size asks for, so no
    block grows with the table.  ``rows`` should be a staged table.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt = rows.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64(*values), "blocks"))
    return dealt.groupBy(*keys, "block").agg(F.collect_list(F.struct(*values)).alias("rows")).select(
        *keys, "block", *(F.col("rows")[v].alias(v) for v in values))


def array_of(cell: pa.Scalar) -> np.ndarray:
    """One list cell as an array; for a list of vectors, as a matrix."""
    inner = cell.values
    if pa.types.is_list(inner.type):
        return inner.flatten().to_numpy(zero_copy_only=False).reshape(len(inner), -1)
    return inner.to_numpy(zero_copy_only=False)
