"""Winner selection: the greatest row per key by an explicit ordering.

Spark orders structs field by field with null lowest and strings by UTF-8
bytes (code point order), so ``max(struct(order..., rest...))`` per key picks
the winner of an ordering deterministically.  As an aggregate it is combined
map-side before the shuffle, so a key holding a third of all rows is reduced
to one candidate per input partition instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], out: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest (null lowest).

    ``order`` items may be expressions; they are compared left to right and the
    remaining columns of the row break any further tie.  Returns ``out``
    columns (default: the input columns) of the winning row.
    """
    cols = list(df.columns)
    out = list(out) if out is not None else cols
    order_fields = [(o if isinstance(o, Column) else F.col(o)).alias(f"_o{i}") for i, o in enumerate(order)]
    carried = [F.col(c).alias(c) for c in cols if c not in keys]
    packed = F.struct(*order_fields, *carried)
    won = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return won.select(*[F.col(k) for k in keys], *[F.col(f"_w.{c}").alias(c) for c in cols if c not in keys]).select(*out)
