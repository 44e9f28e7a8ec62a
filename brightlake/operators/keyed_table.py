"""Tables kept up to date batch by batch, where a batch rewrites only what its keys touch.

Rows lie in hash buckets of their key, and a batch replaces the buckets that
its keys fall in.  As the table grows, so does the number of buckets: one
bucket at a time is split in two (linear hashing), so that buckets stay of
one size and growth moves only the rows of those that are split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.operators.parted_table import PartedTable, difference

#: Rows that a bucket holds on average before the next one is split off.
ROWS_PER_BUCKET = 2_000_000
BUCKET = "_bucket"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """The bucket of a key among ``buckets``.

    Buckets below ``buckets`` minus the greatest power of two in it are split
    already, with their other half that power further on.
    """
    half = 1 << (buckets.bit_length() - 1)
    wide = F.pmod(F.xxhash64(*keys), F.lit(2 * half))
    return F.when(wide < buckets, wide).otherwise(wide - half).cast("int")


def split_from(bucket: int, buckets: int) -> int:
    """The bucket among ``buckets`` that held the keys of a later ``bucket``."""
    while bucket >= buckets:
        bucket -= 1 << (bucket.bit_length() - 1)
    return bucket


class KeyedTable(PartedTable):
    """The table at ``path``, in buckets of ``keys``, which are never null."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path, BUCKET)
        self.keys = list(keys)

    def apply(self, incoming: DataFrame, make: Callable[[DataFrame | None], DataFrame]) -> None:
        """Replace the buckets that the keys of ``incoming`` fall in.

        ``make`` gets all old rows of these buckets, or None for a new table,
        and returns their new rows.  ``incoming`` needs the key columns only.
        Which buckets it touches comes to the driver, as the table's parts do anyway.
        """
        buckets = max(1, self.last.buckets)
        counts = dict(incoming.groupBy(bucket_of(self.keys, buckets)).count().collect())
        if self.exists and not counts:
            return
        total = sum(self.last.rows.values()) + sum(counts.values())
        wanted = max(buckets, -(-total // ROWS_PER_BUCKET))
        added = range(buckets, wanted)
        old = {str(b) for b in counts} | {str(split_from(b, buckets)) for b in added}
        rows = make(self.read(old).drop(BUCKET) if self.exists else None).withColumn(BUCKET, bucket_of(self.keys, wanted))
        self.replace(old | {str(b) for b in added}, rows, wanted, before=old)

    def near(self, incoming: DataFrame) -> DataFrame:
        """The rows of those buckets that the keys of ``incoming`` fall in; no others are read."""
        touched = incoming.select(bucket_of(self.keys, max(1, self.last.buckets))).distinct().collect()
        return self.read(str(r[0]) for r in touched).drop(BUCKET)

    def rows(self) -> DataFrame:
        return self.read().drop(BUCKET)

    def changed_rows(self, view: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """The old and new image of every row that the latest change altered in a ``view`` of the table; ``_now`` is true for new ones."""
        before, after = (view(rows.drop(BUCKET)) for rows in self.latest_change())
        return difference(before, after)


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as its last batch left it."""
    return KeyedTable(spark, path, ()).rows()


def apply_batch(events: DataFrame, keys: Sequence[str], path: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``events`` to the table at ``path`` and return it.

    ``derive`` makes the table's rows, with at least the events' columns, from
    old rows and new events of some keys.  It must not matter how often,
    in what order or in which batches events come: then a batch that is
    applied again, or arrives late, needs no special care.
    """
    table = KeyedTable(events.sparkSession, path, keys)
    table.apply(events, lambda old: derive(events if old is None else old.select(*events.columns).unionByName(events)))
    return table.rows()
