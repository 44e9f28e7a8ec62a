"""Parquet tables of which a job replaces some parts, all of them at once or none.

A part is a hash bucket or a date, stored in a folder of its own.  Each part
has two places and lives in one of them; new content goes to the other, and
one small record, written last, says where every part lives from then on.  A
run that stops half-way therefore leaves the table as it was, and the next
one writes to the same places again.  The content that a part had before its
latest change stays readable until the part changes again, which gives the
rows of the latest change as they were and as they are.  Nothing older is kept.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RECORD = ("number long, schema string, live map<string,int>, replaced map<string,int>, before map<string,int>, rows map<string,long>, "
          "buckets int, follows long, notes string")
INTERNAL = ["_place", "_change"]


@dataclass(frozen=True)
class Change:
    """What the table's record says: where each part lives, and what the latest change replaced."""

    number: int = 0                                      # changes so far
    schema: str = ""
    live: dict = field(default_factory=dict)             # part -> place, for every part with rows
    replaced: dict = field(default_factory=dict)         # the same, for the parts that the latest change wrote
    before: dict = field(default_factory=dict)           # where those parts lived until then
    rows: dict = field(default_factory=dict)             # part -> number of rows
    buckets: int = 0
    follows: int | None = None                           # the change of another table that this one has taken over
    notes: str | None = None                             # what else the table's owner keeps with this record


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows in which two versions of a table differ, as often as they do; ``_now`` is true for those of ``after``.

    One aggregate compares them, repeated rows and nulls included.
    """
    both = before.withColumn("_more", F.lit(-1)).unionByName(after.withColumn("_more", F.lit(1)))
    counted = both.groupBy(*before.columns).agg(F.sum("_more").cast("int").alias("_more")).where("_more != 0")
    return counted.select(*before.columns, F.explode(F.array_repeat(F.col("_more") > 0, F.abs("_more"))).alias("_now"))


class PartedTable:
    """The table at ``path``, in parts by its column ``part``."""

    def __init__(self, spark: SparkSession, path: str, part: str):
        self.spark, self.path, self.part = spark, path.rstrip("/"), part
        self.last = self._latest()

    def _latest(self) -> Change:
        try:
            records = self.spark.read.schema(RECORD).parquet(f"{self.path}/changes")
        except AnalysisException:
            return Change()
        row = records.select(*Change.__dataclass_fields__).orderBy(F.desc("number")).first()
        return Change(**row.asDict()) if row else Change()

    @property
    def exists(self) -> bool:
        return self.last.number > 0

    def part_name(self) -> Column:
        """A row's part as text; rows whose part is null share the empty name."""
        return F.coalesce(F.col(self.part).cast("string"), F.lit(""))

    def _at(self, places: dict, schema: str) -> DataFrame:
        name, held = self.part_name(), F.lit(False)
        for place in set(places.values()):
            held = held | ((F.col("_place") == place) & name.isin([p for p, at in places.items() if at == place]))
        return self._everything(schema).where(held)

    def _everything(self, schema: str) -> DataFrame:
        """All rows stored, older copies of parts included."""
        return self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(f"{self.path}/rows")

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The table's rows, or those of some parts only; nothing else is read."""
        live = self.last.live if parts is None else {p: self.last.live[p] for p in parts if p in self.last.live}
        return self._at(live, self.last.schema).drop(*INTERNAL)

    def latest_change(self) -> tuple[DataFrame, DataFrame]:
        """The rows of all parts that the latest change replaced: as they were, and as they are."""
        return tuple(self._at(places, self.last.schema).drop(*INTERNAL) for places in (self.last.before, self.last.replaced))

    def replace(self, parts: Iterable[str] | None, rows: DataFrame, buckets: int = 0, follows: int | None = None,
                before: Iterable[str] | None = None, sort_by: Sequence[str] = (), notes: Callable[[DataFrame], str] | None = None,
                even: bool = False) -> None:
        """Let ``rows`` be all that ``parts`` hold from now on; every other part keeps its files.

        A new table needs no ``parts``: it takes those of its rows.
        ``before`` names the parts that held the same keys until now, if not ``parts``.
        Files are sorted by the columns ``sort_by``, which are not written.
        ``notes`` makes the text kept with the record from the rows just written.
        ``even`` rows are written as they are spread already; others are shuffled first, so that no part gets many small files.
        """
        number, parts = self.last.number + 1, set(parts or ())
        places = {p: 1 - self.last.live.get(p, 1) for p in parts}
        second = [p for p, place in places.items() if place]
        placed = rows.withColumns({"_place": F.when(self.part_name().isin(second), 1).otherwise(0), "_change": F.lit(number).cast("long")})
        shuffled = placed if even else placed.hint("rebalance", self.part)
        if sort_by:
            shuffled, placed = shuffled.sortWithinPartitions("_place", self.part, *sort_by).drop(*sort_by), placed.drop(*sort_by)
        (shuffled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_place", self.part).parquet(f"{self.path}/rows"))
        # A part left without rows keeps its older files in that place: only rows of this change count.
        schema = placed.schema.json()
        written = (self._at(places, schema) if self.exists else self._everything(schema).where("_place = 0")).where(F.col("_change") == number)
        counts = {r[0]: r[1] for r in written.groupBy(self.part_name()).count().collect()}
        kept = {p: at for p, at in self.last.live.items() if p not in parts}
        replaced = {p: places.get(p, 0) for p in counts}
        held = {p: self.last.live[p] for p in (parts if before is None else before) if p in self.last.live}
        self.last = Change(number, schema, kept | replaced, replaced, held, {p: n for p, n in self.last.rows.items() if p in kept} | counts, buckets, follows,
                           notes(written) if notes else None)
        record = self.spark.createDataFrame([tuple(getattr(self.last, f) for f in Change.__dataclass_fields__)], RECORD)
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/changes/_place={number % 2}")
