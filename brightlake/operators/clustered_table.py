"""Tables that stay clustered on several keys while new rows keep arriving.

All rows have a place in one order over the keys together (Z-order).  Settled
parts hold one stretch of that order each, so a filter on any key skips most
of them.  New rows are appended in parts of their own, as they come.  Upkeep
then counts how many of them fall into each stretch.  Where they are many, it
writes the stretch again, cut into parts of even size.  Where they are few,
the settled part stays as it is, and the new rows wait in parts beside it,
sorted, until more have come.

A key's boundaries only ever grow at their upper end, above all values stored
so far.  Rows therefore never change their place, and what arrives in the
order of time lands behind the older rows and leaves them alone.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from brightlake.operators.layout import key_boundaries, order_value, with_z_value
from brightlake.operators.parted_table import PartedTable

PART = "_part"
ROWS_PER_PART = 1_000_000
#: A stretch is written again once waiting rows make up one in so many of its own.
WAITING_SHARE = 10
#: Boundaries that a key gets for as many rows as the table has.
BINS = 256
#: Rows sampled for each part that is to be cut.
SAMPLE_PER_PART = 64
#: Values of each key for which the share of skipped rows is measured.
PROBES = 16
REPORT = "change long, key string, skipped_before double, skipped_after double, parts_written long, parts_kept long"


@dataclass
class Arrangement:
    """How the table's parts lie in the order; kept with the table's record."""

    bounds: dict = field(default_factory=dict)    # key -> ascending boundaries
    starts: dict = field(default_factory=dict)    # settled part -> where its stretch begins
    spans: dict = field(default_factory=dict)     # part -> key -> [least, greatest]
    arrived: list = field(default_factory=list)   # parts appended since the last upkeep


def even_cuts(start: int, places: Sequence[int], parts: int) -> list[int]:
    """``start`` and up to ``parts - 1`` later places that cut the sorted ``places`` evenly."""
    return sorted({start} | {p for j in range(1, parts) if (p := places[j * len(places) // parts]) > start}) if places else [start]


def runs_of(chosen: Sequence[bool]) -> list[range]:
    """The longest runs of neighbours that are all chosen."""
    runs, first = [], None
    for i, taken in enumerate([*chosen, False]):
        if taken and first is None:
            first = i
        elif not taken and first is not None:
            runs.append(range(first, i))
            first = None
    return runs


class ClusteredTable(PartedTable):
    """The table at ``path``, clustered on up to four ``keys``: texts, whole numbers, dates or times."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], rows_per_part: int = ROWS_PER_PART):
        super().__init__(spark, path, PART)
        self.keys, self.rows_per_part = list(keys), rows_per_part

    @property
    def arrangement(self) -> Arrangement:
        return Arrangement(**json.loads(self.last.notes or "{}"))

    def rows(self) -> DataFrame:
        return self.read().drop(PART)

    def _unused(self, count: int, given_up: Sequence[str] = ()) -> list[str]:
        """Names for ``count`` parts; those of parts that are given up, or were earlier, come first."""
        names, number = sorted(given_up, key=int)[:count], 0
        while len(names) < count:
            if str(number) not in self.last.live:
                names.append(str(number))
            number += 1
        return names

    def _write(self, parts: set[str], rows: DataFrame, new: Arrangement, sort_by: Sequence[str] = ()) -> None:
        def notes(written: DataFrame) -> str:
            values = [order_value(written, k)[0] for k in self.keys]
            found = written.groupBy(PART).agg(*(f(v) for v in values for f in (F.min, F.max))).collect()
            new.spans = {p: s for p, s in new.spans.items() if p not in parts} | {
                r[0]: {k: [r[1 + 2 * i], r[2 + 2 * i]] for i, k in enumerate(self.keys)} for r in found}
            return json.dumps(asdict(new))

        self.replace(parts, rows, sort_by=sort_by, notes=notes)

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` as they come, in new files."""
        new, (part,) = self.arrangement, self._unused(1)
        new.arrived.append(part)
        self._write({part}, rows.withColumn(PART, F.lit(part)), new)

    def _bounds(self, old: Arrangement) -> dict[str, list]:
        """The boundaries of every key, with more of them where new values go beyond all older ones."""
        arrived = [p for p in old.arrived if p in self.last.live]
        fresh, total = sum(self.last.rows[p] for p in arrived), sum(self.last.rows.values())
        found = key_boundaries(self.read(arrived), self.keys, BINS, fresh)
        step, bounds = max(1, round(total / max(fresh, 1))), {}
        for key in self.keys:
            stored = [s[key][1] for p, s in old.spans.items() if p not in arrived and s[key][1] is not None]
            beyond = [v for v in found[key] if not stored or v > max(stored)]
            bounds[key] = old.bounds.get(key, []) + beyond[::step]
        return bounds

    def _placed(self, parts: Sequence[str], bounds: dict[str, list]) -> DataFrame:
        """The rows of ``parts`` with ``_z``, their place in the order."""
        bits = max(1, *(len(b).bit_length() for b in bounds.values()))
        return with_z_value(self.read(parts).drop(PART), self.keys, 0, bits, bounds=bounds)

    @staticmethod
    def _numbered(placed: DataFrame, starts: Sequence[int]) -> DataFrame:
        """``placed`` with ``_stretch``, the number of the last stretch that begins at or before a row's place, from 1."""
        return with_z_value(placed, ["_z"], 0, len(starts).bit_length(), "_stretch", {"_z": list(starts)})

    def skipped(self, bounds: dict[str, list]) -> dict[str, float]:
        """For each key, the share of rows in parts that a filter for one of its values skips, on average."""
        spans, rows, shares = self.arrangement.spans, self.last.rows, {}
        total = sum(rows.values()) or 1
        for key in self.keys:
            probes = bounds[key][::max(1, len(bounds[key]) // PROBES)]
            misses = [sum(rows[p] for p in rows if spans[p][key][0] is None or not spans[p][key][0] <= v <= spans[p][key][1]) for v in probes]
            shares[key] = sum(misses) / len(misses) / total if misses else 0.0
        return shares

    def upkeep(self) -> DataFrame | None:
        """Take the appended rows into the order; return how much filters skip before and after, or None if there was nothing to do.

        Only parts in whose stretch many new rows fall are written again.
        What the driver holds is one entry for each part.
        """
        old = self.arrangement
        if not old.arrived:
            return None
        bounds, live = self._bounds(old), self.last.live
        before = self.skipped(bounds)
        settled = sorted((start, part) for part, start in old.starts.items() if part in live)
        waiting = [p for p in live if p not in old.starts]
        starts = [0, *(start for start, _ in settled[1:])]
        held = [self.last.rows[part] for _, part in settled] or [0]
        if settled:
            coming = dict(self._numbered(self._placed(waiting, bounds), starts).groupBy("_stretch").count().collect())
        else:
            coming = {1: sum(self.last.rows[p] for p in waiting)}
        coming = [coming.get(i + 1, 0) for i in range(len(starts))]
        full = [n > 0 and n * WAITING_SHARE >= rows for n, rows in zip(coming, held)]
        opened = [part for (_, part), again in zip(settled, full) if again]

        moving = self._placed([*waiting, *opened], bounds)
        runs = runs_of(full)
        wanted = [max(1, -(-sum(held[i] + coming[i] for i in run) // self.rows_per_part)) for run in runs]
        moved = sum(coming) + sum(n for n, again in zip(held, full) if again)
        fraction = min(1.0, SAMPLE_PER_PART * sum(wanted) / max(moved, 1))
        sample = sorted(r[0] for r in moving.select("_z").sample(fraction=fraction, seed=7).collect()) if max(wanted, default=1) > 1 else []
        ends = [*starts[1:], float("inf")]
        cuts = [even_cuts(starts[run[0]], sample[bisect_left(sample, starts[run[0]]):bisect_left(sample, ends[run[-1]])], parts)
                for run, parts in zip(runs, wanted)]

        # Few rows beside a part that stays: they wait in parts of full size, each for some neighbouring stretches.
        beside, filled = {}, 0
        for i, n in enumerate(coming):
            if n and not full[i]:
                beside[starts[i]] = filled // self.rows_per_part
                filled += n
        given_up = [*waiting, *opened]
        fresh = [c for found in cuts for c in found]
        names = self._unused(len(fresh) + len(set(beside.values())), given_up)
        numbers = sorted(set(beside.values()))
        target = dict(zip(fresh, names)) | {start: names[len(fresh) + numbers.index(n)] for start, n in beside.items()}
        target |= {start: "" for start, again in zip(starts, full) if not again and start not in beside}
        order = sorted(target)
        part = F.element_at(F.from_json(F.lit(json.dumps([target[s] for s in order])), ArrayType(StringType())), F.col("_stretch").cast("int"))
        rows = self._numbered(moving, order).withColumn(PART, part).drop("_stretch")
        kept = {part: start for (_, part), start, again in zip(settled, starts, full) if not again}
        self._write({*given_up, *names}, rows, Arrangement(bounds, kept | dict(zip(names, fresh)), old.spans, []), ["_z"])

        after, change = self.skipped(bounds), self.last.number
        report = self.spark.createDataFrame([(change, k, before[k], after[k], len(self.last.replaced), len(kept)) for k in self.keys], REPORT)
        report.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/upkeep/change={change}")
        return report
