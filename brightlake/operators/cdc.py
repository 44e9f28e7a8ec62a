"""Applying change events to current-state (SCD type 1) and history (SCD type 2) tables.

An ``EntitySpec`` says where an entity's changes come from and how to read
them: key columns, the compound sequence, the operation column and its
upsert/delete values, the payload and the SCD type.  Every rule below is one
DataFrame transform, used by batch jobs and inside ``foreachBatch`` alike.

Winner rule, everywhere: per key the change with the greatest sequence wins;
on a full tie an upsert beats a delete, then the greater payload (compared
left to right, null lowest, text by code point).  State keeps each key's
winning sequence and a tombstone for deletes, so an older upsert arriving
late never revives a deleted key.  Winners are chosen with a max-aggregate
that combines map-side, so a hot key does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brightlake.functions.ordering import pick_greatest
from brightlake.operators.audit import CONTENT_RANGE, append_new
from brightlake.operators.keyed_table import KeyedTable, apply_batch
from brightlake.operators.quality import reasons
from brightlake.operators.sequence import greatest_so_far, value_spread, with_next, with_previous

UPSERT = "UPSERT"
DELETE = "DELETE"
#: Sequence ranges that a key's versions are split over, so that a hot key is not one task.
HISTORY_RANGES = 64


@dataclass(frozen=True)
class EntitySpec:
    """Configuration of one change-data entity."""

    name: str
    source: str
    keys: tuple[str, ...]
    sequence_by: tuple[str, ...]
    payload: tuple[str, ...]
    operation_column: str = "operation"
    upsert_values: tuple[str, ...] = (UPSERT,)
    delete_values: tuple[str, ...] = (DELETE,)
    normalize_operation: bool = False      # trim blanks and ignore case before matching
    unknown_operation: str = "reject"      # "reject" (quarantine) or "drop"
    carry: tuple[str, ...] = ()            # other columns kept alongside (not compared)
    scd_type: int = 1
    enabled: bool = True
    target: str = ""

    @property
    def order(self) -> list[Column]:
        """The winner ordering: sequence, upsert before delete, payload."""
        return [*map(F.col, self.sequence_by), (F.col("operation") == UPSERT), *map(F.col, self.payload)]


def operation_of(spec: EntitySpec) -> Column:
    """UPSERT, DELETE or null (unknown) from the spec's operation column."""
    raw = F.col(spec.operation_column)
    value = F.upper(F.trim(raw)) if spec.normalize_operation else raw
    ups = [v.upper() if spec.normalize_operation else v for v in spec.upsert_values]
    dels = [v.upper() if spec.normalize_operation else v for v in spec.delete_values]
    return F.when(value.isin(*ups), F.lit(UPSERT)).when(value.isin(*dels), F.lit(DELETE))


def validation_reasons(spec: EntitySpec) -> Column:
    """Rules an event breaks, in order: null_key, bad_operation, null_sequence."""
    return reasons([
        ("null_key", _any_null(spec.keys)),
        ("bad_operation", operation_of(spec).isNull()),
        ("null_sequence", _any_null(spec.sequence_by)),
    ])


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def split_valid(events: DataFrame, spec: EntitySpec) -> tuple[DataFrame, DataFrame]:
    """(valid events with a normalized ``operation``, rejected events with ``reasons``).

    With ``unknown_operation='drop'`` events of another operation are neither
    valid nor rejected (e.g. pre-images of a row-level change feed).
    """
    if spec.unknown_operation == "drop":
        events = events.where(operation_of(spec).isNotNull())
    tagged = events.withColumn("_reasons", validation_reasons(spec))
    rejected = tagged.where(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons")
    valid = (tagged.where(F.size("_reasons") == 0).drop("_reasons")
             .withColumn("operation", operation_of(spec)))
    return valid, rejected


def normalize_change_feed(feed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Feed rows that matter for current state, labelled UPSERT or DELETE; others dropped."""
    return feed.where(operation_of(spec).isNotNull()).withColumn("operation", operation_of(spec))


def latest_change_per_key(changes: DataFrame, spec: EntitySpec) -> DataFrame:
    """The winning change per key, whatever the arrival order; the row is returned unchanged."""
    return pick_greatest(changes, spec.keys, spec.order)


def dedupe_retries(changes: DataFrame, spec: EntitySpec) -> DataFrame:
    """One event per key and sequence: the tie winner among redelivered or conflicting copies."""
    ident = [*spec.keys, *spec.sequence_by]
    tie = [(F.col("operation") == UPSERT), *map(F.col, spec.payload)]
    return pick_greatest(changes, ident, tie)


def state_columns(spec: EntitySpec) -> list[str]:
    return [*spec.keys, *spec.sequence_by, "operation", *spec.payload, *spec.carry]


def apply_scd1(state: DataFrame | None, changes: DataFrame, spec: EntitySpec) -> DataFrame:
    """New keyed state: the winner per key over old state and new changes, tombstones kept."""
    rows = changes.select(*state_columns(spec))
    if state is not None:
        rows = state.select(*state_columns(spec)).unionByName(rows)
    return latest_change_per_key(rows, spec)


def current_rows(state: DataFrame, spec: EntitySpec) -> DataFrame:
    """The published current table: live keys with their payload (sequence and tombstones hidden)."""
    return state.where(F.col("operation") == UPSERT).select(*spec.keys, *spec.payload)


def current_state(changes: DataFrame, spec: EntitySpec) -> DataFrame:
    """Current table from a set of valid changes applied at once."""
    return current_rows(apply_scd1(None, changes, spec), spec)


def update_state(changes: DataFrame, spec: EntitySpec, path: str) -> DataFrame:
    """Merge valid ``changes`` into the keyed state at ``path``, tombstones included, and return all of it.

    The result does not depend on how changes are spread over batches.
    """
    return apply_batch(changes.select(*state_columns(spec)), spec.keys, path, lambda rows: latest_change_per_key(rows, spec))


def linked_events(changes: DataFrame, spec: EntitySpec, spread: Column | None = None) -> DataFrame:
    """One event for each key and sequence, deletes included, with ``_next``, the sequence of the key's next one."""
    events = dedupe_retries(changes.select(*state_columns(spec)), spec)
    return with_next(events, spec.keys, spec.sequence_by, spread=spread)


def scd2_history(changes: DataFrame, spec: EntitySpec, spread: Column | None = None) -> DataFrame:
    """Version history: one row per surviving upsert with its sequence and the next event's sequence.

    Identical changes count once and at equal sequence only the tie winner
    counts.  Deletes open nothing but close the open version.  Intervals are
    half-open; ``_next`` is null for the key's newest event.  Returns the
    payload, the event's sequence columns and ``_next`` (a struct of the next
    sequence).
    """
    return linked_events(changes, spec, spread).where(F.col("operation") == UPSERT)


def with_state_at(rows: DataFrame, key: Column, at: str, changes: DataFrame, spec: EntitySpec, committed: str, columns: Mapping[str, str],
                  ranges: int = 4096) -> DataFrame:
    """``rows`` with payload of the entity ``key`` as it stood at the time ``at``; null where there was none.

    Of the changes ``committed`` by then, the usual winner counts.  Rows and
    changes are merged in order of time, and a busy key's are split into
    ``ranges`` of time.  ``columns`` maps payload columns to their new names.
    """
    (entity,) = spec.keys
    value = F.struct(*spec.sequence_by, (F.col("operation") == UPSERT).alias("_upsert"), *spec.payload)
    events = changes.select(F.col(entity).alias("_key"), F.col(committed).alias("_at"), value.alias("_change"))
    kept = rows.select(F.struct(*rows.columns).alias("_row"), key.alias("_key"), F.col(at).alias("_at"))
    dated = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    merged = events.unionByName(kept.where(dated), allowMissingColumns=True)
    found = greatest_so_far(merged, ["_key"], "_at", "_change", "_state", value_spread(events, "_at", ranges)).where("_row is not null")
    found = found.select("_row", "_state").unionByName(kept.where(~dated).select("_row"), allowMissingColumns=True)
    return found.select("_row.*", *(F.when(F.col("_state._upsert"), F.col("_state")[c]).alias(new) for c, new in columns.items()))


def update_history(changes: DataFrame, spec: EntitySpec, path: str,
                   shape: Callable[[DataFrame], DataFrame] = lambda history: history) -> DataFrame:
    """Add valid ``changes`` to the SCD type 2 history at ``path`` and return all of it.

    Only keys that share a bucket with a changed one are made again, from their
    stored events, deletes included.  A late event therefore splits the
    interval it falls in and closes it again, and a replayed one changes
    nothing.  ``shape`` picks the published columns from the rows of
    :func:`scd2_history`.
    """

    def linked(events: DataFrame) -> DataFrame:
        return linked_events(events, spec, spread=value_spread(events, spec.sequence_by[0], HISTORY_RANGES))

    stored = apply_batch(changes.select(*state_columns(spec)), spec.keys, path, linked)
    return shape(stored.where(F.col("operation") == UPSERT))


def classify_arrivals(archive: DataFrame, batch: DataFrame, spec: EntitySpec) -> DataFrame:
    """Label batch events replayed (identity seen in the archive), late (behind the key's newest
    archived sequence) or fresh, comparing with the archive only."""
    ident = [*spec.keys, *spec.sequence_by]
    # Only the batch's own keys matter; dropping the rest first keeps the archive out of the shuffles.
    archive = archive.select(*ident).join(batch.select(*spec.keys).distinct(), list(spec.keys), "left_semi")
    seen = archive.distinct().withColumn("_seen", F.lit(True))
    newest = archive.groupBy(*spec.keys).agg(F.max(F.struct(*spec.sequence_by)).alias("_newest"))
    joined = batch.join(seen, ident, "left").join(newest, list(spec.keys), "left")
    arrival = (F.when(F.col("_seen"), F.lit("replayed"))
               .when(F.col("_newest") > F.struct(*spec.sequence_by), F.lit("late"))
               .otherwise(F.lit("fresh")))
    return joined.withColumn("arrival", arrival).drop("_seen", "_newest")


def archive_arrivals(batch: DataFrame, spec: EntitySpec, path: str) -> DataFrame:
    """Label valid events of a new batch against all batches before it, add them to the archive at ``path`` and return them labelled.

    The archive holds each key and sequence once, in buckets of the key, and
    only buckets that the batch falls in are read and written.  Labels are
    stored below the archive before it changes; they are those of the latest batch.
    """
    spark, ident = batch.sparkSession, [*spec.keys, *spec.sequence_by]
    table = KeyedTable(spark, f"{path}/events", spec.keys)
    known = table.near(batch) if table.exists else batch.select(*ident).limit(0)
    classify_arrivals(known, batch, spec).write.mode("overwrite").parquet(f"{path}/latest")
    apply_batch(batch.select(*ident), spec.keys, f"{path}/events", lambda events: events.distinct())
    return spark.read.parquet(f"{path}/latest")


def batch_audit_counts(events: DataFrame, spec: EntitySpec, batch: Column, spread: Column | None = None) -> DataFrame:
    """Per batch: rows_in, inserted, updated, deleted, noop, late, replayed and rejected.

    Batches apply in ``batch`` order onto the state left by earlier ones;
    within a batch events apply in sequence order (tie winner first).  An
    event is replayed when its key and sequence were already applied, late
    when the key's last applied sequence (tombstones included) is greater, and
    otherwise applied as an insert, update, delete or no-op.  Counts are
    computed per (key, sequence, batch) group, so repeated copies are counted
    without being gathered one by one.
    """
    tagged = events.withColumn("_batch", batch)
    valid, rejected = split_valid(tagged, spec)
    seq = F.struct(*spec.sequence_by)
    ident = [*spec.keys, *spec.sequence_by]
    # Copies per (key, sequence, batch) and the operation of the tie winner among them.
    groups = valid.groupBy(*ident, "_batch").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct((F.col("operation") == UPSERT).alias("up"), *map(F.col, spec.payload))).alias("_win"))
    # Greatest sequence per key and batch, and the greatest over all earlier batches.
    per_batch = groups.groupBy(*spec.keys, "_batch").agg(F.max(seq).alias("_top"))
    earlier = Window.partitionBy(*spec.keys).orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_batch.select(*spec.keys, "_batch", F.max("_top").over(earlier).alias("_prior"))
    # First batch of each identity decides whether it was applied.
    first = groups.groupBy(*ident).agg(F.min("_batch").alias("_batch"))
    first = (first.join(groups, [*ident, "_batch"]).join(prior, [*spec.keys, "_batch"], "left")
             .withColumn("_applied", F.col("_prior").isNull() | (seq > F.col("_prior")))
             .select(*ident, F.col("_batch").alias("_first_batch"), "_applied",
                     F.col("_win.up").alias("_up")))
    applied = first.where("_applied")
    linked = with_previous(applied, spec.keys, spec.sequence_by, carry=["_up"], spread=spread)
    was_live = F.coalesce(F.col("_previous._up"), F.lit(False))
    klass = (F.when(F.col("_up") & ~was_live, "inserted").when(F.col("_up"), "updated")
             .when(was_live, "deleted").otherwise("noop"))
    outcome = linked.select(*ident, klass.alias("_class"))
    scored = (groups.join(first.select(*ident, "_first_batch", "_applied"), ident)
              .join(outcome, ident, "left"))
    is_first = F.col("_batch") == F.col("_first_batch")
    one = F.when(F.col("_applied") & is_first, 1).otherwise(0)

    def count_class(k: str) -> Column:
        return F.sum(F.when(F.col("_class") == k, one).otherwise(0))
    per_valid = scored.groupBy("_batch").agg(
        count_class("inserted").alias("inserted"),
        count_class("updated").alias("updated"),
        count_class("deleted").alias("deleted"),
        count_class("noop").alias("noop"),
        F.sum(F.when(~F.col("_applied"), F.col("_n")).otherwise(0)).alias("late"),
        F.sum(F.when(F.col("_applied"), F.col("_n") - one).otherwise(0)).alias("replayed"),
    )
    per_rejected = rejected.groupBy("_batch").agg(F.count(F.lit(1)).alias("rejected"))
    out = per_valid.join(per_rejected, "_batch", "full_outer").na.fill(0)
    counts = ["inserted", "updated", "deleted", "noop", "late", "replayed", "rejected"]
    total = sum((F.col(c) for c in counts[1:]), F.col(counts[0]))
    return out.select(F.col("_batch").alias("batch"), total.cast("bigint").alias("rows_in"),
                      *[F.col(c).cast("bigint").alias(c) for c in counts])


def count_batch(events: DataFrame, spec: EntitySpec, batch: str, path: str) -> DataFrame:
    """Count the next batch as :func:`batch_audit_counts` does, append the counts below ``path`` and return all counts there.

    The events applied so far are kept in buckets of their key, and only those
    that the batch falls in are read and written.  A batch that is counted
    already is not counted again, so a run that was cut short can be repeated.
    """
    stored, keys, seq = [*spec.keys, *spec.sequence_by, spec.operation_column], list(spec.keys), F.struct(*spec.sequence_by)
    valid, _ = split_valid(events, spec)
    table = KeyedTable(events.sparkSession, f"{path}/applied", keys)
    known = table.near(valid).select(*stored) if table.exists else valid.select(*stored).limit(0)
    both = events.withColumn("_new", F.lit(True)).unionByName(known.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    counts = batch_audit_counts(both, spec, F.col("_new"), value_spread(both, spec.sequence_by[0], HISTORY_RANGES)).where("batch")
    counted = append_new(counts.withColumn("batch", F.lit(batch)), ["batch"], f"{path}/counts")
    newest = known.groupBy(*keys).agg(F.max(seq).alias("_newest"))
    applied = dedupe_retries(valid, spec).join(newest, keys, "left").where(F.col("_newest").isNull() | (seq > F.col("_newest")))
    apply_batch(applied.select(*stored), keys, f"{path}/applied", lambda rows: rows.distinct())
    return counted


def conflicting_events(valid: DataFrame, spec: EntitySpec) -> DataFrame:
    """Identities (key and sequence) whose copies disagree in operation or payload."""
    ident = [*spec.keys, *spec.sequence_by]
    version = F.struct(F.col("operation"), *map(F.col, spec.payload))
    return (valid.groupBy(*ident).agg(F.count_distinct(version).alias("variants"),
                                      F.count(F.lit(1)).alias("events"))
            .where(F.col("variants") > 1))


def differing_ranges(old: DataFrame, new: DataFrame, keys: Sequence[str], payload: Sequence[str], ranges: int) -> tuple[DataFrame, DataFrame]:
    """The rows of two snapshots in those ranges of key hashes whose content differs.

    One pass over each gives a row count and a sum of row hashes for each
    range; ranges where both agree need not be shuffled or joined.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(ranges))

    def digests(rows: DataFrame, name: str) -> DataFrame:
        content = F.sum(F.pmod(F.xxhash64(*keys, *payload), F.lit(CONTENT_RANGE)))
        return rows.groupBy(place.alias("range")).agg(F.struct(F.count("*").alias("rows"), content.alias("content")).alias(name))

    both = digests(old, "old").join(digests(new, "new"), "range", "full_outer")
    differing = [r[0] for r in both.where(~F.col("old").eqNullSafe(F.col("new"))).select("range").collect()]
    return old.where(place.isin(differing)), new.where(place.isin(differing))


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str], payload: Sequence[str],
                  version: Column, ranges: int = 0) -> DataFrame:
    """A change feed turning snapshot ``old`` into ``new``: inserts, deletes, pre/post-image pairs.

    Keys must be unique in each snapshot.  Payload compares null-safely.  For
    large stored snapshots that differ in few places, ``ranges`` says into how
    many parts they are cut, of which only differing ones are joined.
    """
    if ranges:
        old, new = differing_ranges(old, new, keys, payload, ranges)
    o = old.select(*keys, F.struct(*payload).alias("_old"))
    n = new.select(*keys, F.struct(*payload).alias("_new"))
    both = o.join(n, list(keys), "full_outer")
    changed = F.lit(False)
    for c in payload:
        changed = changed | ~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))

    def img(side: str, kind: str) -> Column:
        return F.struct(F.col(side).alias("img"), F.lit(kind).alias("kind"))
    rows = (F.when(F.col("_old").isNull(), F.array(img("_new", "insert")))
            .when(F.col("_new").isNull(), F.array(img("_old", "delete")))
            .when(changed, F.array(img("_old", "update_preimage"), img("_new", "update_postimage")))
            .otherwise(F.array()))
    exploded = both.select(*keys, F.explode(rows).alias("_c"))
    return exploded.select(*keys, *[F.col(f"_c.img.{c}").alias(c) for c in payload],
                           F.col("_c.kind").alias("_change_type"), version.alias("_commit_version"))


def image_rows(df: DataFrame, kind: str, version: int) -> DataFrame:
    return df.withColumn("_change_type", F.lit(kind)).withColumn("_commit_version", F.lit(version).cast("bigint"))


def update_where(table: DataFrame, condition: Column, assignments: dict[str, Column], version: int
                 ) -> tuple[DataFrame, DataFrame]:
    """Set-based UPDATE: (new table, pre- and post-image change rows at ``version``)."""
    hit = F.coalesce(condition, F.lit(False))
    cols = table.columns
    updated = table.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
                             else F.col(c) for c in cols], hit.alias("_hit"))
    pre = image_rows(table.where(hit), "update_preimage", version)
    post = image_rows(updated.where("_hit").drop("_hit"), "update_postimage", version)
    return updated.drop("_hit"), pre.unionByName(post)


def delete_where(table: DataFrame, condition: Column, version: int) -> tuple[DataFrame, DataFrame]:
    """Set-based DELETE: (new table, delete change rows carrying the deleted images)."""
    hit = F.coalesce(condition, F.lit(False))
    return table.where(~hit), image_rows(table.where(hit), "delete", version)


def insert_rows(table: DataFrame, rows: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
    """INSERT: (new table, insert change rows)."""
    rows = rows.select(*table.columns)
    return table.unionByName(rows), image_rows(rows, "insert", version)


def update_diffs(feed: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per key and commit with update images: distinct pre/post counts and the payload columns that changed."""
    images = feed.where(F.col("_change_type").isin("update_preimage", "update_postimage")).distinct()
    pre = F.col("_change_type") == "update_preimage"
    grouped = images.groupBy(*keys, "_commit_version").agg(
        F.count_if(pre).alias("pre_rows"), F.count_if(~pre).alias("post_rows"),
        F.max(F.when(pre, F.struct(*payload))).alias("_pre"),
        F.max(F.when(~pre, F.struct(*payload))).alias("_post"))
    names = F.array_compact(F.array(*[
        F.when(~F.col(f"_pre.{c}").eqNullSafe(F.col(f"_post.{c}")), F.lit(c)) for c in payload]))
    both_single = (F.col("pre_rows") == 1) & (F.col("post_rows") == 1)
    return grouped.select(*keys, "_commit_version", F.col("pre_rows").cast("bigint"),
                          F.col("post_rows").cast("bigint"),
                          F.when(both_single, names).alias("changed_columns"))


def commit_change_counts(feed: DataFrame) -> DataFrame:
    """Per commit version: latest commit time and rows by change type."""
    t = F.col("_change_type")
    kinds = {"inserts": "insert", "preimages": "update_preimage", "postimages": "update_postimage",
             "deletes": "delete"}
    return feed.groupBy("_commit_version").agg(
        F.max("_commit_timestamp").alias("commit_ts"),
        *[F.count_if(t == v).alias(k) for k, v in kinds.items()],
        F.count_if(t.isNull() | ~t.isin(*kinds.values())).alias("other"),
        F.count(F.lit(1)).alias("total"))
