"""Change-envelope jobs: a second customer source with a compound sequence.

The envelope carries an operation column in inconsistent case and padding,
a (commit version, row ordinal) sequence, redeliveries from retry files and
late arrivals.  Events are validated (bad ones quarantined with reasons),
deduplicated, and applied as SCD type 1 or 2 by the generic rules of
``brightlake.operators.cdc``, configured by ``CUSTOMER_ENVELOPE``.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from brightlake.functions.time import utc_date, utc_instant
from brightlake.operators import cdc
from brightlake.operators.audit import CONTENT_RANGE, append_new, audit_row, new_run_id, record_run, replace_batch, replayable_run_id
from brightlake.operators.cdc import EntitySpec
from brightlake.operators.sequence import value_spread, values_at_positions
from brightlake.plans import cdc as feed_jobs
from brightlake.plans.retail import publish
from brightlake.session import run_folder
from brightlake.sources.tables import read_table

# The change envelope: operation trimmed and case-insensitive, UPSERT or DELETE (anything else
# is rejected); sequence is (source commit version, row ordinal).
CUSTOMER_ENVELOPE = EntitySpec(
    name="customers_envelope", source="change_envelope", target="silver.customers_envelope",
    keys=("customer_id",), sequence_by=("source_commit_version", "source_row_ordinal"),
    payload=("customer_name", "country_code", "status", "email"),
    operation_column="operation", normalize_operation=True, unknown_operation="reject",
    carry=("_source_file", "_ingested_at"),
)

ENVELOPE_COLUMNS = ["customer_id", "operation", "source_commit_version", "source_row_ordinal", "event_ts",
                    "customer_name", "country_code", "status", "email", "_source_file", "_ingested_at"]
EVENT_COLUMNS = ["customer_id", "source_commit_version", "source_row_ordinal", "operation",
                 "customer_name", "country_code", "status", "email", "_source_file", "_ingested_at"]
CURRENT_COLUMNS = ["customer_id", "customer_name", "country_code", "status", "email"]
ARCHIVE_BEFORE = "2025-03-01"

# Every configured entity; adding one needs configuration only.
ENTITIES = (feed_jobs.CUSTOMER_FEED, CUSTOMER_ENVELOPE)
COMMON_COLUMNS = ["customer_id", "customer_name", "country_code", "status"]


def envelope(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_envelope")


def valid_events(events: DataFrame, spec: EntitySpec = CUSTOMER_ENVELOPE) -> DataFrame:
    valid, _ = cdc.split_valid(events, spec)
    return valid


def deduplicated(events: DataFrame) -> DataFrame:
    return cdc.dedupe_retries(valid_events(events).select(*EVENT_COLUMNS), CUSTOMER_ENVELOPE)


def envelope_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every envelope row with its operation mapped to UPSERT, DELETE or null."""
    return envelope(spark, root).withColumn("operation", cdc.operation_of(CUSTOMER_ENVELOPE)).select(*ENVELOPE_COLUMNS)


def envelope_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rejected events with the rules they break, written as the quarantine table."""
    _, rejected = cdc.split_valid(envelope(spark, root), CUSTOMER_ENVELOPE)
    out = target or run_folder(spark, "envelope_quarantine")
    return publish(spark, rejected.select(*ENVELOPE_COLUMNS, "reasons"), out)


def envelope_rejects_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Per daily arrival batch and broken rule, how many envelope events quarantine set aside.

    An event breaking two rules counts once under each; the counts show which
    source defect grows from batch to batch.
    """
    _, rejected = cdc.split_valid(envelope(spark, root), CUSTOMER_ENVELOPE)
    return (rejected.select(utc_date("_ingested_at").alias("batch_date"), F.explode("reasons").alias("rule"))
            .groupBy("batch_date", "rule").agg(F.count(F.lit(1)).cast("bigint").alias("rejected_events")))


def envelope_dedupe_retries(spark: SparkSession, root: str) -> DataFrame:
    return deduplicated(envelope(spark, root)).select(*EVENT_COLUMNS)


def envelope_conflicting_events(spark: SparkSession, root: str) -> DataFrame:
    return cdc.conflicting_events(valid_events(envelope(spark, root)), CUSTOMER_ENVELOPE)


def envelope_history(events: DataFrame) -> DataFrame:
    valid = valid_events(events)
    spread = value_spread(valid, "source_commit_version", 64)
    return history_columns(cdc.scd2_history(valid, CUSTOMER_ENVELOPE, spread=spread))


def history_columns(h: DataFrame) -> DataFrame:
    """The published history shape: payload and the opening and closing sequence of each version."""
    return h.select("customer_id", "customer_name", "country_code", "status", "email",
                    F.col("source_commit_version").alias("from_version"),
                    F.col("source_row_ordinal").alias("from_ordinal"),
                    F.col("_next.source_commit_version").alias("to_version"),
                    F.col("_next.source_row_ordinal").alias("to_ordinal"))


def update_envelope_history(events: DataFrame, path: str) -> DataFrame:
    """Add a batch of envelope events to the customer history at ``path`` and return all of it.

    Events may sit behind newer versions of their key; the result equals a
    history built from all batches at once.
    """
    return cdc.update_history(valid_events(events), CUSTOMER_ENVELOPE, path, history_columns)


def state_at_end_of_version(history_df: DataFrame, version: int) -> DataFrame:
    """History rows in force once every event up to and including ``version`` is applied.

    A row counts when it opened at or before ``version`` and the key's next
    event, if any, lies in a later version; a row closed by a later ordinal
    of the same version does not.
    """
    v = F.lit(version)
    return history_df.where((F.col("from_version") <= v) & (F.col("to_version").isNull() | (F.col("to_version") > v)))


def envelope_state_as_of_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Second-source customers as they stood at the end of the median source commit version, read from
    the SCD type 2 history (point-in-time reads without replaying the events)."""
    events = envelope(spark, root)
    version = values_at_positions(valid_events(events), "source_commit_version", lambda n: [(n + 1) // 2])[0]
    return state_at_end_of_version(envelope_history(events), version).select(*CURRENT_COLUMNS)


def envelope_scd2_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Envelope customers as SCD type 2; a run on an existing ``target`` adds to its history."""
    return update_envelope_history(envelope(spark, root), target or run_folder(spark, "envelope_history"))


def envelope_arrival_classes(spark: SparkSession, root: str) -> DataFrame:
    """Events arriving from 2025-03-01 on, classified against those that arrived before."""
    valid = valid_events(envelope(spark, root))
    early = F.col("_ingested_at") < utc_instant(ARCHIVE_BEFORE)
    classified = cdc.classify_arrivals(valid.where(early), valid.where(~early), CUSTOMER_ENVELOPE)
    return classified.select("customer_id", "source_commit_version", "source_row_ordinal", "_source_file",
                             "_ingested_at", "arrival")


def envelope_batch_audit_counts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Audit counts per daily arrival batch; batches that the audit table at ``target`` has are not added again."""
    events = envelope(spark, root)
    spread = value_spread(events, "source_commit_version", 64)
    counts = cdc.batch_audit_counts(events, CUSTOMER_ENVELOPE, utc_date("_ingested_at"), spread=spread)
    return append_new(counts.withColumnRenamed("batch", "batch_date"), ["batch_date"], target or run_folder(spark, "envelope_batch_audit"))


def apply_entity(spark: SparkSession, events: DataFrame, spec: EntitySpec, out: str) -> dict:
    """Validate, quarantine, deduplicate and apply one entity's events as its configuration says.

    For SCD type 1 the events are merged into the state at ``<out>/state``,
    whose live rows are the current table; for SCD type 2 they are added to
    the history at ``<out>/history``, whose open versions are the current
    rows.  Either way the result is the same however events are spread over
    batches.  Rejected events go to ``<out>/quarantine``, once for each batch.
    Returns the tables and the run's figures: rows read and rejected, last
    accepted version, rows written.
    """
    if spec.scd_type not in (1, 2):
        raise ValueError(f"{spec.name}: scd_type must be 1 or 2, not {spec.scd_type}")
    seq0 = spec.sequence_by[0]
    valid_now = F.size(cdc.validation_reasons(spec)) == 0
    if spec.unknown_operation == "drop":
        events = events.where(cdc.operation_of(spec).isNotNull())
    metrics = Observation(f"apply_{spec.name}")
    observed = events.observe(metrics, F.count(F.lit(1)).alias("rows_read"),
                              F.count_if(~valid_now).alias("rows_rejected"),
                              F.max(F.when(valid_now, F.col(seq0))).alias("last_version"),
                              F.sum(F.xxhash64(*events.columns) % CONTENT_RANGE).alias("content"))
    valid, _ = cdc.split_valid(observed, spec)
    _, rejected = cdc.split_valid(events, spec)
    tables = {}
    if spec.scd_type == 2:
        written = tables["history"] = cdc.update_history(valid, spec, f"{out}/history")
        tables["current"] = written.where(F.col("_next").isNull()).select(*spec.keys, *spec.payload)
    else:
        written = tables["current"] = cdc.current_rows(cdc.update_state(valid, spec, f"{out}/state"), spec)
    figures = dict(metrics.get)
    figures["rows_written"] = written.count()
    figures["run_id"] = replayable_run_id(spec.target, figures["rows_read"], figures.pop("content"))
    replace_batch(rejected, figures["run_id"], f"{out}/quarantine")
    return {**tables, **figures}


def envelope_entity_apply(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Envelope applied to its SCD type 1 table: quarantine, current table and run audit written."""
    out = target or run_folder(spark, "envelope_apply")
    run = run_entity(spark, envelope(spark, root), CUSTOMER_ENVELOPE, out)
    return run["current"].select(*CURRENT_COLUMNS)


def run_entity(spark: SparkSession, events: DataFrame, spec: EntitySpec, out: str) -> dict:
    """Apply one entity and append its audit row (status, error, counts, position) to ``<out>/audit``.

    A successful run's id comes from its target and the content of its events,
    so applying one batch again adds no second row.
    """
    run_id, started = new_run_id(), dt.datetime.now(dt.timezone.utc)
    clock = time.monotonic()
    try:
        result = apply_entity(spark, events, spec, out)
        status, error = "SUCCESS", None
    except Exception as exc:
        failure = exc
        result, status, error = {}, "FAILED", f"{type(exc).__name__}: {exc}"
    else:
        failure = None
    run_id = result.get("run_id", run_id)
    row = audit_row(spark, run_id, spec.target, started, int((time.monotonic() - clock) * 1000), status, error,
                    result.get("last_version"), result.get("rows_read"), result.get("rows_written"),
                    result.get("rows_rejected"))
    result["audit"] = record_run(spark, row, f"{out}/audit")
    result["run_id"] = run_id
    if failure is not None:
        raise failure
    return result


def envelope_run_audit(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One audit row for a run applying the envelope to silver.customers_envelope."""
    out = target or run_folder(spark, "envelope_run")
    return run_entity(spark, envelope(spark, root), CUSTOMER_ENVELOPE, out)["audit"]


def apply_entities(spark: SparkSession, root: str, specs=ENTITIES, target: str | None = None) -> dict[str, DataFrame]:
    """One validate-and-apply job for every enabled entity; each gets its own current, quarantine
    and audit outputs."""
    out = target or run_folder(spark, "entities")
    results = {}
    for spec in specs:
        if spec.enabled:
            results[spec.name] = run_entity(spark, read_table(spark, root, spec.source), spec, f"{out}/{spec.name}")
    return results


def generic_entity_apply(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of every configured entity, labelled with the entity name."""
    results = apply_entities(spark, root)
    parts = [r["current"].select(F.lit(name).alias("entity"), *COMMON_COLUMNS) for name, r in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Both ways of keeping an entity, and one that is switched off.
MIXED_ENTITIES = (replace(feed_jobs.CUSTOMER_FEED, scd_type=2), CUSTOMER_ENVELOPE, replace(CUSTOMER_ENVELOPE, name="envelope_history", scd_type=2, enabled=False))


def entities_by_configuration(spark: SparkSession, root: str, specs=MIXED_ENTITIES, target: str | None = None) -> DataFrame:
    """The rows of every enabled entity, kept as its configuration says: a version history or the current state."""
    found = None
    for spec in specs:
        if spec.enabled:
            tables = apply_entities(spark, root, [spec], target)[spec.name]
            ends = [F.col(spec.sequence_by[0]), F.col(f"_next.{spec.sequence_by[0]}")] if spec.scd_type == 2 else [F.lit(None), F.lit(None)]
            rows = tables["history" if spec.scd_type == 2 else "current"].select(
                F.lit(spec.name).alias("entity"), F.lit(spec.scd_type).alias("scd_type"), *COMMON_COLUMNS,
                *(end.cast("long").alias(name) for end, name in zip(ends, ("valid_from", "valid_to"))))
            found = rows if found is None else found.unionByName(rows)
    if found is None:
        raise ValueError("no entity is enabled")
    return found


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ENV = """env AS (
  SELECT customer_id,
         CASE WHEN upper(trim(operation, ' ')) IN ('UPSERT', 'DELETE') THEN upper(trim(operation, ' ')) END AS operation,
         operation AS raw_operation, source_commit_version, source_row_ordinal, event_ts,
         customer_name, country_code, status, email, _source_file, _ingested_at
  FROM change_envelope),
valid AS (
  SELECT * EXCLUDE (raw_operation) FROM env
  WHERE customer_id IS NOT NULL AND operation IS NOT NULL
    AND source_commit_version IS NOT NULL AND source_row_ordinal IS NOT NULL)"""

_TIE = """(operation = 'UPSERT') DESC, customer_name DESC NULLS LAST, country_code DESC NULLS LAST,
  status DESC NULLS LAST, email DESC NULLS LAST"""

_DEDUPED = f"""deduped AS (
  SELECT customer_id, source_commit_version, source_row_ordinal, operation, customer_name, country_code,
         status, email, _source_file, _ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, source_commit_version, source_row_ordinal
                                     ORDER BY {_TIE}, _source_file DESC, _ingested_at DESC) AS rn FROM valid)
  WHERE rn = 1)"""

ENVELOPE_NORMALIZE_SQL = f"""WITH {_ENV}
SELECT customer_id, operation, source_commit_version, source_row_ordinal, event_ts, customer_name,
       country_code, status, email, _source_file, _ingested_at FROM env"""

ENVELOPE_QUARANTINE_SQL = f"""WITH {_ENV}
SELECT * FROM (
  SELECT customer_id, raw_operation AS operation, source_commit_version, source_row_ordinal, event_ts,
         customer_name, country_code, status, email, _source_file, _ingested_at,
         list_filter([CASE WHEN customer_id IS NULL THEN 'null_key' END,
                      CASE WHEN operation IS NULL THEN 'bad_operation' END,
                      CASE WHEN source_commit_version IS NULL OR source_row_ordinal IS NULL
                           THEN 'null_sequence' END], lambda x: x IS NOT NULL) AS reasons
  FROM env)
WHERE len(reasons) > 0"""

ENVELOPE_REJECTS_BY_RULE_SQL = f"""
SELECT batch_date, rule, count(*)::BIGINT AS rejected_events FROM (
  SELECT (_ingested_at AT TIME ZONE 'UTC')::DATE AS batch_date, unnest(reasons) AS rule
  FROM ({ENVELOPE_QUARANTINE_SQL}))
GROUP BY ALL"""

ENVELOPE_DEDUPE_RETRIES_SQL = f"WITH {_ENV}, {_DEDUPED} SELECT * FROM deduped"

ENVELOPE_CONFLICTING_EVENTS_SQL = f"""WITH {_ENV}
SELECT customer_id, source_commit_version, source_row_ordinal,
       count(DISTINCT (operation, customer_name, country_code, status, email))::BIGINT AS variants,
       count(*)::BIGINT AS events
FROM valid GROUP BY ALL HAVING count(DISTINCT (operation, customer_name, country_code, status, email)) > 1"""

ENVELOPE_SCD2_HISTORY_SQL = f"""WITH {_ENV}, {_DEDUPED}
SELECT customer_id, customer_name, country_code, status, email, from_version, from_ordinal, to_version, to_ordinal
FROM (
  SELECT *, source_commit_version AS from_version, source_row_ordinal AS from_ordinal,
         lead(source_commit_version) OVER (PARTITION BY customer_id
                                           ORDER BY source_commit_version, source_row_ordinal) AS to_version,
         lead(source_row_ordinal) OVER (PARTITION BY customer_id
                                        ORDER BY source_commit_version, source_row_ordinal) AS to_ordinal
  FROM deduped)
WHERE operation = 'UPSERT'"""

ENVELOPE_STATE_AS_OF_SEQUENCE_SQL = f"""WITH {_ENV}, {_DEDUPED},
versions AS (SELECT v, row_number() OVER (ORDER BY v) AS pos, count(*) OVER () AS n
             FROM (SELECT DISTINCT source_commit_version AS v FROM valid)),
chosen AS (SELECT v FROM versions WHERE pos = (n + 1) // 2),
linked AS (
  SELECT *, lead(source_commit_version) OVER (PARTITION BY customer_id
                                              ORDER BY source_commit_version, source_row_ordinal) AS to_version
  FROM deduped)
SELECT customer_id, customer_name, country_code, status, email
FROM linked, chosen
WHERE operation = 'UPSERT' AND source_commit_version <= chosen.v AND (to_version IS NULL OR to_version > chosen.v)"""

ENVELOPE_CURRENT_SQL = f"""WITH {_ENV}
SELECT customer_id, customer_name, country_code, status, email FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_commit_version DESC,
                               source_row_ordinal DESC, {_TIE}) AS rn FROM valid)
WHERE rn = 1 AND operation = 'UPSERT'"""

GENERIC_ENTITY_APPLY_SQL = f"""WITH {_ENV}, {feed_jobs._NORMALIZED}, {feed_jobs._current_sql('cur')}
SELECT 'customers' AS entity, customer_id, customer_name, country_code, status FROM cur
UNION ALL
SELECT 'customers_envelope', customer_id, customer_name, country_code, status FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_commit_version DESC,
                               source_row_ordinal DESC, {_TIE}) AS rn FROM valid)
WHERE rn = 1 AND operation = 'UPSERT'"""

ENVELOPE_ARRIVAL_CLASSES_SQL = f"""WITH {_ENV},
archive AS (SELECT * FROM valid WHERE _ingested_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'),
batch AS (SELECT * FROM valid WHERE _ingested_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00')
SELECT b.customer_id, b.source_commit_version, b.source_row_ordinal, b._source_file, b._ingested_at,
  CASE WHEN EXISTS (SELECT 1 FROM archive a WHERE a.customer_id = b.customer_id
                      AND a.source_commit_version = b.source_commit_version
                      AND a.source_row_ordinal = b.source_row_ordinal) THEN 'replayed'
       WHEN EXISTS (SELECT 1 FROM archive a WHERE a.customer_id = b.customer_id
                      AND (a.source_commit_version > b.source_commit_version
                           OR (a.source_commit_version = b.source_commit_version
                               AND a.source_row_ordinal > b.source_row_ordinal))) THEN 'late'
       ELSE 'fresh' END AS arrival
FROM batch b"""

# An identity (key and sequence) is applied in the first batch holding it when no earlier batch
# holds a greater sequence for the key; its other copies are replays.  Unapplied copies are late.
ENVELOPE_BATCH_AUDIT_COUNTS_SQL = f"""WITH {_ENV},
tagged AS (SELECT *, (_ingested_at AT TIME ZONE 'UTC')::DATE AS batch_date FROM valid),
ids AS (
  SELECT customer_id, source_commit_version AS v, source_row_ordinal AS o, min(batch_date) AS first_batch
  FROM tagged GROUP BY ALL),
firsts AS (
  SELECT i.*, (SELECT bool_or(operation = 'UPSERT') FROM tagged t
               WHERE t.customer_id = i.customer_id AND t.source_commit_version = i.v
                 AND t.source_row_ordinal = i.o AND t.batch_date = i.first_batch) AS up,
         NOT EXISTS (SELECT 1 FROM tagged t WHERE t.customer_id = i.customer_id AND t.batch_date < i.first_batch
                       AND (t.source_commit_version > i.v
                            OR (t.source_commit_version = i.v AND t.source_row_ordinal > i.o))) AS applied
  FROM ids i),
outcomes AS (
  SELECT *, CASE WHEN up AND NOT coalesce(prev_up, false) THEN 'inserted' WHEN up THEN 'updated'
                 WHEN coalesce(prev_up, false) THEN 'deleted' ELSE 'noop' END AS klass
  FROM (SELECT *, lag(up) OVER (PARTITION BY customer_id ORDER BY v, o) AS prev_up FROM firsts WHERE applied)),
per_event AS (
  SELECT t.batch_date,
         CASE WHEN NOT f.applied THEN 'late'
              WHEN t.batch_date = f.first_batch
                   AND row_number() OVER (PARTITION BY t.customer_id, t.source_commit_version,
                                          t.source_row_ordinal, t.batch_date) = 1 THEN o.klass
              ELSE 'replayed' END AS klass
  FROM tagged t
  JOIN firsts f ON f.customer_id = t.customer_id AND f.v = t.source_commit_version AND f.o = t.source_row_ordinal
  LEFT JOIN outcomes o ON o.customer_id = t.customer_id AND o.v = t.source_commit_version
                       AND o.o = t.source_row_ordinal
  UNION ALL
  SELECT (_ingested_at AT TIME ZONE 'UTC')::DATE, 'rejected' FROM env
  WHERE customer_id IS NULL OR operation IS NULL OR source_commit_version IS NULL OR source_row_ordinal IS NULL)
SELECT batch_date, count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE klass = 'inserted')::BIGINT AS inserted,
       count(*) FILTER (WHERE klass = 'updated')::BIGINT AS updated,
       count(*) FILTER (WHERE klass = 'deleted')::BIGINT AS deleted,
       count(*) FILTER (WHERE klass = 'noop')::BIGINT AS noop,
       count(*) FILTER (WHERE klass = 'late')::BIGINT AS late,
       count(*) FILTER (WHERE klass = 'replayed')::BIGINT AS replayed,
       count(*) FILTER (WHERE klass = 'rejected')::BIGINT AS rejected
FROM per_event GROUP BY batch_date"""

ENTITIES_BY_CONFIGURATION_SQL = f"""
SELECT 'customers' AS entity, 2 AS scd_type, customer_id, customer_name, country_code, status, valid_from, valid_to FROM ({feed_jobs.CUSTOMER_SCD2_HISTORY_SQL})
UNION ALL
SELECT 'customers_envelope', 1, customer_id, customer_name, country_code, status, NULL, NULL FROM ({ENVELOPE_CURRENT_SQL})"""
