import datetime as dt
import os

import pytest

from brightlake.plans import envelope as env
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, spark_rows

CASES = [
    (env.envelope_normalize, env.ENVELOPE_NORMALIZE_SQL),
    (env.envelope_quarantine, env.ENVELOPE_QUARANTINE_SQL),
    (env.envelope_dedupe_retries, env.ENVELOPE_DEDUPE_RETRIES_SQL),
    (env.envelope_conflicting_events, env.ENVELOPE_CONFLICTING_EVENTS_SQL),
    (env.envelope_scd2_history, env.ENVELOPE_SCD2_HISTORY_SQL),
    (env.entities_by_configuration, env.ENTITIES_BY_CONFIGURATION_SQL),
    (env.envelope_rejects_by_rule, env.ENVELOPE_REJECTS_BY_RULE_SQL),
    (env.envelope_state_as_of_sequence, env.ENVELOPE_STATE_AS_OF_SEQUENCE_SQL),
    (env.envelope_entity_apply, env.ENVELOPE_CURRENT_SQL),
    (env.generic_entity_apply, env.GENERIC_ENTITY_APPLY_SQL),
    (env.envelope_arrival_classes, env.ENVELOPE_ARRIVAL_CLASSES_SQL),
    (env.envelope_batch_audit_counts, env.ENVELOPE_BATCH_AUDIT_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_run_audit_records_the_run(spark):
    root = os.path.join(data_root(), "sf0.001")
    con = duck(root)
    rows = env.envelope_run_audit(spark, root).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["status"] == "SUCCESS" and r["error"] is None and r["target"] == "silver.customers_envelope"
    total, rejected = con.execute(
        "SELECT count(*), count(*) FILTER (WHERE customer_id IS NULL OR source_commit_version IS NULL "
        "OR source_row_ordinal IS NULL OR operation IS NULL "
        "OR upper(trim(operation, ' ')) NOT IN ('UPSERT', 'DELETE')) FROM change_envelope").fetchone()
    assert (r["rows_read"], r["rows_rejected"]) == (total, rejected)
    written = len(con.execute(env.ENVELOPE_CURRENT_SQL).fetchall())
    assert r["rows_written"] == written
    assert r["duration_ms"] >= 0 and r["run_id"]


def test_state_at_end_of_version_drops_rows_closed_within_it(spark):
    # Made-up history rows: key 1 changes twice inside version 5, key 2 opens after it, key 3 is still open.
    rows = spark.createDataFrame(
        [(1, "a", 3, 1, 5, 2), (1, "b", 5, 2, 5, 7), (1, "c", 5, 7, None, None),
         (2, "d", 6, 1, None, None), (3, "e", 1, 1, 9, 1)],
        "customer_id bigint, customer_name string, from_version bigint, from_ordinal bigint, "
        "to_version bigint, to_ordinal bigint")
    got = sorted((r["customer_id"], r["customer_name"]) for r in env.state_at_end_of_version(rows, 5).collect())
    assert got == [(1, "c"), (3, "e")]


def test_history_repair_splits_the_interval_a_late_event_falls_in(spark, scratch_dir):
    # Made-up envelope events: key 1 has versions 1 and 3 stored; version 2 arrives late.
    # Key 2 is untouched by the late batch; key 3 is new in it.
    cols = ("customer_id bigint, operation string, source_commit_version bigint, source_row_ordinal bigint, "
            "event_ts timestamp, customer_name string, country_code string, status string, email string, "
            "_source_file string, _ingested_at timestamp")
    t = dt.datetime(2025, 2, 1)
    earlier = spark.createDataFrame(
        [(1, "UPSERT", 1, 1, t, "a", "US", "ACTIVE", None, "f1", t), (1, "UPSERT", 3, 1, t, "c", "US", "ACTIVE", None, "f1", t),
         (2, "UPSERT", 1, 1, t, "x", "NP", "ACTIVE", None, "f1", t)], cols)
    later = spark.createDataFrame(
        [(1, "upsert", 2, 1, t, "b", "US", "ACTIVE", None, "f2", t), (1, "UPSERT", 3, 1, t, "c", "US", "ACTIVE", None, "f2", t),
         (3, "DELETE", 1, 1, t, None, None, None, None, "f2", t)], cols)
    path = os.path.join(scratch_dir, "env_repair")
    env.update_envelope_history(earlier, path)
    got = env.update_envelope_history(later, path)
    rows = sorted((r["customer_id"], r["customer_name"], r["from_version"], r["to_version"]) for r in got.collect())
    assert rows == [(1, "a", 1, 2), (1, "b", 2, 3), (1, "c", 3, None), (2, "x", 1, None)]
