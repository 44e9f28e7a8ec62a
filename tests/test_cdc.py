import datetime as dt
import os

import pytest

from brightlake.plans import cdc
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck

CASES = [
    (cdc.normalize_change_feed, cdc.NORMALIZE_CHANGE_FEED_SQL),
    (cdc.latest_change_per_key, cdc.LATEST_CHANGE_PER_KEY_SQL),
    (cdc.cdc_null_key_check, cdc.CDC_NULL_KEY_CHECK_SQL),
    (cdc.feed_commit_change_counts, cdc.FEED_COMMIT_CHANGE_COUNTS_SQL),
    (cdc.change_feed_from_version, cdc.CHANGE_FEED_FROM_VERSION_SQL),
    (cdc.change_feed_from_timestamp, cdc.CHANGE_FEED_FROM_TIMESTAMP_SQL),
    (cdc.retained_change_window, cdc.RETAINED_CHANGE_WINDOW_SQL),
    (cdc.feed_consumer_lag, cdc.FEED_CONSUMER_LAG_SQL),
    (cdc.feed_snapshot_diff, cdc.FEED_SNAPSHOT_DIFF_SQL),
    (cdc.mutate_with_changes, cdc.MUTATE_WITH_CHANGES_SQL),
    (cdc.rehydrate_after_gap, cdc.CURRENT_STATE_SQL),
    (cdc.cdc_hydrate_from_snapshot, cdc.CURRENT_STATE_SQL),
    (cdc.customer_cdc_current_state, cdc.CURRENT_STATE_SQL),
    (cdc.clustered_current_write, cdc.CURRENT_STATE_SQL),
    (cdc.database_snapshot_read, cdc.CURRENT_STATE_SQL),
    (cdc.customer_scd2_history, cdc.CUSTOMER_SCD2_HISTORY_SQL),
    (cdc.customer_state_as_of_version, cdc.CUSTOMER_STATE_AS_OF_VERSION_SQL),
    (cdc.customer_update_diffs, cdc.CUSTOMER_UPDATE_DIFFS_SQL),
    (cdc.customer_change_archive, cdc.CUSTOMER_CHANGE_ARCHIVE_SQL),
    (cdc.change_stream_subscribe, cdc.CHANGE_STREAM_SUBSCRIBE_SQL),
    (cdc.gold_customer_movement, cdc.GOLD_CUSTOMER_MOVEMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_read_since_keeps_whole_versions_and_refuses_expired_start(spark):
    # Made-up feed rows: version 2 has one commit time before the start and one after.
    ts = lambda d, h=0: dt.datetime(2025, 3, d, h)
    rows = spark.createDataFrame(
        [(1, "insert", 1, ts(1)), (2, "insert", 2, ts(5)), (2, "update_postimage", 2, ts(6, 12)),
         (3, "delete", 3, ts(7)), (None, "insert", 4, ts(8))],
        "customer_id bigint, _change_type string, _commit_version bigint, _commit_timestamp timestamp")
    got = sorted(r["_commit_version"] for r in cdc.read_change_feed_since(rows, ts(6)).collect())
    assert got == [2, 2, 3, 4]
    assert cdc.read_change_feed_since(rows, ts(8, 1)).count() == 0
    with pytest.raises(cdc.VersionExpired):
        cdc.read_change_feed_since(rows, dt.datetime(2025, 2, 28, 23))
