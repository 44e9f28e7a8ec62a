import datetime as dt
import os
from decimal import Decimal

import pytest

from brightlake.operators import operations as ops
from brightlake.plans import operations as plan
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck

CASES = [
    (plan.run_health, plan.RUN_HEALTH_SQL),
    (plan.last_successful_position, plan.LAST_SUCCESSFUL_POSITION_SQL),
    (plan.run_cost_by_target_month, plan.RUN_COST_BY_TARGET_MONTH_SQL),
    (plan.budget_thresholds, plan.BUDGET_THRESHOLDS_SQL),
    (plan.operations_alerts, plan.OPERATIONS_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, root), duck(root), sql)


RUNS = "run_id string, target string, last_version bigint, started_at timestamp, duration_ms bigint, " \
       "status string, rows_read bigint, rows_written bigint, rows_rejected bigint, cost decimal(14,2)"


def _t(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def test_slow_uses_last_ten_timed_runs_only(spark):
    # Made-up run history for the test: ten 100 ms runs, an untimed run, then one slow run.
    rows = [(f"r{i:02d}", "t", None, _t(1, i), 100, "SUCCESS", 100, 100, 0, Decimal("0.10")) for i in range(10)]
    rows += [("r10", "t", None, _t(1, 10), None, "SUCCESS", 100, 100, 0, Decimal("0.10")),
             ("r11", "t", None, _t(1, 11), 301, None, 100, 100, 2, Decimal("0.10")),
             ("r12", "t", None, _t(3, 0), 300, "SUCCESS", 100, 100, 1, Decimal("0.10"))]
    got = {r.run_id: r for r in ops.run_health(spark.createDataFrame(rows, RUNS)).collect()}
    assert not got["r00"].slow and not got["r00"].missed_schedule
    assert not got["r10"].slow
    assert got["r11"].slow and got["r11"].failed and got["r11"].dq_failed and not got["r11"].healthy
    assert not got["r12"].slow and got["r12"].missed_schedule and not got["r12"].dq_failed
    assert got["r05"].healthy


def test_budget_thresholds_first_crossing_and_ties(spark):
    # Made-up spend for the test: 4.99 + 0.01 reaches 50 percent exactly; same-instant runs order by run id.
    rows = [("b", "t", None, _t(5), None, "SUCCESS", 0, 0, 0, Decimal("4.99")),
            ("c", "t", None, _t(5), None, "SUCCESS", 0, 0, 0, Decimal("0.01")),
            ("a", "t", None, _t(6), None, "FAILED", 0, 0, 0, Decimal("5.00"))]
    got = sorted(tuple(r) for r in ops.budget_thresholds(spark.createDataFrame(rows, RUNS)).collect())
    assert got == [(dt.date(2025, 1, 1), 50, _t(5), Decimal("5.00")),
                   (dt.date(2025, 1, 1), 80, _t(6), Decimal("10.00")),
                   (dt.date(2025, 1, 1), 100, _t(6), Decimal("10.00"))]
