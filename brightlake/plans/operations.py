"""Operations jobs over the job run history ``run_audit``.

Health flags per run, the position a restarted target resumes from, monthly
cost per target, and when monthly spend crosses budget thresholds.  The
reference SQL constants state each result in DuckDB over the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brightlake.operators import operations as ops
from brightlake.sources.tables import read_table


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_audit")


def run_health(spark: SparkSession, root: str) -> DataFrame:
    """Flag failed, slow, late-scheduled and data-quality-failing runs."""
    return ops.run_health(runs(spark, root))


def last_successful_position(spark: SparkSession, root: str) -> DataFrame:
    """Where each target resumes: its latest successful run and the version it reached."""
    return ops.last_successful_position(runs(spark, root))


def run_cost_by_target_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly runs, failures, rows written and spend per target."""
    return ops.run_cost_by_target_month(runs(spark, root))


def budget_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """When each month's spend first reaches 50, 80 and 100 percent of a 10.00 monthly budget."""
    return ops.budget_thresholds(runs(spark, root).select("run_id", "started_at", "cost"))


def operations_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One daily list of failed, slow, late and poor runs, denied access and unusual cost."""
    return ops.alerts(runs(spark, root), read_table(spark, root, "access_log"))


# The mean of the last ten earlier timed runs is stated directly: a correlated lookup of those runs.
RUN_HEALTH_SQL = """
WITH prior AS (
  SELECT r.run_id, p.s AS prev_sum, p.n AS prev_n,
         r.started_at - lag(r.started_at) OVER (PARTITION BY r.target ORDER BY r.started_at, r.run_id) AS gap
  FROM run_audit r, LATERAL (
    SELECT sum(d) AS s, count(d) AS n FROM (
      SELECT q.duration_ms AS d FROM run_audit q
      WHERE q.target = r.target AND q.duration_ms IS NOT NULL
        AND (q.started_at < r.started_at OR (q.started_at = r.started_at AND q.run_id < r.run_id))
      ORDER BY q.started_at DESC, q.run_id DESC LIMIT 10)) p
)
SELECT run_id, target, started_at, failed, slow, missed_schedule, dq_failed,
       NOT (failed OR slow OR missed_schedule OR dq_failed) AS healthy
FROM (
  SELECT r.run_id, r.target, r.started_at,
         coalesce(r.status <> 'SUCCESS', true) AS failed,
         coalesce(p.prev_n > 0 AND r.duration_ms * p.prev_n > 3 * p.prev_sum, false) AS slow,
         coalesce(p.gap > INTERVAL 24 HOUR, false) AS missed_schedule,
         coalesce(r.rows_rejected * 100 > r.rows_read, false) AS dq_failed
  FROM run_audit r JOIN prior p USING (run_id))
"""

LAST_SUCCESSFUL_POSITION_SQL = """
SELECT target, arg_max(run_id, (started_at, run_id)) AS run_id, max(started_at) AS started_at,
       arg_max(last_version, (started_at, run_id)) AS last_version
FROM run_audit WHERE status = 'SUCCESS' GROUP BY target
"""

RUN_COST_BY_TARGET_MONTH_SQL = """
SELECT target, CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS runs, count(*) FILTER (WHERE coalesce(status <> 'SUCCESS', true)) AS failed_runs,
       sum(rows_written) AS rows_written, sum(cost) AS cost
FROM run_audit GROUP BY 1, 2
"""

BUDGET_THRESHOLDS_SQL = """
WITH spend AS (
  SELECT CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month, started_at, run_id,
         sum(cost) OVER (PARTITION BY CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE)
                         ORDER BY started_at, run_id ROWS UNBOUNDED PRECEDING) AS spend_to_date
  FROM run_audit
), levels AS (SELECT unnest([50, 80, 100]) AS pct)
SELECT month, CAST(pct AS INTEGER) AS threshold_pct,
       arg_min(started_at, (started_at, run_id)) AS reached_at,
       arg_min(spend_to_date, (started_at, run_id)) AS spend_to_date
FROM spend, levels WHERE spend_to_date >= 10.00 * pct / 100
GROUP BY month, pct
"""

OPERATIONS_ALERTS_SQL = f"""
WITH health AS ({RUN_HEALTH_SQL}),
daily AS (SELECT target, (started_at AT TIME ZONE 'UTC')::DATE AS day, sum(cost) AS cost FROM run_audit GROUP BY ALL),
compared AS (
  SELECT *, sum(cost) OVER w AS before, count(*) OVER w AS days FROM daily
  WINDOW w AS (PARTITION BY target ORDER BY day ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)),
alerts AS (
  SELECT (started_at AT TIME ZONE 'UTC')::DATE AS alert_date, 'failed' AS kind, target AS subject FROM health WHERE failed
  UNION ALL SELECT (started_at AT TIME ZONE 'UTC')::DATE, 'slow', target FROM health WHERE slow
  UNION ALL SELECT (started_at AT TIME ZONE 'UTC')::DATE, 'missed_schedule', target FROM health WHERE missed_schedule
  UNION ALL SELECT (started_at AT TIME ZONE 'UTC')::DATE, 'dq_failed', target FROM health WHERE dq_failed
  UNION ALL SELECT (event_time AT TIME ZONE 'UTC')::DATE, 'permission_denied', principal FROM access_log WHERE NOT allowed
  UNION ALL SELECT day, 'cost_anomaly', target FROM compared WHERE days > 0 AND cost * days > 3 * before)
SELECT alert_date, kind, subject, count(*)::BIGINT AS alerts FROM alerts GROUP BY ALL"""
