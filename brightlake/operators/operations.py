"""Operating views over the job run history: health flags, positions, spend.

Runs of a target are ordered by (started_at, run_id).  Health flags are
windows with bounded frames over each target's runs, so a target's history
streams through one sort without being held in memory.  Positions and spend
are plain aggregates, combined map-side before the shuffle.  Comparisons
against means and percentages are done in exact integer or decimal
arithmetic, never in floating point.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brightlake.functions.time import micros_between, utc_date, utc_month

RUN_ORDER = ("started_at", "run_id")
MICROS_PER_HOUR = 3_600_000_000


def run_failed(status: Column | str = "status") -> Column:
    """A run failed unless its status is exactly SUCCESS (a null status is a failure)."""
    status = F.col(status) if isinstance(status, str) else status
    return F.coalesce(status != F.lit("SUCCESS"), F.lit(True))


def run_health(runs: DataFrame, slow_factor: int = 3, slow_window: int = 10, schedule_hours: int = 24,
               reject_pct: int = 1) -> DataFrame:
    """One row per run with failed, slow, missed_schedule, dq_failed and healthy flags.

    slow: duration above ``slow_factor`` times the mean of the target's last
    ``slow_window`` earlier runs that have a duration (runs without one are
    left out of the frame by partitioning them apart).  missed_schedule: more
    than ``schedule_hours`` since the target's previous start.  dq_failed:
    rejected rows above ``reject_pct`` percent of rows read.
    """
    by_target = Window.partitionBy("target").orderBy(*RUN_ORDER)
    untimed = F.col("duration_ms").isNull()
    earlier_timed = (Window.partitionBy("target", untimed.alias("_untimed")).orderBy(*RUN_ORDER)
                     .rowsBetween(-slow_window, -1))
    prev_sum = F.sum("duration_ms").over(earlier_timed)
    prev_n = F.count("duration_ms").over(earlier_timed)
    slow = F.coalesce((prev_n > 0) & (F.col("duration_ms") * prev_n > F.lit(slow_factor) * prev_sum), F.lit(False))
    gap = micros_between(F.col("started_at"), F.lag("started_at").over(by_target))
    missed = F.coalesce(gap > F.lit(schedule_hours * MICROS_PER_HOUR), F.lit(False))
    dq = F.coalesce(F.col("rows_rejected") * 100 > F.col("rows_read") * reject_pct, F.lit(False))
    flagged = runs.select("run_id", "target", "started_at", run_failed().alias("failed"), slow.alias("slow"),
                          missed.alias("missed_schedule"), dq.alias("dq_failed"))
    return flagged.withColumn("healthy", ~(F.col("failed") | F.col("slow") | F.col("missed_schedule")
                                           | F.col("dq_failed")))


def last_successful_position(runs: DataFrame) -> DataFrame:
    """Per target, the latest SUCCESS run by (started_at, run_id) and the source version it reached."""
    won = (runs.where(F.col("status") == "SUCCESS").groupBy("target")
           .agg(F.max(F.struct("started_at", "run_id", "last_version")).alias("_w")))
    return won.select("target", "_w.run_id", "_w.started_at", "_w.last_version")


def run_cost_by_target_month(runs: DataFrame) -> DataFrame:
    """Per target and UTC month: runs, failed runs, rows written and spend."""
    return (runs.groupBy("target", utc_month("started_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(run_failed()).alias("failed_runs"),
                 F.sum("rows_written").alias("rows_written"), F.sum("cost").alias("cost")))


def budget_thresholds(runs: DataFrame, monthly_budget: Decimal = Decimal("10.00"),
                      thresholds: Sequence[int] = (50, 80, 100)) -> DataFrame:
    """When each UTC month's running spend first reaches each percentage of the budget.

    Spend accumulates in (started_at, run_id) order within the month.  The
    first run whose running total reaches a threshold is the least such run,
    so the result holds even if some costs were negative.
    """
    running = F.sum("cost").over(Window.partitionBy("month").orderBy(*RUN_ORDER)
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spend = (runs.withColumn("month", utc_month("started_at"))
             .select("month", *RUN_ORDER, running.alias("spend_to_date")))
    levels = F.explode(F.array(*[F.struct(F.lit(t).alias("pct"),
                                          F.lit(monthly_budget * t / 100).cast("decimal(24,4)").alias("limit"))
                                 for t in thresholds]))
    reached = spend.withColumn("_t", levels).where(F.col("spend_to_date") >= F.col("_t.limit"))
    first = (reached.groupBy("month", F.col("_t.pct").alias("threshold_pct"))
             .agg(F.min(F.struct(*RUN_ORDER, "spend_to_date")).alias("_f")))
    return first.select("month", F.col("threshold_pct").cast("int"), F.col("_f.started_at").alias("reached_at"),
                        F.col("_f.spend_to_date"))


def cost_anomalies(runs: DataFrame, factor: int = 3, days: int = 10) -> DataFrame:
    """``(day, target)`` where a target's cost of the day is over ``factor`` times the mean of its up to ``days`` previous days with runs."""
    daily = runs.groupBy("target", utc_date("started_at").alias("day")).agg(F.sum("cost").alias("cost"))
    before = Window.partitionBy("target").orderBy("day").rowsBetween(-days, -1)
    compared = daily.withColumns({"_sum": F.sum("cost").over(before), "_days": F.count("*").over(before)})
    return compared.where((F.col("_days") > 0) & (F.col("cost") * F.col("_days") > F.col("_sum") * factor)).select("day", "target")


def alerts(runs: DataFrame, access: DataFrame) -> DataFrame:
    """``(alert_date, kind, subject, alerts)``: what needs attention on each UTC day, in runs, access and cost.

    Subjects are job targets, and principals for denied access; a missing
    principal is a subject of its own.
    """
    flags = ("failed", "slow", "missed_schedule", "dq_failed")
    kinds = F.array_compact(F.array(*(F.when(F.col(flag), F.lit(flag)) for flag in flags)))
    by_run = run_health(runs).select(utc_date("started_at").alias("alert_date"), F.explode(kinds).alias("kind"), F.col("target").alias("subject"))
    denied = access.where(~F.col("allowed")).select(utc_date("event_time").alias("alert_date"), F.lit("permission_denied").alias("kind"), F.col("principal").alias("subject"))
    cost = cost_anomalies(runs).select(F.col("day").alias("alert_date"), F.lit("cost_anomaly").alias("kind"), F.col("target").alias("subject"))
    return by_run.unionByName(denied).unionByName(cost).groupBy("alert_date", "kind", "subject").agg(F.count("*").alias("alerts"))
