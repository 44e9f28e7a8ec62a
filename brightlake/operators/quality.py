"""Data contracts and expectations.

``conform`` maps a landed DataFrame onto a fixed contract schema and refuses
anything that would silently drop or miscast a value.  ``rule_report`` and
``expect_or_fail`` evaluate named SQL rules with one aggregate pass, so a
failing update is stopped before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ContractError(ValueError):
    """Input does not fit a table contract."""


class ExpectationFailed(RuntimeError):
    """A named rule was broken by at least one row."""


def _lossless_violation(src: Column, src_type, dst_type) -> Column:
    converted = src.try_cast(dst_type)
    back = converted.try_cast(src_type)
    return src.isNotNull() & (converted.isNull() | ~back.eqNullSafe(src))


def conform(df: DataFrame, contract: StructType, allow_new: bool = False, check: bool = True) -> DataFrame:
    """Select the contract's columns in order, cast to the contract types.

    A missing contract column raises ``ContractError``.  When a source type
    differs from the contract, every non-null value must convert without loss
    (checked in one aggregate pass before returning), otherwise
    ``ContractError``.  With ``allow_new`` the input's other columns follow in
    input order with their own types.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in contract.fields if f.name not in have]
    if missing:
        raise ContractError(f"missing contract columns: {', '.join(missing)}")
    casts, checks = [], []
    for f in contract.fields:
        src_type = have[f.name]
        if src_type == f.dataType:
            casts.append(F.col(f.name))
        else:
            casts.append(F.col(f.name).cast(f.dataType).alias(f.name))
            checks.append(F.count_if(_lossless_violation(F.col(f.name), src_type, f.dataType)).alias(f.name))
    if checks and check:
        bad = df.agg(*checks).first().asDict()
        lossy = [name for name, n in bad.items() if n]
        if lossy:
            raise ContractError(f"values that do not convert losslessly in: {', '.join(lossy)}")
    extra = [F.col(c) for c in df.columns if c not in {f.name for f in contract.fields}] if allow_new else []
    return df.select(*casts, *extra)


def empty_table(spark, contract: StructType) -> DataFrame:
    return spark.createDataFrame([], contract)


def rule_report(sources: Mapping[str, DataFrame], rules: Mapping[str, str]) -> DataFrame:
    """One row per (source_table, rule): rows_checked, violations, passed.

    A rule is a SQL boolean expression; a row violates it when the expression
    is false or null.  Each source is scanned once for all its rules.
    """
    parts = []
    for name, df in sources.items():
        aggs = [F.count(F.lit(1)).alias("rows_checked")]
        aggs += [F.count_if(~F.coalesce(F.expr(expr), F.lit(False))).alias(f"v{i}") for i, expr in enumerate(rules.values())]
        counts = df.agg(*aggs)
        per_rule = F.explode(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.col(f"v{i}").alias("violations")) for i, rule in enumerate(rules)
        ])).alias("r")
        parts.append(counts.select(F.lit(name).alias("source_table"), "rows_checked", per_rule).select(
            "source_table", "r.rule", "rows_checked", "r.violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0).select(
        "source_table", "rule", "rows_checked", "violations", "passed")


def expect_or_fail(df: DataFrame, rules: Mapping[str, str], source: str = "input") -> None:
    """Raise ``ExpectationFailed`` naming every broken rule; runs one aggregate action."""
    report = rule_report({source: df}, rules).where(~F.col("passed")).collect()
    if report:
        detail = ", ".join(f"{r['rule']} ({r['violations']} of {r['rows_checked']} rows)" for r in report)
        raise ExpectationFailed(f"expectation failed on {source}: {detail}")


def reasons(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names whose condition is true, in the given order (never null)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
