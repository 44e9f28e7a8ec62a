import os

import pytest
from pyspark.sql import functions as F

from brightlake.plans import control, retail
from brightlake.plans.control import Target
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck


def test_waves_follow_needs_and_refuse_what_cannot_run():
    targets = (Target("c", ("a", "b")), Target("b", ("a",)), Target("a"), Target("off", ("nowhere",), enabled=False))
    assert control.waves(targets) == control.waves(targets[::-1]) == {"a": 1, "b": 2, "c": 3}
    for broken in ((Target("a", ("b",)), Target("b", ("a",))), (Target("a", ("a",)),), (Target("a", ("b",)), Target("b", enabled=False)), (Target("a", ("gone",)),)):
        with pytest.raises(ValueError):
            control.waves(broken)


def test_a_run_writes_nine_tables_and_records_each(spark, scratch_dir):
    root, out = os.path.join(data_root(), "odd"), f"{scratch_dir}/control"
    found = {r.target: r for r in control.control_table_run(spark, root, out).collect()}
    assert len(found) == 9 and {r.status for r in found.values()} == {"SUCCESS"} and len({r.run_id for r in found.values()}) == 1
    assert [found[t].wave for t in ("bronze.sales", "silver.sales", "gold.dim_customer", "gold.fact_sales")] == [1, 2, 3, 4]
    newest = spark.read.parquet(f"{root}/checkout_lines.parquet").agg(F.max("_ingested_at")).first()[0]
    assert {t for t, r in found.items() if r.watermark == newest} == {"bronze.sales", "silver.sales", "gold.fact_sales"}
    fact = spark.read.parquet(f"{out}/gold/fact_sales")
    assert found["gold.fact_sales"].rows_written == fact.count()
    assert_same_rows(fact, duck(root), retail.GOLD_FACT_SALES_SQL)


def test_a_failure_is_recorded_for_all_that_need_the_table(spark, scratch_dir):
    one, out = spark.range(1), f"{scratch_dir}/control-failed"
    targets = (Target("x.good"), Target("x.bad"), Target("x.later", ("x.bad",)))
    builders = {"x.good": lambda df: df, "x.bad": lambda df: df.select("no_such_column"), "x.later": lambda df: df}
    for runs in (1, 2):
        found = {r.target: r.status for r in control.run_targets(spark, targets, builders, {"x.good": one, "x.bad": one}, out).collect()}
        assert found == {"x.good": "SUCCESS", "x.bad": "FAILED", "x.later": "FAILED"}
        assert spark.read.parquet(f"{out}/audit/targets").count() == 3 * runs
