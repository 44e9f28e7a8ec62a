import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brightlake.operators import cdc, key_index, layout
from brightlake.operators.clustered_table import ClusteredTable, even_cuts, runs_of
from brightlake.operators.fact_table import read_fact_table, refresh_fact_table, write_fact_table
from brightlake.operators.medallion import gold_fact_sales
from brightlake.plans import layout as plan
from brightlake.plans.retail import GOLD_FACT_SALES_SQL
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recluster_keeps_rows(spark, folder):
    root = os.path.join(data_root(), folder)
    assert_same_rows(plan.recluster_fact_sales(spark, root), duck(root), GOLD_FACT_SALES_SQL)


def test_recluster_rerun_and_single_key_skipping(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    path = os.path.join(scratch_dir, "recluster_skip")
    plan.recluster_fact_sales(spark, root).write.mode("overwrite").parquet(path)
    before = sorted(spark_rows(spark.read.parquet(path)), key=repr)
    plan.recluster_in_place(spark, path, rows_per_file=2_000)
    again = plan.recluster_in_place(spark, path, rows_per_file=2_000)
    assert sorted(spark_rows(again), key=repr) == before
    ranges = layout.physical_file_ranges(spark, path, list(plan.FACT_CLUSTER_KEYS))
    files = ranges.count()
    assert files > 4
    for key in plan.FACT_CLUSTER_KEYS:
        probe = again.select(key).where(F.col(key).isNotNull()).orderBy(key).first()[0]
        report = layout.skipping_report(ranges, {"probe": (key, probe, probe)}).first()
        assert report.files_skipped > 0, key


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_skipping_report_matches_reference_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    assert_same_rows(plan.skipping_report(spark, root), duck(root), plan.SKIPPING_REPORT_SQL)


def test_external_table_outlives_its_definition(spark):
    root = os.path.join(data_root(), "sf0.001")
    out = plan.external_table_export(spark, root)
    assert_same_rows(out, duck(root), GOLD_FACT_SALES_SQL)
    location = spark.sql("DESCRIBE TABLE EXTENDED fact_sales_export").where("col_name = 'Location'").first()[1]
    spark.sql("DROP TABLE fact_sales_export")
    local = location.replace("file:", "", 1)
    assert glob.glob(os.path.join(local, "*.parquet"))
    spark.catalog.createTable("fact_sales_export", path=location, source="parquet")
    assert sorted(spark_rows(spark.table("fact_sales_export")), key=repr) == sorted(spark_rows(out), key=repr)


SALES = "sale_id string, sale_ts timestamp, customer_id string, product_id string, quantity int, " \
        "discount_percent decimal(5,2)"


def test_refresh_rewrites_only_affected_dates(spark, scratch_dir):
    # Made-up sales and dimensions for the test.
    day = lambda d: dt.datetime(2025, 1, d, 12)
    old = spark.createDataFrame([("s1", day(1), "c1", "p1", 1, Decimal("0")), ("s2", day(2), "c1", "p2", 2, Decimal("10")),
                                 ("s3", day(3), "c2", "p9", 1, Decimal("0")), ("s3", day(3), "c2", "p9", 1, Decimal("0")),
                                 ("s5", None, "c1", "p1", 1, Decimal("0"))], SALES)
    new = spark.createDataFrame([("s4", day(4), "c2", "p1", 3, Decimal("0")), ("s6", None, "c2", "p1", 1, Decimal("0"))], SALES)
    customers = spark.createDataFrame([("c1",), ("c2",), ("c2",)], "customer_id string")
    old_products = spark.createDataFrame([("p1", Decimal("1.00")), ("p2", Decimal("2.00"))], "product_id string, unit_price decimal(12,2)")
    products = spark.createDataFrame([("p1", Decimal("1.00")), ("p2", Decimal("2.50")), ("p9", Decimal("9.00"))],
                                     "product_id string, unit_price decimal(12,2)")
    path = os.path.join(scratch_dir, "fact_refresh")
    write_fact_table(gold_fact_sales(old, customers, old_products), path)
    untouched = sorted(glob.glob(os.path.join(path, "rows", "*", "sale_date=2025-01-01", "*.parquet")))
    changed = spark.createDataFrame([("p2",), ("p9",)], "product_id string")
    no_customers = spark.createDataFrame([], "customer_id string")
    got = refresh_fact_table(spark, path, old, new, customers, products, no_customers, changed,
                             os.path.join(scratch_dir, "fact_refresh_staging"))
    assert untouched
    full = gold_fact_sales(old.unionByName(new), customers, products)
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(full), key=repr)
    assert sorted(glob.glob(os.path.join(path, "rows", "*", "sale_date=2025-01-01", "*.parquet"))) == untouched
    assert read_fact_table(spark, path).where("sale_id = 's3'").count() == 4


@pytest.mark.parametrize("kind, values", [
    ("bigint", [5, -2, 10**12, 0, 7, 7]),
    ("double", [1.5, -0.25, 3.0e9, 0.0, 2.5, float("nan")]),
    ("decimal(12,2)", [Decimal("10.05"), Decimal("-3.10"), Decimal("0.00"), Decimal("99999.99"), Decimal("10.05")]),
    ("date", [dt.date(2025, 1, d) for d in (9, 1, 31, 15, 2)]),
    ("timestamp", [dt.datetime(2025, 2, 1, h) for h in (23, 0, 12, 5)]),
    ("string", ["b", "", "a", "zz", "b", "é"]),
])
def test_z_value_of_one_key_follows_its_order(spark, kind, values):
    # Made-up key values of each type, with a null and repeats.
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], f"k {kind}")
    rows = layout.with_z_value(df, ["k"], df.count(), bits=3).collect()
    assert all(r["_z"] == 0 for r in rows if r["k"] is None)
    keyed = sorted(((r["k"], r["_z"]) for r in rows if r["k"] is not None and r["k"] == r["k"]), key=lambda p: p[0])
    zs = [z for _, z in keyed]
    assert zs == sorted(zs)
    assert zs[-1] > zs[0]


def test_key_index_finds_every_file_and_opens_few_others(spark, scratch_dir):
    found = plan.customer_lookup_index(spark, os.path.join(data_root(), "odd")).collect()
    lines = duck(os.path.join(data_root(), "odd")).execute("""
      SELECT customer_id, count(DISTINCT (_ingested_at AT TIME ZONE 'UTC')::DATE) FROM (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
      JOIN checkout_lines USING (customer_id) GROUP BY ALL""").fetchall()
    held = {r.customer_id: r.files_with_sales for r in found}
    assert {c: n for c, n in held.items() if n} == dict(lines)
    files = spark.read.parquet(os.path.join(data_root(), "odd", "checkout_lines.parquet")).selectExpr("date(_ingested_at)").distinct().count()
    vain = [r.files_opened - r.files_with_sales for r in found]
    assert min(vain) >= 0 and sum(vain) <= 0.02 * (files * len(found) - sum(held.values()))
    # New files extend the index; those it has keep theirs.
    path, ids = f"{scratch_dir}/key-index", spark.range(1000).withColumn("name", F.lit("first"))
    key_index.add_files(ids, "id", "name", path)
    before = set(glob.glob(f"{path}/*/*/*.parquet"))
    key_index.add_files(ids.selectExpr("id + 1000 AS id", "'second' AS name"), "id", "name", path)
    assert before and before < set(glob.glob(f"{path}/*/*/*.parquet"))
    opened = {(r.id, r.file) for r in key_index.files_to_open(spark, path, spark.range(0, 2000, 100), "id").collect()}
    assert opened >= {(i, "first" if i < 1000 else "second") for i in range(0, 2000, 100)} and len(opened) < 26


def test_equal_ranges_of_snapshots_are_not_joined(spark):
    old = spark.range(5000).select("id", (F.col("id") % 7).alias("v"))
    new = old.where("id != 10").withColumn("v", F.when(F.col("id") == 20, None).otherwise(F.col("v"))).unionByName(spark.sql("SELECT 9999L AS id, 1L AS v"))
    kept = cdc.differing_ranges(old, new, ["id"], ["v"], 500)
    assert all(0 < part.count() < 100 for part in kept)
    rows = lambda ranges: sorted(map(str, cdc.snapshot_diff(old, new, ["id"], ["v"], F.lit(1), ranges).collect()))
    assert rows(500) == rows(0) and len(rows(0)) == 4
    assert cdc.snapshot_diff(old, old, ["id"], ["v"], F.lit(1), 500).count() == 0


def test_upkeep_rewrites_only_stretches_with_many_new_rows(spark, scratch_dir):
    # Made-up sales: each batch holds later times than the one before, and the third also a few late rows.
    def batch(first, rows, hour):
        return spark.range(first, first + rows).selectExpr("id", "concat('c', lpad(id * 7919 % 1000, 4, '0')) AS customer",
                                                           f"timestamp_micros({hour} * 3600000000L + id * 1000) AS sold")

    late = batch(3000, 40, 0).withColumn("id", F.col("id") + 20000)
    table = ClusteredTable(spark, f"{scratch_dir}/upkeep", ["customer", "sold"], rows_per_part=500)
    assert table.upkeep() is None
    table.append(batch(0, 8000, 0))
    first = {(r.key): r for r in table.upkeep().collect()}
    assert all(r.skipped_before == 0 and r.skipped_after > 0.5 for r in first.values())
    files = lambda: {r[0] for r in table.read().select("_metadata.file_path").distinct().collect()}
    before = files()
    table.append(batch(8000, 1500, 1).unionByName(late))
    report = table.upkeep().collect()
    assert len(before & files()) >= 0.8 * len(before)
    assert all(r.skipped_after > max(r.skipped_before, 0.5) and r.parts_kept >= 10 for r in report)
    assert any(p not in table.arrangement.starts for p in table.last.live)   # late rows wait beside the older parts
    settled = files()
    assert table.upkeep() is None and files() == settled
    again = ClusteredTable(spark, f"{scratch_dir}/upkeep", ["customer", "sold"], rows_per_part=500)
    again.append(batch(0, 50, 0).withColumn("sold", F.lit(None).cast("timestamp")).withColumn("customer", F.lit(None).cast("string")))
    again.append(batch(0, 0, 0))
    again.upkeep()
    want = (batch(0, 8000, 0).unionByName(batch(8000, 1500, 1)).unionByName(late)
            .unionByName(batch(0, 50, 0).selectExpr("id", "string(null) AS customer", "timestamp(null) AS sold")))
    assert again.rows().exceptAll(want).isEmpty() and want.exceptAll(again.rows()).isEmpty()
    assert max(again.last.rows.values()) < 900


def test_places_are_cut_evenly():
    assert even_cuts(0, [1, 2, 3, 4, 5, 6], 3) == [0, 3, 5]
    assert even_cuts(5, [5, 5, 5, 9], 4) == [5, 9]
    assert even_cuts(0, [], 4) == [0]
    assert runs_of([True, False, True, True]) == [range(0, 1), range(2, 4)]
