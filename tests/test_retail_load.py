"""Loading made-up deliveries of sale lines, in any order and again, against one load of everything."""

import datetime as dt
from decimal import Decimal

import pytest

from brightlake.operators import medallion as m
from brightlake.operators.retail_load import RetailWarehouse
from brightlake.plans.retail import merge_sale_corrections
from tests.oracle import spark_rows

LINE = ("sale_id string, sale_ts timestamp, customer_id string, product_id string, quantity int, discount_percent decimal(5,2), _source_file string, _ingested_at timestamp")


def line(sale, day, arrived, quantity=1, customer="C1", product="P1"):
    return sale, day and dt.datetime(2025, 1, day), customer, product, quantity, Decimal("10.00"), f"file-{arrived}", dt.datetime(2025, 2, arrived)


DELIVERIES = {
    "first": [line("S1", 1, 1), line("S1", 1, 1), line("S2", 1, 1, 2), line("S3", None, 1), line(None, 2, 1), line("S4", 4, 1, 0), line("S7", 7, 1)],
    "second": [line("S1", 2, 2, 5), line("S2", 1, 2, -1), line("S4", 4, 2, 3), line("S5", 5, 2, customer="C2")],
    "third": [line("S1", 3, 3, 6), line("S6", 6, 3, product="P9"), line("S7", 7, 1), line("S5", 5, 1, 9)],
}


@pytest.fixture(scope="module")
def dimensions(spark):
    customers = spark.sql("SELECT * FROM VALUES ('C1', 'Ann', 'x', null), ('C2', 'Bo', 'y', 'gold'), ('C2', 'Bo', 'z', 'gold') AS t(customer_id, customer_name, city, loyalty_tier)")
    products = spark.sql("SELECT * FROM VALUES ('P1', 'Tea', 'Food', cast(2.50 AS decimal(12,2))) AS t(product_id, product_name, category, unit_price)")
    return customers, products


def priced_at_once(spark, dimensions, deliveries):
    lines = spark.createDataFrame([x for d in deliveries for x in DELIVERIES[d]], LINE)
    customers, products = m.silver_customers(dimensions[0]), m.silver_products(dimensions[1])
    return sorted(spark_rows(m.gold_fact_sales(m.silver_sales(merge_sale_corrections(None, lines)), customers, products)), key=repr)


def test_deliveries_load_in_any_order_and_again(spark, scratch_dir, dimensions):
    load = lambda root, name: RetailWarehouse(spark, root, *dimensions).load(name, spark.createDataFrame(DELIVERIES[name], LINE))
    for order in (["first", "second", "third", "third"], ["third", "first", "second", "first"]):
        root = f"{scratch_dir}/retail-{'-'.join(order)}"
        for name in order:
            fact = load(root, name)
        assert sorted(spark_rows(fact), key=repr) == priced_at_once(spark, dimensions, DELIVERIES)
        assert spark.read.parquet(f"{root}/audit/loads").count() == 3
    for _ in range(2):
        fact = RetailWarehouse(spark, root, *dimensions).withdraw("second")
        assert sorted(spark_rows(fact), key=repr) == priced_at_once(spark, dimensions, ["first", "third"])
        assert spark.read.parquet(f"{root}/audit/loads").count() == 4
    assert sorted(spark_rows(load(root, "second")), key=repr) == priced_at_once(spark, dimensions, DELIVERIES)
    assert spark.read.parquet(f"{root}/audit/loads").count() == 5


def test_a_load_finishes_what_a_failed_one_left_and_follows_the_dimensions(spark, scratch_dir, dimensions, monkeypatch):
    root = f"{scratch_dir}/retail-failed"
    RetailWarehouse(spark, root, *dimensions).load("first", spark.createDataFrame(DELIVERIES["first"], LINE))
    monkeypatch.setattr(RetailWarehouse, "_refresh_silver", None)
    with pytest.raises(TypeError):
        RetailWarehouse(spark, root, *dimensions).load("second", spark.createDataFrame(DELIVERIES["second"], LINE))
    monkeypatch.undo()
    more = dimensions[0], dimensions[1].unionByName(dimensions[1].selectExpr("'P9' AS product_id", "product_name", "category", "unit_price"))
    fact = RetailWarehouse(spark, root, *more).load("third", spark.createDataFrame(DELIVERIES["third"], LINE))
    assert sorted(spark_rows(fact), key=repr) == priced_at_once(spark, more, DELIVERIES)
    assert fact.where("sale_id = 'S6'").count() == 1
    cheaper = more[0], more[1].selectExpr("product_id", "product_name", "category", "cast(1.00 AS decimal(12,2)) AS unit_price").where("product_id = 'P1'")
    fact = RetailWarehouse(spark, root, *cheaper).load("third", spark.createDataFrame(DELIVERIES["third"], LINE))
    assert sorted(spark_rows(fact), key=repr) == priced_at_once(spark, cheaper, DELIVERIES)


def test_a_withdrawal_leaves_the_files_of_other_deliveries(spark, scratch_dir, dimensions):
    root = f"{scratch_dir}/retail-withdrawn"
    files = lambda: {f for table in ("bronze/sales", "silver/sales", "gold/fact_sales") for f in spark.read.parquet(f"{root}/{table}/rows").inputFiles()}
    for name in DELIVERIES:
        RetailWarehouse(spark, root, *dimensions).load(name, spark.createDataFrame(DELIVERIES[name], LINE))
    before = files()
    RetailWarehouse(spark, root, *dimensions).withdraw("second")
    assert files() == before


def test_a_load_writes_its_own_delivery_only(spark, scratch_dir, dimensions):
    root = f"{scratch_dir}/retail-moved"
    stored = lambda layer: spark.read.parquet(f"{root}/{layer}/rows").count()
    for name in ("first", "second", "third", "third"):
        RetailWarehouse(spark, root, *dimensions).load(name, spark.createDataFrame(DELIVERIES[name], LINE))
    assert stored("bronze/sales") <= sum(map(len, DELIVERIES.values())) and stored("silver/sales") <= stored("bronze/sales")
