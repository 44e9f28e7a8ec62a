"""The gold sales fact in parts by date, refreshed where sales changed and nowhere else.

A sale's part is the UTC date of ``sale_ts``; sales without one share a part.
A refresh prices the changed sales anew and replaces the dates they are or
were on.  All other dates keep their files and are not read.  A sale is taken
out by its id before its new rows go in, so a refresh may run again, or after
one that stopped half-way, and gives the same fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.functions.time import utc_date
from brightlake.operators.medallion import FACT_COLUMNS, gold_fact_sales
from brightlake.operators.parted_table import PartedTable

PARTITION = "sale_date"


def with_sale_date(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, utc_date("sale_ts"))


def fact_table(spark: SparkSession, path: str) -> PartedTable:
    return PartedTable(spark, path, PARTITION)


def _dates(table: PartedTable, rows: DataFrame) -> list[str]:
    """The parts that ``rows`` fall in; there are no more than the table has dates."""
    return [r[0] for r in rows.select(table.part_name()).distinct().collect()]


def write_fact_table(fact: DataFrame, path: str) -> None:
    """Replace the whole fact table at ``path``."""
    table, dated = fact_table(fact.sparkSession, path), with_sale_date(fact)
    table.replace({*table.last.live, *_dates(table, dated)} if table.exists else None, dated)


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    return fact_table(spark, path).read().select(*FACT_COLUMNS)


def replace_sales(table: PartedTable, changed: DataFrame, sales: DataFrame, customers: DataFrame, products: DataFrame) -> None:
    """Let the priced ``sales`` be all that the fact holds of the changed sales.

    ``changed(sale_id, sale_ts)`` names every changed sale with each time it
    has or had, ``sales`` their silver rows now in force; sales that left have
    none.  Both should be stored tables.
    """
    dates = _dates(table, with_sale_date(changed.select("sale_ts")))
    if dates:
        kept = table.read(dates).join(changed.select("sale_id"), "sale_id", "left_anti")
        priced = with_sale_date(gold_fact_sales(sales, customers, products))
        table.replace(dates, kept.select(*FACT_COLUMNS, PARTITION).unionByName(priced))


def refresh_fact_table(spark: SparkSession, path: str, old_sales: DataFrame, new_sales: DataFrame,
                       customers: DataFrame, products: DataFrame, changed_customers: DataFrame,
                       changed_products: DataFrame, staging: str) -> DataFrame:
    """Bring the fact at ``path`` up to date and return it; equal to a full rebuild over all sales.

    ``old_sales`` are the silver sales the table already covers, ``new_sales``
    those that arrived since; ``customers`` and ``products`` are the current
    silver dimensions and ``changed_*`` hold the keys whose rows changed.  All
    rows of a sale are priced together, repeated ones included.
    """
    by_customer = old_sales.join(changed_customers.select("customer_id"), "customer_id", "left_semi")
    by_product = old_sales.join(changed_products.select("product_id"), "product_id", "left_semi")
    ids = by_customer.select("sale_id").unionByName(by_product.select("sale_id")).unionByName(new_sales.select("sale_id")).distinct()
    affected = old_sales.join(ids, "sale_id", "left_semi").select(*old_sales.columns).unionByName(new_sales.select(*old_sales.columns))
    affected.write.mode("overwrite").parquet(f"{staging}/sales")
    sales = spark.read.parquet(f"{staging}/sales")
    replace_sales(fact_table(spark, path), sales.select("sale_id", "sale_ts"), sales, customers, products)
    return read_fact_table(spark, path)
