"""Retail medallion jobs: bronze contracts, silver cleaning, gold star schema and checks.

Jobs that write tables take a ``target`` folder: a run on an existing one
replaces its tables, adds to them or goes on where the last run stopped.
Without it each run gets a fresh folder.

The reference SQL constants at the end state each job's result in DuckDB
over the same raw tables; the tests compare the jobs with them.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.functions.ordering import pick_greatest
from brightlake.functions.pseudonyms import keyed_digest
from brightlake.operators import medallion as m
from brightlake.operators.keyed_table import apply_batch
from brightlake.operators.retail_load import CORRECTION_ORDER
from brightlake.session import run_folder
from brightlake.sources.tables import read_table, stream_table, table_path
from brightlake.streaming.aggregates import stream_late_lines
from brightlake.streaming.append import append_stream


def publish(spark: SparkSession, df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table as a fresh reader sees it."""
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def _extracts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"customers": read_table(spark, root, "shop_customers"),
            "products": read_table(spark, root, "shop_products"),
            "sales": read_table(spark, root, "checkout_lines")}


def silver_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Silver customers, products and sales computed from the raw extracts."""
    raw = _extracts(spark, root)
    return (m.silver_customers(m.bronze_customers(raw["customers"])),
            m.silver_products(m.bronze_products(raw["products"])),
            m.silver_sales(m.bronze_sales(raw["sales"])))


# ---------------------------------------------------------------- bronze

def bronze_customers_conform(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Customer extract on the bronze customers contract, written as bronze.customers."""
    out = target or run_folder(spark, "bronze_customers")
    return publish(spark, m.bronze_customers(read_table(spark, root, "shop_customers")), out)


def bronze_products_conform(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Product extract on the bronze products contract, written as bronze.products."""
    out = target or run_folder(spark, "bronze_products")
    return publish(spark, m.bronze_products(read_table(spark, root, "shop_products")), out)


def bronze_sales_conform(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Landed sale lines on the bronze sales contract (landing columns dropped), written as bronze.sales."""
    out = target or run_folder(spark, "bronze_sales")
    return publish(spark, m.bronze_sales(read_table(spark, root, "checkout_lines")), out)


def bronze_sales_evolve(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bronze sales keeping the landed extra columns after the contract ones (opted-in evolution)."""
    out = target or run_folder(spark, "bronze_sales_evolved")
    return publish(spark, m.bronze_sales(read_table(spark, root, "checkout_lines"), allow_new=True), out)


# ---------------------------------------------------------------- silver

def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    return m.silver_customers(m.bronze_customers(read_table(spark, root, "shop_customers")))


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    return m.silver_products(m.bronze_products(read_table(spark, root, "shop_products")))


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    return m.silver_sales(m.bronze_sales(read_table(spark, root, "checkout_lines")))


def silver_sales_rejects(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Sale lines the silver rules drop, with the rules each breaks; written as the rejects table."""
    out = target or run_folder(spark, "silver_sales_rejects")
    return publish(spark, m.silver_sales_rejects(read_table(spark, root, "checkout_lines")), out)


# ---------------------------------------------------------------- gold

def gold_dimensions_publish(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write gold dim_customer and dim_product from silver; return dim_customer."""
    customers, products, _ = silver_inputs(spark, root)
    out = target or run_folder(spark, "gold_dimensions")
    publish(spark, m.gold_dim_product(products), f"{out}/dim_product")
    return publish(spark, m.gold_dim_customer(customers), f"{out}/dim_customer")


def gold_fact_sales(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Priced gold sales fact, written to replace the previous fact table."""
    customers, products, sales = silver_inputs(spark, root)
    out = target or run_folder(spark, "gold_fact_sales")
    return publish(spark, m.gold_fact_sales(sales, customers, products), out)


def retail_medallion_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild bronze, silver and gold from the extracts, layer by layer; return gold fact_sales."""
    warehouse = target or run_folder(spark, "retail_warehouse")
    m.refresh_layer(spark, "bronze", warehouse, _extracts(spark, root))
    m.refresh_layer(spark, "silver", warehouse)
    return m.refresh_layer(spark, "gold", warehouse)["fact_sales"]


def layer_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Refresh bronze and silver, then rerun the silver layer alone, as after fixing a silver rule.

    The rerun replaces silver's three tables from bronze and leaves bronze
    as it was; rerunning a layer gives the same tables.  Returns silver sales
    after the rerun.
    """
    warehouse = target or run_folder(spark, "retail_layers")
    m.refresh_layer(spark, "bronze", warehouse, _extracts(spark, root))
    m.refresh_layer(spark, "silver", warehouse)
    return m.refresh_layer(spark, "silver", warehouse)["sales"]


def exact_net_amount(spark: SparkSession, root: str) -> DataFrame:
    customers, products, sales = silver_inputs(spark, root)
    return m.exact_net(m.gold_fact_sales(sales, customers, products))


def gold_sales_summary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Fact totals per category and sale date, written as the gold summary table."""
    customers, products, sales = silver_inputs(spark, root)
    out = target or run_folder(spark, "gold_sales_summary")
    return publish(spark, m.gold_sales_summary(sales, customers, products), out)


def gold_sales_by_tier_month(spark: SparkSession, root: str) -> DataFrame:
    customers, products, sales = silver_inputs(spark, root)
    return m.gold_sales_by_tier_month(sales, customers, products)


def gold_customer_summary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """What each customer bought, with retries and corrections counted once; written as the gold customer summary."""
    customers, products, _ = silver_inputs(spark, root)
    sales = m.silver_sales(merge_sale_corrections(None, read_table(spark, root, "checkout_lines")))
    return publish(spark, m.customer_summary(sales, customers, products), target or run_folder(spark, "customer_summary"))


def copy_for_development(spark: SparkSession, root: str, target: str, secret: bytes) -> None:
    """Copy the three raw tables to ``target`` without real customer ids, names and emails.

    An id gets the same replacement wherever it occurs, so joins and amounts
    work as before.  Only the holder of ``secret`` can tell which id it stands for.
    """
    invented = {"customer_id": F.concat(F.lit("D"), keyed_digest("customer_id", secret, "id")),
                "customer_name": F.concat(F.lit("Customer "), F.substring(keyed_digest("customer_name", secret, "name"), 1, 16)),
                "email": F.concat(F.substring(keyed_digest("email", secret, "email"), 1, 32), F.lit("@example.com"))}
    for name in ("shop_customers", "shop_products", "checkout_lines"):
        table = read_table(spark, root, name)
        table.withColumns({c: v for c, v in invented.items() if c in table.columns}).write.mode("overwrite").parquet(table_path(target, name))


def development_copy_publish(spark: SparkSession, root: str, target: str | None = None, secret: bytes | None = None) -> DataFrame:
    """Publish a copy of the retail tables for development, and return the gold fact computed from it alone.

    Without a ``secret``, one is made for this run and not kept, so that no replacement can be traced back.
    """
    out = target or run_folder(spark, "development_copy")
    copy_for_development(spark, root, out, secret or secrets.token_bytes(32))
    customers, products, sales = silver_inputs(spark, out)
    return m.gold_fact_sales(sales, customers, products)


def retail_layer_reconciliation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Account for every landed sale line from bronze to gold, per day of arrival; written as an audit table."""
    customers, products, _ = silver_inputs(spark, root)
    lines = read_table(spark, root, "checkout_lines")
    counts = m.reconcile_layers(lines, merge_sale_corrections(None, lines), customers, products)
    return publish(spark, counts, target or run_folder(spark, "layer_reconciliation"))


def orphan_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    customers, products, sales = silver_inputs(spark, root)
    return m.orphan_sale_lines(sales, customers, products)


def duplicate_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    customers, products, _ = silver_inputs(spark, root)
    return m.duplicate_dimension_keys(customers, products)


# ---------------------------------------------------------------- landed sale lines

def sales_rows_per_source_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows per landed sale file, ordered by file."""
    return (read_table(spark, root, "checkout_lines").groupBy("_source_file").count()
            .orderBy("_source_file"))


def checkout_append_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Checkpointed append-only copy of the landed sale lines into a bronze table."""
    out = target or run_folder(spark, "checkout_append")
    append_stream(stream_table(spark, root, "checkout_lines"), f"{out}/table", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/table")


def late_sales_by_day(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per sale day, lines arriving after the day plus one day of grace, computed as a stream."""
    out = target or run_folder(spark, "late_sales_by_day")
    return stream_late_lines(spark, stream_table(spark, root, "checkout_lines"), f"{out}/table",
                             f"{out}/_checkpoint")


def merge_sale_corrections(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert sale lines keyed by sale_id: the latest arrival (then greater values) wins.

    Merging batches in any grouping, order or repetition gives the same table.
    """
    rows = batch.where(F.col("sale_id").isNotNull())
    if existing is not None:
        rows = existing.unionByName(rows)
    return pick_greatest(rows, ["sale_id"], CORRECTION_ORDER)


def checkout_corrections_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge sale lines into the keyed bronze sales table, where a later arrival of a sale replaces the earlier one."""
    lines = read_table(spark, root, "checkout_lines").where(F.col("sale_id").isNotNull())
    return apply_batch(lines, ["sale_id"], target or run_folder(spark, "checkout_merged"), lambda rows: merge_sale_corrections(None, rows))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SILVER = """
silver_customers AS (
  SELECT customer_id, trim(customer_name, ' ') AS customer_name,
         array_to_string(list_transform(string_split(lower(trim(city, ' ')), ' '),
                         lambda w: upper(w[1]) || w[2:]), ' ') AS city,
         coalesce(lower(loyalty_tier), 'standard') AS loyalty_tier
  FROM shop_customers WHERE customer_id IS NOT NULL),
silver_products AS (
  SELECT product_id, trim(product_name, ' ') AS product_name, lower(category) AS category,
         unit_price::DECIMAL(12,2) AS unit_price
  FROM shop_products WHERE product_id IS NOT NULL AND unit_price >= 0),
silver_sales AS (
  SELECT sale_id, sale_ts, customer_id, product_id, quantity, discount_percent::DECIMAL(5,2) AS discount_percent
  FROM checkout_lines
  WHERE sale_id IS NOT NULL AND quantity > 0 AND discount_percent BETWEEN 0 AND 100)"""

_FACT = _SILVER + """,
fact AS (
  SELECT s.sale_id, s.sale_ts, s.customer_id, s.product_id, s.quantity, p.unit_price, s.discount_percent,
         (s.quantity * p.unit_price)::DECIMAL(14,2) AS gross_amount,
         (s.quantity * p.unit_price::DECIMAL(20,2) * (100 - s.discount_percent) * 0.01)::DECIMAL(14,2) AS net_amount,
         p.category, c.loyalty_tier
  FROM silver_sales s
  JOIN silver_customers c ON s.customer_id = c.customer_id
  JOIN silver_products p ON s.product_id = p.product_id)"""

SILVER_CUSTOMERS_SQL = "WITH" + _SILVER + "\nSELECT * FROM silver_customers"
SILVER_PRODUCTS_SQL = "WITH" + _SILVER + "\nSELECT * FROM silver_products"
SILVER_SALES_SQL = "WITH" + _SILVER + "\nSELECT * FROM silver_sales"
GOLD_DIM_CUSTOMER_SQL = SILVER_CUSTOMERS_SQL
GOLD_FACT_SALES_SQL = "WITH" + _FACT + """
SELECT sale_id, sale_ts, customer_id, product_id, quantity, unit_price, discount_percent, gross_amount, net_amount
FROM fact"""

BRONZE_CUSTOMERS_SQL = "SELECT customer_id, customer_name, city, loyalty_tier FROM shop_customers"
BRONZE_PRODUCTS_SQL = "SELECT product_id, product_name, category, unit_price FROM shop_products"
BRONZE_SALES_SQL = ("SELECT sale_id, sale_ts, customer_id, product_id, quantity, discount_percent "
                    "FROM checkout_lines")
BRONZE_SALES_EVOLVED_SQL = ("SELECT sale_id, sale_ts, customer_id, product_id, quantity, discount_percent, "
                            "_source_file, _ingested_at FROM checkout_lines")

SILVER_SALES_REJECTS_SQL = """
SELECT sale_id, quantity, discount_percent, _source_file,
       list_filter([CASE WHEN sale_id IS NULL THEN 'sale_id_null' END,
                    CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity_invalid' END,
                    CASE WHEN discount_percent IS NULL OR discount_percent < 0 OR discount_percent > 100
                         THEN 'discount_invalid' END], lambda x: x IS NOT NULL) AS reasons
FROM checkout_lines
WHERE NOT (sale_id IS NOT NULL AND quantity > 0 AND discount_percent BETWEEN 0 AND 100)
   OR sale_id IS NULL OR quantity IS NULL OR discount_percent IS NULL"""

EXACT_NET_AMOUNT_SQL = "WITH" + _FACT + """
SELECT sale_id, customer_id, product_id, quantity, unit_price, discount_percent,
       (quantity * unit_price::DECIMAL(20,2) * (100 - discount_percent) * 0.01)::DECIMAL(34,8) AS net_amount_exact
FROM fact"""

GOLD_SALES_SUMMARY_SQL = "WITH" + _FACT + """
SELECT category, (sale_ts AT TIME ZONE 'UTC')::DATE AS sale_date, count(*)::BIGINT AS sales,
       sum(quantity)::BIGINT AS units, sum(gross_amount)::DECIMAL(24,2) AS gross_amount,
       sum(net_amount)::DECIMAL(24,2) AS net_amount
FROM fact GROUP BY ALL"""

GOLD_SALES_BY_TIER_MONTH_SQL = "WITH" + _FACT + """
SELECT loyalty_tier, date_trunc('month', (sale_ts AT TIME ZONE 'UTC')::DATE)::DATE AS sale_month,
       count(*)::BIGINT AS sales, sum(quantity)::BIGINT AS units,
       sum(gross_amount)::DECIMAL(24,2) AS gross_amount, sum(net_amount)::DECIMAL(24,2) AS net_amount
FROM fact GROUP BY ALL"""

ORPHAN_SALE_LINES_SQL = "WITH" + _SILVER + """
SELECT s.sale_id, s.sale_ts, s.customer_id, s.product_id,
       NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = s.customer_id) AS missing_customer,
       NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = s.product_id) AS missing_product
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = s.customer_id)
   OR NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = s.product_id)"""

DUPLICATE_DIMENSION_KEYS_SQL = "WITH" + _SILVER + """
SELECT 'customer' AS dimension, customer_id AS key_value, count(*)::BIGINT AS rows,
       count(DISTINCT (customer_id, customer_name, city, loyalty_tier))::BIGINT AS distinct_rows
FROM silver_customers GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'product', product_id, count(*)::BIGINT,
       count(DISTINCT (product_id, product_name, category, unit_price))::BIGINT
FROM silver_products GROUP BY product_id HAVING count(*) >= 2"""

SALES_ROWS_PER_SOURCE_FILE_SQL = ("SELECT _source_file, count(*)::BIGINT AS count FROM checkout_lines "
                                  "GROUP BY _source_file ORDER BY _source_file")

CHECKOUT_APPEND_STREAM_SQL = "SELECT * FROM checkout_lines"

LATE_SALES_BY_DAY_SQL = """
SELECT (sale_ts AT TIME ZONE 'UTC')::DATE AS sale_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE (_ingested_at AT TIME ZONE 'UTC') >= ((sale_ts AT TIME ZONE 'UTC')::DATE + 2)::TIMESTAMP)::BIGINT AS late_rows,
       max(floor((epoch_us(_ingested_at) - epoch_us(sale_ts)) / 1000000))::BIGINT AS max_lag_seconds
FROM checkout_lines WHERE sale_ts IS NOT NULL GROUP BY ALL"""

CHECKOUT_CORRECTIONS_MERGE_SQL = """
SELECT sale_id, sale_ts, customer_id, product_id, quantity, discount_percent, _source_file, _ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY _ingested_at DESC NULLS LAST,
        _source_file DESC NULLS LAST, quantity DESC NULLS LAST, discount_percent DESC NULLS LAST,
        sale_ts DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
      FROM checkout_lines WHERE sale_id IS NOT NULL)
WHERE rn = 1"""

GOLD_CUSTOMER_SUMMARY_SQL = "WITH" + _SILVER.replace("FROM checkout_lines", f"FROM ({CHECKOUT_CORRECTIONS_MERGE_SQL}) checkout_lines") + """,
priced AS (
  SELECT s.customer_id, s.sale_id, s.sale_ts, p.category,
         (s.quantity * p.unit_price::DECIMAL(20,2) * (100 - s.discount_percent) * 0.01)::DECIMAL(14,2) AS net
  FROM silver_sales s JOIN silver_products p USING (product_id)),
ranked AS (
  SELECT customer_id, category, row_number() OVER (PARTITION BY customer_id ORDER BY sum(net) DESC, category NULLS LAST) AS rn
  FROM priced GROUP BY customer_id, category)
SELECT c.customer_id, count(DISTINCT sale_id)::BIGINT AS sales, count(DISTINCT (sale_ts AT TIME ZONE 'UTC')::DATE)::BIGINT AS active_days,
       min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts, coalesce(sum(net), 0)::DECIMAL(24,2) AS net_amount,
       (SELECT category FROM ranked r WHERE r.customer_id = c.customer_id AND rn = 1) AS top_category
FROM (SELECT DISTINCT customer_id FROM silver_customers) c LEFT JOIN priced USING (customer_id) GROUP BY c.customer_id"""

RETAIL_LAYER_RECONCILIATION_SQL = "WITH" + _SILVER + f""",
kept AS ({CHECKOUT_CORRECTIONS_MERGE_SQL}),
priced AS (
  SELECT k.sale_id, (k.quantity * p.unit_price::DECIMAL(20,2) * (100 - k.discount_percent) * 0.01)::DECIMAL(14,2) AS net
  FROM kept k JOIN silver_customers c USING (customer_id) JOIN silver_products p USING (product_id)
  WHERE quantity > 0 AND discount_percent BETWEEN 0 AND 100),
cases AS (
  SELECT (_ingested_at AT TIME ZONE 'UTC')::DATE AS day,
         CASE WHEN NOT coalesce(quantity > 0 AND discount_percent BETWEEN 0 AND 100, false) THEN 'rejected'
              WHEN NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = k.customer_id) THEN 'no_customer'
              WHEN NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = k.product_id) THEN 'no_product' ELSE 'in_fact' END AS fate,
         (SELECT count(*) FROM priced f WHERE f.sale_id = k.sale_id) AS fact_rows, (SELECT sum(net) FROM priced f WHERE f.sale_id = k.sale_id) AS net
  FROM kept k),
per_day AS (
  SELECT day, count(*) AS kept, count(*) FILTER (WHERE fate = 'rejected') AS rejected, count(*) FILTER (WHERE fate = 'no_customer') AS no_customer,
         count(*) FILTER (WHERE fate = 'no_product') AS no_product, count(*) FILTER (WHERE fate = 'in_fact') AS in_fact, sum(fact_rows) AS fact_rows, sum(net) AS net
  FROM cases GROUP BY day),
landed AS (SELECT (_ingested_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS lines, count(*) FILTER (WHERE sale_id IS NULL) AS no_sale_id FROM checkout_lines GROUP BY 1)
SELECT day AS arrival_date, lines::BIGINT AS lines, no_sale_id::BIGINT AS no_sale_id, (lines - no_sale_id - coalesce(kept, 0))::BIGINT AS superseded,
       coalesce(rejected, 0)::BIGINT AS rejected, coalesce(no_customer, 0)::BIGINT AS no_customer, coalesce(no_product, 0)::BIGINT AS no_product,
       coalesce(in_fact, 0)::BIGINT AS in_fact, coalesce(fact_rows, 0)::BIGINT AS fact_rows, coalesce(net, 0)::DECIMAL(24,2) AS net_amount
FROM landed LEFT JOIN per_day USING (day)"""
