"""Bronze -> Silver -> Gold refinement of retail sales into a star schema.

Bronze holds the raw extracts conformed to fixed typed contracts.  Silver
cleans them with exactly the published rules (nothing deduplicates, so a
repeated dimension key multiplies fact rows).  Gold publishes the two
dimensions unchanged and a priced sales fact with amounts rounded once to
cents.  Aggregates over the fact weight each priced sale by the number of
matching customer rows instead of materialising the repeated rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, StringType, StructField, StructType,
                               TimestampType)

from brightlake.functions.money import TOTAL, exact_net_amount, gross_amount, net_amount
from brightlake.functions.text import title_case_words, trim_spaces
from brightlake.functions.time import utc_date, utc_month
from brightlake.operators.quality import conform, empty_table, reasons

# Bronze contracts: fixed names, order and types of the three source tables.
BRONZE_CUSTOMERS = StructType([
    StructField("customer_id", StringType()),
    StructField("customer_name", StringType()),
    StructField("city", StringType()),
    StructField("loyalty_tier", StringType()),
])
BRONZE_PRODUCTS = StructType([
    StructField("product_id", StringType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
    StructField("unit_price", DecimalType(12, 2)),
])
BRONZE_SALES = StructType([
    StructField("sale_id", StringType()),
    StructField("sale_ts", TimestampType()),
    StructField("customer_id", StringType()),
    StructField("product_id", StringType()),
    StructField("quantity", IntegerType()),
    StructField("discount_percent", DecimalType(5, 2)),
])
BRONZE = {"customers": BRONZE_CUSTOMERS, "products": BRONZE_PRODUCTS, "sales": BRONZE_SALES}

FACT_COLUMNS = ["sale_id", "sale_ts", "customer_id", "product_id", "quantity", "unit_price",
                "discount_percent", "gross_amount", "net_amount"]

LAYERS = ("bronze", "silver", "gold")
LAYER_TABLES = {
    "bronze": ("customers", "products", "sales"),
    "silver": ("customers", "products", "sales"),
    "gold": ("dim_customer", "dim_product", "fact_sales"),
}


# ---------------------------------------------------------------- bronze

def bronze_customers(extract: DataFrame) -> DataFrame:
    return conform(extract, BRONZE_CUSTOMERS)


def bronze_products(extract: DataFrame) -> DataFrame:
    return conform(extract, BRONZE_PRODUCTS)


def bronze_sales(landed: DataFrame, allow_new: bool = False) -> DataFrame:
    """Landed sale lines on the bronze contract; with ``allow_new`` extra columns follow."""
    return conform(landed, BRONZE_SALES, allow_new=allow_new)


# ---------------------------------------------------------------- silver

def silver_customers(bronze: DataFrame) -> DataFrame:
    """Keyed customers; names trimmed, cities title-cased, tiers lower-cased ('standard' for null)."""
    return bronze.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        trim_spaces("customer_name").alias("customer_name"),
        title_case_words(trim_spaces("city")).alias("city"),
        F.coalesce(F.lower("loyalty_tier"), F.lit("standard")).alias("loyalty_tier"),
    )


def silver_products(bronze: DataFrame) -> DataFrame:
    """Keyed products with a non-negative price; names trimmed, categories lower-cased."""
    return bronze.where(F.col("product_id").isNotNull() & (F.col("unit_price") >= 0)).select(
        "product_id",
        trim_spaces("product_name").alias("product_name"),
        F.lower("category").alias("category"),
        F.col("unit_price").cast(DecimalType(12, 2)).alias("unit_price"),
    )


def _sales_checks() -> list[tuple[str, Column]]:
    q, d = F.col("quantity"), F.col("discount_percent")
    return [
        ("sale_id_null", F.col("sale_id").isNull()),
        ("quantity_invalid", q.isNull() | (q <= 0)),
        ("discount_invalid", d.isNull() | (d < 0) | (d > 100)),
    ]


def passes_silver() -> Column:
    """Whether a sale line has an id, a positive quantity and a discount in [0, 100]."""
    return F.coalesce(F.col("sale_id").isNotNull() & (F.col("quantity") > 0) & F.col("discount_percent").between(0, 100), F.lit(False))


def silver_sales(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The sale lines that pass the silver rules; the columns ``carry`` follow the silver ones."""
    return bronze.where(passes_silver()).select(
        "sale_id", "sale_ts", "customer_id", "product_id", "quantity",
        F.col("discount_percent").cast(DecimalType(5, 2)).alias("discount_percent"), *carry)


def silver_sales_rejects(bronze: DataFrame, carry: Sequence[str] = ("sale_id", "quantity", "discount_percent", "_source_file")) -> DataFrame:
    """Bronze sale lines the silver rules drop, with every rule each one breaks."""
    why = reasons(_sales_checks())
    return bronze.select(*carry, why.alias("reasons")).where(F.size("reasons") > 0)


# ---------------------------------------------------------------- gold

def gold_dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select("*")


def gold_dim_product(products: DataFrame) -> DataFrame:
    return products.select("*")


def _priced(sales: DataFrame, customers: DataFrame, products: DataFrame,
            customer_by: Sequence[str] = (), product_cols: Sequence[str] = ()) -> DataFrame:
    """Sales joined to product rows and customer rows (inner, exact keys).

    The customer rows are joined as they are: Spark splits a key that holds
    many sales, like the walk-in customer, only if no aggregate stands between
    the shuffle and the join.
    """
    prod = products.select("product_id", "unit_price", *product_cols)
    return (sales.join(prod, "product_id", "inner")
            .join(customers.select("customer_id", *customer_by), "customer_id", "inner"))


def gold_fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per matching (sale row, customer row, product row), priced and rounded to cents; the sales' columns ``carry`` follow."""
    return _priced(sales, customers, products).select(
        "sale_id", "sale_ts", "customer_id", "product_id", "quantity", "unit_price", "discount_percent",
        gross_amount("quantity", "unit_price").alias("gross_amount"),
        net_amount("quantity", "unit_price", "discount_percent").alias("net_amount"), *carry,
    )


def exact_net(fact: DataFrame) -> DataFrame:
    """Unrounded net amount of fact rows, decimal(34,8)."""
    return fact.select("sale_id", "customer_id", "product_id", "quantity", "unit_price", "discount_percent",
                       exact_net_amount("quantity", "unit_price", "discount_percent").alias("net_amount_exact"))


def _totals(priced: DataFrame, *group: Column) -> DataFrame:
    return priced.groupBy(*group).agg(
        F.count("*").alias("sales"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(gross_amount("quantity", "unit_price")).cast(TOTAL).alias("gross_amount"),
        F.sum(net_amount("quantity", "unit_price", "discount_percent")).cast(TOTAL).alias("net_amount"),
    )


def gold_sales_summary(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sale count, units, gross and net of the fact per product category and UTC sale date."""
    priced = _priced(sales, customers, products, product_cols=["category"])
    return _totals(priced, F.col("category"), utc_date("sale_ts").alias("sale_date"))


def gold_sales_by_tier_month(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sale count, units, gross and net of the fact per customer loyalty tier and UTC month."""
    priced = _priced(sales, customers, products, customer_by=["loyalty_tier"])
    return _totals(priced, F.col("loyalty_tier"), utc_month("sale_ts").alias("sale_month"))


def customer_summary(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row for each customer: purchases, active days, first and last sale, net spend and the category with most of it.

    ``sales`` hold each sale once.  A product that is listed several times
    prices a sale several times, a repeated customer counts once.
    """
    priced = sales.join(products.select("product_id", "category", "unit_price"), "product_id").select(
        "customer_id", "sale_id", "sale_ts", "category", net_amount("quantity", "unit_price", "discount_percent").alias("net"))
    per_sale = priced.groupBy("customer_id", "sale_id").agg(F.min("sale_ts").alias("first"), F.max("sale_ts").alias("last"), F.sum("net").alias("net"))
    per_day = priced.where("sale_ts is not null").groupBy("customer_id", utc_date("sale_ts").alias("day")).agg(F.lit(1).alias("one"))
    spent = priced.groupBy("customer_id", "category").agg(F.sum("net").alias("net"))
    # The greatest spend wins, then the smaller name, with a missing one last.
    top = spent.groupBy("customer_id").agg(F.max("net").alias("net"))
    top = spent.join(top, ["customer_id", "net"]).groupBy("customer_id").agg(F.min("category").alias("top_category"))
    totals = per_sale.groupBy("customer_id").agg(F.count("*").alias("sales"), F.min("first").alias("first_sale_ts"), F.max("last").alias("last_sale_ts"), F.sum("net").alias("net_amount"))
    days = per_day.groupBy("customer_id").agg(F.count("*").alias("active_days"))
    found = customers.select("customer_id").distinct()
    for part in (totals, days, top):
        found = found.join(part, "customer_id", "left")
    zero = F.lit(0)
    return found.select("customer_id", F.coalesce("sales", zero.cast("long")).alias("sales"), F.coalesce("active_days", zero.cast("long")).alias("active_days"),
                        "first_sale_ts", "last_sale_ts", F.coalesce("net_amount", zero).cast(TOTAL).alias("net_amount"), "top_category")


def reconcile_layers(lines: DataFrame, in_force: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per UTC day of arrival, what became of every landed line on its way to the fact.

    ``in_force`` holds the one line kept for each sale.  Each line counts under
    the first case that holds, so the cases add up to ``lines``.
    """
    day = utc_date("_ingested_at").alias("arrival_date")
    landed = lines.groupBy(day).agg(F.count("*").alias("lines"), F.count_if(F.col("sale_id").isNull()).alias("no_sale_id"))
    known = [dimension.select(key).distinct().select(F.col(key).alias(f"_{key}")) for dimension, key in ((customers, "customer_id"), (products, "product_id"))]
    kept = (in_force.join(known[0], F.col("customer_id") == F.col("_customer_id"), "left").join(known[1], F.col("product_id") == F.col("_product_id"), "left"))
    case = (F.when(~passes_silver(), "rejected").when(F.col("_customer_id").isNull(), "no_customer").when(F.col("_product_id").isNull(), "no_product").otherwise("in_fact"))
    cases = ("rejected", "no_customer", "no_product", "in_fact")
    counted = kept.select(day, case.alias("case")).groupBy("arrival_date").agg(F.count("*").alias("kept"), *(F.count_if(F.col("case") == c).alias(c) for c in cases))
    fact = _totals(_priced(in_force.where(passes_silver()).withColumn("arrival_date", day), customers, products), F.col("arrival_date")).select(
        "arrival_date", F.col("sales").alias("fact_rows"), "net_amount")
    found = landed.join(counted, "arrival_date", "left").join(fact, "arrival_date", "left").na.fill(0)
    return found.select("arrival_date", "lines", "no_sale_id", (F.col("lines") - F.col("no_sale_id") - F.col("kept")).alias("superseded"), *cases, "fact_rows",
                        F.coalesce("net_amount", F.lit(0)).cast(TOTAL).alias("net_amount"))


def orphan_sale_lines(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Silver sale rows with no equal customer key or no equal product key."""
    lines = sales.select("sale_id", "sale_ts", "customer_id", "product_id")
    customer_keys, product_keys = customers.select("customer_id"), products.select("product_id")
    strangers, known = lines.join(customer_keys, "customer_id", "left_anti"), lines.join(customer_keys, "customer_id", "left_semi")

    def flagged(rows: DataFrame, no_customer: bool, no_product: bool) -> DataFrame:
        return rows.select(*lines.columns, F.lit(no_customer).alias("missing_customer"), F.lit(no_product).alias("missing_product"))

    return (flagged(strangers.join(product_keys, "product_id", "left_anti"), True, True)
            .unionByName(flagged(strangers.join(product_keys, "product_id", "left_semi"), True, False))
            .unionByName(flagged(known.join(product_keys, "product_id", "left_anti"), False, True)))


def duplicate_dimension_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Dimension keys held by two or more rows: row count and distinct full rows."""
    def dup(df: DataFrame, dimension: str, key: str) -> DataFrame:
        counted = df.groupBy(df[key].alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"))
        return counted.where(F.col("rows") >= 2).select(
            F.lit(dimension).alias("dimension"), "key_value", "rows", "distinct_rows")
    return dup(customers, "customer", "customer_id").unionByName(dup(products, "product", "product_id"))


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose multiset of rows differs between two versions of a dimension."""
    diff = old.exceptAll(new).unionByName(new.exceptAll(old))
    return diff.select(key).distinct()


# ---------------------------------------------------------------- layers

def build_layer(layer: str, inputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The three tables of ``layer`` from the previous layer's tables (or the extracts for bronze)."""
    if layer == "bronze":
        return {"customers": bronze_customers(inputs["customers"]),
                "products": bronze_products(inputs["products"]),
                "sales": bronze_sales(inputs["sales"])}
    if layer == "silver":
        return {"customers": silver_customers(inputs["customers"]),
                "products": silver_products(inputs["products"]),
                "sales": silver_sales(inputs["sales"])}
    if layer == "gold":
        return {"dim_customer": gold_dim_customer(inputs["customers"]),
                "dim_product": gold_dim_product(inputs["products"]),
                "fact_sales": gold_fact_sales(inputs["sales"], inputs["customers"], inputs["products"])}
    raise ValueError(f"no such layer {layer!r}: choose from {', '.join(LAYERS)}")


def layer_path(warehouse: str, layer: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{layer}/{table}"


def refresh_layer(spark: SparkSession, layer: str, warehouse: str,
                  extracts: Mapping[str, DataFrame] | None = None,
                  create_empty: bool = False) -> dict[str, DataFrame]:
    """Recompute and replace one layer's three tables under ``warehouse``; rerunning gives the same tables.

    Bronze conforms ``extracts`` (customers, products, sales); it creates empty
    typed tables only when ``create_empty`` is set.  Silver reads bronze and
    gold reads silver from ``warehouse``.  Returns the written tables, read back.
    """
    if layer not in LAYERS:
        raise ValueError(f"no such layer {layer!r}: choose from {', '.join(LAYERS)}")
    if layer == "bronze":
        if extracts is None:
            if not create_empty:
                raise ValueError("bronze needs extracts, or create_empty=True for empty tables")
            tables = {name: empty_table(spark, schema) for name, schema in BRONZE.items()}
        else:
            tables = build_layer("bronze", extracts)
    else:
        source = "bronze" if layer == "silver" else "silver"
        inputs = {t: spark.read.parquet(layer_path(warehouse, source, t)) for t in LAYER_TABLES[source]}
        tables = build_layer(layer, inputs)
    out = {}
    for name, df in tables.items():
        path = layer_path(warehouse, layer, name)
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out
