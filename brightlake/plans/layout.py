"""Table layout jobs over the gold sales fact and the landed sale files.

* ``recluster_fact_sales`` rewrites the fact in place, clustered on several
  keys at once (Z-order), so a filter on any one key skips files.
* ``skipping_report`` measures, from per-file minimum and maximum values,
  how many files and rows a filter could skip: the evidence for choosing
  clustering keys.
* ``external_table_export`` writes the fact to an explicit path and
  registers an unmanaged table over it; dropping the table keeps the files.
* ``customer_lookup_index`` indexes daily sale files by customer, where
  minimum and maximum values can't tell which files hold one.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.functions.time import utc_date
from brightlake.operators import layout
from brightlake.operators.key_index import add_files, files_to_open
from brightlake.operators.medallion import layer_path
from brightlake.plans.retail import retail_medallion_refresh
from brightlake.session import run_folder
from brightlake.sources.tables import read_table

FACT_CLUSTER_KEYS = ("customer_id", "product_id", "sale_ts")
ROWS_PER_FILE = 1_000_000
LOG = logging.getLogger(__name__)
UTC = dt.timezone.utc

# Filters judged by the skipping report: name -> (column, low, high), keeping low <= v < high
# (equal bounds mean equality).
SKIPPING_FILTERS = {
    "week": ("sale_ts", dt.datetime(2025, 2, 1, tzinfo=UTC), dt.datetime(2025, 2, 8, tzinfo=UTC)),
    "walk_in": ("customer_id", "C0000000000", "C0000000000"),
}


def recluster_in_place(spark: SparkSession, path: str, keys=FACT_CLUSTER_KEYS,
                       rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the Parquet table at ``path`` clustered on ``keys`` together; rows unchanged.

    The rows are first copied to a table of their own below the session's
    shared folder, which the rewrite then reads.  The log names
    that copy, an ordinary table from which to restore if the rewrite is cut off.
    """
    copy = run_folder(spark, "recluster_copy")
    spark.read.parquet(path).write.parquet(copy)
    LOG.warning("rewriting %s; until that is done, a full copy is in %s", path, copy)
    layout.recluster(spark.read.parquet(copy), list(keys), path, rows_per_file)
    return spark.read.parquet(path)


def recluster_fact_sales(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the retail tables, then recluster the gold fact in place on customer, product and sale time."""
    warehouse = target or run_folder(spark, "retail_reclustered")
    retail_medallion_refresh(spark, root, warehouse)
    return recluster_in_place(spark, layer_path(warehouse, "gold", "fact_sales"))


def skipping_report(spark: SparkSession, root: str) -> DataFrame:
    """Files and rows the week and walk-in filters skip, treating each landed sale file as one file."""
    lines = read_table(spark, root, "checkout_lines")
    ranges = layout.file_ranges(lines, F.col("_source_file"), ["sale_ts", "customer_id"])
    return layout.skipping_report(ranges, SKIPPING_FILTERS)


def export_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and (re)register ``name`` as an unmanaged Parquet table over it."""
    df.write.mode("overwrite").parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def external_table_export(spark: SparkSession, root: str) -> DataFrame:
    """The gold fact exported as an external table; returns what a fresh reader gets from the path."""
    path = f"{run_folder(spark, 'fact_export')}/fact_sales"
    export_table(spark, retail_medallion_refresh(spark, root), "fact_sales_export", path)
    return spark.read.parquet(path)


def customer_lookup_index(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """For each customer, in how many daily files of sale lines there are sales, and how many a lookup through the key index opens."""
    out = target or run_folder(spark, "customer_index")
    lines = read_table(spark, root, "checkout_lines").select("customer_id", utc_date("_ingested_at").cast("string").alias("file"))
    add_files(lines, "customer_id", "file", out)
    customers = read_table(spark, root, "shop_customers").select("customer_id").where("customer_id is not null").distinct()
    opened = files_to_open(spark, out, customers, "customer_id").groupBy("customer_id").agg(F.count("*").alias("files_opened"))
    held = lines.distinct().groupBy("customer_id").agg(F.count("*").alias("files_with_sales"))
    return customers.join(held, "customer_id", "left").join(opened, "customer_id", "left").select(
        "customer_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("files_with_sales", "files_opened")))


SKIPPING_REPORT_SQL = """
WITH files AS (
  SELECT _source_file, count(*) AS n, min(sale_ts) AS lo_ts, max(sale_ts) AS hi_ts,
         min(customer_id) AS lo_c, max(customer_id) AS hi_c
  FROM checkout_lines GROUP BY _source_file
), judged AS (
  SELECT 'week' AS filter, n,
         lo_ts IS NULL OR hi_ts < TIMESTAMPTZ '2025-02-01 00:00:00+00' OR lo_ts >= TIMESTAMPTZ '2025-02-08 00:00:00+00' AS skip
  FROM files
  UNION ALL
  SELECT 'walk_in', n, lo_c IS NULL OR hi_c < 'C0000000000' OR lo_c > 'C0000000000' FROM files
)
SELECT filter, count(*) AS files, sum(n) AS rows, count(*) FILTER (WHERE skip) AS files_skipped,
       coalesce(sum(n) FILTER (WHERE skip), 0) AS rows_skipped
FROM judged GROUP BY filter
"""
