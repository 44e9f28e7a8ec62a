"""The retail refresh driven by a control table: which tables to write, and what each needs to be written first."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.operators import medallion as m
from brightlake.operators.audit import append_new, new_run_id
from brightlake.session import run_folder
from brightlake.sources.tables import read_table

AUDIT = "run_id string, target string, wave int, watermark timestamp, rows_written bigint, status string, error string"


class Target(NamedTuple):
    """One record of the control table."""

    name: str
    needs: tuple[str, ...] = ()
    enabled: bool = True


RETAIL_TARGETS = (
    *(Target(f"bronze.{t}") for t in ("customers", "products", "sales")),
    *(Target(f"silver.{t}", (f"bronze.{t}",)) for t in ("customers", "products", "sales")),
    Target("gold.dim_customer", ("silver.customers",)),
    Target("gold.dim_product", ("silver.products",)),
    Target("gold.fact_sales", ("silver.sales", "gold.dim_customer", "gold.dim_product")),
    Target("gold.sales_summary", ("gold.fact_sales",), enabled=False),
)

#: How each target is made from the tables that it needs; bronze reads the extracts.
RETAIL_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    "bronze.customers": m.bronze_customers, "bronze.products": m.bronze_products, "bronze.sales": m.bronze_sales,
    "silver.customers": m.silver_customers, "silver.products": m.silver_products, "silver.sales": m.silver_sales,
    "gold.dim_customer": m.gold_dim_customer, "gold.dim_product": m.gold_dim_product, "gold.fact_sales": m.gold_fact_sales,
}
EXTRACTS = {"bronze.customers": "shop_customers", "bronze.products": "shop_products", "bronze.sales": "checkout_lines"}


def waves(targets: tuple[Target, ...]) -> dict[str, int]:
    """The wave of each enabled target: 1 without needs, else one after the last of them.

    Fails if a target needs one that is missing or disabled, or itself in the end.
    """
    left, found = {t.name: t.needs for t in targets if t.enabled}, {}
    for name, needs in left.items():
        unknown = [n for n in needs if n not in left]
        if unknown:
            raise ValueError(f"{name} needs {', '.join(unknown)}, which no enabled record writes")
    while left:
        ready = [name for name, needs in left.items() if all(n in found for n in needs)]
        if not ready:
            raise ValueError(f"these targets need each other: {', '.join(sorted(left))}")
        found |= {name: 1 + max((found[n] for n in left[name]), default=0) for name in ready}
        left = {name: needs for name, needs in left.items() if name not in ready}
    return found


def run_targets(spark: SparkSession, targets: tuple[Target, ...], builders: Mapping[str, Callable[..., DataFrame]],
                extracts: Mapping[str, DataFrame], warehouse: str) -> DataFrame:
    """Write every enabled target below ``warehouse``, needs first, and return this run's audit rows.

    A target that fails is recorded with its failure, as are those that need
    it; the others are still written.
    """
    order, needs, run_id = waves(targets), {t.name: t.needs for t in targets}, new_run_id()
    written: dict[str, DataFrame] = {}
    marks: dict[str, dt.datetime | None] = {}
    rows = []
    for name, wave in sorted(order.items(), key=lambda item: (item[1], item[0])):
        count, error = None, None
        try:
            missing = [n for n in needs[name] if n not in written]
            if missing:
                raise RuntimeError(f"not written, as {', '.join(missing)} failed")
            inputs = [written[n] for n in needs[name]] or [extracts[name]]
            arrivals = [df for df in inputs if not needs[name] and "_ingested_at" in df.columns]
            marks[name] = arrivals[0].agg(F.max("_ingested_at")).first()[0] if arrivals else max((marks[n] for n in needs[name] if marks[n]), default=None)
            path = m.layer_path(warehouse, *name.split("."))
            builders[name](*inputs).write.mode("overwrite").parquet(path)
            written[name] = spark.read.parquet(path)
            count = written[name].count()
        except Exception as failure:
            error = f"{type(failure).__name__}: {failure}"
        rows.append((run_id, name, wave, marks.get(name), count, "FAILED" if error else "SUCCESS", error))
    return append_new(spark.createDataFrame(rows, AUDIT), ["run_id", "target"], f"{warehouse}/audit/targets").where(F.col("run_id") == run_id)


def control_table_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Refresh the retail tables as the control table says; one audit row for each."""
    extracts = {name: read_table(spark, root, table) for name, table in EXTRACTS.items()}
    return run_targets(spark, RETAIL_TARGETS, RETAIL_BUILDERS, extracts, target or run_folder(spark, "control_run"))
