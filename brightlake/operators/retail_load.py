"""The daily retail load: lasting bronze, silver and gold tables that take one delivery of sale lines after another.

Each delivery is a part of its own in every table.  Bronze keeps its best line
of each sale, silver those that pass the silver rules, and gold their prices.
A load or a withdrawal therefore writes the rows of its delivery and moves no
others.  What deliveries have in common is kept apart: a small table names the
lines that another delivery's line of the same sale has overtaken.  Readers
leave these out, in all three tables, so a corrected sale counts once, and
one whose correction fails the silver rules leaves silver and gold.  If the
correction is withdrawn, the line that it had overtaken is in force again.

Silver and gold record which change of bronze they have taken over.  A run
begins with what an earlier one left undone, so deliveries may come in any
order, again, or after a failure.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.operators import medallion as m
from brightlake.operators.audit import audit_row, record_run
from brightlake.operators.parted_table import PartedTable, difference

#: Of a sale's lines, the latest arrival is in force; further columns only break ties.
CORRECTION_ORDER = ["_ingested_at", "_source_file", "quantity", "discount_percent", "sale_ts", "customer_id", "product_id"]


DELIVERY = "_delivery"


def best_lines(lines: DataFrame) -> DataFrame:
    """The greatest line of each sale.

    An aggregate finds it, which combines a sale's many lines before the
    shuffle.  Columns outside the correction order break ties.
    """
    rest = [c for c in lines.columns if c not in ("sale_id", *CORRECTION_ORDER)]
    return lines.groupBy("sale_id").agg(F.max(F.struct(*CORRECTION_ORDER, *rest)).alias("_best")).select("sale_id", "_best.*")


class RetailWarehouse:
    """The retail tables below ``root``, and the silver dimensions that sales are priced with."""

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame, products: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.dimensions = {"customer": m.silver_customers(m.bronze_customers(customers)), "product": m.silver_products(m.bronze_products(products))}
        self.bronze, self.silver, self.fact = (PartedTable(spark, f"{self.root}/{name}", DELIVERY) for name in ("bronze/sales", "silver/sales", "gold/fact_sales"))

    def load(self, delivery: str, lines: DataFrame) -> DataFrame:
        """Merge one delivery of sale lines, bring silver and gold up to date and return the gold fact.

        Lines without a sale id stay out.  A delivery that comes again adds nothing.
        """
        lines = lines.where(F.col("sale_id").isNotNull())
        return self._run("load", delivery, lines, lambda: self._merged(delivery, lines))

    def withdraw(self, delivery: str) -> DataFrame:
        """Take a delivery back out as if it had never come, and return the gold fact.

        Sales that it had corrected return to the best of their remaining lines.
        """
        lines = self.bronze.read([delivery])
        return self._run("withdraw", delivery, lines, lambda: lines.drop(DELIVERY).limit(0) if delivery in self.bronze.last.live else None)

    def in_force(self, table: PartedTable) -> DataFrame:
        """The rows of one of the three tables without those that another delivery has overtaken."""
        return table.read().join(self._overtaken(table.last.notes), ["sale_id", DELIVERY], "left_anti")

    def _merged(self, delivery: str, lines: DataFrame) -> DataFrame | None:
        """The best lines of a delivery, with those it brought before; None if they are all known."""
        if delivery not in self.bronze.last.live:
            return best_lines(lines)
        known = self.bronze.read([delivery]).select(*lines.columns).withColumn("_known", F.lit(True))
        best = best_lines(known.unionByName(lines.withColumn("_known", F.lit(False))))
        return None if best.where(~F.col("_known")).isEmpty() else best.drop("_known")

    def _run(self, action: str, delivery: str, lines: DataFrame, change: Callable[[], DataFrame | None]) -> DataFrame:
        started, clock = dt.datetime.now(dt.timezone.utc), time.monotonic()
        if self.bronze.exists and {self.silver.last.follows, self.fact.last.follows} != {self.bronze.last.number}:
            self.refresh()
        rows = change()
        if rows is not None:
            self.bronze.replace([delivery], rows.withColumn(DELIVERY, F.lit(delivery)), notes=lambda written: self._settle(delivery, written), even=True)
        self.refresh()
        fact = self.in_force(self.fact).select(*m.FACT_COLUMNS)
        read, rejected, newest = lines.agg(F.count("*"), F.count_if(~m.passes_silver()), F.unix_micros(F.max("_ingested_at"))).first()
        took = int((time.monotonic() - clock) * 1000)
        record_run(self.spark, audit_row(self.spark, self._run_id(action, delivery), f"{action} {delivery}", started, took, "SUCCESS", None,
                                         newest, read, fact.count(), rejected), f"{self.root}/audit/loads")
        return fact

    def _settle(self, delivery: str, written: DataFrame) -> str:
        """Find the lines that are overtaken once a delivery's lines are those ``written``, and return the folder that names them.

        Only sales that the delivery shares with others are compared.  Of all
        other sales no more than the ids are read.  The folder in use until
        now stays as it is, for readers of tables that have yet to follow.
        """
        folder = f"overtaken/{(self.bronze.last.number + 1) % 2}"
        written = written.select("sale_id", *CORRECTION_ORDER, DELIVERY)
        if not self.bronze.exists:
            overtaken = written.select("sale_id", DELIVERY).limit(0)
        else:
            others = self.bronze.read(set(self.bronze.last.live) - {delivery}).select(*written.columns)
            touched = self.bronze.read([delivery]).select("sale_id").unionByName(written.select("sale_id"))
            shared = self._stored("shared", others.select("sale_id").join(touched, "sale_id", "left_semi").distinct())
            rivals = others.unionByName(written).join(shared, "sale_id", "left_semi")
            held = rivals.groupBy("sale_id").agg(F.max(F.struct(*CORRECTION_ORDER, DELIVERY)).alias("_best"), F.collect_set(DELIVERY).alias("_all"))
            lost = held.select("sale_id", F.explode(F.array_remove("_all", F.col(f"_best.{DELIVERY}"))).alias(DELIVERY))
            overtaken = self._overtaken(self.bronze.last.notes).join(shared, "sale_id", "left_anti").unionByName(lost)
        overtaken.write.mode("overwrite").parquet(f"{self.root}/bronze/{folder}")
        return folder

    def _overtaken(self, folder: str) -> DataFrame:
        return self.spark.read.schema(f"sale_id string, {DELIVERY} string").parquet(f"{self.root}/bronze/{folder}")

    def _run_id(self, action: str, delivery: str) -> str:
        """The same id for a repeated run, another one once the opposite has happened in between."""
        try:
            runs = self.spark.read.parquet(f"{self.root}/audit/loads")
            opposite = runs.where(F.col("target") == f"{'withdraw' if action == 'load' else 'load'} {delivery}").count()
        except AnalysisException:
            opposite = 0
        return uuid.uuid5(uuid.NAMESPACE_URL, f"{self.root}/{action}/{delivery}/{opposite}").hex

    def refresh(self) -> None:
        """Let silver take over the latest change of bronze, and gold that of silver and of the dimensions."""
        number = self.bronze.last.number
        if self.silver.last.follows != number:
            self._refresh_silver()
        changed = {name: self._changed_keys(name, rows) for name, rows in self.dimensions.items()}
        changed = {name: keys for name, keys in changed.items() if keys is None or not keys.isEmpty()}
        outdated = self._behind(self.fact).union(*(self._deliveries_with(keys) for keys in changed.values()))
        if outdated or self.fact.last.follows != number:
            self._follow(self.fact, outdated, m.gold_fact_sales(self.silver.read(outdated), *self.dimensions.values(), carry=[DELIVERY]))
        for name in changed:
            self.dimensions[name].write.mode("overwrite").parquet(f"{self.root}/gold/dim_{name}")

    def _refresh_silver(self) -> None:
        outdated = self._behind(self.silver)
        self._follow(self.silver, outdated, m.silver_sales(m.bronze_sales(self.bronze.read(outdated), allow_new=True), carry=[DELIVERY]))

    def _follow(self, table: PartedTable, deliveries: set[str], rows: DataFrame) -> None:
        """Replace the ``deliveries`` in a table that then is as new as bronze."""
        table.replace(deliveries, rows, follows=self.bronze.last.number, notes=lambda _: self.bronze.last.notes, even=True)

    def _behind(self, table: PartedTable) -> set[str]:
        """The deliveries that a table has yet to take over from bronze."""
        change, follows = self.bronze.last, table.last.follows
        if follows == change.number:
            return set()
        return {*change.replaced, *change.before} if follows == change.number - 1 else {*change.live, *table.last.live}

    def _deliveries_with(self, keys: DataFrame | None) -> set[str]:
        """The deliveries with a silver sale of one of these customers or products; all of them if the keys are not known."""
        if keys is None:
            return set(self.silver.last.live)
        return {r[0] for r in self.silver.read().join(keys, keys.columns[0], "left_semi").select(DELIVERY).distinct().collect()}

    def _changed_keys(self, dimension: str, rows: DataFrame) -> DataFrame | None:
        """Keys whose rows differ from those that the fact was last priced with; None if those are not known."""
        try:
            known = self.spark.read.parquet(f"{self.root}/gold/dim_{dimension}")
        except AnalysisException:
            return None
        return difference(known, rows).select(f"{dimension}_id").distinct()

    def _stored(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` as a table of their own, as several steps read them and Spark then knows their size."""
        path = f"{self.root}/changed/{name}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
