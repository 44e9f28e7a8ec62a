"""Erasing deleted customers, copies without real customers, and what stolen credentials may have touched."""

import datetime as dt
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from brightlake.functions.pseudonyms import keyed_digest
from brightlake.operators.governance import theft_impact
from brightlake.operators.sequence import greatest_so_far
from brightlake.plans import cdc, governance, retail
from brightlake.sources.tables import read_table
from brightlake.streaming import erasure
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    assert_same_rows(governance.credential_theft_impact(spark, root), duck(root), governance.CREDENTIAL_THEFT_IMPACT_SQL)
    assert_same_rows(cdc.gold_fact_customer_at_sale(spark, root), duck(root), cdc.GOLD_FACT_CUSTOMER_AT_SALE_SQL)


def test_suspicion_spreads_forward_in_time_only(spark):
    # Made-up accesses and loads; hours of one day, or of the next from 24 on.
    at = lambda hour: dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour)
    access = spark.createDataFrame([("eve", "a", "MODIFY", True, at(5)), ("eve", "a", "MODIFY", True, at(3)), ("eve", "x", "MODIFY", False, at(1)),
                                    ("eve", "c", "SELECT", True, at(30)), ("bob", "c", "SELECT", True, at(26)), ("ann", "c", "SELECT", True, at(25)),
                                    (None, "c", "SELECT", True, at(40)), ("bob", "a", "SELECT", True, at(2))],
                                   "principal string, object string, action string, allowed boolean, event_time timestamp")
    loads = spark.createDataFrame([("a", "b", at(2)), ("a", "b", at(4)), ("b", "c", at(4)), ("b", "c", at(26)), ("c", "a", at(27)), ("b", "d", at(3)),
                                   (None, "e", at(9)), ("c", "d", at(50)), ("c", "d", at(49))],
                                  "source_table_full_name string, target_table_full_name string, event_time timestamp")
    found = {(r.table_full_name, r.suspect_since, r.direct, r.readers) for r in theft_impact(access, loads).collect()}
    assert found == {("a", at(3), True, 0), ("b", at(4), False, 0), ("c", at(4), False, 2), ("d", at(49), False, 0)}


def test_values_so_far_do_not_depend_on_ranges(spark):
    # Made-up values at few times, so that many share one.
    df = spark.range(400).select((F.col("id") % 3).alias("k"), (F.col("id") * 37 % 50).alias("t"), F.when(F.col("id") % 4 == 0, F.struct(F.col("id") * 11 % 97)).alias("v"))
    rows = lambda spread: sorted(map(str, greatest_so_far(df, ["k"], "t", "v", "top", spread).collect()))
    assert rows(None) == rows(F.floor(F.col("t") / 7)) == rows(F.col("t"))


def test_names_of_deleted_customers_leave_the_archive(spark, scratch_dir, monkeypatch):
    root, out = os.path.join(data_root(), "odd"), f"{scratch_dir}/erased-archive"
    want = sorted(duck_rows(duck(root), cdc.DELETED_CUSTOMER_ERASURE_SQL), key=repr)
    cdc.customer_change_archive(spark, root, out)
    state = lambda: sorted(spark_rows(cdc.current_of(cdc.cdc.normalize_change_feed(cdc.read_archive(spark, out, cdc.FEED_COLUMNS), cdc.CUSTOMER_FEED))), key=repr)
    before = state()

    def cut_short(session, target, schema):
        # Stands in for a run that ends after some folders were taken away.
        ready = session.read.schema(schema).parquet(f"{target}/erased")
        first = ready.select(*erasure.FOLDER).first()
        (ready.where((F.col("load") == first[0]) & (F.col("commit_date") == first[1])).limit(0).write.mode("overwrite")
         .parquet(f"{target}/table/load={first[0]}/commit_date={first[1]}"))
        raise RuntimeError("cut short")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(erasure, "_replace_folders", cut_short)
        cdc.deleted_customer_erasure(spark, root, out)
    assert sorted(spark_rows(cdc.deleted_customer_erasure(spark, root, out)), key=repr) == want
    assert state() == before
    assert erasure.erase_deleted(spark, out, cdc.CUSTOMER_FEED, ["customer_name"], cdc.FEED_COLUMNS) == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_development_copy_works_without_real_customers(spark, scratch_dir, folder):
    root, out = os.path.join(data_root(), folder), f"{scratch_dir}/copy-{folder}"
    fact = retail.development_copy_publish(spark, root, out, b"made up for the test")
    real = retail.gold_fact_sales(spark, root)
    digest = F.concat(F.lit("D"), keyed_digest("customer_id", b"made up for the test", "id"))
    assert sorted(spark_rows(real.withColumn("customer_id", digest)), key=repr) == sorted(spark_rows(fact), key=repr)
    for table in ("shop_customers", "checkout_lines"):
        old, new = read_table(spark, root, table), read_table(spark, out, table)
        assert old.columns == new.columns and old.count() == new.count()
        for column in {"customer_id", "customer_name", "email"} & set(old.columns):
            assert old.join(new, column, "left_semi").isEmpty()
            assert old.select(column).distinct().count() == new.select(column).distinct().count()


def test_digests_are_those_of_the_standard(spark):
    found = spark.createDataFrame([("é",), (None,)], "v string").select(keyed_digest("v", b"k" * 70, "p")).collect()
    key = hashlib.sha256(b"k" * 70).digest()
    assert [r[0] for r in found] == [hmac.new(key, b"p\0" + "é".encode(), hashlib.sha256).hexdigest(), None]
