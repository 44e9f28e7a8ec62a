import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from brightlake.operators import governance as g
from brightlake.plans import governance as gov
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, spark_rows

CASES = [
    (gov.entitled_customer_rows, gov.ENTITLED_CUSTOMER_ROWS_SQL),
    (gov.visible_rows_per_principal, gov.VISIBLE_ROWS_PER_PRINCIPAL_SQL),
    (gov.masked_customer_emails, gov.MASKED_CUSTOMER_EMAILS_SQL),
    (gov.secured_customer_view, gov.SECURED_CUSTOMER_VIEW_SQL),
    (gov.effective_privileges, gov.EFFECTIVE_PRIVILEGES_SQL),
    (gov.access_audit_summary, gov.ACCESS_AUDIT_SUMMARY_SQL),
    (gov.unexplained_access, gov.UNEXPLAINED_ACCESS_SQL),
    (gov.unused_privileges, gov.UNUSED_PRIVILEGES_SQL),
    (gov.layer_access_violations, gov.LAYER_ACCESS_VIOLATIONS_SQL),
    (gov.entitlement_review, gov.ENTITLEMENT_REVIEW_SQL),
    (gov.table_lineage, gov.TABLE_LINEAGE_SQL),
    (gov.upstream_lineage_closure, gov.UPSTREAM_LINEAGE_CLOSURE_SQL),
    (gov.downstream_lineage_impact, gov.DOWNSTREAM_LINEAGE_IMPACT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_privilege_inventory_order(spark, folder):
    root = os.path.join(data_root(), folder)
    got = spark_rows(gov.privilege_inventory(spark, root))
    want = [tuple(r) for r in duck(root).execute(gov.PRIVILEGE_INVENTORY_SQL).fetchall()]
    assert sorted(got) == sorted(want)
    keys = [(r[2], r[3], r[0]) for r in got]
    assert keys == sorted(keys)


def test_country_filter_uses_entitlement_column_not_parameter(spark):
    # Made-up principals and countries for the test.
    ents = spark.createDataFrame(
        [("ann", "NP", dt.date(2025, 1, 1), dt.date(2025, 12, 31)),
         ("ann", "US", dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
         ("bob", "US", dt.date(2025, 1, 1), None)],
        "principal string, country_code string, valid_from date, valid_to date")
    members = spark.createDataFrame([("carl", "regional_admins")], "principal string, group_name string")
    rows = spark.createDataFrame([("1", "NP"), ("2", "US"), ("3", "np"), ("4", None), ("1", "NP")],
                                 "id string, country_code string")
    day = dt.date(2025, 2, 15)
    seen = lambda who: sorted(r[0] for r in g.country_row_filter(rows, who, ents, members, day).collect())
    assert seen("ann") == ["1", "1"]
    assert seen("bob") == []
    assert seen("carl") == ["1", "1", "2", "3", "4"]
    assert seen("nobody") == [] and seen(None) == []


def test_email_mask_edge_values(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([("a.b@example.com",), ("plain",), ("@lead.com",), ("",), (None,), (" x @y",)],
                               "email string")
    got = [r[0] for r in df.select(g.mask_email("email")).collect()]
    assert got == ["****@example.com", "****", "@lead.com", "", None, "****@y"]


def test_tag_policies_mask_tagged_columns_and_filter(spark):
    root = os.path.join(data_root(), "sf0.001")
    out = gov.tag_policy_apply(spark, root)
    filtered = gov.entitled_customer_rows(spark, root)
    assert out.columns == filtered.columns
    assert out.count() == filtered.count()
    names = {r[0] for r in out.select("customer_name").distinct().collect()}
    assert names <= {"****", None}
    expected = filtered.select(g.mask_email("email").alias("e"))
    assert sorted(spark_rows(out.select("email")), key=repr) == sorted(spark_rows(expected), key=repr)


def test_lineage_closure_handles_cycles_and_shortest_paths(spark):
    # Made-up table names for the test.
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("c", "d"), ("x", "y")],
                                  "src string, dst string")
    down = {r[0]: r[1] for r in g.reachable_tables(edges, "a", upstream=False).collect()}
    assert down == {"b": 1, "c": 1, "d": 2}
    up = {r[0]: r[1] for r in g.reachable_tables(edges, "d", upstream=True).collect()}
    assert up == {"c": 1, "a": 2, "b": 2}
    assert g.reachable_tables(edges, "zz", upstream=True).count() == 0


def test_secured_view_is_published(spark):
    root = os.path.join(data_root(), "sf0.001")
    df = gov.secured_customer_view(spark, root)
    ents = spark.read.parquet(os.path.join(root, "entitlements.parquet"))
    name = gov.view_name("customers_envelope_secured", gov.reviewed_principal(ents))
    assert spark.catalog.tableExists(name)
    assert spark.table(name).count() == df.count()
