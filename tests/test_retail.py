import os

import pytest

from brightlake.plans import retail
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck

CASES = [
    (retail.bronze_customers_conform, retail.BRONZE_CUSTOMERS_SQL),
    (retail.bronze_products_conform, retail.BRONZE_PRODUCTS_SQL),
    (retail.bronze_sales_conform, retail.BRONZE_SALES_SQL),
    (retail.bronze_sales_evolve, retail.BRONZE_SALES_EVOLVED_SQL),
    (retail.silver_customers, retail.SILVER_CUSTOMERS_SQL),
    (retail.silver_products, retail.SILVER_PRODUCTS_SQL),
    (retail.silver_sales, retail.SILVER_SALES_SQL),
    (retail.silver_sales_rejects, retail.SILVER_SALES_REJECTS_SQL),
    (retail.gold_dimensions_publish, retail.GOLD_DIM_CUSTOMER_SQL),
    (retail.gold_fact_sales, retail.GOLD_FACT_SALES_SQL),
    (retail.retail_medallion_refresh, retail.GOLD_FACT_SALES_SQL),
    (retail.layer_refresh, retail.SILVER_SALES_SQL),
    (retail.exact_net_amount, retail.EXACT_NET_AMOUNT_SQL),
    (retail.gold_sales_summary, retail.GOLD_SALES_SUMMARY_SQL),
    (retail.gold_sales_by_tier_month, retail.GOLD_SALES_BY_TIER_MONTH_SQL),
    (retail.orphan_sale_lines, retail.ORPHAN_SALE_LINES_SQL),
    (retail.duplicate_dimension_keys, retail.DUPLICATE_DIMENSION_KEYS_SQL),
    (retail.checkout_append_stream, retail.CHECKOUT_APPEND_STREAM_SQL),
    (retail.late_sales_by_day, retail.LATE_SALES_BY_DAY_SQL),
    (retail.checkout_corrections_merge, retail.CHECKOUT_CORRECTIONS_MERGE_SQL),
    (retail.gold_customer_summary, retail.GOLD_CUSTOMER_SUMMARY_SQL),
    (retail.retail_layer_reconciliation, retail.RETAIL_LAYER_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_rows_per_file_is_ordered(spark):
    root = os.path.join(data_root(), "sf0.001")
    assert_same_rows(retail.sales_rows_per_source_file(spark, root), duck(root),
                     retail.SALES_ROWS_PER_SOURCE_FILE_SQL, ordered=True)
