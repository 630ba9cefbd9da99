"""Physical plans: no Python in the data path, filters and columns reach the scan, and
surrogate keys are not computed by a single-partition window over the rows."""

import os
import re

from strata.jobs import layers, quality, reports
from strata.plans.layers import Layers


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_star_query_has_no_python_udf(spark, data_root):
    text = plan(layers.sales_star_wide(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark, data_root):
    text = formatted(quality.negative_cost_check(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [Or(LessThan(prd_cost,0),IsNull(prd_cost))]" in text
    assert "ReadSchema: struct<prd_id:bigint,prd_cost:int>" in text
    text = formatted(reports.shipping_lead_times(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<sls_order_dt:int,sls_ship_dt:int,sls_due_dt:int>" in text


def test_surrogate_keys_avoid_single_partition_row_window(spark, data_root):
    dim = Layers(spark, os.path.join(data_root, "sf0.001")).dim_customers
    text = plan(dim)
    assert "row_number()" not in text
    # The keyed rows are a file scan plus a projection: no exchange, window or join.
    assert "Exchange" not in text and "Window" not in text and "Join" not in text
    assert "FileScan parquet" in text


def test_sales_are_not_shuffled_for_a_large_product_dimension(spark):
    from strata.plans.gold import fact_sales

    sales = spark.sql("""SELECT 'o' sls_ord_num, '7' sls_prd_key, 1 sls_cust_id, DATE'2024-01-01' sls_order_dt, DATE'2024-01-01' sls_ship_dt,
                         DATE'2024-01-01' sls_due_dt, 1 sls_sales, 1 sls_quantity, 1 sls_price""")
    products = spark.range(250_000).selectExpr("string(id) product_number", "id product_key")
    fact = fact_sales(sales, products, spark.sql("SELECT 1 customer_id, 5L customer_key"))
    assert "hashpartitioning" not in plan(fact)
    assert [(r.product_key, r.customer_key) for r in fact.collect()] == [(7, 5)]


def test_basket_pairs_read_the_fact_once_and_shuffle_the_sides_of_their_join_once(spark, tmp_path):
    from strata.plans.reports import basket_pairs

    lines = [(o, p) for o in ("a", "b", "c") for p in (1, 2, 2, None)] + [(None, 1), (None, 3), ("a", 3), ("b", 3)]
    spark.createDataFrame(lines, "order_number string, product_key bigint").write.parquet(f"{tmp_path}/fact")
    pairs = basket_pairs(spark.read.parquet(f"{tmp_path}/fact"))
    assert not any(str(tmp_path) in f for f in pairs.inputFiles())
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, 3)]
    assert "ReusedExchange" in plan(pairs)


def test_only_rows_with_a_repeated_hash_are_compared(spark):
    from strata.plans.quality import duplicate_rows

    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("a", None), ("b", 1), (None, None)], "k string, v int")
    found = duplicate_rows(rows)
    assert "LeftSemi" in plan(found)
    assert sorted(map(repr, found.collect())) == ["Row(k='a', v=1, copies=2)", "Row(k='a', v=None, copies=2)"]
