"""Queries without reference SQL, checked against exact brute force, round trips or
internal consistency."""

import math
import os

import oracle
from strata.jobs import merges, reports
from strata.plans import gold as G
from strata.plans import reports as R
from strata.sources.warehouse import Warehouse


def test_monthly_distinct_customers_within_five_percent(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    got = {(r.order_year, r.order_month): r.approx_customers
           for r in reports.monthly_distinct_customers_approx(spark, source).collect()}
    _, exact = oracle.duckdb_rows(source, G.STAR_CTES + """
        SELECT year(order_date), month(order_date), count(DISTINCT customer_key) FROM f_sales
        WHERE order_date IS NOT NULL GROUP BY 1, 2""")
    exact = {(y, m): n for y, m, n in exact}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_order_value_percentiles_within_rank_bounds(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    _, orders = oracle.duckdb_rows(source, R.ORDER_SUMMARY_SQL)
    by_year = {}
    for _, _, date, _, total, _ in orders:
        if date is not None and total is not None:
            by_year.setdefault(date.year, []).append(total)
    rows = reports.order_value_percentiles_approx(spark, source).collect()
    assert {r.order_year for r in rows} == set(by_year)
    for r in rows:
        values = sorted(by_year[r.order_year])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(n, max(1, math.ceil(q * n) - math.ceil(0.01 * n)))
            hi = min(n, max(1, math.ceil(q * n) + math.ceil(0.01 * n)))
            assert values[lo - 1] <= v <= values[hi - 1] and v in values


def test_top_products_by_lines_within_bounds(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    _, counts = oracle.duckdb_rows(source, """
        SELECT sls_prd_key, count(*) FROM crm_sales_details WHERE sls_prd_key IS NOT NULL
        GROUP BY 1 ORDER BY 2 DESC""")
    n = oracle.duckdb_rows(source, "SELECT count(*) FROM crm_sales_details")[1][0][0]
    exact = dict(counts)
    c20 = counts[min(19, len(counts) - 1)][1]
    got = {r.sls_prd_key: r.approx_lines for r in reports.top_products_by_lines_approx(spark, source).collect()}
    assert len(got) == min(20, len(counts))
    assert all(abs(est - exact[k]) <= 0.001 * n for k, est in got.items())
    assert all(k in got for k, c in counts if c > c20 + 0.002 * n)
    assert all(exact[k] >= c20 - 0.002 * n for k in got)


def test_value_clusters_cover_buying_customers_once_and_rank_by_spend(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    rows = reports.customer_value_clusters(spark, source).collect()
    ids = [r.cst_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    mean = {}
    for r in rows:
        mean.setdefault(r.value_group, []).append(r.monetary)
    means = {g: sum(v) / len(v) for g, v in mean.items()}
    assert means["top"] == max(means.values()) and len(means) == 4


def test_product_history_merge_round_trip(spark, scratch, data_root):
    from strata.plans import merges as M
    from strata.plans import silver as S
    from strata.plans.layers import Layers

    source = os.path.join(data_root, "sf0.001")
    layers = Layers(spark, source)
    raw = layers.bronze("crm_prod_info")
    from pyspark.sql import types as T

    schema = T.StructType(raw.schema.fields + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])
    nothing = spark.createDataFrame([], schema)
    unchanged = M.merge_product_history(raw, nothing)
    assert {r.change for r in unchanged.collect()} == {"unchanged"}
    assert oracle.normalized(unchanged.drop("is_current", "change").collect()) == oracle.normalized(
        S.silver_products(raw).collect())
    wh = Warehouse(spark, root=f"{scratch}/wh_hist", prefix="hist_")
    merged = merges.product_history_merge(spark, source, warehouse=wh).collect()
    delivered = merges._delivered(spark, source, "crm_prod_info").select("prd_id").distinct().count()
    assert sum(r.change in ("opened", "replaced") for r in merged) >= delivered > 0
    assert all(r.is_current == (r.prd_end_dt is None) for r in merged)
