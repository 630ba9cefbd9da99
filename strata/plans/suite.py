"""All data-quality checks of a load together.

Checks that judge single rows share one scan of each source table: every row yields the findings it
gives rise to, and equal findings are counted together. Only the checks that compare tables or count
keys read their columns again. Findings of all checks have one layout, with the check's own columns
as JSON, so that they can be stored and searched in one table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.plans import quality as Q
from strata.plans.layers import Layers

# Whether each check counts every row that breaks its rule, or each different finding once.
COUNTS_ROWS = {
    "customer_id_check": False,
    "untrimmed_text_check": False,
    "negative_cost_check": True,
    "product_date_order_check": True,
    "sales_int_date_check": False,
    "sales_product_orphans": True,
    "sales_measure_check": False,
    "sales_date_order_check": True,
    "category_join_fanout": False,
    "star_orphans": True,
}
# Text columns whose spaces matter to the cleansing rules.
TRIMMED = {
    "crm_cust_info": ["cst_firstname", "cst_lastname"],
    "crm_prod_info": ["prd_nm"],
    "crm_sales_details": ["sls_ord_num"],
    "erp_px_cat_g1v2": ["subcat", "maintenance"],
}


def _json(*columns) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _when(check: str, broken: Column, *columns) -> Column:
    return F.when(broken, F.struct(F.lit(check).alias("check_name"), _json(*columns).alias("finding")))


def _untrimmed(table: str) -> list[Column]:
    return [
        _when("untrimmed_text_check", Q.untrimmed(c), F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in TRIMMED[table]
    ]


def _row_findings(table: DataFrame, rules: list[Column]) -> DataFrame:
    return table.select(F.inline(F.array_compact(F.array(*rules))))


def _as_findings(check: str, rows: DataFrame) -> DataFrame:
    """Rows of one check in the common layout."""
    return rows.select(F.lit(check).alias("check_name"), _json(*rows.columns).alias("finding"))


def findings(layers: Layers) -> DataFrame:
    """Everything the checks find: check_name, finding (the check's columns as JSON) and row_count."""
    days = [C.decode_int_date(c) for c in Q.SALES_DATE_COLUMNS]
    sales_rules = _untrimmed("crm_sales_details") + [
        _when("sales_int_date_check", Q.unusable_int_date(c), F.lit(c).alias("column_name"), F.nullif(F.col(c), F.lit(0)).alias("value"))
        for c in Q.SALES_DATE_COLUMNS
    ] + [
        _when("sales_measure_check", Q.inconsistent_measures(), "sls_sales", "sls_quantity", "sls_price"),
        _when("sales_date_order_check", Q.ordered_late(*days), "sls_ord_num", "sls_prd_key", *(d.alias(c) for d, c in zip(days, Q.SALES_DATE_COLUMNS))),
    ]
    product_rules = _untrimmed("crm_prod_info") + [
        _when("negative_cost_check", Q.unusable_cost(), "prd_id", "prd_cost"),
        _when("product_date_order_check", Q.ends_before_start(), "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"),
    ]
    parts = [
        _row_findings(layers.bronze("crm_sales_details"), sales_rules),
        _row_findings(layers.bronze("crm_prod_info"), product_rules),
        _row_findings(layers.bronze("crm_cust_info"), _untrimmed("crm_cust_info")),
        _row_findings(layers.bronze("erp_px_cat_g1v2"), _untrimmed("erp_px_cat_g1v2")),
        _as_findings("customer_id_check", Q.key_counts(layers.bronze("crm_cust_info"), "cst_id")),
        _as_findings("sales_product_orphans", Q.product_orphans(layers.sales, layers.products)),
        _as_findings("category_join_fanout", Q.category_fanout(layers.products, layers.categories)),
        _as_findings("star_orphans", Q.star_orphans(layers.fact)),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("check_name", "finding").agg(F.count(F.lit(1)).alias("row_count"))


def summary(found: DataFrame) -> DataFrame:
    """Every check with its number of findings and whether it passed, also if it found nothing."""
    names = found.sparkSession.createDataFrame(list(COUNTS_ROWS.items()), "check_name string, counts_rows boolean")
    sums = found.groupBy("check_name").agg(F.sum("row_count").alias("rows"), F.count(F.lit(1)).alias("different"))
    number = F.coalesce(F.when(F.col("counts_rows"), F.col("rows")).otherwise(F.col("different")), F.lit(0)).cast("bigint")
    return names.join(sums, "check_name", "left").select("check_name", number.alias("findings"), (number == 0).alias("passed"))


# Reference SQL (DuckDB dialect): the number of rows that each check returns.
QUALITY_SUITE_SQL = "SELECT check_name, findings, findings = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*)::BIGINT AS findings FROM ({getattr(Q, name.upper() + '_SQL')})" for name in COUNTS_ROWS
) + ")"
