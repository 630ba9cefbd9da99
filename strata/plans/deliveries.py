"""Applying delivered extract files to a loaded warehouse.

Delivered lines are first stored in the bronze tables with the file and line they came from, each
line once. Customers, products and the ERP tables are then merged with all stored lines, of which
the last for each key counts; that gives the same tables however often it is repeated. Sales only
grow: each stored batch of sales lines becomes one batch of the silver table, which is never added
twice. A run that was stopped is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import merges, silver
from strata.plans.pipelines import (
    BRONZE_ORDER, GOLD_TABLES, LINE_KEY, WAREHOUSE_FULL_REFRESH_SQL, StepResult, build_gold, run_step, stage_lines,
)
from strata.schemas import AS_OF_DEFAULT, BRONZE, SOURCE_TABLES
from strata.sources import extracts as X
from strata.sources.warehouse import FIRST_BATCH, Warehouse

SALES = "crm_sales_details"


def store_lines(wh: Warehouse, parsed: DataFrame, table: str, batch: str) -> int:
    """Adds the valid lines of a table's loaded files to bronze and its rejected lines to quarantine, each line once.

    Returns the number of lines added to bronze.
    """
    mine = parsed.where(F.col("table_name") == table)
    wh.append_new(X.rejects(mine), "quarantine", "extract_rejects", LINE_KEY, f"{batch}-{table}")
    added = wh.append_new(X.typed_rows(mine, table), "bronze", table, LINE_KEY, batch)
    return wh.row_count(added) if added else 0


def _append_sales(wh: Warehouse, as_of: str) -> int:
    """Cleanses the stored sales batches that silver lacks; returns the rows added."""
    source, done = wh.current_version("bronze", SALES), wh.batches("silver", SALES)
    if any(b != FIRST_BATCH and not b.startswith(source) for b in done):
        raise ValueError("bronze sales were loaded anew since silver was; load silver before applying deliveries")
    rows = 0
    for batch, path in wh.batches("bronze", SALES).items():
        if f"{source}-{batch}" not in done:
            cleansed = silver.silver_sales(wh.spark.read.parquet(path), as_of)
            rows += wh.row_count(wh.append(cleansed, "silver", SALES, f"{source}-{batch}"))
    return rows


def apply_deliveries(wh: Warehouse, bronze: Callable[[str], DataFrame], lines: DataFrame, run_id: str,
                     as_of: str = AS_OF_DEFAULT) -> list[StepResult]:
    """Merges delivered extract lines into the six silver tables and rebuilds gold from them.

    ``bronze`` gives the source tables that silver was loaded from: product validity depends on the
    raw versions. A failed step leaves its table and all later ones as they were.
    """
    parsed = stage_lines(wh, lines, run_id)
    results = [run_step(wh, run_id, "bronze", t, lambda t=t: (store_lines(wh, parsed, t, run_id), 0)) for t in BRONZE_ORDER]
    stored = lambda name: wh.table("bronze", name)
    merged = {
        "crm_cust_info": lambda now: merges.upsert_customers(now, stored("crm_cust_info"), as_of),
        "crm_prod_info": lambda now: silver.silver_products(merges.merged_product_versions(bronze("crm_prod_info"), stored("crm_prod_info"))[0], as_of),
        "erp_loc_a101": lambda now: merges.replace_by_key(now, silver.silver_locations(stored("erp_loc_a101"), as_of, keep=LINE_KEY), "cid"),
        "erp_cust_az12": lambda now: merges.replace_by_key(now, silver.silver_demographics(stored("erp_cust_az12"), as_of, keep=LINE_KEY), "cid"),
        "erp_px_cat_g1v2": lambda now: merges.replace_by_key(now, silver.silver_categories(stored("erp_px_cat_g1v2"), as_of, keep=LINE_KEY), "id"),
    }
    for table in SOURCE_TABLES:
        def write(table=table) -> tuple[int, int]:
            if table == SALES:
                return _append_sales(wh, as_of), 0
            version = wh.replace(merged[table](wh.table("silver", table)), "silver", table, version=f"{run_id}-delivered")
            return wh.row_count(version), 0

        results.append(run_step(wh, run_id, "silver", table, write))
    return results + build_gold(wh, f"{run_id}-delivered")


def table_sizes(wh: Warehouse, written: dict[tuple[str, str], int] | None = None) -> dict[tuple[str, str], int]:
    """Rows of every silver and gold table, by layer and name.

    Tables in ``written`` have their rows from there, counted as they were written, and are not read.
    """
    known = written or {}
    names = [("silver", t) for t in SOURCE_TABLES] + [("gold", t) for t in GOLD_TABLES]
    return {t: known[t] if t in known else wh.table(*t).count() for t in names}


# Reference SQL (DuckDB dialect). Source tables to which the delivered lines were added by hand give,
# under the rules of a full load, the tables that the deliveries must lead to.
def _merged_source_sql(table: str) -> str:
    columns = ", ".join(BRONZE[table].fieldNames())
    delivered = f"SELECT * FROM ({X.typed_rows_select(table)})"
    if table == SALES:
        return f"SELECT {columns} FROM main.{table} UNION ALL SELECT {columns} FROM ({delivered})"
    key = {
        "crm_cust_info": "cst_id", "crm_prod_info": "prd_id", "erp_px_cat_g1v2": "upper(rtrim(id, ' '))",
        "erp_loc_a101": "upper(rtrim(replace(cid, '-', ''), ' '))",
        "erp_cust_az12": "upper(rtrim(CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END, ' '))",
    }[table]
    last = f"SELECT {columns}, {key} AS k FROM ({delivered}) WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY file_name DESC, line_no DESC) = 1"
    return f"""SELECT {columns} FROM main.{table} WHERE {key} IS NULL OR {key} NOT IN (SELECT k FROM ({last}))
UNION ALL SELECT {columns} FROM ({last})"""


MERGED_SOURCES = "WITH " + X.EXTRACT_CTE_LIST + ",\n" + ",\n".join(f"{t} AS ({_merged_source_sql(t)})" for t in SOURCE_TABLES)

WAREHOUSE_DELIVERY_REFRESH_SQL = f"""
SELECT layer, table_name, b.row_count AS rows_before, a.row_count AS rows_after
FROM ({WAREHOUSE_FULL_REFRESH_SQL}) b
JOIN ({MERGED_SOURCES} SELECT * FROM ({WAREHOUSE_FULL_REFRESH_SQL})) a USING (layer, table_name)
"""
