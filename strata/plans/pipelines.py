"""Warehouse loads: bronze from extract files, silver from bronze, gold from silver, reports from gold.

Bronze and silver steps each write one table as a new version and then move the table to it, so a
failed step leaves the previous table readable and later steps untouched. Gold tables and reports
are written first and published together, so that surrogate keys always match. Every step is timed
and recorded in the load audit; a failure is recorded first and then raised. Steps of one run share
a version id, so rerunning a run skips the tables it already wrote.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import gold, reports, silver
from strata.schemas import AS_OF_DEFAULT, BRONZE, SOURCE_TABLES
from strata.sources import extracts as X
from strata.sources.warehouse import TableVersion, Warehouse

# Bronze refresh order: CRM first, then ERP.
BRONZE_ORDER = (
    "crm_cust_info", "crm_prod_info", "crm_sales_details", "erp_loc_a101", "erp_cust_az12", "erp_px_cat_g1v2",
)
STRICT_ORDER = (
    "crm_cust_info", "crm_prod_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2",
)
GOLD_TABLES = ("dim_customers", "dim_product", "fact_sales")
LINE_KEY = ("file_name", "line_no")


@dataclass
class StepResult:
    layer: str
    table_name: str
    rows: int
    rejected: int
    seconds: float
    status: str
    error: str | None

    def audit_row(self) -> tuple:
        return (self.layer, self.table_name, self.rows, self.rejected, self.seconds, self.status, self.error)


class LoadFailed(RuntimeError):
    pass


def _fail(wh: Warehouse, run_id: str, layer: str, table: str, start: float, exc: Exception) -> LoadFailed:
    """Records a failed step in the load audit and returns the error to raise."""
    result = StepResult(layer, table, 0, 0, time.perf_counter() - start, "failed", str(exc).splitlines()[0][:1000])
    wh.record(run_id, [result.audit_row()])
    return LoadFailed(f"{layer}.{table} failed: {result.error}")


def run_step(wh: Warehouse, run_id: str, layer: str, table: str, write: Callable[[], tuple[int, int]]) -> StepResult:
    """Runs one table refresh, timing it and recording the outcome in the load audit."""
    start = time.perf_counter()
    try:
        rows, rejected = write()
    except Exception as exc:
        raise _fail(wh, run_id, layer, table, start, exc) from exc
    result = StepResult(layer, table, rows, rejected, time.perf_counter() - start, "ok", None)
    wh.record(run_id, [result.audit_row()])
    return result


def load_bronze(wh: Warehouse, lines: DataFrame, run_id: str) -> tuple[list[StepResult], DataFrame]:
    """Refreshes the six bronze tables from extract lines and quarantines rejected lines.

    The lines are parsed once into a staging folder for each table. Bronze rows keep the file and
    line they came from. Returns the step results and a per-table summary (files, failed files,
    loaded and rejected rows).
    """
    start = time.perf_counter()
    try:
        staged = stage_lines(wh, lines, run_id)
        wh.replace(X.rejects(staged), "quarantine", "extract_rejects", version=run_id)
        summary = summarize_files(X.file_report(staged)).collect()
    except Exception as exc:
        raise _fail(wh, run_id, "bronze", "extract_lines", start, exc) from exc
    by_table = {r["table_name"]: r for r in summary}
    results = []
    for table in BRONZE_ORDER:
        typed = X.typed_rows(staged, table)

        def write(typed=typed, table=table) -> tuple[int, int]:
            version = wh.replace(typed, "bronze", table, version=run_id)
            return wh.row_count(version), int(by_table[table]["rejected_rows"])

        results.append(run_step(wh, run_id, "bronze", table, write))
    return results, wh.spark.createDataFrame(summary, SUMMARY_SCHEMA)


def stage_lines(wh: Warehouse, lines: DataFrame, run_id: str) -> DataFrame:
    """Parses extract lines once and writes them by table, so that a table's load reads only its own."""
    parsed = X.judged_lines(lines)
    path = f"{wh.root}/staging/extract_lines/{run_id}"
    if not wh.is_complete(path):
        parsed.write.mode("overwrite").partitionBy("table_name").parquet(path)
    return wh.spark.read.schema(parsed.schema).parquet(path)


SUMMARY_SCHEMA = "table_name string, files bigint, failed_files bigint, loaded_rows bigint, rejected_rows bigint"


def summarize_files(report: DataFrame) -> DataFrame:
    """Per bronze table (all six, zeros without files): files, failed files, rows."""
    per = report.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed_files"),
        F.sum("loaded_rows").alias("loaded_rows"),
        F.sum("rejected_rows").alias("rejected_rows"),
    )
    names = report.sparkSession.createDataFrame([(t,) for t in BRONZE_ORDER], "table_name string")
    joined = names.join(per, "table_name", "left")
    return joined.select(
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("files", "failed_files", "loaded_rows", "rejected_rows")],
    )


def load_silver(
    wh: Warehouse, bronze: Callable[[str], DataFrame], run_id: str, as_of: str = AS_OF_DEFAULT,
    strict: bool = False, dedupe: bool = True, tables: tuple[str, ...] = SOURCE_TABLES,
) -> list[StepResult]:
    """Refreshes the six silver tables from bronze with one load time; each step replaces
    only its own table.

    With ``strict`` a sales date that names no real day fails the load; without ``dedupe``
    every customer row is loaded, not only the newest of each id.
    """
    builders = silver.SILVER_BUILDERS | {"crm_sales_details": partial(silver.silver_sales, strict=strict)}
    if not dedupe:
        builders["crm_cust_info"] = silver.silver_customers
    results = []
    for table in tables:
        build = builders[table]

        def write(table=table, build=build) -> tuple[int, int]:
            version = wh.replace(build(bronze(table), as_of), "silver", table, version=run_id)
            return wh.row_count(version), 0

        results.append(run_step(wh, run_id, "silver", table, write))
    return results


def load_silver_strict(wh: Warehouse, bronze: Callable[[str], DataFrame], run_id: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Loads silver with every customer row and stops at the first table that fails, such as sales with an impossible date.

    Returns load_order, table_name, status (loaded, failed or skipped) and the rows written.
    Failed and skipped tables keep what they held; the load audit has every outcome.
    """
    rows, status = [], "loaded"
    for order, table in enumerate(STRICT_ORDER, start=1):
        written = 0
        if status == "loaded":
            try:
                written = load_silver(wh, bronze, run_id, as_of, strict=True, dedupe=False, tables=(table,))[0].rows
            except LoadFailed:
                status = "failed"
        else:
            status = "skipped"
            wh.record(run_id, [StepResult("silver", table, 0, 0, 0.0, status, None).audit_row()])
        rows.append((order, table, status, written))
    return wh.spark.createDataFrame(rows, "load_order int, table_name string, status string, row_count bigint")


def build_gold(wh: Warehouse, run_id: str) -> list[StepResult]:
    """Builds both dimensions and the fact keyed by them, then publishes the three together.

    Until all are written, readers see the three tables of the build before.
    """
    def s(name: str) -> DataFrame:
        return wh.table("silver", name)

    versions: dict[str, TableVersion] = {}

    def step(name: str, build: Callable[[], DataFrame]) -> StepResult:
        def write() -> tuple[int, int]:
            versions[name] = wh.write_build(build(), "gold", name, run_id)
            return wh.row_count(versions[name]), 0

        return run_step(wh, run_id, "gold", name, write)

    results = [
        step("dim_customers", lambda: gold.dim_customers(s("crm_cust_info"), s("erp_cust_az12"), s("erp_loc_a101"))),
        step("dim_product", lambda: gold.dim_product(s("crm_prod_info"), s("erp_px_cat_g1v2"))),
        step("fact_sales", lambda: gold.fact_sales(
            s("crm_sales_details"), wh.read_build(versions["dim_product"]), wh.read_build(versions["dim_customers"]))),
    ]
    publish_step(wh, run_id, "gold", list(versions.values()))
    return results


def publish_step(wh: Warehouse, run_id: str, layer: str, versions: list[TableVersion]) -> None:
    """Publishes the tables of a build together; a failure is recorded in the load audit."""
    start = time.perf_counter()
    try:
        wh.publish(layer, versions)
    except Exception as exc:
        raise _fail(wh, run_id, layer, "current_build", start, exc) from exc


# Standing reports over the published star schema, by name: (fact, customers, products, date) -> report.
STANDING_REPORTS: dict[str, Callable[[DataFrame, DataFrame, DataFrame, dt.date], DataFrame]] = {
    "sales_by_month": lambda fact, customers, products, day: reports.sales_by_month(fact),
    "sales_by_country": lambda fact, customers, products, day: reports.sales_by_country(
        gold.with_attributes(fact, customers, "customer_key", ("country",))),
    "sales_by_category": lambda fact, customers, products, day: reports.sales_by_category(
        gold.with_attributes(fact, products, "product_key", ("category", "subcategory"))),
    "customer_report": lambda fact, customers, products, day: reports.customer_report(fact, customers, day),
    "product_report": lambda fact, customers, products, day: reports.product_report(fact, products),
}


def refresh_reports(wh: Warehouse, run_id: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Writes the standing reports from published gold tables and publishes them together.

    All reports read one build of gold, even if another is published meanwhile. Returns, for each
    report, its rows and the sums of its sales and quantities.
    """
    star = wh.published("gold", GOLD_TABLES)
    day = dt.datetime.fromisoformat(as_of).date()
    versions = []
    for name, report in STANDING_REPORTS.items():
        def write(name=name, report=report) -> tuple[int, int]:
            rows = report(star["fact_sales"], star["dim_customers"], star["dim_product"], day)
            versions.append(wh.write_build(rows, "report", name, run_id))
            return wh.row_count(versions[-1]), 0

        run_step(wh, run_id, "report", name, write)
    publish_step(wh, run_id, "report", versions)
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("total_sales", "total_quantity")]
    parts = [
        wh.read_build(v).agg(F.count(F.lit(1)).alias("row_count"), *totals).select(F.lit(v.name).alias("report_name"), "row_count", "total_sales", "total_quantity")
        for v in versions
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) for the load reports.
def _silver_count_sql() -> str:
    return "\nUNION ALL\n".join(
        [
            "SELECT 'crm_cust_info' AS table_name, count(DISTINCT cst_id)::BIGINT"
            " + (count(*) FILTER (WHERE cst_id IS NULL) > 0)::BIGINT AS row_count FROM crm_cust_info"
        ]
        + [f"SELECT '{t}', count(*)::BIGINT FROM {t}" for t in SOURCE_TABLES if t != "crm_cust_info"]
    )


LOAD_SILVER_SQL = _silver_count_sql()

LAYER_COUNT_RECONCILIATION_SQL = (
    "SELECT b.table_name, b.row_count AS bronze_rows, s.row_count AS silver_rows,"
    " b.row_count - s.row_count AS removed_rows FROM ("
    + "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in SOURCE_TABLES)
    + ") b JOIN (" + LOAD_SILVER_SQL + ") s USING (table_name)"
)

BUILD_GOLD_SQL = (
    gold.STAR_CTES
    + "\nSELECT 'dim_customers' AS table_name, count(*)::BIGINT AS row_count FROM d_customers"
    + "\nUNION ALL SELECT 'dim_product', count(*)::BIGINT FROM d_product"
    + "\nUNION ALL SELECT 'fact_sales', count(*)::BIGINT FROM f_sales"
)

WAREHOUSE_FULL_REFRESH_SQL = (
    gold.STAR_CTES
    + ",\nsilver_counts AS (" + LOAD_SILVER_SQL + ")"
    + "\nSELECT 'silver' AS layer, table_name, row_count FROM silver_counts"
    + "\nUNION ALL SELECT 'gold', 'dim_customers', count(*)::BIGINT FROM d_customers"
    + "\nUNION ALL SELECT 'gold', 'dim_product', count(*)::BIGINT FROM d_product"
    + "\nUNION ALL SELECT 'gold', 'fact_sales', count(*)::BIGINT FROM f_sales"
)

def _report_totals_sql() -> str:
    """The rows and totals of each standing report, from the reports' own statements."""
    totals = "count(*)::BIGINT AS row_count, coalesce(sum(total_sales), 0)::BIGINT AS total_sales, coalesce(sum(total_quantity), 0)::BIGINT AS total_quantity"
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, {totals} FROM ({getattr(reports, name.upper() + '_SQL')})" for name in STANDING_REPORTS
    )


REFRESH_REPORT_TABLES_SQL = _report_totals_sql()

LOAD_SILVER_STRICT_SQL = """
WITH sizes AS (""" + "\nUNION ALL\n".join(
    f"SELECT {i} AS load_order, '{t}' AS table_name, count(*)::BIGINT AS n FROM {t}" for i, t in enumerate(STRICT_ORDER, start=1)
) + """),
refused AS (
  SELECT count(*) > 0 AS any_date FROM crm_sales_details, LATERAL (SELECT unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS v)
  WHERE length(v::VARCHAR) = 8 AND try_strptime(v::VARCHAR, '%Y%m%d') IS NULL)
SELECT load_order::INT AS load_order, table_name,
       CASE WHEN NOT any_date OR load_order < 3 THEN 'loaded' WHEN load_order = 3 THEN 'failed' ELSE 'skipped' END AS status,
       CASE WHEN NOT any_date OR load_order < 3 THEN n ELSE 0 END AS row_count
FROM sizes, refused
"""

LOAD_BRONZE_SQL = X.EXTRACT_CTES + """,
report AS (
  SELECT table_name, rejected_rows,
         CASE WHEN rejected_rows > 10 THEN 0 ELSE data_lines - rejected_rows END AS loaded_rows,
         rejected_rows > 10 AS failed
  FROM files),
names AS (SELECT * FROM (VALUES """ + ", ".join(f"('{t}')" for t in BRONZE_ORDER) + """) AS v(table_name))
SELECT n.table_name, count(r.table_name)::BIGINT AS files,
       count(*) FILTER (WHERE r.failed)::BIGINT AS failed_files,
       coalesce(sum(r.loaded_rows), 0)::BIGINT AS loaded_rows,
       coalesce(sum(r.rejected_rows), 0)::BIGINT AS rejected_rows
FROM names n LEFT JOIN report r USING (table_name)
GROUP BY n.table_name
"""
