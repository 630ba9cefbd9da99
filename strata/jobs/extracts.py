"""Extract files as jobs over a folder holding the ``extract_lines`` table.

The loading jobs add each valid line once to the bronze tables, and each rejected one to quarantine,
and return the stored table. Every source folder has a warehouse of its own unless one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.deliveries import store_lines
from strata.plans.pipelines import LINE_KEY
from strata.sources import extracts as X
from strata.sources.tables import read_table
from strata.sources.warehouse import Warehouse, new_version


def _parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.data_lines(read_table(spark, source_dir, "extract_lines"))


def extract_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: data lines, loaded and rejected rows, and status."""
    return X.file_report(X.judged_lines(read_table(spark, source_dir, "extract_lines")))


def extract_rejects(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Quarantines every extract line that cannot be parsed, with the reason."""
    wh = warehouse or Warehouse.of_folder(spark, source_dir)
    wh.append_new(X.rejects(_parsed(spark, source_dir)), "quarantine", "extract_rejects", LINE_KEY, new_version())
    return wh.table("quarantine", "extract_rejects")


def _loaded(spark: SparkSession, source_dir: str, table: str, warehouse: Warehouse | None) -> DataFrame:
    wh = warehouse or Warehouse.of_folder(spark, source_dir)
    store_lines(wh, _parsed(spark, source_dir), table, new_version())
    return wh.table("bronze", table)


def bronze_customers_from_extracts(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Adds the valid lines of customer files to the bronze customer table."""
    return _loaded(spark, source_dir, "crm_cust_info", warehouse)


def bronze_products_from_extracts(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Adds the valid lines of product files to the bronze product table."""
    return _loaded(spark, source_dir, "crm_prod_info", warehouse)


def bronze_sales_from_extracts(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Adds the valid lines of sales files to the bronze sales table."""
    return _loaded(spark, source_dir, "crm_sales_details", warehouse)


def extract_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected extract lines and affected files per bronze table and reason."""
    return X.reject_summary(_parsed(spark, source_dir))
