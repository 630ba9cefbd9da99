"""Merges of delivered changes and product history as jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import merges as M
from strata.plans.deliveries import store_lines
from strata.plans.layers import Layers
from strata.plans.pipelines import load_silver
from strata.sources import extracts as X
from strata.sources.tables import read_table
from strata.sources.warehouse import Warehouse, new_version


def _delivered(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return X.typed_rows(X.data_lines(read_table(spark, source_dir, "extract_lines")), table)


def customer_upsert_from_extracts(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merges delivered customer changes into the stored silver customer table and returns it.

    The table is loaded from the source customers if there is none yet. Earlier merges stay, and
    applying the same changes again gives an equal table.
    """
    wh = warehouse or Warehouse.of_folder(spark, source_dir)
    table, run = "crm_cust_info", new_version()
    if not wh.exists("silver", table):
        load_silver(wh, lambda t: read_table(spark, source_dir, t), run, tables=(table,))
    store_lines(wh, X.data_lines(read_table(spark, source_dir, "extract_lines")), table, run)
    merged = M.upsert_customers(wh.table("silver", table), wh.table("bronze", table))
    wh.replace(merged, "silver", table, version=f"{run}-delivered")
    return wh.table("silver", table)


def product_history_merge(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merges all product versions delivered so far into the type-2 product history and publishes it.

    Delivered lines are stored in bronze once, so earlier deliveries stay in the history after
    their files are gone.
    """
    layers = Layers(spark, source_dir)
    wh = warehouse or Warehouse.of_folder(spark, source_dir)
    table, run = "crm_prod_info", new_version()
    store_lines(wh, X.data_lines(read_table(spark, source_dir, "extract_lines")), table, run)
    merged = M.merge_product_history(layers.bronze(table), wh.table("bronze", table), layers.as_of)
    version = wh.replace(merged, "silver", "product_history", version=run)
    return spark.read.parquet(version.path)


def product_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return M.product_version_history(layers.products, layers.categories)


def fact_sales_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return M.sales_point_in_time(layers.sales, layers.products)


def customer_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered customer change: insert, update or unchanged, and the changed columns."""
    layers = Layers(spark, source_dir)
    return M.customer_change_log(layers.customers, _delivered(spark, source_dir, "crm_cust_info"), layers.as_of)
