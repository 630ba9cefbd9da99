"""Silver and gold tables as jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, silver
from strata.plans.layers import Layers


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer cleansing row by row, every input row kept."""
    return silver.silver_customers(Layers(spark, source_dir).bronze("crm_cust_info"))


def latest_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest raw row per customer id, before cleansing."""
    return silver.latest_customer_versions(Layers(spark, source_dir).bronze("crm_cust_info"))


def silver_customers_deduped(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver customer table as loaded: newest row per id, then cleansed."""
    return Layers(spark, source_dir).customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).products


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).sales


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).demographics


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).locations


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).categories


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).dim_customers


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).dim_product


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).fact


def sales_star_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship star query: fact rows with customer and product attributes."""
    layers = Layers(spark, source_dir)
    return gold.sales_star_wide(layers.sales, layers.dim_product, layers.dim_customers)
