"""Business reports and approximate aggregates as jobs over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans import approx as A
from strata.plans import clusters as K
from strata.plans import reports as R
from strata.plans.layers import Layers


def _as_of(layers: Layers) -> dt.date:
    return dt.datetime.fromisoformat(layers.as_of).date()


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.order_summary(Layers(spark, source_dir).fact)


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sales_by_month(Layers(spark, source_dir).fact)


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sales_by_country(Layers(spark, source_dir).fact_with(customer_attrs=("country",)))


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sales_by_category(Layers(spark, source_dir).fact_with(product_attrs=("category", "subcategory")))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.category_share(Layers(spark, source_dir).fact_with(product_attrs=("category",)))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return R.top_products_per_category(layers.fact, layers.dim_product)


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return R.customer_report(layers.fact, layers.dim_customers, _as_of(layers))


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return R.product_report(layers.fact, layers.dim_product)


def running_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.running_sales_by_month(Layers(spark, source_dir).fact)


def yearly_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return R.yearly_product_performance(layers.fact, layers.dim_product)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return R.customer_segments(R.customer_report(layers.fact, layers.dim_customers, _as_of(layers)))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.cohort_retention(Layers(spark, source_dir).fact)


def basket_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.basket_pairs(Layers(spark, source_dir).fact)


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.shipping_lead_times(Layers(spark, source_dir).sales)


def sales_by_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    fact = layers.fact_with(customer_attrs=("gender", "marital_status", "birthdate"))
    return R.sales_by_demographics(fact, _as_of(layers))


def customer_purchase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.purchase_intervals(Layers(spark, source_dir).fact)


def category_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.category_monthly_growth(Layers(spark, source_dir).fact_with(product_attrs=("category",)))


def monthly_distinct_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_distinct_customers(Layers(spark, source_dir).fact)


def order_value_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.order_value_percentiles(R.order_summary(Layers(spark, source_dir).fact))


def top_products_by_lines_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.heavy_hitters(Layers(spark, source_dir).bronze("crm_sales_details"), "sls_prd_key", k=20)


def customer_value_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return K.value_clusters(K.rfm_features(layers.sales, layers.customers, _as_of(layers)))
