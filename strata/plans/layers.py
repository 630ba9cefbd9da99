"""The silver and gold tables of one run over a folder of source tables, built lazily.

Reports and checks share one ``Layers`` so a run plans each table once; the dimensions are
materialized on first use, so their surrogate keys are computed once per run and the fact
always takes its keys from the dimensions of the same run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, silver
from strata.schemas import AS_OF_DEFAULT
from strata.sources.tables import Sources


class Layers:
    def __init__(self, spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT, dedupe: bool = True):
        self.spark = spark
        self.sources = Sources(spark, source_dir)
        self.as_of = as_of
        self.dedupe = dedupe

    def bronze(self, name: str) -> DataFrame:
        return self.sources[name]

    # Silver
    @cached_property
    def customers(self) -> DataFrame:
        raw = self.bronze("crm_cust_info")
        if self.dedupe:
            return silver.silver_customers_deduped(raw, self.as_of)
        return silver.silver_customers(raw, self.as_of)

    @cached_property
    def products(self) -> DataFrame:
        return silver.silver_products(self.bronze("crm_prod_info"), self.as_of)

    @cached_property
    def sales(self) -> DataFrame:
        return silver.silver_sales(self.bronze("crm_sales_details"), self.as_of)

    @cached_property
    def demographics(self) -> DataFrame:
        return silver.silver_demographics(self.bronze("erp_cust_az12"), self.as_of)

    @cached_property
    def locations(self) -> DataFrame:
        return silver.silver_locations(self.bronze("erp_loc_a101"), self.as_of)

    @cached_property
    def categories(self) -> DataFrame:
        return silver.silver_categories(self.bronze("erp_px_cat_g1v2"), self.as_of)

    # Gold
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers, self.demographics, self.locations)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.products, self.categories)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_sales(self.sales, self.dim_product, self.dim_customers)

    def fact_with(self, product_attrs=(), customer_attrs=()) -> DataFrame:
        """The fact with dimension attributes carried along in the key lookups."""
        return gold.fact_sales(
            self.sales, self.dim_product, self.dim_customers, tuple(product_attrs), tuple(customer_attrs)
        )
