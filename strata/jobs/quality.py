"""Data-quality checks and profiles as jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import quality as Q
from strata.plans import suite as S
from strata.plans.layers import Layers
from strata.schemas import SOURCE_TABLES
from strata.sources.warehouse import Warehouse, new_version


def customer_id_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customer ids that repeat or are missing, with row counts."""
    return Q.key_counts(Layers(spark, source_dir).bronze("crm_cust_info"), "cst_id")


def product_id_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product version ids that repeat or are missing, with row counts."""
    return Q.key_counts(Layers(spark, source_dir).bronze("crm_prod_info"), "prd_id")


def untrimmed_text_check(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Layers(spark, source_dir).bronze
    return Q.untrimmed_text({name: (b(name), columns) for name, columns in S.TRIMMED.items()})


def negative_cost_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.negative_cost(Layers(spark, source_dir).bronze("crm_prod_info"))


def domain_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Layers(spark, source_dir).bronze
    return Q.domain_profile({
        "prd_line": b("crm_prod_info"),
        "cntry": b("erp_loc_a101"),
        "maintenance": b("erp_px_cat_g1v2"),
    })


def product_date_order_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.product_date_order(Layers(spark, source_dir).bronze("crm_prod_info"))


def sales_int_date_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.int_date_check(Layers(spark, source_dir).bronze("crm_sales_details"))


def impossible_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.impossible_dates(Layers(spark, source_dir).bronze("crm_sales_details"))


def sales_measure_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.measure_check(Layers(spark, source_dir).bronze("crm_sales_details"))


def measure_repair_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.repair_preview(Layers(spark, source_dir).bronze("crm_sales_details"))


def sales_date_order_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.date_order(Layers(spark, source_dir).sales)


def sales_product_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return Q.product_orphans(layers.sales, layers.products)


def gender_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return Q.gender_conflicts(layers.customers, layers.demographics)


def category_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return Q.category_fanout(layers.products, layers.categories)


def star_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.star_orphans(Layers(spark, source_dir).fact)


def overlong_text_check(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Layers(spark, source_dir).bronze
    return Q.overlong_text({name: b(name) for name in SOURCE_TABLES})


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_rows(Layers(spark, source_dir).bronze("crm_sales_details"))


def code_value_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Layers(spark, source_dir).bronze
    tables = {
        "cst_material_status": "crm_cust_info",
        "cst_gndr": "crm_cust_info",
        "prd_line": "crm_prod_info",
        "gen": "erp_cust_az12",
        "cntry": "erp_loc_a101",
    }
    return Q.code_mapping([(c, b(t), Q.CODE_RULES[c]) for c, t in tables.items()])


def customer_source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return Q.source_coverage(layers.customers, layers.demographics, layers.locations)


def erp_only_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return Q.erp_only(layers.customers, {"demographics": layers.demographics, "locations": layers.locations})


def products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return Q.unreferenced(
        layers.dim_product, layers.fact, "product_key",
        ["product_key", "product_number", "product_name", "category"],
    )


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return Q.unreferenced(
        layers.dim_customers, layers.fact, "customer_key",
        ["customer_key", "customer_id", "customer_number", "country"],
    )


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    b = Layers(spark, source_dir).bronze
    return Q.row_counts({name: b(name) for name in (*SOURCE_TABLES, "extract_lines")})


def quality_suite(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, run_id: str | None = None) -> DataFrame:
    """Runs all checks, stores what they find as ``audit.quality_findings`` and returns the number of findings of each."""
    wh = warehouse or Warehouse(spark)
    version = wh.replace(S.findings(Layers(spark, source_dir)), "audit", "quality_findings", version=run_id or new_version())
    return S.summary(spark.read.parquet(version.path))
