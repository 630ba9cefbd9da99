"""Silver layer: cleansed, conformed copies of the six bronze tables.

Each table is one projection over its bronze input (products add one window), so the
cleansing runs as a single narrow stage per table with no Python in the data path. Every
silver row carries the load time of its run in ``dwh_create_date``. ``keep`` names extra input
columns carried along after a table's own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.dedupe import latest_per_key
from strata.operators.ordering import SortKey, desc
from strata.operators.versions import end_from_next_start, next_in_order
from strata.schemas import (
    AS_OF_DEFAULT,
    COUNTRY_ALIASES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
)


def _as_of_date(as_of: str) -> dt.date:
    return dt.datetime.fromisoformat(as_of).date()


def latest_customer_versions(customers: DataFrame) -> DataFrame:
    """Newest raw row per customer id (NULL ids are one group).

    Newest means the latest ``cst_create_date`` with NULL dates last; ties go to the
    smallest raw key, then names and codes, NULL first.
    """
    return latest_per_key(customers, ["cst_id"], [desc("cst_create_date", nulls_first=False)])


def silver_customers(customers: DataFrame, as_of: str = AS_OF_DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trims names and decodes marital status and gender; keeps every input row."""
    return customers.select(
        "cst_id",
        "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode_codes("cst_material_status", MARITAL_STATUS).alias("cst_material_status"),
        C.decode_codes("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
        C.load_timestamp(as_of).alias("dwh_create_date"),
        *keep,
    )


def silver_customers_deduped(customers: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The loaded silver customer table: newest row per id, then the customer rules."""
    return silver_customers(latest_customer_versions(customers), as_of)


def silver_products(products: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Splits category from product number, defaults cost, decodes line and derives
    validity: each version ends the day before the next version of the same raw key starts
    (versions ordered by raw start, NULL first, then id). The delivered end date is
    ignored. Validity is derived on the raw key, before the split."""
    with_next = next_in_order(
        products, "prd_key", [SortKey("prd_start_dt"), SortKey("prd_id")], "prd_start_dt", "_next_start"
    )
    return with_next.select(
        "prd_id",
        C.category_of_key("prd_key").alias("cat_id"),
        C.number_of_key("prd_key").alias("prd_key"),
        "prd_nm",
        C.fill_default("prd_cost", 0).cast("int").alias("prd_cost"),
        C.decode_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        end_from_next_start("_next_start").alias("prd_end_dt"),
        C.load_timestamp(as_of).alias("dwh_create_date"),
    )


def silver_sales(sales: DataFrame, as_of: str = AS_OF_DEFAULT, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decodes the three integer dates and repairs amount and price from the raw values.

    Both repairs are evaluated in one projection, so each reads the raw inputs. With
    ``strict`` an eight-digit date naming no real day fails the load instead of becoming
    NULL.
    """
    return sales.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        C.decode_int_date("sls_order_dt", strict).alias("sls_order_dt"),
        C.decode_int_date("sls_ship_dt", strict).alias("sls_ship_dt"),
        C.decode_int_date("sls_due_dt", strict).alias("sls_due_dt"),
        C.repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        C.repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        C.load_timestamp(as_of).alias("dwh_create_date"),
        *keep,
    )


def silver_demographics(demographics: DataFrame, as_of: str = AS_OF_DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conforms the id to the CRM key, drops future birth dates, standardizes gender."""
    return demographics.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_after("bdate", _as_of_date(as_of)).alias("bdate"),
        C.decode_codes("gen", ERP_GENDER).alias("gen"),
        C.load_timestamp(as_of).alias("dwh_create_date"),
        *keep,
    )


def silver_locations(locations: DataFrame, as_of: str = AS_OF_DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Removes hyphens from the id and standardizes country names."""
    return locations.select(
        C.remove_separator("cid", "-").alias("cid"),
        C.standardize_values("cntry", COUNTRY_ALIASES).alias("cntry"),
        C.load_timestamp(as_of).alias("dwh_create_date"),
        *keep,
    )


def silver_categories(categories: DataFrame, as_of: str = AS_OF_DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Copies the category list unchanged, adding the load time."""
    return categories.select(
        "id", "cat", "subcat", "maintenance", C.load_timestamp(as_of).alias("dwh_create_date"), *keep
    )


# Builders of each silver table from its bronze input, by table name.
SILVER_BUILDERS = {
    "crm_cust_info": silver_customers_deduped,
    "crm_prod_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_loc_a101": silver_locations,
    "erp_cust_az12": silver_demographics,
    "erp_px_cat_g1v2": silver_categories,
}


# Reference SQL (DuckDB dialect) stating what each silver table holds; tests compare the
# Spark plans with it. Each statement reads the bronze tables registered under their names.
_LOAD_TS = "TIMESTAMP '2025-01-01 00:00:00'"

SILVER_CUSTOMERS_SELECT = f"""
SELECT cst_id::BIGINT AS cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
            ELSE 'n/a' END AS cst_material_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'n/a' END AS cst_gndr,
       cst_create_date,
       {_LOAD_TS} AS dwh_create_date
"""

LATEST_CUSTOMER_VERSIONS_SQL = """
SELECT cst_id::BIGINT AS cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status,
       cst_gndr, cst_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
               cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
               cst_material_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info)
WHERE rn = 1
"""

SILVER_CUSTOMERS_SQL = SILVER_CUSTOMERS_SELECT + "FROM crm_cust_info"

SILVER_CUSTOMERS_DEDUPED_SQL = (
    SILVER_CUSTOMERS_SELECT + "FROM (" + LATEST_CUSTOMER_VERSIONS_SQL + ") AS latest"
)

SILVER_PRODUCTS_SQL = f"""
SELECT prd_id::BIGINT AS prd_id,
       replace(substring(raw_key, 1, 5), '-', '_') AS cat_id,
       substring(raw_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0)::INT AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(next_start AS DATE) - 1 AS prd_end_dt,
       {_LOAD_TS} AS dwh_create_date
FROM (
  SELECT prd_key AS raw_key, prd_id, prd_nm, prd_cost, prd_line, prd_start_dt,
         lead(prd_start_dt) OVER (PARTITION BY prd_key
                                  ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST)
           AS next_start
  FROM crm_prod_info)
"""


def _int_date_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} > 0 AND length(CAST({c} AS VARCHAR)) = 8 "
        f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id::BIGINT AS sls_cust_id,
       {_int_date_sql('sls_order_dt')} AS sls_order_dt,
       {_int_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {_int_date_sql('sls_due_dt')} AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR sls_sales::BIGINT <> sls_quantity::BIGINT * abs(sls_price::BIGINT)
            THEN (sls_quantity::BIGINT * abs(sls_price::BIGINT))::INT
            ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN (sls_sales::BIGINT // nullif(sls_quantity::BIGINT, 0))::INT
            ELSE sls_price END AS sls_price,
       {_LOAD_TS} AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
       CASE upper(trim(gen, ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
            WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS gen,
       {_LOAD_TS} AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS cntry,
       {_LOAD_TS} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance, {_LOAD_TS} AS dwh_create_date FROM erp_px_cat_g1v2
"""
