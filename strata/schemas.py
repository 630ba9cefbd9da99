"""Fixed schemas of the warehouse layers and the code mappings of the cleansing rules.

Schemas are applied, never inferred. Bronze tables hold the source extracts as delivered;
silver tables hold the cleansed rows plus a load timestamp; gold holds the star schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

AS_OF_DEFAULT = "2025-01-01 00:00:00"

# Longest text a source column may hold.
MAX_TEXT_LENGTH = 50

SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prod_info",
    "crm_sales_details",
    "erp_loc_a101",
    "erp_cust_az12",
    "erp_px_cat_g1v2",
)


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """A nullable struct from "name TYPE, ..." (the few column types the warehouse uses)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


BRONZE = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_material_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prod_info": _schema(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_loc_a101": _schema("cid STRING, cntry STRING"),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING"),
    "erp_px_cat_g1v2": _schema("id STRING, cat STRING, subcat STRING, maintenance STRING"),
}

SILVER = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_material_status STRING, cst_gndr STRING, cst_create_date DATE, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_prod_info": _schema(
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
        "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
        "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "erp_loc_a101": _schema("cid STRING, cntry STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_px_cat_g1v2": _schema(
        "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ"
    ),
}

GOLD = {
    "dim_customers": _schema(
        "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
        "last_name STRING, country STRING, marital_status STRING, gender STRING, "
        "create_date DATE, birthdate DATE"
    ),
    "dim_product": _schema(
        "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
        "category_id STRING, category STRING, subcategory STRING, maintenance STRING, cost INT, "
        "product_line STRING, prd_start_dt DATE, prd_end_dt DATE"
    ),
    "fact_sales": _schema(
        "order_number STRING, product_key BIGINT, customer_key BIGINT, product_number STRING, "
        "customer_id BIGINT, order_date DATE, shipping_date DATE, due_date DATE, "
        "sales_amount INT, quantity INT, price INT"
    ),
}

# Extract file base names and the bronze table each one feeds.
EXTRACT_FILES = {
    "cust_info.csv": "crm_cust_info",
    "prd_info.csv": "crm_prod_info",
    "sales_details.csv": "crm_sales_details",
    "LOC_A101.csv": "erp_loc_a101",
    "CUST_AZ12.csv": "erp_cust_az12",
    "PX_CAT_G1V2.csv": "erp_px_cat_g1v2",
}

# Code mappings of the cleansing rules: code (trimmed, upper-cased) -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country aliases; values not listed pass through trimmed.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

MISSING_LABEL = "n/a"
