"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions are integrated from silver with left joins on conformed keys and numbered with
distributed surrogate keys (materialized once, so every reader of a dimension sees the same
keys). The fact looks up both surrogate keys by natural key; a sale keeps its row when a
key is unknown and takes the current product version whatever its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import conform_key, prefer_source
from strata.operators.joins import broadcast_if_small
from strata.operators.keys import assign_surrogate_keys
from strata.operators.ordering import asc
from strata.operators.skew import lookup_join
from strata.plans import silver as S

# The product lookup holds a key and a few short attributes, some 100 bytes a row.
BROADCAST_PRODUCTS = 2_000_000


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers with ERP birth date, gender fallback and country, before numbering.

    Unmatched customers stay; ERP-only ids are dropped; a key matching several ERP rows
    yields one row per combination.
    """
    c = customers.withColumn("_k", conform_key("cst_key"))
    d = demographics.select(conform_key("cid").alias("_dk"), "bdate", "gen")
    loc = locations.select(conform_key("cid").alias("_lk"), "cntry")
    joined = c.join(d, c["_k"] == d["_dk"], "left").join(loc, c["_k"] == loc["_lk"], "left")
    return joined.select(
        F.col("cst_id").cast("bigint").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_material_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("cst_create_date").alias("create_date"),
        F.col("bdate").alias("birthdate"),
    )


CUSTOMER_KEY_ORDER = [asc("customer_id"), asc("customer_number"), asc("country"), asc("birthdate"), asc("gender")]


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension numbered by customer id (NULL first), then number, country,
    birth date and gender."""
    rows = customer_rows(customers, demographics, locations)
    return assign_surrogate_keys(rows, CUSTOMER_KEY_ORDER, "customer_key")


def product_rows(products: DataFrame, categories: DataFrame, current_only: bool = True) -> DataFrame:
    """Product versions with category attributes, before numbering.

    Categories join on conformed id; a repeated id yields one row per match. The category
    list is broadcast only after a check of its row count.
    """
    p = products.where(F.col("prd_end_dt").isNull()) if current_only else products
    p = p.withColumn("_ck", conform_key("cat_id"))
    cats = broadcast_if_small(
        categories.select(conform_key("id").alias("_ik"), "cat", "subcat", "maintenance")
    )
    return p.join(cats, p["_ck"] == cats["_ik"], "left").drop("_ck", "_ik")


PRODUCT_KEY_ORDER = [
    asc("prd_start_dt"),
    asc("product_number"),
    asc("product_id"),
    asc("category"),
    asc("subcategory"),
    asc("maintenance"),
]


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension over current versions, numbered by start date then product number."""
    rows = product_rows(products, categories).select(
        F.col("prd_id").cast("bigint").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        "prd_start_dt",
        "prd_end_dt",
    )
    return assign_surrogate_keys(rows, PRODUCT_KEY_ORDER, "product_key")


def with_attributes(fact: DataFrame, dim: DataFrame, key: str, attributes: tuple[str, ...]) -> DataFrame:
    """The fact with attributes of one dimension, looked up by surrogate key; rows without a key stay."""
    d = dim.select(F.col(key).alias("_dim_key"), *attributes)
    return lookup_join(fact, d, key, "_dim_key").drop("_dim_key")


FACT_COLUMNS = [
    "order_number",
    "product_key",
    "customer_key",
    "product_number",
    "customer_id",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
]


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    product_attrs: tuple[str, ...] = (),
    customer_attrs: tuple[str, ...] = (),
) -> DataFrame:
    """Sales fact: one row per silver sale and matching dimension rows.

    Product keys are looked up on the conformed product number, customer keys on the
    customer id. Unknown keys stay NULL; a natural key with several dimension rows
    multiplies the sale. ``product_attrs`` and ``customer_attrs`` carry dimension columns
    along in the same joins, which equals joining the fact back to the dimensions by
    surrogate key without a second pass over the fact.

    The sales side is never broadcast. A dimension is broadcast after a bounded row-count
    check; otherwise the lookup salts the hot products and customers (one product holds a
    tenth of all sales) so that no key is joined in a single task. Up to ``BROADCAST_PRODUCTS``
    products are broadcast, as that spares a shuffle of all sales.
    """
    # The salt draw is taken on the sales scan, where row order is fixed, and reused by both
    # lookups so a re-run task routes every row as before.
    s = sales.withColumn("_pk", conform_key("sls_prd_key")).withColumn("_r", F.rand(23))
    p = products.select(conform_key("product_number").alias("_dpk"), "product_key", *product_attrs)
    c = customers.select(F.col("customer_id").alias("_dcid"), "customer_key", *customer_attrs)
    with_products = lookup_join(s, p, "_pk", "_dpk", salt_from="_r", broadcast_rows=BROADCAST_PRODUCTS)
    joined = lookup_join(with_products, c, "sls_cust_id", "_dcid", keys_from=sales, salt_from="_r")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").cast("bigint").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *product_attrs,
        *customer_attrs,
    )


def sales_star_wide(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each fact row with its customer's country and gender and its product's category,
    subcategory and line; NULL attributes where a surrogate key is NULL."""
    wide = fact_sales(
        sales, products, customers, ("category", "subcategory", "product_line"), ("country", "gender")
    )
    return wide.select(
        "order_number", "order_date", "country", "gender", "category", "subcategory",
        "product_line", "sales_amount", "quantity",
    )


# Reference SQL (DuckDB dialect) for the gold tables, built from the silver statements.
def _silver_ctes() -> str:
    return (
        "WITH s_customers AS (" + S.SILVER_CUSTOMERS_DEDUPED_SQL + "),\n"
        "s_demographics AS (" + S.SILVER_DEMOGRAPHICS_SQL + "),\n"
        "s_locations AS (" + S.SILVER_LOCATIONS_SQL + "),\n"
        "s_products AS (" + S.SILVER_PRODUCTS_SQL + "),\n"
        "s_categories AS (" + S.SILVER_CATEGORIES_SQL + "),\n"
        "s_sales AS (" + S.SILVER_SALES_SQL + ")"
    )


_DIM_CUSTOMERS_BODY = """
d_customers AS (
  SELECT row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
                                     country ASC NULLS FIRST, birthdate ASC NULLS FIRST,
                                     gender ASC NULLS FIRST)::BIGINT AS customer_key, *
  FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_material_status AS marital_status,
           CASE WHEN c.cst_gndr IS NOT NULL AND c.cst_gndr <> 'n/a' THEN c.cst_gndr
                ELSE coalesce(d.gen, 'n/a') END AS gender,
           c.cst_create_date AS create_date, d.bdate AS birthdate
    FROM s_customers c
    LEFT JOIN s_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
    LEFT JOIN s_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))))
"""

_DIM_PRODUCT_BODY = """
d_product AS (
  SELECT row_number() OVER (ORDER BY prd_start_dt ASC NULLS FIRST, product_number ASC NULLS FIRST,
                                     product_id ASC NULLS FIRST, category ASC NULLS FIRST,
                                     subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST)::BIGINT
           AS product_key, *
  FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory, k.maintenance,
           p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt, p.prd_end_dt
    FROM s_products p
    LEFT JOIN s_categories k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' '))
    WHERE p.prd_end_dt IS NULL))
"""

_FACT_BODY = """
f_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_prd_key AS product_number, s.sls_cust_id AS customer_id,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price,
         p.category, p.subcategory, p.product_line, p.product_name, p.product_number AS dim_product_number,
         c.country, c.gender, c.marital_status, c.birthdate, c.customer_number,
         c.first_name, c.last_name
  FROM s_sales s
  LEFT JOIN d_product p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  LEFT JOIN d_customers c ON s.sls_cust_id = c.customer_id)
"""

# Every CTE of the star: silver tables, both dimensions and a wide fact (``f_sales``) that
# carries dimension attributes; report statements select from it.
STAR_CTES = _silver_ctes() + ",\n" + _DIM_CUSTOMERS_BODY + ",\n" + _DIM_PRODUCT_BODY + ",\n" + _FACT_BODY

DIM_CUSTOMERS_SQL = STAR_CTES + "\nSELECT * FROM d_customers"
DIM_PRODUCT_SQL = STAR_CTES + "\nSELECT * FROM d_product"
FACT_SALES_SQL = STAR_CTES + (
    "\nSELECT order_number, product_key, customer_key, product_number, customer_id, order_date,"
    " shipping_date, due_date, sales_amount, quantity, price FROM f_sales"
)
SALES_STAR_WIDE_SQL = STAR_CTES + (
    "\nSELECT order_number, order_date, country, gender, category, subcategory, product_line,"
    " sales_amount, quantity FROM f_sales"
)
