"""Merging delivered changes into cleansed tables, and product version history.

Merges are expressed as a union of current and changed rows followed by one grouped
"latest wins" aggregation per key, which combines partially before the shuffle; no row is
updated in place, and applying the same changes twice yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import conform_key
from strata.operators.keys import assign_surrogate_keys
from strata.operators.ordering import asc
from strata.operators.skew import lookup_join
from strata.plans import silver
from strata.plans.gold import STAR_CTES, product_rows
from strata.schemas import AS_OF_DEFAULT, BRONZE
from strata.sources.extracts import EXTRACT_CTE_LIST, typed_rows_select


def upsert_customers(base: DataFrame, changes: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Customer table after applying changed rows: update existing ids, insert new ones.

    ``base`` is the loaded silver customer table; ``changes`` are typed extract rows
    (with ``file_name`` and ``line_no``). Changes with an id are cleansed by the customer
    rules; per id the change last in (file_name, line_no) order replaces the base row
    entirely. Base rows without a change, including the NULL-id row, stay.
    """
    cols = base.columns
    cleansed = silver.silver_customers(
        changes.where(F.col("cst_id").isNotNull()), as_of, keep=("file_name", "line_no")
    )
    changed = cleansed.select(
        *cols,
        F.struct(F.lit(1).alias("p"), F.col("file_name").alias("f"), F.col("line_no").alias("l")).alias("_pos"),
    )
    kept = base.select(
        *cols,
        F.struct(
            F.lit(0).alias("p"), F.lit(None).cast("string").alias("f"), F.lit(None).cast("bigint").alias("l")
        ).alias("_pos"),
    )
    payload = F.struct(*[c for c in cols if c != "cst_id"]).alias("_row")
    best = kept.unionByName(changed).groupBy("cst_id").agg(F.max(F.struct("_pos", payload)).alias("_best"))
    return best.select("cst_id", "_best._row.*").select(*cols)


CHANGE_COLUMNS = ["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr", "cst_create_date"]


def customer_change_log(base: DataFrame, changes: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """What the delivered customer changes do to the loaded customer table.

    Per changed id (the change last in file order wins, as in ``upsert_customers``):
    'insert' when the id is not loaded, 'update' when a cleansed column differs (NULL equal
    to NULL), else 'unchanged'; ``changed_columns`` names the differing columns in table
    order, comma-separated.
    """
    cleansed = silver.silver_customers(
        changes.where(F.col("cst_id").isNotNull()), as_of, keep=("file_name", "line_no")
    )
    latest = cleansed.groupBy("cst_id").agg(
        F.max(F.struct("file_name", "line_no", F.struct(*CHANGE_COLUMNS).alias("_row"))).alias("_c")
    ).select("cst_id", "_c.file_name", "_c.line_no", *[F.col(f"_c._row.{c}").alias(f"new_{c}") for c in CHANGE_COLUMNS])
    old = base.where(F.col("cst_id").isNotNull()).select(
        "cst_id", F.lit(True).alias("_loaded"), *[F.col(c).alias(f"old_{c}") for c in CHANGE_COLUMNS]
    )
    joined = latest.join(old, "cst_id", "left")
    differs = [F.when(~F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in CHANGE_COLUMNS]
    changed = F.concat_ws(",", *differs)
    kind = F.when(F.col("_loaded").isNull(), "insert").when(changed != "", "update").otherwise("unchanged")
    return joined.select(
        "cst_id", "file_name", "line_no", kind.alias("change_type"),
        F.when(F.col("_loaded").isNull(), F.lit("")).otherwise(changed).alias("changed_columns"),
    )


# Repeated raw versions tie on every named column but can differ in their derived end;
# the end date breaks that tie so numbering is deterministic.
VERSION_KEY_ORDER = [
    asc("product_number"), asc("valid_from"), asc("product_id"), asc("category"), asc("subcategory"), asc("valid_to"),
    asc("category_id"),
]


def product_version_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its validity and category attributes, numbered."""
    rows = product_rows(products, categories, current_only=False).select(
        F.col("prd_id").cast("bigint").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"),
    )
    return assign_surrogate_keys(rows, VERSION_KEY_ORDER, "version_key")


def sales_point_in_time(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each cleansed sale matched to the product version valid on its order date.

    The join is an equi-join on the conformed product number with the validity range as a
    further condition, so only the versions of the sale's own product are compared; hot
    products are salted when the versions are too many to broadcast. A sale without a
    match appears once with NULL version columns.
    """
    s = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", conform_key("sls_prd_key").alias("_k"))
    p = products.select("prd_id", "cat_id", "prd_start_dt", "prd_end_dt", conform_key("prd_key").alias("_pk"))

    def valid_on_order_date(f: DataFrame, d: DataFrame):
        return (d["prd_start_dt"] <= f["sls_order_dt"]) & (
            d["prd_end_dt"].isNull() | (d["prd_end_dt"] >= f["sls_order_dt"])
        )

    return lookup_join(s, p, "_k", "_pk", extra=valid_on_order_date).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", F.col("prd_id").cast("bigint"), "cat_id"
    )


def replace_by_key(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """A cleansed table after replacing all rows of each delivered key by its last delivered row.

    ``delivered`` has the columns of ``stored`` and the source line (file_name, line_no). Keys are
    compared ignoring case and trailing spaces; delivered rows without a key are ignored.
    """
    rows = delivered.where(F.col(key).isNotNull()).groupBy(conform_key(key).alias("_k")).agg(
        F.max(F.struct("file_name", "line_no", F.struct(*stored.columns).alias("_row"))).alias("_b")
    )
    kept = stored.withColumn("_k", conform_key(key)).join(rows.select("_k"), "_k", "left_anti")
    return kept.select(*stored.columns).unionByName(rows.select("_b._row.*"))


def merged_product_versions(base_raw: DataFrame, delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw product versions after a delivery, and the last delivered row of each id.

    A delivered version id replaces all loaded rows of that id.
    """
    raw_cols = BRONZE["crm_prod_info"].fieldNames()
    latest = (
        delivered.where(F.col("prd_id").isNotNull())
        .groupBy("prd_id")
        .agg(F.max(F.struct("file_name", "line_no", F.struct(*[c for c in raw_cols if c != "prd_id"]).alias("_row"))).alias("_b"))
        .select("prd_id", "_b._row.*")
        .select(*raw_cols)
    )
    kept = base_raw.join(latest.select("prd_id"), "prd_id", "left_anti").select(*raw_cols)
    return kept.unionByName(latest), latest


def merge_product_history(base_raw: DataFrame, delivered: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Type-2 product history after merging delivered versions.

    ``base_raw`` holds the raw product versions already loaded; ``delivered`` holds typed
    extract rows (with ``file_name`` and ``line_no``). A delivered version id replaces all
    loaded rows of that id (the last delivery in file order wins); new ids open new versions.
    Validity is then derived again over the merged versions, which closes each version that
    a newer one now follows. ``change`` says what the merge did to each version: 'opened'
    (new id), 'replaced' (delivered again), 'closed' (was current, now ends) or 'unchanged'.
    """
    merged, latest = merged_product_versions(base_raw, delivered)
    history = silver.silver_products(merged, as_of)
    before = silver.silver_products(base_raw, as_of).groupBy("prd_id").agg(
        F.max(F.col("prd_end_dt").isNull()).alias("_was_current")
    )
    delivered_ids = latest.select("prd_id", F.lit(True).alias("_delivered"))
    flagged = history.join(before, "prd_id", "left").join(delivered_ids, "prd_id", "left")
    change = (
        F.when(F.col("_was_current").isNull(), "opened")
        .when(F.col("_delivered"), "replaced")
        .when(F.col("_was_current") & F.col("prd_end_dt").isNotNull(), "closed")
        .otherwise("unchanged")
    )
    return flagged.select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt",
        F.col("prd_end_dt").isNull().alias("is_current"), change.alias("change"), "dwh_create_date",
    )


# Reference SQL (DuckDB dialect).
PRODUCT_VERSION_HISTORY_SQL = STAR_CTES + """
SELECT row_number() OVER (ORDER BY product_number NULLS FIRST, valid_from NULLS FIRST, product_id NULLS FIRST,
                                   category NULLS FIRST, subcategory NULLS FIRST,
                                   valid_to NULLS FIRST, category_id NULLS FIRST)::BIGINT AS version_key, *
FROM (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.cat_id AS category_id, k.cat AS category,
         k.subcat AS subcategory, p.prd_start_dt AS valid_from, p.prd_end_dt AS valid_to,
         p.prd_end_dt IS NULL AS is_current
  FROM s_products p LEFT JOIN s_categories k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' ')))
"""

FACT_SALES_POINT_IN_TIME_SQL = STAR_CTES + """
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_sales, p.prd_id, p.cat_id
FROM s_sales s LEFT JOIN s_products p
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
"""

CUSTOMER_UPSERT_FROM_EXTRACTS_SQL = STAR_CTES + ",\n" + EXTRACT_CTE_LIST + """,
changes_raw AS (""" + typed_rows_select("crm_cust_info") + """),
changes AS (
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
           AS cst_material_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
         cst_create_date, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date,
         row_number() OVER (PARTITION BY cst_id ORDER BY file_name DESC, line_no DESC) AS rn
  FROM changes_raw WHERE cst_id IS NOT NULL)
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr, cst_create_date, dwh_create_date
FROM changes WHERE rn = 1
UNION ALL
SELECT * FROM s_customers c WHERE c.cst_id IS NULL OR c.cst_id NOT IN (SELECT cst_id FROM changes)
"""

CUSTOMER_CHANGE_LOG_SQL = STAR_CTES + ",\n" + EXTRACT_CTE_LIST + """,
changes_raw AS (""" + typed_rows_select("crm_cust_info") + """),
ranked AS (
  SELECT file_name, line_no, cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
           AS cst_material_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
         cst_create_date,
         row_number() OVER (PARTITION BY cst_id ORDER BY file_name DESC, line_no DESC) AS rn
  FROM changes_raw WHERE cst_id IS NOT NULL)
SELECT n.cst_id, n.file_name, n.line_no,
       CASE WHEN o.cst_id IS NULL THEN 'insert'
            WHEN diff <> '' THEN 'update' ELSE 'unchanged' END AS change_type,
       CASE WHEN o.cst_id IS NULL THEN '' ELSE diff END AS changed_columns
FROM (SELECT * FROM ranked WHERE rn = 1) n
LEFT JOIN (SELECT * FROM s_customers WHERE cst_id IS NOT NULL) o USING (cst_id),
LATERAL (SELECT concat_ws(',',
    CASE WHEN n.cst_key IS DISTINCT FROM o.cst_key THEN 'cst_key' END,
    CASE WHEN n.cst_firstname IS DISTINCT FROM o.cst_firstname THEN 'cst_firstname' END,
    CASE WHEN n.cst_lastname IS DISTINCT FROM o.cst_lastname THEN 'cst_lastname' END,
    CASE WHEN n.cst_material_status IS DISTINCT FROM o.cst_material_status THEN 'cst_material_status' END,
    CASE WHEN n.cst_gndr IS DISTINCT FROM o.cst_gndr THEN 'cst_gndr' END,
    CASE WHEN n.cst_create_date IS DISTINCT FROM o.cst_create_date THEN 'cst_create_date' END) AS diff) d
"""
