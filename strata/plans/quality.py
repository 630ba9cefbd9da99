"""Data-quality checks and profiles.

Checks return the offending rows (empty means pass); profiles return distinct values with
counts. All of them are scans with filters and grouped counts, so they combine partially on
the map side: a hot key reaches the shuffle as one partial count per task. Comparisons with
NULL are not findings unless a rule names NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.functions.cleanse import conform_key
from strata.operators.joins import anti_join, broadcast_if_small
from strata.operators.skew import lookup_join
from strata.plans.gold import STAR_CTES
from strata.schemas import (
    COUNTRY_ALIASES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    MAX_TEXT_LENGTH,
    PRODUCT_LINE,
)
from strata.session import materialize_table


# The rules of the row-wise checks, each as a condition that a finding meets.
def untrimmed(value: str) -> Column:
    """Leading or trailing spaces; NULL is never a finding."""
    return F.col(value) != F.trim(value)


def unusable_cost() -> Column:
    return (F.col("prd_cost") < 0) | F.col("prd_cost").isNull()


def ends_before_start() -> Column:
    return F.col("prd_end_dt") < F.col("prd_start_dt")


def unusable_int_date(value: str, lo: int = 19000101, hi: int = 20500101) -> Column:
    v = F.col(value)
    return v.isNotNull() & ((v <= 0) | (F.length(v.cast("string")) != 8) | (v < lo) | (v > hi))


def inconsistent_measures() -> Column:
    """The product is widened so that it cannot overflow."""
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return (
        a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
        | (a.cast("bigint") != q.cast("bigint") * p.cast("bigint"))
    )


def ordered_late(ordered: Column, shipped: Column, due: Column) -> Column:
    return (ordered > shipped) | (ordered > due)


def key_counts(df: DataFrame, key: str, include_null: bool = True) -> DataFrame:
    """Keys that repeat, or are NULL, with their row counts (NULL keys form one group)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    cond = F.col("row_count") > 1
    if include_null:
        cond = cond | F.col(key).isNull()
    return counts.where(cond)


def long_values(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, value) for each listed text column, one row per input row."""
    stacked = df.unpivot([], columns, "column_name", "value")
    return stacked.select(F.lit(table).alias("table_name"), "column_name", "value")


def untrimmed_text(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Distinct text values with leading or trailing spaces, with row counts.

    Only spaces count; NULL is never a finding. Each table is scanned once for all of its
    checked columns.
    """
    parts = [
        long_values(df.select(*cols), name, cols).where(untrimmed("value"))
        for name, (df, cols) in tables.items()
    ]
    found = reduce(DataFrame.unionByName, parts)
    return found.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def overlong_text(tables: dict[str, DataFrame], limit: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Distinct text values longer than ``limit`` characters (code points), with counts."""
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        parts.append(
            long_values(df.select(*cols), name, cols).where(F.char_length("value") > limit)
        )
    found = reduce(DataFrame.unionByName, parts)
    return found.groupBy("table_name", "column_name", "value").agg(
        F.char_length("value").alias("char_length"), F.count(F.lit(1)).alias("row_count")
    ).select("table_name", "column_name", "value", F.col("char_length").cast("int"), "row_count")


def domain_profile(columns: dict[str, DataFrame]) -> DataFrame:
    """Distinct raw values (binary, NULL one value) with counts for each named column."""
    parts = [
        df.select(F.lit(name).alias("column_name"), F.col(name).alias("value"))
        for name, df in columns.items()
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def negative_cost(products: DataFrame) -> DataFrame:
    """Raw product versions whose cost is negative or missing; zero passes."""
    return products.where(unusable_cost()).select(
        "prd_id", "prd_cost"
    )


def product_date_order(products: DataFrame) -> DataFrame:
    """Raw product versions whose delivered end lies before their start."""
    return products.where(ends_before_start())


SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def _int_dates(sales: DataFrame) -> DataFrame:
    return sales.select(*SALES_DATE_COLUMNS).unpivot([], SALES_DATE_COLUMNS, "column_name", "value")


def int_date_check(sales: DataFrame, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Integer dates that cannot be in-range ``yyyyMMdd`` values, with counts; 0 shows as NULL."""
    found = _int_dates(sales).where(unusable_int_date("value", lo, hi))
    return found.groupBy("column_name", F.nullif(F.col("value"), F.lit(0)).alias("value")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def impossible_dates(sales: DataFrame) -> DataFrame:
    """Eight-digit dates that pass the length guard but name no real day, with counts."""
    found = _int_dates(sales).where(C.impossible_int_date("value"))
    return found.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def measure_check(sales: DataFrame) -> DataFrame:
    """Distinct raw (amount, quantity, price) that break amount = quantity x price or hold
    a missing, zero or negative value."""
    return sales.where(inconsistent_measures()).select("sls_sales", "sls_quantity", "sls_price").distinct()


def repair_preview(sales: DataFrame) -> DataFrame:
    """Distinct raw measure triples beside the repaired amount and price."""
    triples = sales.select("sls_sales", "sls_quantity", "sls_price").distinct()
    return triples.select(
        "sls_sales", "sls_quantity", "sls_price",
        C.repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("new_sales"),
        C.repaired_price("sls_sales", "sls_quantity", "sls_price").alias("new_price"),
    )


def date_order(sales: DataFrame) -> DataFrame:
    """Cleansed sales ordered after they were shipped or due."""
    return sales.where(ordered_late(*map(F.col, SALES_DATE_COLUMNS))).select(
        "sls_ord_num", "sls_prd_key", *SALES_DATE_COLUMNS
    )


def product_orphans(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Cleansed sales whose non-NULL product number matches no cleansed product version."""
    return anti_join(sales, products, "sls_prd_key", "prd_key").select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id"
    )


def gender_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender, resolved gender) combinations."""
    c = customers.select(conform_key("cst_key").alias("_k"), "cst_gndr")
    d = demographics.select(conform_key("cid").alias("_dk"), "gen")
    joined = c.join(d, c["_k"] == d["_dk"], "left")
    return joined.select(
        F.col("cst_gndr").alias("crm_gender"),
        F.col("gen").alias("erp_gender"),
        C.prefer_source("cst_gndr", "gen").alias("resolved_gender"),
    ).distinct()


def category_fanout(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product numbers that appear more than once after attaching categories."""
    cur = products.where(F.col("prd_end_dt").isNull()).select("prd_key", conform_key("cat_id").alias("_ck"))
    cats = broadcast_if_small(categories.select(conform_key("id").alias("_ik")))
    joined = cur.join(cats, cur["_ck"] == cats["_ik"], "left")
    return key_counts(joined, "prd_key", include_null=False)


def star_orphans(fact: DataFrame) -> DataFrame:
    """Fact rows with no product or no customer dimension row, one row per missing key, in one pass over the fact."""
    missing = F.array_compact(F.array(*(F.when(F.col(f"{d}_key").isNull(), d) for d in ("product", "customer"))))
    return fact.select(F.explode(missing).alias("dimension"), "order_number", "product_number", "customer_id")


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once (NULL equal to NULL), with their counts.

    Few rows repeat. Counting whole rows would hold nearly all rows of a task in memory, so their
    hashes are counted first and only rows whose hash repeats are compared.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    hashes = hashed.groupBy(F.col("_hash").alias("_repeated")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = materialize_table(hashes.where(F.col("_n") > 1).select("_repeated"))
    rows = lookup_join(hashed, repeated, "_hash", "_repeated", how="left_semi")
    return rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def code_mapping(columns: list[tuple[str, DataFrame, object]]) -> DataFrame:
    """Each distinct raw coded value beside the label its cleansing rule gives, with counts.

    ``columns`` lists (column name, table, rule) where the rule maps a Column to a Column.
    """
    parts = []
    for name, df, rule in columns:
        counts = df.groupBy(F.col(name).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counts.select(
                F.lit(name).alias("column_name"), "raw_value",
                rule(F.col("raw_value")).alias("mapped_value"), "row_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


CODE_RULES = {
    "cst_material_status": lambda c: C.decode_codes(c, MARITAL_STATUS),
    "cst_gndr": lambda c: C.decode_codes(c, CRM_GENDER),
    "prd_line": lambda c: C.decode_codes(c, PRODUCT_LINE),
    "gen": lambda c: C.decode_codes(c, ERP_GENDER),
    "cntry": lambda c: C.standardize_values(c, COUNTRY_ALIASES),
}


def source_coverage(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Per loaded customer, the number of ERP demographic and location rows matching its key.

    ERP rows are counted per conformed key before the join, so the join sees one row per
    key on the ERP side and never multiplies customers.
    """
    d = demographics.groupBy(conform_key("cid").alias("_dk")).agg(F.count(F.lit(1)).alias("demographic_rows"))
    loc = locations.groupBy(conform_key("cid").alias("_lk")).agg(F.count(F.lit(1)).alias("location_rows"))
    c = customers.select("cst_id", "cst_key", conform_key("cst_key").alias("_k"))
    joined = c.join(d, c["_k"] == d["_dk"], "left").join(loc, c["_k"] == loc["_lk"], "left")
    return joined.select(
        "cst_id", "cst_key",
        F.coalesce("demographic_rows", F.lit(0)).alias("demographic_rows"),
        F.coalesce("location_rows", F.lit(0)).alias("location_rows"),
    )


def erp_only(customers: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """ERP ids (per source) that match no customer key, with their row counts."""
    parts = [
        anti_join(df.select("cid"), customers, "cid", "cst_key").select(F.lit(name).alias("source"), "cid")
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("source", "cid").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def unreferenced(dim: DataFrame, fact: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Dimension rows whose surrogate key occurs in no fact row."""
    used = fact.select(key).where(F.col(key).isNotNull()).distinct()
    return dim.join(used, key, "left_anti").select(*cols)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table, every row counted."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) for each check, over the raw tables registered under their
# names; checks on silver or gold tables build them with the star's CTEs.

CUSTOMER_ID_CHECK_SQL = """
SELECT cst_id::BIGINT AS cst_id, count(*)::BIGINT AS row_count FROM crm_cust_info
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""

PRODUCT_ID_CHECK_SQL = """
SELECT prd_id::BIGINT AS prd_id, count(*)::BIGINT AS row_count FROM crm_prod_info
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

UNTRIMMED_TEXT_CHECK_SQL = """
SELECT table_name, column_name, value, count(*)::BIGINT AS row_count FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
  UNION ALL SELECT 'crm_prod_info', 'prd_nm', prd_nm FROM crm_prod_info
  UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM crm_sales_details
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2)
WHERE value <> trim(value, ' ')
GROUP BY ALL
"""

NEGATIVE_COST_CHECK_SQL = """
SELECT prd_id::BIGINT AS prd_id, prd_cost FROM crm_prod_info WHERE prd_cost < 0 OR prd_cost IS NULL
"""

DOMAIN_PROFILE_SQL = """
SELECT column_name, value, count(*)::BIGINT AS row_count FROM (
  SELECT 'prd_line' AS column_name, prd_line AS value FROM crm_prod_info
  UNION ALL SELECT 'cntry', cntry FROM erp_loc_a101
  UNION ALL SELECT 'maintenance', maintenance FROM erp_px_cat_g1v2)
GROUP BY ALL
"""

PRODUCT_DATE_ORDER_CHECK_SQL = """
SELECT prd_id::BIGINT AS prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM crm_prod_info WHERE prd_end_dt < prd_start_dt
"""

_INT_DATES = """
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
"""

SALES_INT_DATE_CHECK_SQL = f"""
SELECT column_name, nullif(value, 0) AS value, count(*)::BIGINT AS row_count FROM ({_INT_DATES})
WHERE value IS NOT NULL AND (value <= 0 OR length(CAST(value AS VARCHAR)) <> 8
                             OR value < 19000101 OR value > 20500101)
GROUP BY ALL
"""

IMPOSSIBLE_SALES_DATES_SQL = f"""
SELECT column_name, value, count(*)::BIGINT AS row_count FROM ({_INT_DATES})
WHERE value > 0 AND length(CAST(value AS VARCHAR)) = 8
  AND try_strptime(CAST(value AS VARCHAR), '%Y%m%d') IS NULL
GROUP BY ALL
"""

SALES_MEASURE_CHECK_SQL = """
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM crm_sales_details
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR sls_sales::BIGINT <> sls_quantity::BIGINT * sls_price::BIGINT
"""

MEASURE_REPAIR_PREVIEW_SQL = """
SELECT sls_sales, sls_quantity, sls_price,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR sls_sales::BIGINT <> sls_quantity::BIGINT * abs(sls_price::BIGINT)
            THEN (sls_quantity::BIGINT * abs(sls_price::BIGINT))::INT ELSE sls_sales END AS new_sales,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN (sls_sales::BIGINT // nullif(sls_quantity::BIGINT, 0))::INT ELSE sls_price END AS new_price
FROM (SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM crm_sales_details)
"""

SALES_DATE_ORDER_CHECK_SQL = STAR_CTES + """
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM s_sales
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

SALES_PRODUCT_ORPHANS_SQL = STAR_CTES + """
SELECT sls_ord_num, sls_prd_key, sls_cust_id FROM s_sales s
WHERE sls_prd_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM s_products p WHERE upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
"""

GENDER_SOURCE_CONFLICTS_SQL = STAR_CTES + """
SELECT DISTINCT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       CASE WHEN c.cst_gndr IS NOT NULL AND c.cst_gndr <> 'n/a' THEN c.cst_gndr
            ELSE coalesce(d.gen, 'n/a') END AS resolved_gender
FROM s_customers c
LEFT JOIN s_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
"""

CATEGORY_JOIN_FANOUT_SQL = STAR_CTES + """
SELECT p.prd_key, count(*)::BIGINT AS row_count
FROM s_products p
LEFT JOIN s_categories k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' '))
WHERE p.prd_end_dt IS NULL
GROUP BY p.prd_key HAVING count(*) > 1
"""

STAR_ORPHANS_SQL = STAR_CTES + """
SELECT 'product' AS dimension, order_number, product_number, customer_id FROM f_sales WHERE product_key IS NULL
UNION ALL
SELECT 'customer', order_number, product_number, customer_id FROM f_sales WHERE customer_key IS NULL
"""


def _overlong_sql() -> str:
    from strata.schemas import BRONZE

    parts = []
    for table, schema in BRONZE.items():
        for f in schema.fields:
            if f.dataType.typeName() == "string":
                parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {f.name} AS value FROM {table}")
    return (
        "SELECT table_name, column_name, value, length(value)::INT AS char_length, count(*)::BIGINT AS row_count FROM (\n"
        + "\nUNION ALL ".join(parts)
        + f")\nWHERE length(value) > {MAX_TEXT_LENGTH}\nGROUP BY ALL"
    )


OVERLONG_TEXT_CHECK_SQL = _overlong_sql()

DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id::BIGINT AS sls_cust_id, sls_order_dt, sls_ship_dt,
       sls_due_dt, sls_sales, sls_quantity, sls_price, count(*)::BIGINT AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""

CODE_VALUE_MAPPING_SQL = """
SELECT 'cst_material_status' AS column_name, cst_material_status AS raw_value,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS mapped_value,
       count(*)::BIGINT AS row_count FROM crm_cust_info GROUP BY ALL
UNION ALL
SELECT 'cst_gndr', cst_gndr,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END,
       count(*)::BIGINT FROM crm_cust_info GROUP BY ALL
UNION ALL
SELECT 'prd_line', prd_line,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END,
       count(*)::BIGINT FROM crm_prod_info GROUP BY ALL
UNION ALL
SELECT 'gen', gen,
       CASE upper(trim(gen, ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
            WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END,
       count(*)::BIGINT FROM erp_cust_az12 GROUP BY ALL
UNION ALL
SELECT 'cntry', cntry,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END,
       count(*)::BIGINT FROM erp_loc_a101 GROUP BY ALL
"""

CUSTOMER_SOURCE_COVERAGE_SQL = STAR_CTES + """
SELECT c.cst_id, c.cst_key,
       (SELECT count(*) FROM s_demographics d WHERE upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))::BIGINT AS demographic_rows,
       (SELECT count(*) FROM s_locations l WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))::BIGINT AS location_rows
FROM s_customers c
"""

ERP_ONLY_CUSTOMERS_SQL = STAR_CTES + """
SELECT source, cid, count(*)::BIGINT AS row_count FROM (
  SELECT 'demographics' AS source, cid FROM s_demographics
  UNION ALL SELECT 'locations', cid FROM s_locations) e
WHERE cid IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM s_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(e.cid, ' ')))
GROUP BY ALL
"""

PRODUCTS_NEVER_SOLD_SQL = STAR_CTES + """
SELECT product_key, product_number, product_name, category FROM d_product
WHERE product_key NOT IN (SELECT product_key FROM f_sales WHERE product_key IS NOT NULL)
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = STAR_CTES + """
SELECT customer_key, customer_id, customer_number, country FROM d_customers
WHERE customer_key NOT IN (SELECT customer_key FROM f_sales WHERE customer_key IS NOT NULL)
"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}"
    for t in (
        "crm_cust_info", "crm_prod_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
        "erp_px_cat_g1v2", "extract_lines",
    )
)
