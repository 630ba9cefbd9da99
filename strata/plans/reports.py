"""Business reports over the star schema.

Reports aggregate the fact first and attach dimension attributes afterwards (or carry them
along in the fact's key lookups), so joins see one row per key instead of one per sale.
Windows run only over aggregated rows whose group size is bounded by the calendar (months,
years, distinct days) or by the rows that remain after a partial top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.skew import lookup_join
from strata.plans.gold import BROADCAST_PRODUCTS, STAR_CTES
from strata.session import materialize_table


def _count() -> Column:
    return F.count(F.lit(1))


def month_start(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_index(c: str | Column) -> Column:
    """year * 12 + month, for whole-month differences."""
    v = F.col(c) if isinstance(c, str) else c
    return F.year(v) * 12 + F.month(v)


def whole_years(birth: str | Column, as_of: dt.date) -> Column:
    """Completed years from ``birth`` to ``as_of`` (NULL without a birth date)."""
    b = F.col(birth) if isinstance(birth, str) else birth
    not_yet = (F.month(b) > as_of.month) | ((F.month(b) == as_of.month) & (F.dayofmonth(b) > as_of.day))
    return (F.lit(as_of.year) - F.year(b) - F.when(not_yet, 1).otherwise(0)).cast("int")


def order_summary(fact: DataFrame) -> DataFrame:
    """One row per order number as stored: customer, first date, line count and totals."""
    return fact.groupBy("order_number").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        _count().alias("line_count"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
    )


def sales_by_month(fact: DataFrame) -> DataFrame:
    dated = fact.where(F.col("order_date").isNotNull())
    return dated.groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.countDistinct("customer_key").alias("total_customers"),
        F.countDistinct("order_number").alias("total_orders"),
    )


def sales_by_country(fact_with_country: DataFrame) -> DataFrame:
    return fact_with_country.groupBy("country").agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.countDistinct("customer_key").alias("total_customers"),
        F.countDistinct("order_number").alias("total_orders"),
    )


def sales_by_category(fact_with_category: DataFrame) -> DataFrame:
    return fact_with_category.groupBy("category", "subcategory").agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.countDistinct("product_key").alias("total_products"),
        F.countDistinct("order_number").alias("total_orders"),
    )


def category_share(fact_with_category: DataFrame) -> DataFrame:
    """Each category's share of total revenue; the total is taken over the per-category
    rows (one per category), not over the sales."""
    per = fact_with_category.groupBy("category").agg(F.sum("sales_amount").alias("total_sales"))
    total = F.sum("total_sales").over(Window.partitionBy())
    return per.select("category", "total_sales", (F.lit(100.0) * F.col("total_sales") / total).alias("share_pct"))


def top_products_per_category(fact: DataFrame, dim_product: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue within each category.

    Revenue is summed per product before the dimension join; the ranking filter lets Spark
    keep only the top ``k`` rows per category in each task before the shuffle.
    """
    per = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("total_sales"))
    )
    attrs = dim_product.select("product_key", "category", "product_number", "product_name")
    ranked = per.join(attrs, "product_key", "left")
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc(), F.col("product_key").asc())
    top = ranked.withColumn("sales_rank", F.row_number().over(w)).where(F.col("sales_rank") <= k)
    return top.select(
        "category", F.col("sales_rank").cast("int"), "product_key", "product_number", "product_name", "total_sales"
    )


def customer_report(fact: DataFrame, dim_customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer key of the fact: profile, order totals, dates, lifespan and recency."""
    per = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.countDistinct("order_number").alias("total_orders"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.countDistinct("product_key").alias("total_products"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    attrs = dim_customers.select(
        "customer_key",
        "customer_number",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        whole_years("birthdate", as_of).alias("age"),
    )
    joined = per.join(attrs, "customer_key", "left")
    as_of_month = as_of.year * 12 + as_of.month
    return joined.select(
        "customer_key", "customer_number", "customer_name", "age", "total_orders", "total_sales",
        "total_quantity", "total_products", "first_order_date", "last_order_date",
        (month_index("last_order_date") - month_index("first_order_date")).cast("int").alias("lifespan_months"),
        (F.lit(as_of_month) - month_index("last_order_date")).cast("int").alias("recency_months"),
        (F.col("total_sales") / F.col("total_orders")).cast("double").alias("avg_order_value"),
    )


def product_report(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    per = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.countDistinct("order_number").alias("total_orders"),
            F.countDistinct("customer_key").alias("total_customers"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.min("order_date").alias("first_sale_date"),
            F.max("order_date").alias("last_sale_date"),
        )
    )
    attrs = dim_product.select("product_key", "product_number", "product_name", "category")
    joined = per.join(attrs, "product_key", "left")
    q = F.col("total_quantity")
    return joined.select(
        "product_key", "product_number", "product_name", "category", "total_orders",
        "total_customers", "total_sales", "total_quantity", "first_sale_date", "last_sale_date",
        F.when(q.isNotNull() & (q != 0), F.col("total_sales") / q).cast("double").alias("avg_selling_price"),
    )


def running_sales_by_month(fact: DataFrame) -> DataFrame:
    """Monthly revenue with a running total across all months (one row per month, so the
    window's single ordered partition is bounded by the calendar)."""
    per = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(F.sum("sales_amount").alias("total_sales"))
    )
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("month_start", "total_sales", F.sum("total_sales").over(w).alias("running_total_sales"))


def yearly_product_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    per = (
        fact.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_key", F.year("order_date").alias("order_year"))
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("sales"))
    )
    by_product = Window.partitionBy("product_key")
    ordered = by_product.orderBy("order_year")
    prev_year = F.lag("order_year").over(ordered)
    prev_sales = F.lag("sales").over(ordered)
    out = per.select(
        "product_key",
        F.col("order_year").cast("int").alias("order_year"),
        "sales",
        F.avg("sales").over(by_product).alias("avg_sales"),
        F.when(prev_year == F.col("order_year") - 1, prev_sales).alias("prev_year_sales"),
    )
    names = dim_product.select("product_key", "product_name")
    return out.join(names, "product_key", "left").select(
        "product_key", "order_year", "product_name", "sales", "avg_sales", "prev_year_sales"
    )


def customer_segments(report: DataFrame, months: int = 12, threshold: int = 5000) -> DataFrame:
    life, spend = F.col("lifespan_months"), F.col("total_sales")
    segment = (
        F.when((life >= months) & (spend > threshold), "VIP")
        .when((life >= months) & (spend <= threshold), "Regular")
        .otherwise("New")
    )
    return report.groupBy(segment.alias("segment")).agg(
        _count().alias("customers"), F.sum("total_sales").alias("total_sales")
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by first-order month and how many are active in each later month.

    Customer-months are de-duplicated first (partially, per task), so a hot customer
    contributes one row per month it bought in.
    """
    active = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", month_start("order_date").alias("month"))
        .distinct()
    )
    first = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    tagged = active.join(first, "customer_key")
    since = (month_index("month") - month_index("cohort_month")).cast("int")
    counts = tagged.groupBy("cohort_month", since.alias("months_since")).agg(
        _count().alias("active_customers")
    )
    sizes = first.groupBy("cohort_month").agg(_count().alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers"
    )


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    shipped = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    late = F.col("sls_due_dt").isNotNull() & (F.col("sls_ship_dt") > F.col("sls_due_dt"))
    return shipped.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        _count().alias("lines"),
        F.avg(days).alias("avg_ship_days"),
        F.max(days).cast("int").alias("max_ship_days"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_lines"),
    )


AGE_BANDS = [(20, "under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49"), (60, "50-59"), (70, "60-69")]


def age_band(age: Column) -> Column:
    out = F.when(age.isNull(), "unknown")
    for upper, label in AGE_BANDS:
        out = out.when(age < upper, label)
    return out.otherwise("70+")


def sales_by_demographics(fact_with_people: DataFrame, as_of: dt.date) -> DataFrame:
    rows = fact_with_people.where(F.col("customer_key").isNotNull())
    band = age_band(whole_years("birthdate", as_of))
    return rows.groupBy("gender", "marital_status", band.alias("age_band")).agg(
        F.countDistinct("customer_key").alias("customers"), F.sum("sales_amount").alias("total_sales")
    )


def purchase_intervals(fact: DataFrame) -> DataFrame:
    """Per customer: distinct buying days and the mean and longest gap between them.

    Dates are de-duplicated per customer first, so the per-customer window holds at most
    one row per calendar day.
    """
    days = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", "order_date")
        .distinct()
    )
    w = Window.partitionBy("customer_key").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return gaps.groupBy("customer_key").agg(
        _count().alias("buying_days"),
        F.avg("gap").alias("avg_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def category_monthly_growth(fact_with_category: DataFrame) -> DataFrame:
    per = (
        fact_with_category.where(F.col("order_date").isNotNull())
        .groupBy("category", month_start("order_date").alias("month_start"))
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("sales"))
    )
    w = Window.partitionBy("category").orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev = F.when(prev_month == F.add_months("month_start", -1), F.lag("sales").over(w))
    out = per.select("category", "month_start", "sales", prev.alias("prev_month_sales"))
    p = F.col("prev_month_sales")
    growth = F.when(p.isNotNull() & (p != 0), F.lit(100.0) * (F.col("sales") - p) / p)
    return out.select("category", "month_start", "sales", "prev_month_sales", growth.alias("growth_pct"))


def basket_pairs(fact: DataFrame, min_orders: int = 3, block_size: int = 64) -> DataFrame:
    """Unordered pairs of different products found together in at least ``min_orders`` orders.

    Each order contributes its distinct non-NULL products once; these are stored, so that the fact
    is read once. Products in fewer than ``min_orders`` orders cannot be in a qualifying pair and are
    pruned first. Pairs are then counted by a blocked self-join: the products of an order are hashed
    into ``ceil(n / block_size)`` blocks and each pair of blocks is a separate join key, so the pairs
    of a very large order are spread over many tasks instead of one. A product goes to every pair
    with its block. Both sides of the join are the same rows, which are shuffled once. Every pair
    of an order is counted exactly once; counts combine partially per task.
    """
    items = materialize_table(
        fact.where(F.col("product_key").isNotNull() & F.col("order_number").isNotNull())
        .select("order_number", "product_key")
        .distinct()
    )
    frequent = (
        items.groupBy(F.col("product_key").alias("_frequent")).agg(_count().alias("_orders")).where(F.col("_orders") >= min_orders)
        .select("_frequent")
    )
    items = lookup_join(items, frequent, "product_key", "_frequent", how="left_semi", broadcast_rows=BROADCAST_PRODUCTS)
    sized = items.withColumn("_n", _count().over(Window.partitionBy("order_number"))).where(F.col("_n") >= 2)
    blocks = F.ceil(F.col("_n") / F.lit(block_size)).cast("int")
    block = F.pmod(F.xxhash64("product_key"), blocks).cast("int")
    dealt = sized.select(
        "order_number", "product_key", block.alias("_block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other")
    ).select(
        "order_number", "product_key", "_block",
        F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"),
    )
    a, b = dealt.alias("a"), dealt.alias("b")
    together = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("order_number", "_low", "_high")]
    # Products of one block also meet in its pairs with other blocks, where they do not count again.
    once = (F.col("a._block") != F.col("b._block")) | (F.col("a._low") == F.col("a._high"))
    pairs = a.join(b, [*together, once, F.col("a.product_key") < F.col("b.product_key")]).select(
        F.col("a.product_key").alias("product_a"), F.col("b.product_key").alias("product_b")
    )
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(_count().alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )


# Reference SQL (DuckDB dialect) for the exact reports, over the star's CTEs (``f_sales``
# carries the dimension attributes of each fact row).
_AGE = (
    "(2025 - year(birthdate) - CASE WHEN month(birthdate) > 1 OR (month(birthdate) = 1 AND day(birthdate) > 1)"
    " THEN 1 ELSE 0 END)"
)

ORDER_SUMMARY_SQL = STAR_CTES + """
SELECT order_number, min(customer_id) AS customer_id, min(order_date) AS order_date,
       count(*)::BIGINT AS line_count, sum(sales_amount)::BIGINT AS total_sales,
       sum(quantity)::BIGINT AS total_quantity
FROM f_sales GROUP BY order_number
"""

SALES_BY_MONTH_SQL = STAR_CTES + """
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT customer_key)::BIGINT AS total_customers,
       count(DISTINCT order_number)::BIGINT AS total_orders
FROM f_sales WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

SALES_BY_COUNTRY_SQL = STAR_CTES + """
SELECT country, sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT customer_key)::BIGINT AS total_customers,
       count(DISTINCT order_number)::BIGINT AS total_orders
FROM f_sales GROUP BY country
"""

SALES_BY_CATEGORY_SQL = STAR_CTES + """
SELECT category, subcategory, sum(sales_amount)::BIGINT AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT product_key)::BIGINT AS total_products,
       count(DISTINCT order_number)::BIGINT AS total_orders
FROM f_sales GROUP BY category, subcategory
"""

CATEGORY_SHARE_SQL = STAR_CTES + """
SELECT category, total_sales, 100.0 * total_sales / sum(total_sales) OVER () AS share_pct
FROM (SELECT category, sum(sales_amount)::BIGINT AS total_sales FROM f_sales GROUP BY category)
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = STAR_CTES + """
SELECT category, sales_rank::INT AS sales_rank, product_key, product_number, product_name, total_sales
FROM (
  SELECT p.category, p.product_key, p.product_number, p.product_name, s.total_sales,
         row_number() OVER (PARTITION BY p.category ORDER BY s.total_sales DESC, p.product_key) AS sales_rank
  FROM (SELECT product_key, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales FROM f_sales
        WHERE product_key IS NOT NULL GROUP BY product_key) s
  JOIN d_product p ON p.product_key = s.product_key)
WHERE sales_rank <= 5
"""

CUSTOMER_REPORT_SQL = STAR_CTES + f"""
, per AS (
  SELECT customer_key, count(DISTINCT order_number)::BIGINT AS total_orders,
         sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
         count(DISTINCT product_key)::BIGINT AS total_products,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM f_sales WHERE customer_key IS NOT NULL GROUP BY customer_key)
SELECT per.customer_key, c.customer_number, c.first_name || ' ' || c.last_name AS customer_name,
       {_AGE.replace('birthdate', 'c.birthdate')}::INT AS age,
       total_orders, total_sales, total_quantity, total_products, first_order_date, last_order_date,
       ((year(last_order_date) * 12 + month(last_order_date))
         - (year(first_order_date) * 12 + month(first_order_date)))::INT AS lifespan_months,
       (2025 * 12 + 1 - (year(last_order_date) * 12 + month(last_order_date)))::INT AS recency_months,
       total_sales / total_orders AS avg_order_value
FROM per LEFT JOIN d_customers c ON c.customer_key = per.customer_key
"""

PRODUCT_REPORT_SQL = STAR_CTES + """
SELECT s.product_key, p.product_number, p.product_name, p.category, total_orders, total_customers,
       total_sales, total_quantity, first_sale_date, last_sale_date,
       CASE WHEN total_quantity <> 0 THEN total_sales / total_quantity END AS avg_selling_price
FROM (
  SELECT product_key, count(DISTINCT order_number)::BIGINT AS total_orders,
         count(DISTINCT customer_key)::BIGINT AS total_customers,
         sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
         min(order_date) AS first_sale_date, max(order_date) AS last_sale_date
  FROM f_sales WHERE product_key IS NOT NULL GROUP BY product_key) s
LEFT JOIN d_product p ON p.product_key = s.product_key
"""

RUNNING_SALES_BY_MONTH_SQL = STAR_CTES + """
SELECT month_start, total_sales,
       sum(total_sales) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS running_total_sales
FROM (SELECT date_trunc('month', order_date)::DATE AS month_start, sum(sales_amount)::BIGINT AS total_sales
      FROM f_sales WHERE order_date IS NOT NULL GROUP BY 1)
"""

YEARLY_PRODUCT_PERFORMANCE_SQL = STAR_CTES + """
, per AS (
  SELECT product_key, year(order_date)::INT AS order_year, coalesce(sum(sales_amount), 0)::BIGINT AS sales
  FROM f_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT per.product_key, per.order_year, p.product_name, per.sales,
       avg(per.sales) OVER (PARTITION BY per.product_key) AS avg_sales, prev.sales AS prev_year_sales
FROM per
LEFT JOIN per prev ON prev.product_key = per.product_key AND prev.order_year = per.order_year - 1
LEFT JOIN d_product p ON p.product_key = per.product_key
"""

CUSTOMER_SEGMENTS_SQL = (
    "SELECT segment, count(*)::BIGINT AS customers, sum(total_sales)::BIGINT AS total_sales FROM (\n"
    "SELECT CASE WHEN lifespan_months >= 12 AND total_sales > 5000 THEN 'VIP'\n"
    "            WHEN lifespan_months >= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'New' END AS segment,\n"
    "       total_sales FROM (" + CUSTOMER_REPORT_SQL + ")) GROUP BY segment"
)

CUSTOMER_COHORT_RETENTION_SQL = STAR_CTES + """
, cm AS (SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS m FROM f_sales
         WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT customer_key, min(m) AS cohort_month FROM cm GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM first GROUP BY cohort_month)
SELECT f.cohort_month, ((year(cm.m) * 12 + month(cm.m)) - (year(f.cohort_month) * 12 + month(f.cohort_month)))::INT
         AS months_since, s.cohort_size, count(*)::BIGINT AS active_customers
FROM cm JOIN first f USING (customer_key) JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2, 3
"""

BASKET_PRODUCT_PAIRS_SQL = STAR_CTES + """
, items AS (SELECT DISTINCT order_number, product_key FROM f_sales WHERE product_key IS NOT NULL)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*)::BIGINT AS orders_together
FROM items a JOIN items b ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY 1, 2 HAVING count(*) >= 3
"""

SHIPPING_LEAD_TIMES_SQL = STAR_CTES + """
SELECT year(sls_order_dt)::INT AS order_year, count(*)::BIGINT AS lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_ship_days, max(sls_ship_dt - sls_order_dt)::INT AS max_ship_days,
       count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt)::BIGINT AS late_lines
FROM s_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1
"""

SALES_BY_DEMOGRAPHICS_SQL = STAR_CTES + f"""
SELECT gender, marital_status, age_band, count(DISTINCT customer_key)::BIGINT AS customers,
       sum(sales_amount)::BIGINT AS total_sales
FROM (
  SELECT gender, marital_status, customer_key, sales_amount,
         CASE WHEN birthdate IS NULL THEN 'unknown'
              WHEN {_AGE} < 20 THEN 'under 20' WHEN {_AGE} < 30 THEN '20-29'
              WHEN {_AGE} < 40 THEN '30-39' WHEN {_AGE} < 50 THEN '40-49'
              WHEN {_AGE} < 60 THEN '50-59' WHEN {_AGE} < 70 THEN '60-69' ELSE '70+' END AS age_band
  FROM f_sales WHERE customer_key IS NOT NULL)
GROUP BY 1, 2, 3
"""

CUSTOMER_PURCHASE_INTERVALS_SQL = STAR_CTES + """
SELECT customer_key, count(*)::BIGINT AS buying_days, avg(gap) AS avg_gap_days, max(gap)::INT AS max_gap_days
FROM (
  SELECT customer_key, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
  FROM (SELECT DISTINCT customer_key, order_date FROM f_sales
        WHERE customer_key IS NOT NULL AND order_date IS NOT NULL))
GROUP BY customer_key
"""

CATEGORY_MONTHLY_GROWTH_SQL = STAR_CTES + """
, per AS (SELECT category, date_trunc('month', order_date)::DATE AS month_start,
                 coalesce(sum(sales_amount), 0)::BIGINT AS sales
          FROM f_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT per.category, per.month_start, per.sales, prev.sales AS prev_month_sales,
       CASE WHEN prev.sales <> 0 THEN 100.0 * (per.sales - prev.sales) / prev.sales END AS growth_pct
FROM per LEFT JOIN per prev
  ON prev.category IS NOT DISTINCT FROM per.category
 AND prev.month_start = (per.month_start - INTERVAL 1 MONTH)::DATE
"""
