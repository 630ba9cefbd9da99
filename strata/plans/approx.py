"""Approximate aggregates that stay cheap at any scale.

Distinct counts use DataSketches HLL sketches (exact coupon lists for small groups, about
0.4% standard error beyond) and quantiles use Greenwald-Khanna summaries, both built into
Spark and merged partially per task. The most frequent keys are counted exactly, combined per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_distinct_customers(fact: DataFrame, lg_k: int = 16) -> DataFrame:
    """Approximate distinct buying customers per (year, month); months are exact.

    Each task keeps one sketch of at most 2**lg_k four-bit registers per month, so memory
    and shuffle stay fixed however many customers buy.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    per = dated.groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(F.hll_sketch_agg("customer_key", lg_k).alias("_sketch"))
    return per.select(
        "order_year", "order_month",
        F.round(F.hll_sketch_estimate("_sketch")).cast("bigint").alias("approx_customers"),
    )


def order_value_percentiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per year.

    Each percentile is a value of the data whose rank is within ``n / accuracy`` of the
    exact rank.
    """
    valued = orders.where(F.col("order_date").isNotNull() & F.col("total_sales").isNotNull())
    qs = F.percentile_approx("total_sales", [0.5, 0.9, 0.99], accuracy)
    per = valued.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"), qs.alias("_q")
    )
    return per.select(
        "order_year", "orders",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitters(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``key`` with their counts, one pass.

    Counts are combined before the shuffle, so a hot value sends one row per task; ties are
    ordered by value.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.orderBy(F.col("approx_lines").desc(), F.col(key).asc()).limit(k)
