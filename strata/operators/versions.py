"""Validity intervals of versioned rows.

A version ends the day before the next version of the same key starts. "Next" needs the
versions of a key in order, which a window partitioned by the key would sort in one task,
however many versions the key has. ``next_in_order`` instead sorts all rows across
range partitions (a hash of the row as final tie-breaker spreads rows that tie on the
order but differ elsewhere, the same way on every attempt of a task), takes the
successor inside each range, and carries the first row of each range over to the last
row of the same key in the range before it. Every group it sorts holds at most one
range; the carried table has one row per (range, key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ordering import SortKey, as_keys, rank_fields
from strata.session import materialize_table


def next_in_order(df: DataFrame, key: str, order, value: str, out: str, seed: int = 29) -> DataFrame:
    """Adds ``out``: ``value`` of the next row with the same ``key`` (NULL keys form one
    group) under ``order``; NULL for each key's last row. Rows tied on ``order`` follow
    each other in arbitrary order.
    """
    order = as_keys(order)
    cols = df.columns
    salted = df.withColumn("_salt", F.xxhash64(*cols, F.lit(seed)))
    sort = [SortKey(key, True, True), *order, SortKey("_salt")]
    ranged = salted.repartitionByRange(*[k.order() for k in sort])
    tagged = materialize_table(ranged.withColumn("_range", F.spark_partition_id()))

    within = Window.partitionBy("_range", key).orderBy(*[k.order() for k in [*order, SortKey("_salt")]])
    local = tagged.select(
        *cols, "_range",
        F.lead(F.col(value)).over(within).alias("_next"),
        F.lead(F.lit(True)).over(within).isNull().alias("_last"),
    )
    # First row of each (range, key), found by a grouped minimum over order-preserving fields.
    firsts = tagged.groupBy("_range", key).agg(
        F.min(F.struct(*rank_fields([*order, SortKey("_salt")], dict(tagged.dtypes)), F.col(value).alias("_v"))).alias("_f")
    )
    carried = firsts.select(
        "_range", F.col(key).alias("_ck"),
        F.lead("_f._v").over(Window.partitionBy(key).orderBy("_range")).alias("_carry"),
    )
    last = local.where("_last")
    fixed = last.join(
        carried, (last["_range"] == carried["_range"]) & last[key].eqNullSafe(carried["_ck"]), "left"
    ).select(*cols, F.col("_carry").alias(out))
    inner = local.where(~F.col("_last")).select(*cols, F.col("_next").alias(out))
    return inner.unionByName(fixed)


def end_from_next_start(next_start: str | Column) -> Column:
    """The day before the next version's start; NULL when there is no next start."""
    c = F.col(next_start) if isinstance(next_start, str) else next_start
    return F.date_sub(c.cast("date"), 1)
