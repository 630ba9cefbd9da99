"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task. ``lookup_join`` avoids that for
the lookups of a large table (the fact) into a dimension:

- A dimension with at most ``broadcast_rows`` rows (checked by a bounded count) is
  broadcast; the fact is not shuffled at all, so skew does not matter.
- Otherwise the hot keys of the fact are found with one grouped count over the key
  column: a key is hot when it holds more rows than an average shuffle partition, so there
  are at most as many hot keys as partitions and their list has a proven size bound.
  Rows of a hot key get a random salt in [0, s) where s is the number of partitions the
  key would fill, the dimension rows of hot keys are repeated once per salt, and the join
  runs on (key, salt). A hot key is then spread over s tasks; cold keys keep salt 0.
  Rows with a NULL key can never match, so they get a random salt as well instead of all
  hashing to one task. With more than ``HASH_JOIN_ROWS`` dimension rows each task hashes its
  share of the dimension and streams the fact past it, so the fact is neither sorted nor spilled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import BROADCAST_MAX_ROWS

# A larger dimension is too large for the planner to broadcast and is joined by hash.
HASH_JOIN_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Keys of ``df`` holding more rows than an average shuffle partition, with their salt
    count. Bounded: at most ``partitions`` keys can qualify."""
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    share = max(1, math.ceil(total / partitions))
    hot = counts.where(F.col("_n") > share).collect()
    rows = [(r[key], math.ceil(r["_n"] / share)) for r in hot]
    schema = f"_hk {df.schema[key].dataType.simpleString()}, _salts int"
    return spark.createDataFrame(rows, schema)


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    broadcast_rows: int = BROADCAST_MAX_ROWS,
    seed: int = 41,
    keys_from: DataFrame | None = None,
    extra: Callable[[DataFrame, DataFrame], Column] | None = None,
    salt_from: str | None = None,
) -> DataFrame:
    """Joins ``fact`` to ``dim`` on ``fact_key == dim_key`` (and ``extra(fact, dim)``, a
    further condition such as a validity range) without letting a hot key land in one
    task. Both key columns are kept. ``keys_from`` names a cheaper DataFrame with the same
    ``fact_key`` distribution to find hot keys on (default: ``fact``). ``salt_from`` names
    a column of uniform [0, 1) values drawn where the fact's row order is fixed (on its
    scan), so a re-run task routes every row as before; without it the value is drawn here,
    which is equally safe when ``fact`` is a scan with narrow transformations."""

    def condition(f: DataFrame, d: DataFrame) -> Column:
        cond = f[fact_key] == d[dim_key]
        return cond if extra is None else cond & extra(f, d)

    dim_rows = dim.count()
    if dim_rows <= broadcast_rows:
        small = F.broadcast(dim)
        return fact.join(small, condition(fact, small), how)
    draw = F.col(salt_from) if salt_from is not None else F.rand(seed)
    hot = F.broadcast(hot_keys(keys_from if keys_from is not None else fact, fact_key))
    f = fact.withColumn("_draw", draw).join(hot, fact[fact_key] == hot["_hk"], "left")
    f = f.withColumn(
        "_salt",
        F.when(F.col(fact_key).isNull(), F.floor(F.col("_draw") * F.lit(int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")))).cast("int"))
        .when(F.col("_hk").isNotNull(), F.floor(F.col("_draw") * F.col("_salts")).cast("int"))
        .otherwise(0),
    ).drop("_hk", "_salts", "_draw")
    d = dim.join(hot, dim[dim_key] == hot["_hk"], "left")
    salts: Column = F.when(F.col("_hk").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(F.array(F.lit(0)))
    d = d.withColumn("_dsalt", F.explode(salts)).drop("_hk", "_salts")
    if dim_rows > HASH_JOIN_ROWS:
        d = d.hint("shuffle_hash")
    joined = f.join(d, condition(f, d) & (f["_salt"] == d["_dsalt"]), how)
    return joined.drop("_salt", "_dsalt")
