"""Join helpers: size-checked broadcasts and anti joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import conform_key

# Largest row count of a side broadcast after an explicit check.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast only if it has at most ``max_rows`` rows.

    Larger inputs are returned unmarked, so the planner shuffles them (or the adaptive
    runtime broadcasts them if their measured shuffle output turns out small).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def anti_join(
    child: DataFrame,
    parent: DataFrame,
    child_key: str,
    parent_key: str,
    conformed: bool = True,
    broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Child rows with a non-NULL key that matches no parent key.

    NULL parent keys never hide findings (unlike SQL ``NOT IN``); NULL child keys are not
    findings. Parent keys are de-duplicated first; the anti join broadcasts them after a
    size check or salts hot child keys, so no key is judged in a single task.
    """
    from strata.operators.skew import lookup_join

    ck = conform_key(child_key) if conformed else F.col(child_key)
    pk = conform_key(parent_key) if conformed else F.col(parent_key)
    keys = parent.select(pk.alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    c = child.withColumn("_ck", ck).where(F.col("_ck").isNotNull())
    return lookup_join(c, keys, "_ck", "_pk", how="left_anti", broadcast_rows=broadcast_rows).drop("_ck")
