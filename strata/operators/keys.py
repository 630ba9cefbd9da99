"""Surrogate keys: number rows 1..N in a global order without a single-partition window."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ordering import orders
from strata.session import materialize_table

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def assign_surrogate_keys(df: DataFrame, order, name: str, seed: int = 17) -> DataFrame:
    """Adds ``name`` numbering every row 1..N by ``order``; the new column comes first.

    A ranking window without a partition would pull every row into one task. Instead the
    rows are range-partitioned and sorted by ``order`` (a distributed sort; a hash of the row
    as final tie-breaker spreads a flood of equal keys over several ranges), and each row is tagged
    with its range and its index inside it. The tagged rows are written once to the
    checkpoint folder, so every later pass sees the same ranges. The row count of each
    range - one number per partition, bounded by the partition count and not by the data -
    is collected, turned into running offsets, and added to each row's index as a literal
    lookup: the keyed result is a plain file scan plus a projection. Rows tied on ``order``
    are numbered in arbitrary order, as with any ranking window.
    """
    cols = df.columns
    # The final tie-breaker is a hash of the whole row: it spreads rows that tie on ``order``
    # but differ elsewhere, and it is the same on every attempt of a task.
    ranked = df.withColumn("_salt", F.xxhash64(*cols, F.lit(seed))).orderBy(*orders(order), F.col("_salt"))
    tagged = materialize_table(
        ranked.select(
            *cols,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    counts = dict(tagged.groupBy("_part").agg(F.count(F.lit(1))).collect())
    parts = max(counts, default=-1) + 1
    sizes = [counts.get(p, 0) for p in range(parts)]
    offsets = [0, *accumulate(sizes)][:parts] or [0]
    index = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _INDEX_BITS)
    offset = F.element_at(F.lit(offsets).cast("array<bigint>"), F.col("_part") + 1)
    return tagged.select((offset + index + 1).cast("bigint").alias(name), *cols)
