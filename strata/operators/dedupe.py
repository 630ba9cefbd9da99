"""Keep one row per key: the first in a given order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ordering import as_keys, asc, rank_fields


def latest_per_key(df: DataFrame, keys: list[str], order) -> DataFrame:
    """Keeps the first row of each key group under ``order``; NULL keys form one group.

    Expressed as ``min`` over a struct of (order fields, row) per group instead of a ranking
    window: the minimum combines partially on the map side, so a hot key (or the NULL group)
    reaches the shuffle as one row per task rather than as all of its rows, and no group is
    ever sorted in one task. Ties on ``order`` are broken by the remaining columns in table
    order, ascending with NULL first, so the result is deterministic; exact repeats collapse
    to one row.
    """
    order = as_keys(order)
    named = {k.column for k in order} | set(keys)
    tie = order + [asc(c) for c in df.columns if c not in named]
    head = rank_fields(tie, dict(df.dtypes))
    payload = F.struct(*[F.col(c) for c in df.columns if c not in keys]).alias("_row")
    best = df.groupBy(*keys).agg(F.min(F.struct(*head, payload)).alias("_best"))
    return best.select(*keys, "_best._row.*").select(*df.columns)
