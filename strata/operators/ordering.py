"""Sort specifications shared by the ordering operators.

A ``SortKey`` names a column, a direction and where NULLs go. The same specification drives
Spark sort orders (for windows and range partitioning) and order-preserving structs (for
aggregate-based "first row per group", which combines partially before the shuffle).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SortKey:
    column: str
    ascending: bool = True
    nulls_first: bool = True

    def order(self) -> Column:
        c = F.col(self.column)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()


def asc(column: str, nulls_first: bool = True) -> SortKey:
    return SortKey(column, True, nulls_first)


def desc(column: str, nulls_first: bool = False) -> SortKey:
    return SortKey(column, False, nulls_first)


def as_keys(keys) -> list[SortKey]:
    return [k if isinstance(k, SortKey) else asc(k) for k in keys]


def orders(keys) -> list[Column]:
    return [k.order() for k in as_keys(keys)]


def rank_fields(keys, dtypes: dict[str, str]) -> list[Column]:
    """Fields whose plain struct comparison reproduces the sort order.

    Each key contributes a NULL-placement flag and a value; descending keys negate numeric
    and date values (descending text is not supported here).
    """
    fields: list[Column] = []
    for i, k in enumerate(as_keys(keys)):
        c = F.col(k.column)
        flag = c.isNotNull() if k.nulls_first else c.isNull()
        fields.append(flag.alias(f"_n{i}"))
        if k.ascending:
            v = c
        else:
            t = dtypes[k.column]
            if t == "date":
                v = -F.unix_date(c)
            elif t.startswith("timestamp"):
                v = -F.unix_micros(c.cast("timestamp"))
            elif t in ("int", "bigint", "smallint", "tinyint", "double", "float") or t.startswith("decimal"):
                v = -c
            else:
                raise TypeError(f"descending order on {t} column {k.column} is not supported")
        fields.append(v.alias(f"_v{i}"))
    return fields
