"""Cleansing rules as Spark Column expressions.

Every rule is a pure function from Columns to a Column, so a table can apply several of them
in one ``select`` and they all stay inside whole-stage code generation. Rules that repair a
value from other raw values (amount and price) must be evaluated side by side in one
projection so that each reads the raw inputs, never the other's result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schemas import MISSING_LABEL


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Removes leading and trailing spaces (U+0020 only; tabs stay)."""
    return F.trim(col(c))


def conform_key(c: str | Column) -> Column:
    """Join form of a text key: trailing spaces removed and upper-cased.

    Source systems compare keys ignoring letter case and trailing spaces; matching on this
    form reproduces that while the original value is kept for output.
    """
    return F.upper(F.rtrim(col(c)))


def decode_codes(
    c: str | Column, mapping: Mapping[str, str], default: str = MISSING_LABEL
) -> Column:
    """Closed mapping on the trimmed, upper-cased code; unknown, blank and NULL give ``default``."""
    code = F.upper(F.trim(col(c)))
    out = None
    for key, label in mapping.items():
        cond = code == F.lit(key)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def standardize_values(
    c: str | Column, aliases: Mapping[str, str], missing: str = MISSING_LABEL
) -> Column:
    """Open mapping: aliases (compared trimmed and upper-cased) are replaced, blank and NULL
    give ``missing``, any other value passes through trimmed of spaces."""
    trimmed = F.trim(col(c))
    code = F.upper(trimmed)
    out = F.when(trimmed.isNull() | (trimmed == F.lit("")), F.lit(missing))
    for key, label in aliases.items():
        out = out.when(code == F.lit(key), F.lit(label))
    return out.otherwise(trimmed)


def category_of_key(c: str | Column) -> Column:
    """Category id of a composite product key: characters 1-5 with '-' turned to '_'."""
    return F.replace(F.substring(col(c), 1, 5), F.lit("-"), F.lit("_"))


def number_of_key(c: str | Column) -> Column:
    """Product number of a composite key: characters 7 to the end ('' if shorter)."""
    return F.substring(col(c), 7, 1 << 30)


def fill_default(c: str | Column, value) -> Column:
    return F.coalesce(col(c), F.lit(value))


def _int_date_parts(v: Column) -> tuple[Column, Column, Column, Column]:
    """(eight-digit guard, year, month, day) of a ``yyyyMMdd`` integer.

    A positive integer has eight decimal digits exactly when it lies in
    [10000000, 99999999]; the parts come from integer division, without string parsing.
    """
    eight_digits = (v >= 10000000) & (v <= 99999999)
    return eight_digits, F.floor(v / 10000).cast("int"), (F.floor(v / 100) % 100).cast("int"), (v % 100).cast("int")


def _real_day(v: Column) -> Column:
    """The date of an eight-digit ``yyyyMMdd`` integer, NULL when it names no real day.

    One compact expression (a NULL-on-invalid date constructor), so predicates that inline
    it several times stay small enough for whole-stage code generation.
    """
    eight_digits, y, m, d = _int_date_parts(v)
    zero = F.lit(0)
    return F.when(eight_digits, F.try_make_timestamp_ntz(y, m, d, zero, zero, zero).cast("date"))


def decode_int_date(c: str | Column, strict: bool = False) -> Column:
    """``yyyyMMdd`` integer to date.

    NULL for NULL, zero or negative values and for values whose decimal text is not eight
    characters long. An eight-digit value that names no real day gives NULL. With ``strict`` any
    text of eight characters, sign included, that names no real day is an error instead.
    """
    v = col(c)
    day = _real_day(v)
    if not strict:
        return day
    eight_characters = _int_date_parts(v)[0] | ((v <= -1000000) & (v >= -9999999))
    return F.when(eight_characters & day.isNull(), F.raise_error(F.concat(
        F.lit("impossible yyyyMMdd date: "), v.cast("string")))).otherwise(day).cast("date")


def impossible_int_date(c: str | Column) -> Column:
    """True for positive eight-digit ``yyyyMMdd`` values that name no real calendar day."""
    v = col(c)
    return _int_date_parts(v)[0] & _real_day(v).isNull()


def expected_amount(qty: str | Column, price: str | Column) -> Column:
    """``qty * |price|`` widened to ``bigint`` so it cannot overflow."""
    return col(qty).cast("bigint") * F.abs(col(price).cast("bigint"))


def repaired_amount(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Amount repaired from quantity and unit price.

    When the amount is NULL, not positive, or differs from ``qty * |price|`` it becomes that
    product; a comparison involving NULL keeps the amount. The result is an ``int`` as in
    the source (an overflowing repair is an error, not a silent wrap).
    """
    a = col(amount)
    expected = expected_amount(qty, price)
    bad = a.isNull() | (a <= 0) | (a.cast("bigint") != expected)
    return F.when(bad, expected.cast("int")).otherwise(a)


def truncating_div(a: str | Column, b: str | Column) -> Column:
    """Integral division truncating toward zero; NULL when ``b`` is NULL or zero."""
    return F.call_function(
        "div", col(a).cast("bigint"), F.nullif(col(b).cast("bigint"), F.lit(0).cast("bigint"))
    )


def repaired_price(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Unit price repaired from the raw amount: when NULL or not positive it becomes
    ``amount div qty`` truncated toward zero (NULL for a zero or missing quantity)."""
    p = col(price)
    return F.when(p.isNull() | (p <= 0), truncating_div(amount, qty).cast("int")).otherwise(p)


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Removes one leading ``prefix``, compared in any letter case."""
    v = col(c)
    return F.when(
        F.upper(v).startswith(prefix.upper()), F.substring(v, len(prefix) + 1, 1 << 30)
    ).otherwise(v)


def remove_separator(c: str | Column, sep: str) -> Column:
    """Removes every occurrence of ``sep``."""
    return F.replace(col(c), F.lit(sep), F.lit(""))


def null_after(c: str | Column, as_of: dt.date) -> Column:
    """NULL for dates after ``as_of``; that day and any earlier date stay."""
    v = col(c)
    return F.when(v <= F.lit(as_of), v)


def prefer_source(primary: str | Column, fallback: str | Column, missing: str = MISSING_LABEL) -> Column:
    """The primary value unless it is ``missing`` or NULL; then the fallback; then ``missing``."""
    a = col(primary)
    return F.when(a.isNotNull() & (a != F.lit(missing)), a).otherwise(
        F.coalesce(col(fallback), F.lit(missing))
    )


def load_timestamp(as_of: str) -> Column:
    """The load time of a run, one literal for every row."""
    return F.lit(as_of).cast("timestamp_ntz")
