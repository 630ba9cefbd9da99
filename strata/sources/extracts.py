"""Parsing delivered CSV extract files into typed bronze rows.

Extract files arrive as text lines (file name, 1-based line number, line). Line 1 of a file
is its header. One trailing carriage return is dropped, then empty lines are ignored. A
data line splits at every comma (quotes are ordinary characters) and binds by position to
its table's columns. A line is valid when it has exactly the table's column count and every
field converts: empty is NULL; integers are an optional '-' and digits within the column
type's range; dates are real ``yyyy-MM-dd`` days; timestamps are ``yyyy-MM-dd`` with an
optional `` HH:mm:ss``; text keeps its spaces and holds at most 50 characters. Every column
is validated, not only those a later step reads. A file with more than ``max_errors``
invalid lines fails as a whole and loads nothing.

Everything is one narrow projection per line plus one grouped count per file, so a very
large file is parsed by many tasks and its counts combine partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import BRONZE, EXTRACT_FILES, MAX_TEXT_LENGTH

MAX_ERRORS = 10

_INT_PATTERN = r"\A-?[0-9]+\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Reasons a line is rejected.
FIELD_COUNT = "field_count"
TOO_LONG = "too_long"
BAD_VALUE = "bad_value"


def table_of_file(file_name: Column) -> Column:
    """Bronze table fed by a file, from the file's base name (NULL for other files)."""
    base = F.element_at(F.split(file_name, "/"), -1)
    mapping = F.create_map(*[x for k, v in EXTRACT_FILES.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, base)


def _field(i: int) -> Column:
    return F.col("_fields")[i]


def typed_value(raw: Column, dtype: T.DataType) -> Column:
    """A field converted to its column type; empty gives NULL, a bad value gives NULL."""
    present = raw != F.lit("")
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        ok = raw.rlike(_INT_PATTERN)
        return F.when(present & ok, raw.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(present & raw.rlike(_DATE_PATTERN), F.try_to_date(raw, "yyyy-MM-dd"))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(present & raw.rlike(_TIMESTAMP_PATTERN), raw.try_cast(T.TimestampNTZType()))
    return F.when(present, raw)


def field_reason(raw: Column, dtype: T.DataType) -> Column:
    """Why a field does not convert (NULL when it does)."""
    if isinstance(dtype, T.StringType):
        return F.when(F.char_length(raw) > MAX_TEXT_LENGTH, F.lit(TOO_LONG))
    converted = typed_value(raw, dtype)
    return F.when((raw != F.lit("")) & converted.isNull(), F.lit(BAD_VALUE))


def line_reason(schema: T.StructType) -> Column:
    """Reject reason of a data line of a table with ``schema`` (NULL for a valid line):
    the field count first, else the leftmost failing field."""
    fields = [field_reason(_field(i), f.dataType) for i, f in enumerate(schema.fields)]
    return F.when(F.size("_fields") != len(schema.fields), F.lit(FIELD_COUNT)).otherwise(F.coalesce(*fields))


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line of known extract files with its table, split fields and reject reason.

    Columns: file_name, line_no, line (as stored), table_name, is_data, _fields, reason.
    Headers and empty lines are no data and have no reason; they stay so that a file
    without data lines is still reported.
    """
    text = F.col("line")
    stripped = F.when(text.endswith("\r"), F.expr("substring(line, 1, char_length(line) - 1)")).otherwise(text)
    base = lines.select(
        "file_name", "line_no", "line", table_of_file(F.col("file_name")).alias("table_name"),
        stripped.alias("_text"),
    ).where(F.col("table_name").isNotNull())
    base = base.withColumn("is_data", F.coalesce((F.col("line_no") > 1) & (F.col("_text") != F.lit("")), F.lit(False)))
    split = base.withColumn("_fields", F.split("_text", ",", -1))
    reason = None
    for name, schema in BRONZE.items():
        cond = F.col("table_name") == F.lit(name)
        reason = F.when(cond, line_reason(schema)) if reason is None else reason.when(cond, line_reason(schema))
    return split.select(
        "file_name", "line_no", "line", "table_name", "is_data", "_fields", F.when(F.col("is_data"), reason).alias("reason")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """The data lines of known extract files, judged."""
    return judged_lines(lines).where("is_data")


def file_counts(parsed: DataFrame) -> DataFrame:
    """Data lines and rejected rows of each file among the judged lines."""
    return parsed.groupBy("file_name", "table_name").agg(
        F.count_if("is_data").alias("data_lines"),
        F.count("reason").alias("rejected_rows"),
    )


def file_status(counts: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Adds loaded rows and status to the counts of each file; a failed file loads nothing."""
    failed = F.col("rejected_rows") > max_errors
    return counts.select(
        "file_name", "table_name", "data_lines",
        F.when(failed, F.lit(0).cast("bigint")).otherwise(F.col("data_lines") - F.col("rejected_rows")).alias("loaded_rows"),
        "rejected_rows",
        F.when(failed, F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
    )


def file_report(parsed: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """One row per file of the judged lines: data lines, loaded and rejected rows, and status."""
    return file_status(file_counts(parsed), max_errors)


def rejects(parsed: DataFrame) -> DataFrame:
    """Every invalid data line with its reason, failed files included."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def typed_lines(parsed: DataFrame, table: str) -> DataFrame:
    """Valid lines of ``table``'s files, failed ones included, typed by position, with their source line."""
    good = parsed.where((F.col("table_name") == F.lit(table)) & F.col("is_data") & F.col("reason").isNull())
    return good.select(
        "file_name", "line_no",
        *[typed_value(_field(i), f.dataType).alias(f.name) for i, f in enumerate(BRONZE[table].fields)],
    )


def typed_rows(parsed: DataFrame, table: str, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Valid lines of ``table``'s files that loaded, typed by position, with their source line.

    A file's status is known only after all of its lines are judged: the failed files are
    found by a grouped count and removed with an anti join, so the typed rows never pass
    through one task per file.
    """
    counts = file_counts(parsed.where(F.col("table_name") == F.lit(table)))
    failed = counts.where(F.col("rejected_rows") > max_errors).select("file_name")
    return typed_lines(parsed, table).join(failed, "file_name", "left_anti")


# Reference SQL (DuckDB dialect) for the parsing rules, generated from the bronze schemas;
# tests compare the Spark plans with it. It reads ``extract_lines``.
def _sql_type(dtype: T.DataType) -> str:
    return {
        T.IntegerType: "INTEGER", T.LongType: "BIGINT", T.DateType: "DATE",
        T.TimestampNTZType: "TIMESTAMP", T.StringType: "VARCHAR",
    }[type(dtype)]


def _sql_value(raw: str, dtype: T.DataType) -> str:
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return f"CASE WHEN regexp_matches({raw}, '{_INT_PATTERN}') THEN try_cast({raw} AS {_sql_type(dtype)}) END"
    if isinstance(dtype, T.DateType):
        return f"CASE WHEN regexp_matches({raw}, '{_DATE_PATTERN}') THEN CAST(try_strptime({raw}, '%Y-%m-%d') AS DATE) END"
    if isinstance(dtype, T.TimestampNTZType):
        return f"CASE WHEN regexp_matches({raw}, '{_TIMESTAMP_PATTERN}') THEN try_cast({raw} AS TIMESTAMP) END"
    return raw


def _sql_reason(schema: T.StructType) -> str:
    parts = [f"WHEN len(f) <> {len(schema.fields)} THEN '{FIELD_COUNT}'"]
    for i, fld in enumerate(schema.fields, start=1):
        raw = f"f[{i}]"
        if isinstance(fld.dataType, T.StringType):
            parts.append(f"WHEN length({raw}) > {MAX_TEXT_LENGTH} THEN '{TOO_LONG}'")
        else:
            parts.append(f"WHEN {raw} <> '' AND ({_sql_value(raw, fld.dataType)}) IS NULL THEN '{BAD_VALUE}'")
    return "CASE " + " ".join(parts) + " END"


def _parsed_sql() -> str:
    table = "CASE " + " ".join(
        f"WHEN suffix(file_name, '/{k}') THEN '{v}'" for k, v in EXTRACT_FILES.items()
    ) + " END"
    reason = "CASE " + " ".join(
        f"WHEN table_name = '{name}' THEN {_sql_reason(schema)}" for name, schema in BRONZE.items()
    ) + " END"
    return f"""
parsed AS (
  SELECT file_name, line_no, line, table_name, f, {reason} AS reason
  FROM (
    SELECT file_name, line_no, line, table_name, string_split(txt, ',') AS f
    FROM (
      SELECT file_name, line_no, line, {table} AS table_name,
             CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt
      FROM extract_lines)
    WHERE line_no > 1 AND txt <> '' AND table_name IS NOT NULL)),
files AS (
  SELECT n.file_name, n.table_name, count(p.line_no)::BIGINT AS data_lines, count(p.reason)::BIGINT AS rejected_rows
  FROM (SELECT DISTINCT file_name, {table} AS table_name FROM extract_lines) n
  LEFT JOIN parsed p ON p.file_name = n.file_name
  WHERE n.table_name IS NOT NULL GROUP BY n.file_name, n.table_name)"""


# The parsing CTEs (``parsed``, ``files``) without the leading WITH, for composing.
EXTRACT_CTE_LIST = _parsed_sql()
EXTRACT_CTES = "WITH " + EXTRACT_CTE_LIST

EXTRACT_FILE_REPORT_SQL = EXTRACT_CTES + f"""
SELECT file_name, table_name, data_lines,
       CASE WHEN rejected_rows > {MAX_ERRORS} THEN 0 ELSE data_lines - rejected_rows END::BIGINT AS loaded_rows,
       rejected_rows,
       CASE WHEN rejected_rows > {MAX_ERRORS} THEN 'failed' ELSE 'loaded' END AS status
FROM files
"""

EXTRACT_REJECTS_SQL = EXTRACT_CTES + """
SELECT file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL
"""


def typed_rows_select(table: str) -> str:
    """SELECT over the parsing CTEs giving the typed rows of ``table``'s loaded files."""
    cols = ", ".join(
        f"CASE WHEN f[{i}] = '' THEN NULL ELSE {_sql_value(f'f[{i}]', fld.dataType)} END AS {fld.name}"
        for i, fld in enumerate(BRONZE[table].fields, start=1)
    )
    return f"""
SELECT p.file_name, p.line_no, {cols}
FROM parsed p JOIN files USING (file_name)
WHERE p.table_name = '{table}' AND p.reason IS NULL AND files.rejected_rows <= {MAX_ERRORS}
"""


def typed_rows_sql(table: str) -> str:
    return EXTRACT_CTES + typed_rows_select(table)


BRONZE_CUSTOMERS_FROM_EXTRACTS_SQL = typed_rows_sql("crm_cust_info")
BRONZE_PRODUCTS_FROM_EXTRACTS_SQL = typed_rows_sql("crm_prod_info")
BRONZE_SALES_FROM_EXTRACTS_SQL = typed_rows_sql("crm_sales_details")


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Per bronze table and reject reason: rejected lines and the files they came from."""
    bad = parsed.where(F.col("reason").isNotNull())
    return bad.groupBy("table_name", "reason").agg(
        F.count(F.lit(1)).alias("rejected_lines"), F.countDistinct("file_name").alias("files")
    )


EXTRACT_REJECT_SUMMARY_SQL = EXTRACT_CTES + """
SELECT table_name, reason, count(*)::BIGINT AS rejected_lines, count(DISTINCT file_name)::BIGINT AS files
FROM parsed WHERE reason IS NOT NULL GROUP BY 1, 2
"""
