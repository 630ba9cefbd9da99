"""Reading delivered CSV extract files from storage as numbered text lines.

Validation needs every line with its 1-based line number in its file (line 1 is the
header). Files are read with Spark's text source, so a large file is split over many
tasks. Each line is tagged with its file and the start of the split it came from (file
metadata); per (file, split) line counts become running offsets per file, and a line's
number is its split's offset plus its position inside the split. No file is read whole by
one task and nothing passes through the driver.

The lines then go through the same parsing and acceptance rules as any extract
(``strata.sources.extracts``).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources import extracts as X


def read_lines(spark: SparkSession, paths: str | list[str], base: str | None = None) -> DataFrame:
    """(file_name, line_no, line) for every line of the files under ``paths``.

    ``file_name`` is the file's path relative to ``base`` when given, else its full path.
    Lines keep a trailing carriage return; the text source splits at ``\\n``.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    raw = reader.text(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    # Lines of one split are read by one task in file order, so their ids are consecutive.
    blocks = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = raw.join(offsets, ["_path", "_block"])
    path = F.col("_path")
    if base is not None:
        # Everything after the base folder; the full path when the base does not occur.
        relative = F.regexp_extract(path, "^.*?" + re.escape(base.rstrip("/")) + "/(.*)$", 1)
        path = F.when(relative != "", relative).otherwise(path)
    return numbered.select(
        path.alias("file_name"),
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def load_csv(spark: SparkSession, paths: str | list[str], table: str, base: str | None = None,
             max_errors: int = X.MAX_ERRORS) -> DataFrame:
    """Typed rows of ``table`` from its CSV extract files, with their source position.

    Files whose base name belongs to another table are ignored; a file with more than
    ``max_errors`` invalid lines contributes no rows.
    """
    return X.typed_rows(X.data_lines(read_lines(spark, paths, base)), table, max_errors)
