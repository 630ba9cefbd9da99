"""Continuous loads with Structured Streaming.

Source tables are read as file streams (each new Parquet file of a table is new input), so
the same flows run on a landing folder that keeps receiving files. Every flow keeps its
progress in a checkpoint under the warehouse root: a restarted flow continues with the
files it has not processed, and its sink never holds a batch twice.

- ``stream_silver_sales``: stateless cleansing, each micro-batch added once to the silver table
  ``streamed_sales``.
- ``stream_landed_sales``: the same for sales files that may land again, whole or cut short. A
  small table of the files loaded so far tells which of them have to be compared line by line.
- ``stream_daily_sales``: running totals per order date. The state holds one row per
  calendar day, so it grows with the calendar, not with the data; there is no watermark,
  because lines may arrive hundreds of days late and must still count. Each micro-batch
  writes the updated totals under its batch id (a replayed batch overwrites itself) and
  the current totals are the latest row per day.
- ``stream_extract_ingest``: parses arriving extract lines and adds them to bronze and
  quarantine, with the counts of each file. A file's status follows from the counts of all
  batches, and the bronze views leave out the rows of failed files, so a file may arrive in
  parts and nothing stored is read again to judge it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dedupe import latest_per_key
from strata.operators.ordering import asc
from strata.plans import silver
from strata.schemas import AS_OF_DEFAULT, BRONZE, SILVER
from strata.sources import extracts as X
from strata.sources.warehouse import Warehouse

EXTRACT_LINES_SCHEMA = "file_name string, line_no bigint, line string"
JUDGED_SCHEMA = EXTRACT_LINES_SCHEMA + ", is_data boolean, _fields array<string>, reason string, table_name string"

def stream_table(spark: SparkSession, source_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Reads table ``name`` in ``source_dir`` as a stream, however old its files are.

    The table is either a folder ``<name>.parquet`` of part files, or files ``<name>.parquet``
    and ``<name>-<part>.parquet`` that land in the source folder.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        source_dir = path.toString()
    else:
        reader = reader.option("pathGlobFilter", f"{{{name},{name}-*}}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def source_tag(source_dir: str) -> str:
    return hashlib.sha1(source_dir.encode()).hexdigest()[:12]


def flow_dir(wh: Warehouse, flow: str, source_dir: str) -> str:
    """Folder of one flow over one source folder, with its checkpoint."""
    return f"{wh.root}/streams/{flow}/{source_tag(source_dir)}"


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_silver_sales(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                        as_of: str = AS_OF_DEFAULT, max_files: int | None = None) -> DataFrame:
    """Cleanses arriving sales lines, adds them to ``silver.streamed_sales`` and returns that table.

    Several source folders may feed the table of one warehouse; without a warehouse, every
    source folder has its own.
    """
    wh, table = warehouse or Warehouse.of_folder(spark, source_dir), "streamed_sales"
    wh.open_table(SILVER["crm_sales_details"], "silver", table)

    def add(lines: DataFrame, batch_id: int) -> None:
        wh.append(silver.silver_sales(lines, as_of), "silver", table, f"{source_tag(source_dir)}-{batch_id:09d}")

    lines = stream_table(spark, source_dir, "crm_sales_details", BRONZE["crm_sales_details"], max_files)
    _run(lines.writeStream.foreachBatch(add), f"{flow_dir(wh, table, source_dir)}/checkpoint")
    return wh.table("silver", table)


LANDED_SALES_SCHEMA = T.StructType(
    [T.StructField("landing_no", T.LongType()), T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
     *BRONZE["crm_sales_details"].fields]
)


def stream_landed_sales(spark: SparkSession, landing_dir: str, warehouse: Warehouse, run: int = 1,
                        as_of: str = AS_OF_DEFAULT, max_files: int | None = None) -> DataFrame:
    """Cleanses the sales lines that landed since the last run and adds each line once to ``silver.landed_sales``.

    A line is known by its file_name and line_no. Of a line that landed several times the row with
    the smallest landing_no counts; landings arrive in the order of their numbers. ``run`` marks the
    rows that this run adds. Progress is kept in the warehouse, so a stopped run is simply run again.
    """
    wh, table, files = warehouse, "landed_sales", "landed_sales_files"
    reader = spark.readStream.schema(LANDED_SALES_SCHEMA).option("maxFileAge", "36500d").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def add(rows: DataFrame, batch_id: int) -> None:
        batch = f"{batch_id:09d}"
        first = latest_per_key(rows, ["file_name", "line_no"], [asc("landing_no")])
        if wh.exists("silver", files):
            # Only files that landed before are compared, and only with the batches that hold them.
            loaded = wh.table("silver", files).where(F.col("batch_id") < batch_id)
            again = loaded.join(rows.select("file_name").distinct(), "file_name", "left_semi")
            stored = wh.batches("silver", table)
            paths = [stored[f"{r.batch_id:09d}"] for r in again.select("batch_id").distinct().collect()]
            if paths:
                known = wh.spark.read.parquet(*paths).select("file_name", "line_no")
                first = first.join(known, ["file_name", "line_no"], "left_anti")
        cleansed = silver.silver_sales(first, as_of, keep=("file_name", "line_no", "landing_no"))
        columns = ["file_name", "line_no", "landing_no", "run", *SILVER["crm_sales_details"].fieldNames()]
        added = wh.append(cleansed.withColumn("run", F.lit(run)).select(*columns), "silver", table, batch)
        names = wh.spark.read.parquet(added.path).select("file_name").distinct()
        wh.append(names.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "silver", files, batch)

    _run(reader.parquet(landing_dir).writeStream.foreachBatch(add), f"{flow_dir(wh, table, landing_dir)}/checkpoint")
    return wh.table("silver", table)


def _batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{path}/batch={batch_id}"
        )

    return write


def latest_rows(df: DataFrame, key: str) -> DataFrame:
    """The row with the largest ``batch_id`` per ``key`` (the latest state of each key)."""
    cols = [c for c in df.columns if c not in (key, "batch_id", "batch")]
    best = df.groupBy(key).agg(F.max(F.struct("batch_id", *cols)).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in cols])


def stream_daily_sales(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                       as_of: str = AS_OF_DEFAULT, max_files: int | None = None) -> DataFrame:
    """Maintains revenue totals per order date from the arriving sales lines."""
    wh = warehouse or Warehouse(spark)
    base = flow_dir(wh, "daily_sales", source_dir)
    lines = stream_table(spark, source_dir, "crm_sales_details", BRONZE["crm_sales_details"], max_files)
    cleansed = silver.silver_sales(lines, as_of).where(F.col("sls_order_dt").isNotNull())
    totals = cleansed.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").alias("total_sales"),
        F.sum("sls_quantity").alias("total_quantity"),
    )
    _run(totals.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{base}/updates")), f"{base}/checkpoint")
    updates = spark.read.parquet(f"{base}/updates")
    return latest_rows(updates, "order_date").select(
        "order_date", "lines", F.col("total_sales").cast("bigint"), F.col("total_quantity").cast("bigint")
    )


def _open_ingest(wh: Warehouse) -> None:
    """Makes sure that the tables of the extract ingest exist, and the views on their loaded files."""
    counts = "file_name string, table_name string, data_lines bigint, rejected_rows bigint"
    wh.open_table(counts, "audit", "streamed_files")
    wh.open_table(EXTRACT_LINES_SCHEMA + ", reason string", "quarantine", "streamed_rejects")
    for table, schema in BRONZE.items():
        source = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *schema.fields])
        wh.open_table(source, "bronze", f"streamed_lines_{table}")
        failed = f"SELECT file_name FROM {wh.qualified('audit', 'streamed_files')} GROUP BY file_name HAVING sum(rejected_rows) > {X.MAX_ERRORS}"
        wh.spark.sql(
            f"CREATE OR REPLACE VIEW {wh.qualified('bronze', f'streamed_{table}')} AS "
            f"SELECT * FROM {wh.qualified('bronze', f'streamed_lines_{table}')} LEFT ANTI JOIN ({failed}) USING (file_name)"
        )


def stream_extract_ingest(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Adds arriving extract lines to bronze or quarantine and returns the report of all files.

    The valid rows of loaded files are in ``bronze.streamed_<table>``, rejected lines in
    ``quarantine.streamed_rejects``.
    """
    wh = warehouse or Warehouse.of_folder(spark, source_dir)
    _open_ingest(wh)
    base = flow_dir(wh, "extract_ingest", source_dir)

    def ingest(lines: DataFrame, batch_id: int) -> None:
        # Judged once, then read for every table. A repeated batch writes the same folder again.
        staged = f"{base}/staged/{batch_id:09d}"
        X.judged_lines(lines).write.mode("overwrite").partitionBy("table_name").parquet(staged)
        judged = wh.spark.read.schema(JUDGED_SCHEMA).parquet(staged)
        batch = f"{source_tag(source_dir)}-{batch_id:09d}"
        for table in BRONZE:
            wh.append(X.typed_lines(judged, table), "bronze", f"streamed_lines_{table}", batch)
        wh.append(X.rejects(judged), "quarantine", "streamed_rejects", batch)
        # The counts come last: they make the files of the batch known.
        wh.append(X.file_counts(judged), "audit", "streamed_files", batch)

    lines = stream_table(spark, source_dir, "extract_lines", EXTRACT_LINES_SCHEMA, max_files)
    _run(lines.writeStream.foreachBatch(ingest), f"{base}/checkpoint")
    totals = [F.sum(c).alias(c) for c in ("data_lines", "rejected_rows")]
    return X.file_status(wh.table("audit", "streamed_files").groupBy("file_name", "table_name").agg(*totals))


# Reference SQL (DuckDB dialect): the final state of each flow equals a batch query.
def _sql():
    from strata.plans.gold import STAR_CTES
    from strata.plans.silver import SILVER_SALES_SQL
    from strata.sources.extracts import EXTRACT_FILE_REPORT_SQL

    daily = STAR_CTES + """
SELECT sls_order_dt AS order_date, count(*)::BIGINT AS lines, sum(sls_sales)::BIGINT AS total_sales,
       sum(sls_quantity)::BIGINT AS total_quantity
FROM s_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""
    return SILVER_SALES_SQL, daily, EXTRACT_FILE_REPORT_SQL


STREAM_SILVER_SALES_SQL, STREAMING_DAILY_SALES_SQL, STREAMING_EXTRACT_INGEST_SQL = _sql()
