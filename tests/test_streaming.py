"""Streaming flows fed in parts: each run resumes from its checkpoint, and the final
state equals the batch result over all parts, late lines included."""

import os
import tempfile

import pyarrow.parquet as pq

import oracle
from strata.plans import silver as S
from strata.sources import extracts as X
from strata.sources.warehouse import Warehouse
from strata.streaming import flows


def land(folder, table, arrow_table, part):
    pq.write_table(arrow_table, os.path.join(folder, f"{table}-{part}.parquet"))


def test_sales_flows_resume_and_count_late_lines(spark, scratch, data_root):
    source = os.path.join(data_root, "sf0.001")
    sales = pq.read_table(os.path.join(source, "crm_sales_details.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    wh = Warehouse(spark, root=f"{scratch}/wh_stream", prefix="stream_")
    cut = int(sales.num_rows * 0.7)
    land(landing, "crm_sales_details", sales.slice(0, cut), 0)
    first = flows.stream_silver_sales(spark, landing, warehouse=wh).count()
    flows.stream_daily_sales(spark, landing, warehouse=wh)
    assert first == cut
    # The second part holds lines whose order dates precede much of the first part.
    land(landing, "crm_sales_details", sales.slice(cut), 1)
    silver_rows = flows.stream_silver_sales(spark, landing, warehouse=wh)
    assert oracle.diff(silver_rows, source, S.SILVER_SALES_SQL) is None
    daily = flows.stream_daily_sales(spark, landing, warehouse=wh)
    assert oracle.diff(daily, source, flows.STREAMING_DAILY_SALES_SQL) is None
    # A rerun with nothing new changes nothing.
    assert flows.stream_silver_sales(spark, landing, warehouse=wh).count() == sales.num_rows
    # Nor does a new session whose catalog does not know the table.
    spark.sql("DROP DATABASE stream_silver CASCADE")
    again = Warehouse(spark, root=f"{scratch}/wh_stream", prefix="stream_")
    assert flows.stream_silver_sales(spark, landing, warehouse=again).count() == sales.num_rows


def test_extract_ingest_rejudges_files_split_across_batches(spark, scratch, data_root):
    source = os.path.join(data_root, "sf0.001")
    lines = pq.read_table(os.path.join(source, "extract_lines.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    wh = Warehouse(spark, root=f"{scratch}/wh_ingest", prefix="ingest_")
    half = lines.num_rows // 2 + 3  # splits at least one file across the two parts
    land(landing, "extract_lines", lines.slice(0, half), 0)
    flows.stream_extract_ingest(spark, landing, warehouse=wh)
    land(landing, "extract_lines", lines.slice(half), 1)
    report = flows.stream_extract_ingest(spark, landing, warehouse=wh)
    assert oracle.diff(report, source, X.EXTRACT_FILE_REPORT_SQL) is None
    assert oracle.diff(wh.table("bronze", "streamed_crm_sales_details"), source, X.BRONZE_SALES_FROM_EXTRACTS_SQL) is None
    assert oracle.diff(wh.table("quarantine", "streamed_rejects"), source, X.EXTRACT_REJECTS_SQL) is None


def test_stream_reads_old_files_and_folder_tables_only_of_its_own_table(spark, scratch, data_root):
    sales = pq.read_table(os.path.join(data_root, "sf0.001", "crm_sales_details.parquet")).slice(0, 300)
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    wh = Warehouse(spark, root=f"{scratch}/wh_old", prefix="old_")
    land(landing, "crm_sales_details", sales.slice(0, 100), 0)
    land(landing, "crm_sales_details_old", sales.slice(0, 100), 0)
    assert flows.stream_silver_sales(spark, landing, warehouse=wh).count() == 100
    land(landing, "crm_sales_details", sales.slice(100), 1)
    os.utime(os.path.join(landing, "crm_sales_details-1.parquet"), (1, 1_600_000_000))
    assert flows.stream_silver_sales(spark, landing, warehouse=wh).count() == 300

    folder = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    os.mkdir(os.path.join(folder, "crm_sales_details.parquet"))
    land(os.path.join(folder, "crm_sales_details.parquet"), "part", sales, 0)
    own = Warehouse(spark, root=f"{scratch}/wh_folder", prefix="folder_")
    assert flows.stream_silver_sales(spark, folder, warehouse=own).count() == 300
    # Both sources may feed the table of one warehouse.
    assert flows.stream_silver_sales(spark, folder, warehouse=wh).count() == 600


def test_lines_that_land_again_are_added_once(spark, scratch):
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    wh = Warehouse(spark, root=f"{scratch}/wh_landed", prefix="landed_")

    def lands(number, name, count):
        # Made-up sales lines; the amount tells by which landing a line came.
        rows = [(number, name, i, f"SO{i}", "P1", 1, 20230101, 20230102, 20230103, number, 1, number) for i in range(1, count + 1)]
        spark.createDataFrame(rows, flows.LANDED_SALES_SCHEMA).coalesce(1).write.parquet(f"{landing}/{number}")

    lands(1, "a.csv", 2)  # cut short
    lands(2, "b.csv", 3)
    assert flows.stream_landed_sales(spark, landing, wh, 1, max_files=1).count() == 5
    lands(3, "a.csv", 4)  # whole
    lands(4, "b.csv", 3)  # again
    lands(5, "c.csv", 1)
    flows.stream_landed_sales(spark, landing, wh, 2, max_files=2)
    rows = flows.stream_landed_sales(spark, landing, wh, 3).collect()
    got = sorted((r.file_name, r.line_no, r.landing_no, r.run, r.sls_sales) for r in rows)
    assert got == [("a.csv", 1, 1, 1, 1), ("a.csv", 2, 1, 1, 1), ("a.csv", 3, 3, 2, 3), ("a.csv", 4, 3, 2, 3),
                   ("b.csv", 1, 2, 1, 2), ("b.csv", 2, 2, 1, 2), ("b.csv", 3, 2, 1, 2), ("c.csv", 1, 5, 2, 5)]
