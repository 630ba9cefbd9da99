"""Reading CSV extract files from storage: exact line numbers across file splits."""

import os
import tempfile

from strata.sources import csv_files


def write(folder, rel, lines, crlf=False):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(path, "w", newline="") as f:
        f.write(end.join(lines) + end)
    return path


def test_line_numbers_survive_split_files(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    # Made-up location lines: a long file (several splits) and a short CRLF file.
    long_lines = ["CID,CNTRY"] + [f"CU-{i:08d},{'DE' if i % 3 else ''}" for i in range(20000)]
    write(folder, "source_erp/batch_0000001/LOC_A101.csv", long_lines)
    write(folder, "source_erp/batch_0000002/LOC_A101.csv", ["CID,CNTRY", "CU-1,US", "CU-2,a,b", ""], crlf=True)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = csv_files.read_lines(spark, folder, base=folder).collect()
        rows = csv_files.load_csv(spark, folder, "erp_loc_a101", base=folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r.file_name, r.line_no): r.line for r in lines}
    first = "source_erp/batch_0000001/LOC_A101.csv"
    assert all(got[(first, n + 1)] == text for n, text in enumerate(long_lines))
    second = "source_erp/batch_0000002/LOC_A101.csv"
    assert got[(second, 2)] == "CU-1,US\r" and got[(second, 3)] == "CU-2,a,b\r"
    assert len(got) == len(long_lines) + 4
    assert len(rows) == 20000 + 1  # the field-count line of the second file is rejected
    assert {(r.file_name, r.line_no, r.cntry) for r in rows if r.file_name == second} == {(second, 2, "US")}
