"""Extract-file parsing on small made-up files with every kind of bad line."""

from strata.sources import extracts as X

CUST_HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_material_status,cst_gndr,cst_create_date"


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_rules_and_reasons(spark):
    # Made-up customer lines; each bad line breaks one rule.
    f = "source_crm/batch_0000001/cust_info.csv"
    rows = [
        (f, 1, CUST_HEADER + "\r"),
        (f, 2, "1,CU01, Ana ,Lee,S,F,2020-01-31\r"),
        (f, 3, "\r"),
        (f, 4, "2,CU02,Bo,Ng,,,\r"),
        (f, 5, "3,CU03,\"Smith, Jr\",X,S,F,2020-01-01"),
        (f, 6, "4;CU04;A;B;S;F;2020-01-01"),
        (f, 7, "x5,CU05,A,B,S,F,2020-01-01"),
        (f, 8, "6,CU06,A,B,S,F,2020-02-30"),
        (f, 9, "7,CU07," + "n" * 51 + ",B,S,F,2020-01-01"),
        (f, 10, "99999999999999999999,CU08,A,B,S,F,2020-01-01"),
        (f, 11, "-9,CU09,A,B,S,F,2020-01-01"),
        (f, 12, ""),
    ]
    parsed = X.data_lines(lines(spark, rows))
    reasons = {r.line_no: r.reason for r in parsed.collect()}
    assert reasons == {2: None, 4: None, 5: "field_count", 6: "field_count", 7: "bad_value",
                       8: "bad_value", 9: "too_long", 10: "bad_value", 11: None}
    (report,) = X.file_report(parsed).collect()
    assert (report.data_lines, report.loaded_rows, report.rejected_rows, report.status) == (9, 3, 6, "loaded")
    typed = {r.line_no: r for r in X.typed_rows(parsed, "crm_cust_info").collect()}
    assert typed[2].cst_firstname == " Ana " and typed[4].cst_gndr is None and typed[11].cst_id == -9


def test_file_above_ten_rejects_loads_nothing(spark):
    f = "source_erp/batch_0000002/LOC_A101.csv"
    rows = [(f, 1, "CID,CNTRY")] + [(f, i, "CU-1,DE,extra") for i in range(2, 13)] + [(f, 13, "CU-2,US")]
    parsed = X.data_lines(lines(spark, rows))
    (report,) = X.file_report(parsed).collect()
    assert (report.rejected_rows, report.loaded_rows, report.status) == (11, 0, "failed")
    assert X.typed_rows(parsed, "erp_loc_a101").count() == 0
    assert X.rejects(parsed).count() == 11


def test_timestamps_and_dates(spark):
    f = "source_crm/batch_0000003/prd_info.csv"
    rows = [
        (f, 1, "h"),
        (f, 2, "1,AB-CD-P1,n,5,M,2020-01-01,2020-02-01 10:11:12"),
        (f, 3, "2,AB-CD-P1,n,5,M,2020-01-01 25:00:00,"),
        (f, 4, "3,AB-CD-P1,n,2147483648,M,2020-01-01,"),
    ]
    parsed = X.data_lines(lines(spark, rows))
    assert {r.line_no: r.reason for r in parsed.collect()} == {2: None, 3: "bad_value", 4: "bad_value"}
    (row,) = X.typed_rows(parsed, "crm_prod_info").collect()
    assert str(row.prd_end_dt) == "2020-02-01 10:11:12"


def test_file_with_only_a_header_is_reported(spark):
    f = "source_erp/batch_0000004/LOC_A101.csv"
    judged = X.judged_lines(lines(spark, [(f, 1, "CID,CNTRY"), (f, 2, "")]))
    (report,) = X.file_report(judged).collect()
    assert (report.data_lines, report.loaded_rows, report.rejected_rows, report.status) == (0, 0, 0, "loaded")
    assert X.typed_rows(judged, "erp_loc_a101").count() == 0
