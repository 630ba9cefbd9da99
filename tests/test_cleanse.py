"""Hand-derived cases for the cleansing rules, repairs, versions, keys and joins."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.dedupe import latest_per_key
from strata.operators.joins import anti_join
from strata.operators.keys import assign_surrogate_keys
from strata.operators.ordering import asc, desc
from strata.plans import gold, quality, silver
from strata.schemas import COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def mapped(spark, values, expr, dtype="string"):
    df = one_col(spark, values, dtype)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_keeps_tabs(spark):
    assert mapped(spark, [" Ana ", "\tAna", None], C.trim_spaces) == ["Ana", "\tAna", None]


@pytest.mark.parametrize(
    "mapping,values,expected",
    [
        (MARITAL_STATUS, [" s ", "M", "X", None], ["Single", "Married", "n/a", "n/a"]),
        (CRM_GENDER, ["f", "M", "Female"], ["Female", "Male", "n/a"]),
        (PRODUCT_LINE, ["M", "R ", "s", "T", None], ["Mountain", "Road", "Other sales", "Touring", "n/a"]),
        (ERP_GENDER, [" male ", "Female", ""], ["Male", "Female", "n/a"]),
    ],
)
def test_decode_codes(spark, mapping, values, expected):
    assert mapped(spark, values, lambda c: C.decode_codes(c, mapping)) == expected


def test_standardize_country(spark):
    values = ["DE", "de", "US", " USA", " ", None, " Peru "]
    expected = ["Germany", "Germany", "United States", "United States", "n/a", "n/a", "Peru"]
    assert mapped(spark, values, lambda c: C.standardize_values(c, COUNTRY_ALIASES)) == expected


def test_split_composite_key(spark):
    df = one_col(spark, ["AB-CD-PK-01", "AB", None])
    rows = df.select(C.category_of_key("v"), C.number_of_key("v")).collect()
    assert [tuple(r) for r in rows] == [("AB_CD", "PK-01"), ("AB", ""), (None, None)]


def test_fill_default(spark):
    assert mapped(spark, [None, -5], lambda c: C.fill_default(c, 0), "int") == [0, -5]


def test_decode_int_dates(spark):
    values = [20240229, 20600101, 0, 1234, None, 20230230, -1234567]
    expected = [dt.date(2024, 2, 29), dt.date(2060, 1, 1), None, None, None, None, None]
    assert mapped(spark, values, C.decode_int_date, "int") == expected


def test_decode_int_dates_strict_refuses_impossible_day(spark):
    with pytest.raises(Exception):
        one_col(spark, [20230230], "int").select(C.decode_int_date("v", strict=True)).collect()


def test_strip_prefix_and_separator(spark):
    assert mapped(spark, ["NASCU01", "nasCU01", "CU01", "NASNAS1", "NAS"], lambda c: C.strip_prefix(c, "NAS")) == [
        "CU01", "CU01", "CU01", "NAS1", ""]
    assert mapped(spark, ["CU-0-1"], lambda c: C.remove_separator(c, "-")) == ["CU01"]


def test_null_after(spark):
    values = [dt.date(2025, 1, 2), dt.date(2025, 1, 1), dt.date(1900, 1, 1)]
    assert mapped(spark, values, lambda c: C.null_after(c, dt.date(2025, 1, 1)), "date") == [
        None, dt.date(2025, 1, 1), dt.date(1900, 1, 1)]


def test_prefer_source(spark):
    df = spark.createDataFrame(
        [("Male", "Female"), ("n/a", "Female"), (None, "Female"), ("n/a", None)], "a string, b string"
    )
    assert [r[0] for r in df.select(C.prefer_source("a", "b")).collect()] == ["Male", "Female", "Female", "n/a"]


# (amount, quantity, price) -> (new amount, new price)
REPAIRS = [
    ((100, 2, 50), (100, 50)),
    ((None, 2, 50), (100, 50)),
    ((-100, 2, 50), (100, 50)),
    ((90, 2, 50), (100, 50)),
    ((100, 2, None), (100, 50)),
    ((100, 2, -50), (100, 50)),
    ((90, 2, -50), (100, 45)),
    ((100, 2, 0), (0, 50)),
    ((7, 2, None), (7, 3)),
    ((-7, 2, None), (None, -3)),
    ((100, 0, None), (100, None)),
    ((100, None, 50), (100, 50)),
    ((None, 2, None), (None, None)),
]


def test_measure_repairs_read_raw_values(spark):
    df = spark.createDataFrame([r[0] for r in REPAIRS], "a int, q int, p int")
    got = df.select(C.repaired_amount("a", "q", "p"), C.repaired_price("a", "q", "p")).collect()
    assert [tuple(r) for r in got] == [r[1] for r in REPAIRS]


def _products(spark, rows):
    schema = ("prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
              "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    return spark.createDataFrame(
        [(i, k, "n", 1, "M", dt.datetime.fromisoformat(s), None) for i, k, s in rows], schema
    )


def test_product_validity_from_next_version(spark):
    raw = _products(spark, [
        (1, "AB-CD-P1", "2020-01-01"), (2, "AB-CD-P1", "2020-03-01"), (3, "XY-ZZ-P1", "2021-01-01"),
        (4, "AB-CD-P2", "2020-01-01"), (5, "AB-CD-P2", "2020-01-01"),
    ])
    got = {r.prd_id: r.prd_end_dt for r in silver.silver_products(raw).collect()}
    assert got == {1: dt.date(2020, 2, 29), 2: None, 3: None, 4: dt.date(2019, 12, 31), 5: None}
    cats = spark.createDataFrame([("AB_CD", "c", "s", "m"), ("XY_ZZ", "c", "s", "m")], "id string, cat string, subcat string, maintenance string")
    fanout = quality.category_fanout(silver.silver_products(raw), silver.silver_categories(cats)).collect()
    assert [(r.prd_key, r.row_count) for r in fanout] == [("P1", 2)]


def test_key_check_groups_nulls(spark):
    df = one_col(spark, [1, 1, 2, None], "bigint").withColumnRenamed("v", "id")
    got = sorted((r.id if r.id is not None else -1, r.row_count) for r in quality.key_counts(df, "id").collect())
    assert got == [(-1, 1), (1, 2)]


def test_latest_per_key_nulls_last_and_null_group(spark):
    df = spark.createDataFrame(
        [(1, "a", dt.date(2020, 1, 1)), (1, "b", dt.date(2020, 2, 1)), (1, "c", None),
         (None, "d", dt.date(2020, 1, 1)), (None, "e", dt.date(2020, 2, 1))],
        "id bigint, k string, d date",
    )
    got = sorted((r.id or 0, r.k) for r in latest_per_key(df, ["id"], [desc("d", nulls_first=False)]).collect())
    assert got == [(0, "e"), (1, "b")]


def test_surrogate_keys_null_first(spark):
    df = one_col(spark, [30, None, 10], "bigint").withColumnRenamed("v", "id")
    got = {r.id: r.k for r in assign_surrogate_keys(df, [asc("id")], "k").collect()}
    assert got == {30: 3, None: 1, 10: 2}


def _customer_inputs(spark, customer_rows):
    cust = spark.createDataFrame(
        customer_rows,
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_material_status string, "
        "cst_gndr string, cst_create_date date",
    )
    demo = spark.createDataFrame([], "cid string, bdate date, gen string")
    loc = spark.createDataFrame([], "cid string, cntry string")
    return cust, demo, loc


def test_customer_without_erp_rows_is_kept(spark):
    cust, demo, loc = _customer_inputs(spark, [(7, "CU07", "A", "B", "X", "X", None)])
    dim = gold.dim_customers(silver.silver_customers(cust), silver.silver_demographics(demo), silver.silver_locations(loc))
    (row,) = dim.collect()
    assert (row.gender, row.country, row.birthdate) == ("n/a", None, None)


def _sales(spark, rows):
    return spark.createDataFrame(
        rows,
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    )


def test_fact_keeps_unknown_product_and_dedupe_controls_fanout(spark):
    sales = silver.silver_sales(_sales(spark, [("SO1", "PK-MISSING", 7, 20200101, 20200102, 20200103, 10, 1, 10)]))
    cats = spark.createDataFrame([], "id string, cat string, subcat string, maintenance string")
    products = silver.silver_products(_products(spark, [(1, "AB-CD-P1", "2020-01-01")]))
    dim_p = gold.dim_product(products, silver.silver_categories(cats))
    twice = [(7, "CU07", "A", "B", "S", "M", dt.date(2020, 1, 1)), (7, "CU07", "A", "B", "S", "M", dt.date(2020, 2, 1))]
    cust, demo, loc = _customer_inputs(spark, twice)
    s_demo, s_loc = silver.silver_demographics(demo), silver.silver_locations(loc)
    deduped = gold.dim_customers(silver.silver_customers_deduped(cust), s_demo, s_loc)
    fact = gold.fact_sales(sales, dim_p, deduped).collect()
    assert len(fact) == 1 and fact[0].product_key is None and fact[0].customer_key is not None
    assert [r.dimension for r in quality.star_orphans(gold.fact_sales(sales, dim_p, deduped)).collect()] == ["product"]
    raw_dim = gold.dim_customers(silver.silver_customers(cust), s_demo, s_loc)
    assert gold.fact_sales(sales, dim_p, raw_dim).count() == 2


def test_orphans_ignore_null_parent_keys(spark):
    child = one_col(spark, ["A", "B", None]).withColumnRenamed("v", "c")
    parent = one_col(spark, ["A", None]).withColumnRenamed("v", "p")
    assert [r.c for r in anti_join(child, parent, "c", "p").collect()] == ["B"]
