"""Storage: safe swaps, builds published together, deliveries applied once, audit on failure."""

import pytest
from pyspark.sql import functions as F

from strata.plans import pipelines as P
from strata.sources.warehouse import Warehouse


def test_failed_refresh_keeps_previous_table(spark, scratch):
    wh = Warehouse(spark, root=f"{scratch}/wh_swap", prefix="swap_")
    wh.replace(spark.range(5), "silver", "t")
    bad = spark.range(3).select((F.lit(1) / F.lit(0)).alias("id"))  # fails at write time under ANSI
    with pytest.raises(P.LoadFailed):
        P.run_step(wh, "r1", "silver", "t", lambda: (wh.row_count(wh.replace(bad, "silver", "t")), 0))
    assert wh.table("silver", "t").count() == 5
    audit = wh.audit("r1").collect()
    assert [(a.status, a.table_name) for a in audit] == [("failed", "t")] and audit[0].error


def test_same_version_is_not_written_twice(spark, scratch):
    wh = Warehouse(spark, root=f"{scratch}/wh_resume", prefix="resume_")
    first = wh.replace(spark.range(4), "gold", "t", version="run1")
    again = wh.replace(spark.range(100), "gold", "t", version="run1")
    assert first.path == again.path and wh.table("gold", "t").count() == 4
    wh.replace(spark.range(7), "gold", "t", version="run2")
    assert wh.table("gold", "t").count() == 7


def test_batch_append_is_idempotent(spark, scratch):
    wh = Warehouse(spark, root=f"{scratch}/wh_append", prefix="append_")
    wh.append(spark.range(3), "bronze", "t", "b1")
    wh.append(spark.range(3), "bronze", "t", "b1")
    wh.append(spark.range(2), "bronze", "t", "b2")
    assert wh.table("bronze", "t").count() == 5


def test_cluster_without_a_warehouse_folder_keeps_tables_beside_its_checkpoints(spark, data_root, monkeypatch):
    from strata import session
    from strata.jobs import extracts

    monkeypatch.setattr(spark.sparkContext, "master", "spark://somewhere:7077")
    monkeypatch.setattr(session, "default_warehouse_dir", lambda spark: spark.conf.get("spark.sql.warehouse.dir"))
    rejects = extracts.extract_rejects(spark, f"{data_root}/sf0.001")
    assert rejects.count() > 0
    assert all(f.startswith("file:") and "/checkpoints/" in f for f in rejects.inputFiles())


def test_strict_load_fails_on_an_impossible_date_and_keeps_the_old_table(spark, scratch):
    from strata.schemas import BRONZE

    wh = Warehouse(spark, root=f"{scratch}/wh_strict", prefix="strict_")
    # Made-up rows: one sale on 30 February, one customer delivered twice.
    rows = {
        "crm_sales_details": [("SO1", "P1", 1, 20230230, 20230301, 20230302, 10, 1, 10)],
        "crm_cust_info": [(1, "CU1", "A", "B", "S", "F", None), (1, "CU1", "A", "C", "S", "F", None)],
    }

    def bronze(table):
        return spark.createDataFrame(rows.get(table, []), BRONZE[table])

    P.load_silver(wh, bronze, "lenient", dedupe=False)
    assert wh.table("silver", "crm_cust_info").count() == 2
    with pytest.raises(P.LoadFailed):
        P.load_silver(wh, bronze, "strict", strict=True)
    assert wh.table("silver", "crm_sales_details").first().sls_order_dt is None
    assert wh.table("silver", "crm_cust_info").count() == 1


def test_failed_staging_is_recorded(spark, scratch):
    wh = Warehouse(spark, root=f"{scratch}/wh_staging", prefix="staging_")
    bad = spark.range(1).select(F.lit("source_erp/b/LOC_A101.csv").alias("file_name"), (F.lit(1) / F.col("id")).cast("long").alias("line_no"), F.lit("x").alias("line"))
    with pytest.raises(P.LoadFailed):
        P.load_bronze(wh, bad, "r")
    assert [a.status for a in wh.audit("r").collect()] == ["failed"]


def test_replaced_tables_can_change_columns_and_take_batches(spark, scratch, monkeypatch):
    wh = Warehouse(spark, root=f"{scratch}/wh_columns", prefix="columns_")
    wh.replace(spark.range(5), "silver", "t")
    changed = spark.range(3).select(F.col("id").cast("string").alias("name"))
    with monkeypatch.context() as m:
        m.setattr(wh, "_view", lambda *a: 1 / 0)  # a stop between writing and moving the table
        with pytest.raises(ZeroDivisionError):
            wh.replace(changed, "silver", "t")
    assert wh.table("silver", "t").columns == ["id"] and wh.table("silver", "t").count() == 5
    wh.replace(changed, "silver", "t")
    for batch in ("b1", "b1", "b2"):
        wh.append(changed, "silver", "t", batch)
    assert wh.table("silver", "t").columns == ["name"] and wh.table("silver", "t").count() == 9
    assert wh.append_new(changed, "silver", "t", ("name",), "b3") is None


def test_a_build_is_seen_as_a_whole(spark, scratch, monkeypatch):
    wh = Warehouse(spark, root=f"{scratch}/wh_build", prefix="build_")

    def write(build, **tables):
        return [wh.write_build(df, "gold", name, build) for name, df in tables.items()]

    wh.publish("gold", write("1", a=spark.range(1), b=spark.range(1)))
    later = write("2", a=spark.range(2), b=spark.range(2))
    held = wh.published("gold", ("a", "b"))
    assert wh.table("gold", "a").count() == wh.table("gold", "b").count() == 1
    wh.publish("gold", later)
    assert wh.table("gold", "a").count() == wh.table("gold", "b").count() == 2
    assert held["a"].count() == held["b"].count() == 1
    # New columns: until the switch the old rows stay readable.
    wider = write("3", a=spark.range(3).withColumn("more", F.lit("x")), b=spark.range(3))
    view = wh._view
    with monkeypatch.context() as m:
        m.setattr(wh, "_view", lambda layer, name, *a: 1 / 0 if name == "current_build" else view(layer, name, *a))
        with pytest.raises(ZeroDivisionError):
            wh.publish("gold", wider)
    assert {r.more for r in wh.table("gold", "a").collect()} == {None} and wh.table("gold", "a").count() == 2
    wh.publish("gold", wider)
    assert [(r.id, r.more) for r in wh.table("gold", "a").orderBy("id").collect()] == [(0, "x"), (1, "x"), (2, "x")]
    assert wh.table("gold", "b").count() == 3


def test_failed_gold_build_keeps_facts_joined_to_their_own_customers(spark, scratch, monkeypatch):
    from strata.schemas import BRONZE

    wh = Warehouse(spark, root=f"{scratch}/wh_gold", prefix="gold_")

    def source(customers):
        # Made-up rows: each order is of the customer with the same number.
        rows = {
            "crm_cust_info": [(i, f"CU{i}", f"N{i}", "X", "S", "F", None) for i in customers],
            "crm_sales_details": [(f"SO{i}", "P1", i, 20230201, 20230202, 20230203, 10, 1, 10) for i in customers],
        }
        return lambda table: spark.createDataFrame(rows.get(table, []), BRONZE[table])

    P.load_silver(wh, source([5, 6]), "one")
    P.build_gold(wh, "one")
    P.load_silver(wh, source([1, 5, 6]), "two")  # the new customer takes the first key
    with monkeypatch.context() as m:
        m.setattr(P.gold, "fact_sales", lambda *a: 1 / 0)
        with pytest.raises(P.LoadFailed):
            P.build_gold(wh, "two")

    def named():
        fact, customers = wh.table("gold", "fact_sales"), wh.table("gold", "dim_customers")
        return {(r.order_number, r.customer_number) for r in fact.join(customers, "customer_key").collect()}

    assert named() == {("SO5", "CU5"), ("SO6", "CU6")}
    P.build_gold(wh, "two")
    assert named() == {("SO1", "CU1"), ("SO5", "CU5"), ("SO6", "CU6")}
