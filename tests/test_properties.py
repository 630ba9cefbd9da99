"""Operators checked against brute-force versions on generated inputs with ties, NULLs,
repeats and one hot key."""

import random
from collections import Counter
from contextlib import contextmanager
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.dedupe import latest_per_key
from strata.operators.keys import assign_surrogate_keys
from strata.operators.ordering import asc, desc
from strata.plans.approx import heavy_hitters
from strata.plans.reports import basket_pairs

SETTINGS = settings(max_examples=8, deadline=None)


@contextmanager
def many_ranges(spark, partitions=16):
    """Keeps small inputs spread over several shuffle partitions (no adaptive coalescing)."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
values = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.integers(0, 3))),
                  min_size=1, max_size=60)


@SETTINGS
@given(rows=values, parts=st.integers(1, 7))
def test_surrogate_keys_equal_a_global_ranking(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
    with many_ranges(spark, parts + 3):
        keyed = assign_surrogate_keys(df, [asc("a"), asc("b")], "k")
    got = sorted((r.k, r.a, r.b) for r in keyed.collect())
    assert [k for k, _, _ in got] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or 0), (r[1] is not None, r[1] or 0)))
    assert [(a, b) for _, a, b in got] == expected


@SETTINGS
@given(rows=values)
def test_latest_per_key_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, d int")
    got = sorted(((r.k is not None, r.k or 0), r.d) for r in latest_per_key(df, ["k"], [desc("d")]).collect())
    best = {}
    for k, d in rows:
        cur = best.get(k, "unset")
        if cur == "unset" or (cur is None and d is not None) or (d is not None and cur is not None and d > cur):
            best[k] = d
    assert got == sorted(((k is not None, k or 0), d) for k, d in best.items())


def test_latest_per_key_matches_ranking_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([None, 1, 2]), rng.choice(["x", "y", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k int, d int, s string")
    w = Window.partitionBy("k").orderBy(F.col("d").desc_nulls_last(), F.col("s").asc_nulls_first())
    ranked = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    mine = latest_per_key(df, ["k"], [desc("d")])
    assert sorted(map(str, ranked.collect())) == sorted(map(str, mine.collect()))


def _orders(seed):
    rng = random.Random(seed)
    rows = []
    for o in range(40):
        for _ in range(rng.randint(1, 5)):
            rows.append((f"SO{o}", rng.randint(1, 8)))
    rows += [("HUGE", p) for p in range(1, 30)]  # one order far larger than a block
    rows += [("SO1", None), ("SO1", 3), ("SO1", 3)]  # NULL product and repeated lines
    return rows


def test_basket_pairs_equal_brute_force(spark):
    rows = _orders(5)
    fact = spark.createDataFrame(rows, "order_number string, product_key bigint")
    got = {(r.product_a, r.product_b): r.orders_together for r in basket_pairs(fact, block_size=4).collect()}
    baskets = {}
    for o, p in rows:
        if p is not None:
            baskets.setdefault(o, set()).add(p)
    counts = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    assert got == {pair: n for pair, n in counts.items() if n >= 3}


def test_heavy_hitters_match_exact_counts_on_skewed_and_flat_keys(spark):
    rng = random.Random(11)
    keys = ["HOT"] * 3000 + [f"K{int(rng.paretovariate(1.2))}" for _ in range(6000)] + [None] * 50
    rng.shuffle(keys)
    for values in (keys, [f"F{i % 5000:05d}" for i in range(10000)]):
        df = spark.createDataFrame([(k,) for k in values], "k string").repartition(6)
        got = [(r.k, r.approx_lines) for r in heavy_hitters(df, "k", k=20).collect()]
        exact = Counter(k for k in values if k is not None)
        assert got == sorted(exact.items(), key=lambda x: (-x[1], x[0]))[:20]


def test_next_in_order_splits_a_hot_key_and_matches_brute_force(spark):
    from strata.operators.ordering import SortKey
    from strata.operators.versions import next_in_order

    rng = random.Random(7)
    rows = [("HOT", rng.choice([None, *range(40)]), rng.randint(1, 500)) for _ in range(600)]
    rows += [(rng.choice([None, "A", "B"]), rng.choice([None, 1, 2, 3]), rng.randint(1, 5)) for _ in range(200)]
    rows += [("HOT", 5, 7)] * 30  # exact repeats
    df = spark.createDataFrame(rows, "k string, s int, i int").repartition(5)
    with many_ranges(spark):
        got = next_in_order(df, "k", [SortKey("s"), SortKey("i")], "s", "nxt").collect()
    expected = []
    for k in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == k), key=lambda r: ((r[1] is not None, r[1] or 0), r[2]))
        for a, b in zip(group, group[1:] + [None]):
            expected.append((k, a[1], a[2], None if b is None else b[1]))
    norm = lambda rs: sorted(rs, key=repr)
    assert norm(tuple(r) for r in got) == norm(expected)


def test_salted_lookup_equals_plain_join(spark):
    from strata.operators.skew import lookup_join

    rng = random.Random(13)
    fact_rows = [("HOT", i) for i in range(900)] + [(rng.choice([None, "A", "B", "C", "Z"]), i) for i in range(300)]
    dim_rows = [("HOT", 1), ("HOT", 2), ("A", 3), ("B", 4), (None, 5)]
    fact = spark.createDataFrame(fact_rows, "k string, i int")
    dim = spark.createDataFrame(dim_rows, "dk string, v int")
    with many_ranges(spark):
        salted = lookup_join(fact, dim, "k", "dk", broadcast_rows=0).select("k", "i", "v").collect()
        plain = fact.join(dim, fact.k == dim.dk, "left").select("k", "i", "v").collect()
    assert sorted(map(repr, salted)) == sorted(map(repr, plain))


def test_large_dimensions_are_joined_without_sorting_the_fact(spark, monkeypatch):
    from strata.operators import skew

    monkeypatch.setattr(skew, "HASH_JOIN_ROWS", 0)
    fact = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, i int")
    joined = skew.lookup_join(fact, spark.createDataFrame([("a", 5)], "dk string, v int"), "k", "dk", broadcast_rows=0)
    assert "ShuffledHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.i, r.v) for r in joined.collect()) == [(1, 5), (2, None), (3, None)]


def test_salted_range_and_anti_joins_equal_plain_joins(spark):
    from strata.operators.joins import anti_join
    from strata.operators.skew import lookup_join

    rng = random.Random(17)
    fact = spark.createDataFrame(
        [("HOT", rng.randint(0, 30)) for _ in range(800)] + [(rng.choice([None, "A", "Q"]), rng.randint(0, 30)) for _ in range(200)],
        "k string, d int",
    )
    versions = spark.createDataFrame([("HOT", 0, 9), ("HOT", 10, None), ("A", 5, 20)], "vk string, start int, stop int")

    def valid(f, v):
        return (v["start"] <= f["d"]) & (v["stop"].isNull() | (v["stop"] >= f["d"]))

    with many_ranges(spark):
        salted = lookup_join(fact, versions, "k", "vk", broadcast_rows=0, extra=valid).select("k", "d", "start").collect()
        plain = fact.join(versions, (fact.k == versions.vk) & valid(fact, versions), "left").select("k", "d", "start").collect()
        assert sorted(map(repr, salted)) == sorted(map(repr, plain))
        parents = spark.createDataFrame([("hot ",), ("A",), (None,)], "p string")
        orphans = sorted(r.k for r in anti_join(fact, parents, "k", "p", broadcast_rows=0).collect())
    assert orphans == sorted(k for k, _ in fact.collect() if k == "Q")
