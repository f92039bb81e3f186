"""DataFrame operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shipsync.operators.aggregates import agg_product_list, agg_survivorship_max, distinct_rows, union_append
from shipsync.operators.filters import filter_hierarchy, filter_load_window, hierarchy_role
from shipsync.operators.joins import join_cast_key, join_padded_prefix, join_touched_members, join_validate_reference
from shipsync.operators.tables import assign_identity, enforce_widths, update_where


def test_folded_distinct_keeps_smallest_spelling(spark):
    df = spark.createDataFrame([("acme", "x"), ("ACME", "x"), ("Acme  ", "X"), ("other", None), ("OTHER", None)],
                               "name string, p string")
    rows = sorted(distinct_rows(df).collect(), key=lambda r: r["name"])
    assert [tuple(r) for r in rows] == [("ACME", "X"), ("OTHER", None)]


def test_exact_distinct_keeps_case_variants(spark):
    df = spark.createDataFrame([("a",), ("A",), ("a",)], "v string")
    assert distinct_rows(df, fold_text=False).count() == 2


def test_survivorship_max_is_textual_and_independent(spark):
    df = spark.createDataFrame([("o1", "9", "A"), ("o1", "10", "B"), ("O1 ", None, None)], "k string, rep string, job string")
    out = agg_survivorship_max(df, ["k"], ["rep", "job"]).collect()
    assert [tuple(r) for r in out] == [("O1 ", "9", "B")]


def test_survivorship_max_ties_take_code_point_largest(spark):
    df = spark.createDataFrame([("k", "abc"), ("k", "ABC"), ("k", "ABD")], "k string, v string")
    assert agg_survivorship_max(df, ["k"], ["v"]).collect()[0]["v"] == "ABD"
    df2 = spark.createDataFrame([("k", "abc"), ("k", "ABC")], "k string, v string")
    assert agg_survivorship_max(df2, ["k"], ["v"]).collect()[0]["v"] == "abc"


def test_validate_reference_never_multiplies_rows(spark):
    orders = spark.createDataFrame([(1, "J-1 Oak"), (2, "J-1 OAK"), (3, 'J-6" Pipe'), (4, None), (5, "J-none")],
                                   "id int, job string")
    staged = spark.createDataFrame([("J-1 OAK",), ("J-1 oak",), ('J-6"" Pipe',), (None,)], "warehouse_id string")
    out = {r["id"]: r["job"] for r in join_validate_reference(orders, "job", staged, "warehouse_id").collect()}
    assert out == {1: "J-1 Oak", 2: "J-1 OAK", 3: None, 4: None, 5: None}
    parent = {r["id"]: r["job"] for r in
              join_validate_reference(orders, "job", staged, "warehouse_id", keep="parent").collect()}
    assert parent[1] == "J-1 OAK" and parent[2] == "J-1 OAK"


def test_touched_members_once_per_dimension_row(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, v string")
    fact = spark.createDataFrame([(1,)] * 50 + [(3,), (None,)], "fk bigint")
    assert sorted(r["k"] for r in join_touched_members(dim, fact, "k", "fk").collect()) == [1, 3]


def test_cast_key_compares_text(spark):
    left = spark.createDataFrame([("007",), ("7",)], "so string")
    right = spark.createDataFrame([(7,)], "n bigint")
    out = {r["so"]: r["n"] for r in join_cast_key(left, right, "so", "n").collect()}
    assert out == {"007": None, "7": 7}


def test_padded_prefix_join(spark):
    ships = spark.createDataFrame([(1, "A1", "12"), (2, "A2", "12345"), (3, "A3", "12"), (4, "A4", "3")],
                                  "s int, so string, line string")
    cands = spark.createDataFrame(
        [("A1", "0012.0001", "t1"), ("a1 ", "0013.0001", "t2"), ("A2", "1234.0001", "t3"), ("A3", None, "t4"),
         ("A3", "0012.0002", "t5")],
        "o string, l string, tag string",
    )
    out = sorted((r["s"], r["tag"]) for r in join_padded_prefix(ships, cands, "so", "line", "o", "l").collect())
    assert out == [(1, "t1"), (2, None), (3, "t4"), (3, "t5"), (4, None)]


def test_hierarchy_roles(spark):
    df = spark.createDataFrame([("A", "A"), ("B", "A"), ("C", None)], "id string, parent string")
    roots, children = filter_hierarchy(df, "id", "parent")
    assert [r["id"] for r in roots.collect()] == ["A"]
    assert [r["id"] for r in children.collect()] == ["B"]
    assert [r[0] for r in df.select(hierarchy_role("id", "parent")).collect()] == ["root", "child", None]


def test_load_window_edges(spark):
    rows = [(dt.datetime(2026, 11, 21, 0, 0, 0),), (dt.datetime(2026, 11, 21, 0, 0, 1),),
            (dt.datetime(2026, 12, 5, 12, 0),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    kept = [r["ts"] for r in filter_load_window(df, "ts", dt.date(2026, 12, 1), 10).collect()]
    assert kept == [dt.datetime(2026, 11, 21, 0, 0, 1), dt.datetime(2026, 12, 5, 12, 0)]


def test_product_list_sorted_distinct(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (2, "B"), (2, "a"), (3, None)], "k bigint, v string")
    out = {r["k"]: (r["products"], r["product_count"]) for r in agg_product_list(df, "k", "v").collect()}
    assert out == {1: ("a;b", 2), 2: ("B;a", 2)}


def test_union_append_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2,)], "id int")
    assert sorted(tuple(r) for r in union_append(a, b).collect()) == [(1, "x"), (2, None)]


def test_update_where(spark):
    df = spark.createDataFrame([("Unknown",), ("R1",)], "o string")
    out = update_where(df, F.col("o") == "Unknown", {"o": F.lit("")})
    assert [r["o"] for r in out.collect()] == ["", "R1"]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_identity_is_dense_ordered_and_partitioning_independent(spark, partitions):
    df = spark.createDataFrame([(i % 7, f"v{i:03d}") for i in range(200)], "g int, v string").repartition(5)
    out = assign_identity(df, ["g", "v"], partitions=partitions).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(1, 201))
    ordered = [(r["g"], r["v"]) for r in sorted(out, key=lambda r: r["id"])]
    assert ordered == sorted(ordered)


def test_identity_start_offset(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "x int")
    assert sorted(r["id"] for r in assign_identity(df, ["x"], start=11).collect()) == [11, 12, 13, 14, 15]


def test_width_enforcement_fails_the_query(spark):
    df = spark.createDataFrame([("x" * 10,)], "w string")
    assert enforce_widths(df, {"w": 10}).count() == 1
    with pytest.raises(Exception):
        enforce_widths(df, {"w": 9}).collect()


def test_lookup_join_isolating_hot_keys_matches_plain_join(spark):
    from shipsync.operators.joins import hot_keys, lookup_join

    fact = spark.createDataFrame([(1, i) for i in range(300)] + [(k, k) for k in range(2, 40)] + [(None, 0)],
                                 "k bigint, v int")
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(1, 30)], "dk bigint, name string")
    assert hot_keys(fact, "k") == [1]
    plain = sorted(tuple(r) for r in lookup_join(fact, dim, "k", "dk", isolate=False).fillna(-1).collect())
    split = sorted(tuple(r) for r in lookup_join(fact, dim, "k", "dk", isolate=True).fillna(-1).collect())
    assert plain == split and len(plain) == 339


def test_reference_check_spreads_a_hot_key(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    # made-up rows: one key on two thirds of them, no key on the rest
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("job"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        checked = join_validate_reference(rows, "job", spark.createDataFrame([("hot",), ("other",)], "warehouse_id string"), "warehouse_id")
        per_task = checked.groupBy(F.spark_partition_id().alias("task"), "job").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for job, total in (("hot", 2000), (None, 1000)):
        counts = [r["count"] for r in per_task if r["job"] == job]
        assert sum(counts) == total and max(counts) < total * 0.7


def physical_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_reference_check_sends_no_keys_through_the_driver(spark, capsys):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id int, job string")
    checked = join_validate_reference(rows, "job", spark.createDataFrame([("A ",), ("c",)], "warehouse_id string"), "warehouse_id")
    assert "Broadcast" not in physical_plan(checked, capsys)
    assert sorted(checked.collect()) == [(1, "a"), (2, None), (3, None)]


def test_duplicate_texts_are_found_by_one_digest(spark, capsys):
    texts = spark.createDataFrame([("a", "X ", 1), ("A", "x", 1), ("a", None, 1), ("a", "", 1), ("a", None, 1)], "p string, q string, n int")
    once, merged = distinct_rows(texts), agg_survivorship_max(texts, ["p", "q"], ["n"])
    for df, keys in ((once, 2), (merged, 1)):
        shuffled_by = physical_plan(df, capsys).partition("hashpartitioning(")[2].partition("), ENSURE")[0]
        assert len(shuffled_by.split(",")) == keys + 1  # the last is the number of partitions
        assert {tuple(r) for r in df.collect()} == {("A", "X ", 1), ("a", None, 1), ("a", "", 1)}
        assert df.count() == 3
