"""Sources and sinks: JDBC reads (embedded in-memory Derby, no server), schema checks,
append by column list, and the remaining join and table operators on small tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from shipsync.functions.dates import cast_date, date_offset, date_text
from shipsync.functions.text import cast_text, cast_text_bounded, coalesce_sources, substring_prefix, upper_case
from shipsync.operators.aggregates import agg_max_fallback, union_distinct
from shipsync.operators.filters import filter_current_rows, filter_equals, filter_in_list, filter_is_null, filter_like_any
from shipsync.operators.joins import (
    join_cross_source, join_current_version, join_derived_table, join_header_line, join_star,
)
from shipsync.operators.tables import add_columns, project_constants, project_mapping, retype_columns
from shipsync.schemas import SOURCE_SCHEMAS
from shipsync.sources.sinks import sink_append, sink_replace
from shipsync.sources.tables import SchemaMismatch, conform, scan_remote_query, scan_table

DERBY = "jdbc:derby:memory:shipsync_test;create=true"


def test_remote_query_reads_in_parallel_partitions(spark):
    # office rows made up for the test, held by an in-process Derby database
    rows = [(i, f"R{i:03d}") for i in range(1, 101)]
    spark.createDataFrame(rows, "dsco_sales_channel_office_key bigint, dsco_office_number string").write.jdbc(
        DERBY, "offices", mode="overwrite", properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    )
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    sql = ('SELECT "dsco_sales_channel_office_key", "dsco_office_number" FROM offices '
           'WHERE "dsco_sales_channel_office_key" > 10')
    df = scan_remote_query(spark, DERBY, sql, props, partition_column="dsco_sales_channel_office_key",
                           lower_bound=1, upper_bound=100, num_partitions=4, schema=SOURCE_SCHEMAS["dim_sales_office"])
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == 90 and df.columns == ["dsco_sales_channel_office_key", "dsco_office_number"]
    single = scan_remote_query(spark, DERBY, sql, props)
    assert single.count() == 90


def test_conform_widens_ints_and_refuses_shifted_timestamps(spark):
    df = spark.createDataFrame([(1, "x")], "dsco_sales_channel_office_key int, dsco_office_number string")
    out = conform(df, SOURCE_SCHEMAS["dim_sales_office"])
    assert dict(out.dtypes)["dsco_sales_channel_office_key"] == "bigint"
    bad = spark.createDataFrame([(1, dt.datetime(2026, 1, 1))], "soh_source_header_id bigint, soh_entered_date timestamp")
    with pytest.raises(SchemaMismatch):
        conform(bad, SOURCE_SCHEMAS["ods_order_header"])


def test_append_by_column_list_fills_typed_nulls(spark, scratch):
    path = os.path.join(scratch, "t")
    sink_replace(spark.createDataFrame([("a", "b", 1)], "x string, y string, n int"), path)
    sink_append(spark.createDataFrame([("c",)], "x string"), path, ["x"])
    back = sorted((tuple(r) for r in scan_table(spark, path).collect()), key=str)
    assert back == [("a", "b", 1), ("c", None, None)]


def test_append_to_a_plain_folder_keeps_its_rows(spark, scratch):
    path = os.path.join(scratch, "plain")
    spark.createDataFrame([("a",)], "x string").write.parquet(path)
    sink_append(spark.createDataFrame([("b",)], "x string"), path)
    assert sorted(r["x"] for r in scan_table(spark, path).collect()) == ["a", "b"]


def test_star_and_current_version_joins(spark):
    fact = spark.createDataFrame([(1, 10, 20), (2, 11, 21), (3, 12, 99)], "f int, a int, b int")
    a = spark.createDataFrame([(10, 1, "a10"), (11, 0, "a11")], "ak int, cur int, an string")
    b = spark.createDataFrame([(20, "b20"), (21, "b21")], "bk int, bn string")
    out = join_star(fact, [(a, "a", "ak", "left", "cur"), (b, "b", "bk", "inner", None)])
    assert sorted((r["f"], r["an"], r["bn"]) for r in out.collect()) == [(1, "a10", "b20"), (2, None, "b21")]
    cv = join_current_version(fact, a, "a", "ak", "cur")
    assert sorted((r["f"], r["an"]) for r in cv.collect()) == [(1, "a10"), (2, None), (3, None)]


def test_derived_and_cross_source_joins(spark):
    base = spark.createDataFrame([(1, "x"), (2, "y")], "id int, k string")
    derived = spark.createDataFrame([(1, 5), (1, 6)], "id int, v int").groupBy("id").agg(F.max("v").alias("v"))
    other = spark.createDataFrame([("X", "ok")], "kk string, note string")
    out = join_cross_source(join_derived_table(base, derived, "id"),
                            [(other, lambda left, right: F.upper(left["k"]) == right["kk"])])
    assert sorted((r["id"], r["v"], r["note"]) for r in out.collect()) == [(1, 6, "ok"), (2, None, None)]


def test_header_line_join(spark):
    rows = spark.createDataFrame([("100", "1"), ("100", "2"), ("007", "1")], "so string, line string")
    header = spark.createDataFrame([(1, 100, 1), (2, 100, 0), (3, 7, 1)], "hid bigint, num bigint, active int")
    lines = spark.createDataFrame([(1, 1, 1, "ea ", "T1"), (1, 2, 1, "FT", "T2"), (2, 1, 1, "EA", "OLD"),
                                   (3, 1, 1, "EA", "T7")],
                                  "lhid bigint, lnum int, lactive int, uom string, tag string")
    out = join_header_line(rows, header, lines, "so", "num", "hid", "active", "lhid", "lnum", "line", "lactive", "uom")
    assert sorted((r["so"], r["line"], r["tag"]) for r in out.collect()) == [
        ("007", "1", None), ("100", "1", "T1"), ("100", "2", None)]


def test_table_and_filter_operators(spark):
    df = spark.createDataFrame([(1, "ea", "0-x", None), (0, "EA ", "7-Unknown", "s")],
                               "cur int, uom string, key string, sub string")
    assert filter_current_rows(df, "cur").count() == 1
    assert filter_equals(df, {"cur": 0}).count() == 1
    assert filter_in_list(df, "uom", ["EA"]).count() == 2
    assert df.where(filter_like_any("key", ["0-%", "%Unknown"])).count() == 2
    assert df.where(filter_is_null("sub")).count() == 1
    shaped = project_constants(project_mapping(df, {"k": "key", "k2": F.col("key")}), {"flag": 1})
    shaped = retype_columns(add_columns(shaped, {"extra": "string"}), {"flag": "string"})
    assert shaped.dtypes == [("k", "string"), ("k2", "string"), ("flag", "string"), ("extra", "string")]


def test_max_fallback_and_union_distinct(spark):
    df = spark.createDataFrame([("g", None, "b"), ("g", "A", "z"), ("h", None, None)], "g string, p string, f string")
    out = {r["g"]: r["t"] for r in agg_max_fallback(df, ["g"], "t", "p", "f").collect()}
    assert out == {"g": "b", "h": None}
    a = spark.createDataFrame([("x",), ("y",)], "v string")
    assert union_distinct(a, a).count() == 2


def test_conversions(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 12, 1, 13, 5), decimal.Decimal(12345678901234567890123456789012345), "abc")],
                               "ts timestamp_ntz, big decimal(38,0), s string")
    r = df.select(cast_date("ts").alias("d"), date_text("ts").alias("t"), cast_text_bounded("big").alias("b"),
                  cast_text("big").alias("c"), substring_prefix("s", 2).alias("p"), upper_case("s").alias("u"),
                  coalesce_sources(F.lit(None).cast("string"), "s").alias("co")).collect()[0]
    assert r["d"] == dt.date(2026, 12, 1) and r["t"] == "2026-12-01"
    assert r["b"] == r["c"][:30] and len(r["c"]) == 35
    assert (r["p"], r["u"], r["co"]) == ("ab", "ABC", "abc")
    assert date_offset(dt.date(2026, 12, 1), -10) == dt.datetime(2026, 11, 21)
