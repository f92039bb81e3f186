"""Day-over-day deltas, the refreshed copy, lasting numbers and stored totals: what is written, what is
left alone, and what happens on a repeated or stopped run."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shipsync.config import StagingConfig
from shipsync.operators.changes import compare_versions, newest_changes, rows_to_send, with_changes
from shipsync.plans import accounts, refresh
from shipsync.plans import shipments as S
from shipsync.schemas import CHANGE_FEEDS, CHANGE_SCHEMAS
from shipsync.sources.loads import LoadStore
from shipsync.sources.tables import folder_reader, load_sources, read_source
from shipsync.streaming import orders

CFG = StagingConfig()
DAYS = [dt.date(2026, 11, 29), dt.date(2026, 11, 30), dt.date(2026, 12, 1)]


@pytest.fixture(scope="module")
def sources(spark, sf001):
    return load_sources(spark, sf001)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_versions_are_compared_by_whole_sets_of_rows(spark):
    # Rows made up for the test: an ID with several rows, spellings, NULL against '', another id number.
    schema = "key string, a string, b string, id long"
    old = [("several", "1", "x", 1), ("several", "2", "x", 2), ("Same ", "1", None, 3), ("empty", None, "x", 4), ("gone", "1", "1", 5), (None, "1", "1", 6)]
    new = [("several", "1", "x", 1), ("several", "3", "x", 2), ("Same ", "1", None, 9), ("empty", "", "x", 4), ("new", "1", "1", 5), (None, "2", "1", 6)]
    old, new = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    changes = compare_versions(old, new, "key")
    assert {r.spelling: (r.change, r.old_rows, r.new_rows) for r in changes.collect()} == {
        "several": ("update", 2, 2), "Same ": ("unchanged", 1, 1), "empty": ("update", 1, 1), "gone": ("expired", 1, 0), "new": ("insert", 0, 1),
    }
    assert bag(rows_to_send(new, "key", changes).select("key", "a")) == [("empty", ""), ("new", "1"), ("several", "1"), ("several", "3")]


def test_refresh_asks_for_new_shipments_only_and_changes_nothing_twice(spark, sf001, scratch):
    asked = []

    def read(name, where=""):
        asked.append((name, where))
        return folder_reader(spark, sf001)(name, where)

    assert refresh.first_copy(spark, read, scratch, dt.datetime(2026, 12, 1))
    before = {name: refresh.read_copy(spark, scratch, name).count() for name in ("fact_shipments", "dim_billto")}
    asked.clear()
    first = refresh.refresh_copy(spark, read, scratch).collect()
    assert [where for name, where in asked if name == "fact_shipments"] == ["fs_etl_load_date >= '2026-12-01 00:00:00'"]
    assert first[0].rows_before == before["fact_shipments"] and first[0].inserted > 0
    for row in first:
        copy = refresh.read_copy(spark, scratch, row.table_name)
        assert copy.count() == row.rows_after == copy.select(copy.columns[0]).distinct().count()
    for dimension, key, feed in CHANGE_FEEDS:
        want = with_changes(read_source(spark, sf001, dimension), read_source(spark, sf001, feed), key)
        assert bag(refresh.read_copy(spark, scratch, dimension)) == bag(want)
    loads = len(LoadStore(spark, scratch).loads())
    second = refresh.refresh_copy(spark, read, scratch).collect()
    assert [(r.rows_before, r.inserted, r.updated, r.rows_after) for r in second] == [(r.rows_after, 0, 0, r.rows_after) for r in first]
    assert len(LoadStore(spark, scratch).loads()) == loads


def test_a_late_older_change_loses(spark):
    # Changes made up for the test.
    feed = spark.createDataFrame([(7, 1, "old"), (9, 1, "new"), (9, 1, "new"), (8, 2, "added")], "change_key long, key long, name string")
    table = spark.createDataFrame([(1, "first"), (3, "kept")], "key long, name string")
    assert bag(newest_changes(feed, "key")) == [(8, 2, "added"), (9, 1, "new")]
    assert bag(with_changes(table, feed, "key")) == [(1, "new"), (2, "added"), (3, "kept")]


def test_a_stopped_load_is_never_seen_and_a_repeated_one_adds_nothing(spark, scratch):
    store, rows = LoadStore(spark, scratch), spark.range(3)
    assert store.read("numbers") is None
    assert store.append("first", {"numbers": rows, "others": rows})
    with pytest.raises(Exception, match="stopped"):
        store.append("second", {"numbers": rows, "others": spark.range(1).select(F.raise_error(F.lit("stopped")).alias("id"))})
    assert store.read("numbers").count() == 3 and not store.append("first", {"numbers": rows})
    assert store.append("second", {"numbers": rows}, "mark")
    assert (store.read("numbers").count(), store.read("numbers", newest=True).count(), store.read("numbers", label="second").count(), store.read("others").count()) == (6, 3, 3, 3)
    assert [(load.label, load.mark) for load in store.loads()] == [("first", ""), ("second", "mark")]


def test_a_new_day_gives_the_totals_of_a_full_rebuild(spark, sources, scratch):
    for day in DAYS:
        so_far = dict(sources, fact_shipments=sources["fact_shipments"].where(F.col("fs_etl_load_date") < F.lit(day + dt.timedelta(days=1))))
        grown = accounts.account_installed_base(spark, so_far, f"{scratch}/kept")
        assert bag(grown) == bag(accounts.account_installed_base(spark, so_far, f"{scratch}/{day}"))
    assert len(LoadStore(spark, f"{scratch}/kept").loads()) == len(DAYS)


def test_companies_match_by_letters_and_digits(spark):
    # Company names made up for the test.
    billto = [(1, 1, "Acme, Inc. ", "A"), (2, 1, "ACME INC", "A"), (3, 1, "Müller", "B"), (4, 1, "Twin 2", "C"), (5, 1, "twin-2", "D"), (6, 0, "Old", "E"), (7, 1, "--", "F")]
    jobs = [(1, 1, "acme inc", "Muller"), (2, 1, "MÜLLER", "Twin2"), (3, 1, "Old", "?"), (4, 1, None, "acmeinc"), (5, 0, "acme inc", None)]
    tables = {
        "dim_billto": spark.createDataFrame(billto, "k long, dcb_current_row int, dcb_customer_name string, dcb_oracle_customer_number string"),
        "dim_job": spark.createDataFrame(jobs, "dj_job_key long, dj_current_row int, dj_owner_name string, dj_general_contractor_name string"),
    }
    assert bag(accounts.job_party_accounts(tables)) == [
        (1, "A", "ACME INC", 1, None, 0), (2, "B", "Müller", 1, None, 2), (3, None, None, 0, None, 0), (4, None, None, 0, "A", 1),
    ]


def test_order_extract_follows_changes_in_any_order(spark, sf001, scratch):
    """Files of all four tables arrive in two calls, in shuffled order, with copies in different files; then everything comes again."""
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    tables = ["fact_shipments", *CHANGE_SCHEMAS]
    dimensions = load_sources(spark, sf001, ["dim_order_info", "dim_billto", "dim_shipto", "dim_job", "dim_sales_personnel", "dim_sales_office"])

    def arrive(part):
        for name in tables:
            table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
            order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
            os.makedirs(os.path.join(landing, f"{name}.parquet"), exist_ok=True)
            for half in range(2):
                rows = table.take(pa.array(order[2 * part + half :: 4], pa.int64()))
                pq.write_table(rows, os.path.join(landing, f"{name}.parquet", f"part-{part}{half}.parquet"))

    for part in range(2):
        arrive(part)
        extract = orders.stream_order_extract(spark, landing, dimensions, f"{work}/checkpoint", f"{work}/extract", CFG, max_files_per_trigger=1)
    changed = {name: with_changes(dimensions[name], read_source(spark, sf001, feed), key) for name, key, feed in CHANGE_FEEDS}
    want = bag(S.stg_order_extract(dimensions | changed | load_sources(spark, sf001, ["fact_shipments"]), CFG))
    assert bag(extract) == want and want
    # A new checkpoint reads all files again.
    again = orders.stream_order_extract(spark, landing, dimensions, f"{work}/lost", f"{work}/extract", CFG, max_files_per_trigger=1)
    assert bag(again) == want
