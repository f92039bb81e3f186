"""Daily runs: atomic publication, restart after a partial run, independent backfill dates,
CSV round trip, account mirror, change set and schema checks of the snapshot load."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shipsync import jobs
from shipsync.session import ensure_checkpoint_dir, work_path
from shipsync.config import StagingConfig
from shipsync.plans import shipments as S
from shipsync.plans import sync as Y
from shipsync.schemas import SHIPMENT_STAGES
from shipsync.sources.sinks import RunStore, as_of_label, current_folders, read_csv_export, sink_csv_export
from shipsync.sources.tables import load_sources

CFG = StagingConfig()


def counts(df):
    return {r[0]: r[1] for r in df.select("table_name", df.columns[-1]).collect()}


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def sources(spark, sf001):
    return load_sources(spark, sf001)


def test_daily_sync_publishes_complete_runs(spark, sources, scratch):
    first = counts(Y.daily_sync(spark, sources, CFG, scratch))
    store = RunStore(spark, scratch)
    run1 = store.current_run()
    assert set(first) == set(SHIPMENT_STAGES)
    for name in SHIPMENT_STAGES:
        assert store.read_current(name).count() == first[name]
    second = counts(Y.daily_sync(spark, sources, CFG, scratch))
    run2 = store.current_run()
    assert first == second and run1 != run2
    for name in ("stg_orders", "stg_assets", "stg_products"):
        assert bag(store.read_table(run1, name)) == bag(store.read_table(run2, name))


def test_restart_finishes_a_partial_run(spark, sources, scratch):
    fresh = counts(Y.daily_sync(spark, sources, CFG, os.path.join(scratch, "fresh")))
    target = os.path.join(scratch, "stopped")
    store = RunStore(spark, target)
    run = store.open_run(as_of_label(CFG.as_of), repr(CFG))
    store.write_table(run, "stg_accounts", S.stg_accounts(sources, CFG))
    # a writer that stopped part-way: some rows of the next table, no completion record
    partial = store.new_attempt_path(run, "stg_addresses")
    S.stg_products(sources, CFG).limit(3).write.parquet(partial)
    assert store.current_run() is None
    resumed = counts(Y.daily_sync(spark, sources, CFG, target))
    assert resumed == fresh
    assert store.current_run() == run
    assert store.read_current("stg_addresses").columns == list(S.ADDRESS_COLUMNS)
    assert store.read_current("stg_addresses").count() == fresh["stg_addresses"]
    uninterrupted = RunStore(spark, os.path.join(scratch, "fresh"))
    for name in SHIPMENT_STAGES:
        assert bag(store.read_current(name)) == bag(uninterrupted.read_current(name)), name


def test_backfill_dates_are_independent(spark, sources, scratch):
    days = [dt.date(2026, 11, 30), dt.date(2026, 12, 1)]
    both = Y.daily_sync_backfill(spark, sources, CFG, days, os.path.join(scratch, "a"))
    single = Y.daily_sync_backfill(spark, sources, CFG, days[1:], os.path.join(scratch, "b"))
    got = {(r["as_of"], r["table_name"]): r["row_count"] for r in both.collect()}
    alone = {(r["as_of"], r["table_name"]): r["row_count"] for r in single.collect()}
    assert len(got) == 16
    assert all(got[k] == v for k, v in alone.items())


def test_empty_window_gives_empty_tables_with_schemas(spark, sources, scratch):
    cfg = CFG.replace(as_of=dt.date(2030, 1, 1))
    out = counts(Y.daily_sync(spark, sources, cfg, scratch))
    assert set(out.values()) == {0}
    store = RunStore(spark, scratch)
    assert store.read_current("stg_assets").columns == list(S.ASSET_COLUMNS)


def test_csv_round_trip_keeps_null_apart_from_empty(spark, scratch):
    # made-up rows for the test: quotes, separators, line breaks, spaces and tabs
    rows = [("a", ' say "hi", ok '), ("", None), (None, "line\nbreak\t"), ('""', "x")]
    df = spark.createDataFrame(rows, "a string, b string").withColumn("d", F.lit(dt.date(2026, 12, 1)))
    path = os.path.join(scratch, "csv")
    sink_csv_export(df.repartition(3), path)
    back = read_csv_export(spark, path, "a string, b string, d date")
    assert bag(back) == bag(df)
    first_lines = [open(os.path.join(path, f)).readline() for f in os.listdir(path) if f.startswith("part-")]
    assert all(line == "a,b,d\n" for line in first_lines)


def test_csv_of_an_empty_table_has_a_header(spark, scratch):
    path = os.path.join(scratch, "csv")
    sink_csv_export(spark.createDataFrame([], "a string, b string"), path)
    assert [open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-")] == ["a,b\n"]


def test_stage_writes_its_table(spark, sf001):
    returned = jobs.stg_products(spark, sf001)
    table = spark.read.parquet(*current_folders(spark, jobs.stage_path(spark, sf001, "stg_products")))
    assert table.count() > 0 and bag(table) == bag(returned)


def test_account_mirror_upsert_rerun_is_noop(spark, sources, scratch):
    days = [dt.date(2026, 11, 29), dt.date(2026, 11, 30), dt.date(2026, 12, 1)]
    mirror = Y.account_mirror_upsert(spark, sources, CFG, days, scratch)
    again = Y.account_mirror_upsert(spark, sources, CFG, days[-1:], scratch)
    assert bag(mirror) == bag(again)
    keys = [r["warehouse_id"] for r in mirror.collect()]
    assert len(keys) == len(set(keys))
    latest = {r["warehouse_id"] for r in S.stg_accounts(sources, CFG, with_id=False).collect() if r["warehouse_id"]}
    assert all(r["last_as_of"] == dt.date(2026, 12, 1) for r in mirror.collect() if r["warehouse_id"] in latest)


def test_change_set_against_itself_is_empty(spark, sources):
    products = S.stg_products(sources, CFG)
    assert Y.staging_change_set(products, products).count() == 0


def test_snapshot_refuses_incompatible_schema(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    good = pq.read_table(os.path.join(sf001, "dim_sales_office.parquet"))
    pq.write_table(good, os.path.join(src, "dim_sales_office.parquet"))
    # a deliberately mistyped table, made up for the test: the key column holds text
    bad = pa.table({"dsco_sales_channel_office_key": pa.array(["x"]), "dsco_office_number": pa.array(["R1"])})
    pq.write_table(bad, os.path.join(src, "dim_sales_personnel.parquet"))
    out = {r["table_name"]: r["rows_read"] for r in Y.source_snapshot_load(
        spark, lambda name: spark.read.parquet(os.path.join(src, f"{name}.parquet")), os.path.join(scratch, "snap"), CFG.as_of, ["dim_sales_office", "dim_sales_personnel"]).collect()}
    assert out == {"dim_sales_office": good.num_rows, "dim_sales_personnel": None}
    assert not os.path.exists(os.path.join(scratch, "snap", "dim_sales_personnel"))


def test_asset_change_set_matches_a_direct_comparison(spark, sources):
    old_cfg = CFG.replace(as_of=dt.date(2026, 11, 30))
    old, new = S.stg_assets(sources, old_cfg), S.stg_assets(sources, CFG)
    got = {r["dw_shipments_key"]: r["change"] for r in Y.staging_change_set(old, new, "dw_shipments_key").collect()}
    before = {r["dw_shipments_key"]: tuple(r) for r in old.collect()}
    after = {r["dw_shipments_key"]: tuple(r) for r in new.collect()}
    want = {}
    for k in set(before) | set(after):
        if k not in before:
            want[k] = "insert"
        elif k not in after:
            want[k] = "delete"
        elif before[k] != after[k]:
            want[k] = "update"
    assert got == want and want


def test_account_mirror_matches_a_direct_merge(spark, sources, scratch):
    days = [dt.date(2026, 11, 29), dt.date(2026, 11, 30), dt.date(2026, 12, 1)]
    mirror = {r["warehouse_id"]: tuple(r) for r in Y.account_mirror_upsert(spark, sources, CFG, days, scratch).collect()}
    want = {}
    fields = ("recordtypeid", "name", "phone", "phone2", "email", "oracle_customer_number", "dw_source_system")
    order = ("name", "phone", "phone2", "email", "dw_source_system")
    for d in days:
        best = {}
        for r in S.stg_accounts(sources, CFG.replace(as_of=d), with_id=False).collect():
            if r["warehouse_id"] is None:
                continue
            rank = tuple((v is not None, v or "") for v in (r[c] for c in order))
            if r["warehouse_id"] not in best or rank > best[r["warehouse_id"]][0]:
                best[r["warehouse_id"]] = (rank, r)
        for k, (_, r) in best.items():
            want[k] = (k, *[r[c] for c in fields], d)
    assert mirror == want


@pytest.fixture
def side_by_side(monkeypatch):
    """Replaces daily_sync by a short wait; holds how many runs were under way as each began."""
    running, found = [], []

    def run(spark, sources, cfg, target):
        running.append(target)
        found.append(len(running))
        time.sleep(0.2)
        running.remove(target)
        return spark.createDataFrame([], Y.COUNT_SCHEMA)

    monkeypatch.setattr(Y, "daily_sync", run)
    return found


def test_backfill_dates_follow_one_another(spark, scratch, side_by_side):
    Y.daily_sync_backfill(spark, {}, CFG, Y.date_range(dt.date(2026, 11, 29), dt.date(2026, 12, 1)), scratch)
    assert side_by_side == [1, 1, 1]


def test_compared_runs_follow_one_another(spark, scratch, side_by_side):
    with pytest.raises(FileNotFoundError):  # the replaced runs write no tables
        Y.staging_rerun_check(spark, {}, CFG, os.path.join(scratch, "a"), os.path.join(scratch, "b"))
    assert side_by_side == [1, 1]


def test_stages_of_a_run_follow_one_another(spark, scratch, monkeypatch):
    """Stages planned at once would add up in the driver's memory. The facts are made up for the test."""
    running, most, order = [], [], []

    def write_table(store, run, table, df):
        running.append(table)
        order.append(table)
        time.sleep(0.1)
        most.append(len(running))
        running.remove(table)
        return 0

    monkeypatch.setattr(RunStore, "write_table", write_table)
    monkeypatch.setattr(Y, "_stage_builders", lambda *_: {name: lambda: spark.range(1) for name in SHIPMENT_STAGES})
    facts = spark.createDataFrame([(dt.datetime(2026, 11, 30),)], "fs_etl_load_date timestamp")
    counts = Y.daily_sync(spark, {"fact_shipments": facts}, StagingConfig(), scratch)
    assert max(most) == 1 and order == list(SHIPMENT_STAGES)
    assert [tuple(row) for row in counts.collect()] == [(name, 0) for name in SHIPMENT_STAGES]


def test_backfill_counts_equal_each_days_stages(spark, sources, scratch):
    days = [dt.date(2026, 11, 25), dt.date(2026, 12, 1)]
    got = {(r["as_of"], r["table_name"]): r["row_count"]
           for r in Y.daily_sync_backfill(spark, sources, CFG, days, scratch).collect()}
    for d in days:
        stages = S.build_shipment_stages(sources, CFG.replace(as_of=d), with_ids=False)
        for name, df in stages.items():
            assert got[(d, name)] == df.count(), (d, name)


def test_too_long_value_fails_the_write_and_publishes_nothing(spark, sources, scratch):
    cfg = CFG.replace(declared_widths={"stg_accounts": {"warehouse_id": 3}})
    with pytest.raises(Exception):
        Y.daily_sync(spark, sources, cfg, scratch)
    store = RunStore(spark, scratch)
    assert store.current_run() is None


def test_account_mirror_is_the_same_for_any_order_of_days(spark, sources, scratch):
    days = [dt.date(2026, 11, 29), dt.date(2026, 11, 30), dt.date(2026, 12, 1)]
    in_order = bag(Y.account_mirror_upsert(spark, sources, CFG, days, f"{scratch}/a"))
    for day in (days[2], days[0], days[1]):
        late = Y.account_mirror_upsert(spark, sources, CFG, [day], f"{scratch}/b")
    assert bag(late) == in_order


def test_unfinished_run_is_resumed_only_with_equal_settings(spark, scratch):
    store = RunStore(spark, scratch)
    first = store.open_run("day", "lookback 3")
    assert store.open_run("day", "lookback 3") == first
    assert store.open_run("day", "lookback 10") != first


def test_working_folder_is_stable(spark):
    first = work_path(spark, "job")
    for _ in range(300):
        ensure_checkpoint_dir(spark)
    assert work_path(spark, "job") == first
