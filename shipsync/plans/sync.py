"""Daily jobs: build and write every staging table of a run, resume a stopped run,
backfill a date range, export CSV for the CRM loader, snapshot the sources,
maintain the account mirror and compute day-over-day change sets.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipsync.config import StagingConfig
from shipsync.operators.tables import enforce_widths
from shipsync.plans import shipments as S
from shipsync.plans.channels import build_channel_stages
from shipsync.schemas import CHANNEL_STAGES, SHIPMENT_STAGES, SOURCE_SCHEMAS
from shipsync.sources.loads import LoadStore
from shipsync.sources.sinks import RunStore, as_of_label, sink_csv_export, sink_replace
from shipsync.sources.tables import SchemaMismatch, conform

Sources = Mapping[str, DataFrame]

COUNT_SCHEMA = "table_name string, row_count long"


def _counts_frame(spark: SparkSession, counts: Sequence[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(list(counts), COUNT_SCHEMA)


def _stage_builders(sources: Sources, cfg: StagingConfig, table: Callable[[str], DataFrame]) -> dict:
    """How to build each shipment stage; dependencies are read back through `table`."""
    return {
        "stg_accounts": lambda: S.stg_accounts(sources, cfg),
        "stg_addresses": lambda: S.stg_addresses(sources, cfg),
        "stg_order_extract": lambda: S.stg_order_extract(sources, cfg),
        "stg_order_enriched": lambda: S.stg_order_enriched(
            sources, cfg, table("stg_order_extract"), table("stg_accounts"), table("stg_addresses")
        ),
        "stg_orders": lambda: S.stg_orders(sources, cfg, table("stg_order_enriched")),
        "stg_products": lambda: S.stg_products(sources, cfg),
        "stg_asset_extract": lambda: S.stg_asset_extract(sources, cfg),
        "stg_assets": lambda: S.stg_assets(
            sources, cfg, table("stg_asset_extract"), table("stg_orders"), table("stg_addresses")
        ),
    }


def run_stages(
    spark: SparkSession,
    store: RunStore,
    run: str,
    names: Sequence[str],
    builders: Mapping[str, Callable[[], DataFrame]],
    widths: Mapping[str, Mapping[str, int]] | None = None,
) -> list[tuple[str, int]]:
    """Write each table of a run, skipping tables already recorded as done.

    The tables are written one after the other, in the order of `names`: the plans of
    wide stages take much of the driver's memory, and more at once would add up. Later
    stages read earlier ones back from their written files, which cuts the lineage: a
    lost executor never recomputes an upstream stage.
    """

    def build(name: str) -> int:
        rows = store.done_rows(run, name)
        if rows is None:
            df = builders[name]()
            if widths and name in widths:
                df = enforce_widths(df, widths[name])
            rows = store.write_table(run, name, df)
        return rows

    return [(name, build(name)) for name in names]


def daily_sync(
    spark: SparkSession, sources: Sources, cfg: StagingConfig, target: str, stages: Sequence[str] = SHIPMENT_STAGES
) -> DataFrame:
    """Build and write the shipment staging tables for cfg.as_of; return (table_name, row_count).

    `stages` must hold the stages that its own members read, each before them.

    Resumes an unfinished run of the same configuration (tables already recorded as
    done are kept) and publishes the run only after every table is written.
    """
    store = RunStore(spark, target)
    run = store.open_run(as_of_label(cfg.as_of), repr(cfg) if tuple(stages) == SHIPMENT_STAGES else f"{cfg!r} {stages!r}")
    window = S.window_facts(sources, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    staged_sources = dict(sources, fact_shipments=window)
    try:
        # Fill the cache once, before the stages read parts of it.
        window.count()
        builders = _stage_builders(staged_sources, cfg, lambda n: store.read_table(run, n))
        counts = run_stages(spark, store, run, stages, builders, cfg.declared_widths)
    finally:
        window.unpersist()
    store.complete(run)
    return _counts_frame(spark, counts)


def staged_tables(
    spark: SparkSession, sources: Sources, cfg: StagingConfig, root: str, stages: Sequence[str] = SHIPMENT_STAGES
) -> dict[str, DataFrame]:
    """Run daily_sync for cfg.as_of in a folder of its own under root and read its tables back."""
    target = f"{root.rstrip('/')}/{as_of_label(cfg.as_of)}"
    daily_sync(spark, sources, cfg, target, stages)
    store = RunStore(spark, target)
    return {name: store.read_current(name) for name in stages}


def crm_orders(spark: SparkSession, orders: DataFrame, target: str) -> DataFrame:
    """Write the chosen row of each order and the other rows as two tables of one run, `chosen` and `for_review`; return the first."""
    store = RunStore(spark, f"{target}/orders")
    run = store.open_run("orders", uuid.uuid4().hex)
    for name, rows in zip(("chosen", "for_review"), S.one_row_per_order(orders), strict=True):
        store.write_table(run, name, rows)
    store.complete(run)
    return store.read_table(run, "chosen")


def daily_sync_backfill(
    spark: SparkSession, sources: Sources, cfg: StagingConfig, dates: Iterable[date], target: str
) -> DataFrame:
    """One independent daily_sync per as_of date, each in its own location under target.

    The dates are staged one after the other, since the plans of the stages take the driver's memory. Each run is
    atomic on its own.
    """
    dates = list(dates)
    if not dates:
        return spark.createDataFrame([], "as_of date, table_name string, row_count long")

    def one(d: date) -> DataFrame:
        counts = daily_sync(spark, sources, cfg.replace(as_of=d), f"{target.rstrip('/')}/{as_of_label(d)}")
        return counts.select(F.lit(d).cast("date").alias("as_of"), "table_name", "row_count")

    frames = [one(d) for d in dates]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def date_range(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def channel_directory_sync(spark: SparkSession, channel_sources: Sources, cfg: StagingConfig, target: str) -> DataFrame:
    """Write the four channel staging tables as one atomic snapshot; return their row counts."""
    store = RunStore(spark, target)
    run = store.open_run("snapshot")
    builders = build_channel_stages(channel_sources, cfg, lambda n: store.read_table(run, n))
    counts = run_stages(spark, store, run, CHANNEL_STAGES, builders)
    store.complete(run)
    return _counts_frame(spark, counts)


def staging_rerun_check(
    spark: SparkSession, sources: Sources, cfg: StagingConfig, first_target: str, second_target: str
) -> DataFrame:
    """Run daily_sync twice, one run after the other, and compare each table of the two runs
    as a multiset of rows, ignoring identity columns."""
    for target in (first_target, second_target):
        daily_sync(spark, sources, cfg, target)
    a, b = RunStore(spark, first_target), RunStore(spark, second_target)
    parts = []
    for name in SHIPMENT_STAGES:
        t1, t2 = a.read_current(name), b.read_current(name)
        if "id" in t1.columns:
            t1, t2 = t1.drop("id"), t2.drop("id")
        both = t1.withColumn("_side", F.lit(1)).unionByName(t2.withColumn("_side", F.lit(-1)))
        copies = both.groupBy(*t1.columns).agg(F.count_if(F.col("_side") == 1).alias("_rows"), F.sum("_side").alias("_more"))
        totals = copies.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.abs("_more")), F.lit(0)).alias("differing_rows"))
        parts.append(totals.select(F.lit(name).alias("table_name"), "rows", "differing_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def crm_csv_export(spark: SparkSession, store_target: str, export_target: str) -> DataFrame:
    """Write every table of the current complete run as quoted CSV; return records written per table.

    The counts are those recorded when the run wrote its tables, which never change afterwards.
    """
    store = RunStore(spark, store_target)
    run = store.current_run()

    def export(name: str) -> tuple[str, int]:
        sink_csv_export(store.read_table(run, name), f"{export_target.rstrip('/')}/{name}")
        return name, store.done_rows(run, name)

    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(export, SHIPMENT_STAGES))
    return spark.createDataFrame(counts, "table_name string, rows_written long")


def source_snapshot_load(
    spark: SparkSession, read: Callable[[str], DataFrame], target: str, snapshot_date: date, names: Iterable[str] | None = None
) -> DataFrame:
    """Copy each source table, checked against its declared schema, into a dated snapshot folder.

    `read` gives a table by its name, from files or from a remote database
    (``scan_remote_query``). A table whose columns are missing or of an incompatible type is not written;
    its row reports rows_read NULL. Loading a date again publishes a new version
    of that date's snapshot.
    """
    results = []
    for name in names or SOURCE_SCHEMAS:
        try:
            df = conform(read(name), SOURCE_SCHEMAS[name], name)
        except SchemaMismatch:
            results.append((name, None))
            continue
        path = sink_replace(df, f"{target.rstrip('/')}/{name}/snapshot_date={snapshot_date.isoformat()}")
        results.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(results, "table_name string, rows_read long")


def account_mirror_upsert(
    spark: SparkSession, sources: Sources, cfg: StagingConfig, dates: Iterable[date], mirror: str
) -> DataFrame:
    """Merge each day's staged accounts into a persistent mirror keyed by warehouse_id.

    Days may come in any order and late. For each account the newest day it was
    staged on wins, so a late day adds the accounts that are missing and leaves
    newer rows alone. A day already applied is skipped. Each merge is a load of its
    own that holds the whole mirror; readers see the one before until it is complete.
    """
    store = LoadStore(spark, mirror)
    for d in sorted(dates):
        if d.isoformat() in (load.label for load in store.loads()):
            continue
        staged = S.stg_accounts(sources, cfg.replace(as_of=d), with_id=False).where(F.col("warehouse_id").isNotNull())
        best = F.max(F.struct("name", "phone", "phone2", "email", "dw_source_system", "recordtypeid",
                              "oracle_customer_number"))
        day = staged.groupBy("warehouse_id").agg(best.alias("r")).select(
            "warehouse_id", "r.recordtypeid", "r.name", "r.phone", "r.phone2", "r.email", "r.oracle_customer_number",
            "r.dw_source_system", F.lit(d).cast("date").alias("last_as_of"),
        )
        old = mirrored_accounts(store)
        if old is not None:
            newer = old.where(F.col("last_as_of") > F.lit(d)).select("warehouse_id")
            day = day.join(newer, "warehouse_id", "left_anti")
            kept = old.join(day.select("warehouse_id"), "warehouse_id", "left_anti")
            day = kept.unionByName(day)
        store.append(d.isoformat(), {"accounts": day})
    return mirrored_accounts(store)


def mirrored_accounts(store: LoadStore) -> DataFrame | None:
    rows = store.read("accounts", newest=True)
    return None if rows is None else rows.drop("load")


def staging_change_set(old: DataFrame, new: DataFrame, key: str = "warehouse_id__c") -> DataFrame:
    """Inserts, updates and deletes between two versions of a staged table, by external ID."""
    cols = [c for c in new.columns if c != key]
    o = old.select(key, F.struct(*cols).alias("_old"))
    n = new.select(key, F.struct(*cols).alias("_new"))
    x = o.join(n, key, "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("insert"))
        .when(F.col("_new").isNull(), F.lit("delete"))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("update"))
    )
    return x.select(key, change.alias("change")).where(F.col("change").isNotNull())
