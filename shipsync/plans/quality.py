"""Data-quality diagnostics of the sources and staged tables.

They answer questions a staging run otherwise hides: which keys are orphans,
which versions are stale, which orders fan out, which keys collide. Counts are
distributed aggregates; key sets are pre-aggregated before any join, so a hot
key costs one row per partition, not one row per fact.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipsync.config import StagingConfig
from shipsync.functions.dates import date_from_key
from shipsync.functions.text import fold, trim_spaces
from shipsync.operators.filters import filter_current_rows
from shipsync.operators.joins import distinct_keys, shuffled, spread_join
from shipsync.plans.lookups import eligible_orders, eligible_shipment_keys
from shipsync.plans.shipments import (
    FACT_COLUMNS, JOB_ADDRESS_PARTS, Sources, job_address_key, rep_key, window_facts,
)
from shipsync.schemas import SOURCE_SCHEMAS, UPSERT_KEYS
from shipsync.sources.sinks import current_folders, sink_append
from shipsync.sources.tables import scan_table

# (dimension name, fact key, dimension table, dimension key, current flag or None)
DIMENSIONS = (
    ("order_info", "fs_order_info_key", "dim_order_info", "doi_order_info_key", None),
    ("billto", "fs_customer_billto_key", "dim_billto", "dcb_customer_billto_key", "dcb_current_row"),
    ("shipto", "fs_customer_shipto_key", "dim_shipto", "dcs_customer_shipto_key", "dcs_current_row"),
    ("job", "fs_job_key", "dim_job", "dj_job_key", "dj_current_row"),
    ("product", "fs_product_key", "dim_product", "dep_equipment_product_key", None),
    ("personnel", "fs_sales_channel_personnel_key", "dim_sales_personnel", "dscp_sales_channel_personnel_key", None),
    ("office", "fs_sales_channel_office_key", "dim_sales_office", "dsco_sales_channel_office_key", None),
)


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value: the pre-aggregated form joined against dimensions."""
    return df.groupBy(F.col(key).alias("_fk")).agg(F.count(F.lit(1)).alias("_n"))


def orphan_dimension_keys(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Eligible shipments (and distinct key values) whose key finds no row of each dimension."""
    ships = eligible_shipment_keys(sources, cfg, *[d[1] for d in DIMENSIONS])
    parts = []
    for name, fk, table, dk, _ in DIMENSIONS:
        counts = _key_counts(ships, fk)
        dim_keys = distinct_keys(sources[table], dk, "_dk")
        orphans = counts.join(dim_keys, counts["_fk"] == dim_keys["_dk"], "left_anti")
        parts.append(
            orphans.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_shipments"),
                F.count(F.col("_fk")).alias("orphan_keys"),
            ).select(F.lit(name).alias("dimension"), "orphan_shipments", "orphan_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_dimension_references(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Eligible shipments pointing at stale, current or missing versions of versioned dimensions."""
    ships = eligible_shipment_keys(sources, cfg, "fs_customer_billto_key", "fs_customer_shipto_key", "fs_job_key")
    parts = []
    for name, fk, table, dk, flag in DIMENSIONS:
        if flag is None:
            continue
        counts = _key_counts(ships, fk)
        dim = sources[table].select(F.col(dk).alias("_dk"), F.col(flag).alias("_flag"))
        x = counts.join(dim, counts["_fk"] == dim["_dk"], "left")
        parts.append(
            x.agg(
                F.coalesce(F.sum(F.when(x["_dk"].isNotNull() & ~F.col("_flag").eqNullSafe(F.lit(1)), F.col("_n"))), F.lit(0))
                .cast("long").alias("stale_shipments"),
                F.coalesce(F.sum(F.when(F.col("_flag") == 1, F.col("_n"))), F.lit(0)).cast("long").alias("current_shipments"),
                F.coalesce(F.sum(F.when(x["_dk"].isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("missing_shipments"),
            ).select(F.lit(name).alias("dimension"), "stale_shipments", "current_shipments", "missing_shipments")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_fact_rows(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Shipment keys loaded more than once and whether all copies are identical."""
    fact = sources["fact_shipments"]
    copies = fact.groupBy("fs_shipments_key").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    repeated = fact.join(copies.select("fs_shipments_key"), "fs_shipments_key", "left_semi")
    variants = repeated.distinct().groupBy("fs_shipments_key").agg(F.count(F.lit(1)).alias("_variants"))
    out = copies.join(variants, "fs_shipments_key")
    return out.select("fs_shipments_key", "copies", (F.col("_variants") == 1).alias("identical"))


def order_header_conflicts(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Sales orders with several legacy headers, with their distinct POs and entry dates."""
    h = sources["legacy_order_header"]
    groups = h.groupBy(fold("soh_sales_order_number").alias("_so")).agg(
        F.min("soh_sales_order_number").alias("so_number"),
        F.count(F.lit(1)).alias("headers"),
        F.count_distinct("soh_customer_po_number").alias("customer_pos"),
        F.count_distinct(F.to_date("soh_order_entry_date")).alias("entry_dates"),
    ).where(F.col("headers") >= 2)
    shipped = eligible_orders(sources, cfg).select(fold("so_number").alias("_s")).distinct()
    x = groups.join(shipped, groups["_so"] == shipped["_s"], "left")
    return x.select("so_number", "headers", "customer_pos", "entry_dates", F.col("_s").isNotNull().alias("shipped"))


def job_address_key_collisions(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Job-address keys shared by several jobs: spelling variants of one site vs different sites."""
    jobs = sources["dim_job"].select(
        "dj_job_key", job_address_key(cfg).alias("k"),
        F.struct(*[F.upper(trim_spaces(p)).alias(p) for p in JOB_ADDRESS_PARTS]).alias("site"),
    ).where(F.col("k").isNotNull())
    g = jobs.groupBy(fold("k").alias("_k")).agg(
        F.min("k").alias("job_address_key"),
        F.count(F.lit(1)).alias("jobs"),
        F.count_distinct("dj_job_key").alias("_distinct_jobs"),
        F.count_distinct("k").alias("spellings"),
        F.count_distinct("site").alias("sites"),
    )
    return g.where(F.col("_distinct_jobs") >= 2).select("job_address_key", "jobs", "spellings", "sites")


def quoted_key_breaks(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Eligible orders whose job-site key holds a double quote, which loses the staged address link."""
    ships = eligible_shipment_keys(sources, cfg, "fs_order_info_key", "fs_job_key")
    oi = sources["dim_order_info"].select("doi_order_info_key", "doi_sales_order_number")
    jobs = filter_current_rows(sources["dim_job"], "dj_current_row").select(
        "dj_job_key", job_address_key(cfg).alias("job_address_key")
    ).where(F.col("job_address_key").contains('"'))
    x = ships.join(oi, ships["fs_order_info_key"] == oi["doi_order_info_key"]).join(
        jobs, ships["fs_job_key"] == jobs["dj_job_key"]
    )
    return x.groupBy(F.col("doi_sales_order_number").alias("so_number"), "job_address_key").agg(
        F.count(F.lit(1)).alias("shipments")
    )


def order_header_coverage(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Eligible orders by which order stores hold a header: both, legacy, ods or none."""
    spark = sources["fact_shipments"].sparkSession
    orders = eligible_orders(sources, cfg)
    ods = sources["ods_order_header"].where(F.col("soh_active_record") == 1).select(
        F.rtrim(F.col("soh_order_number").cast("string")).alias("_o")
    ).distinct()
    leg = sources["legacy_order_header"].select(fold("soh_sales_order_number").alias("_l")).distinct()
    x = orders.join(ods, F.rtrim("so_number") == ods["_o"], "left").join(leg, fold("so_number") == leg["_l"], "left")
    has_o, has_l = F.col("_o").isNotNull(), F.col("_l").isNotNull()
    cat = (F.when(has_o & has_l, "both").when(has_l, "legacy").when(has_o, "ods").otherwise("none"))
    counts = x.groupBy(cat.alias("category")).agg(F.count(F.lit(1)).alias("orders"))
    categories = spark.createDataFrame([("both",), ("legacy",), ("ods",), ("none",)], "category string")
    return categories.join(counts, "category", "left").select(
        "category", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")
    )


def asset_link_gaps(assets: DataFrame) -> DataFrame:
    """Staged assets missing their order link, job-address link or tag."""
    a = assets.agg(
        F.count_if(F.col("order_warehouse_id").isNull()).alias("order"),
        F.count_if(F.col("job_address_warehouse_id").isNull()).alias("job_address"),
        F.count_if(F.col("tag").isNull()).alias("tag"),
        F.count(F.lit(1)).alias("assets"),
    )
    return a.select(
        F.explode(F.array(
            F.struct(F.lit("order").alias("link"), F.col("order").alias("missing")),
            F.struct(F.lit("job_address").alias("link"), F.col("job_address").alias("missing")),
            F.struct(F.lit("tag").alias("link"), F.col("tag").alias("missing")),
        )).alias("g"),
        "assets",
    ).select("g.link", F.col("g.missing").cast("long").alias("missing"), F.col("assets").cast("long"))


def late_arriving_shipments(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Per load date, shipments loaded more than a week after they shipped and the largest lag."""
    ships = sources["fact_shipments"].select("fs_shipments_key", "fs_shipdate_key", "fs_etl_load_date").distinct()
    lag = F.datediff(F.to_date("fs_etl_load_date"), date_from_key("fs_shipdate_key"))
    x = ships.select(F.to_date("fs_etl_load_date").alias("load_date"), lag.alias("lag_days")).where(
        F.col("lag_days") > 7
    )
    return x.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("late_shipments"), F.max("lag_days").cast("int").alias("max_lag_days")
    )


def order_number_text_mismatch(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Order numbers that miss their current-store header only because of text vs numeric form."""
    nums = sources["dim_order_info"].select(F.col("doi_sales_order_number").alias("so_number")).distinct().where(
        F.col("so_number").rlike("^[0-9]+ *$")
    )
    active = sources["ods_order_header"].where(F.col("soh_active_record") == 1).select(
        "soh_order_number", F.col("soh_order_number").cast("string").alias("_text")
    )
    texts = active.select("_text").distinct()
    unmatched = nums.join(texts, F.rtrim("so_number") == texts["_text"], "left_anti")
    value = F.rtrim("so_number").try_cast("decimal(38,0)")
    pairs = unmatched.join(active, value == active["soh_order_number"].cast("decimal(38,0)"))
    return pairs.select("so_number", "soh_order_number").distinct()


def unknown_member_usage(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Eligible shipments carrying unknown-member sentinels: product, job, office, rep."""
    ships = eligible_shipment_keys(
        sources, cfg, "fs_product_key", "fs_job_key", "fs_sales_channel_office_key", "fs_sales_channel_personnel_key"
    )
    offices = sources["dim_sales_office"].where(fold("dsco_office_number") == cfg.unknown_office.lower()).select(
        F.col("dsco_sales_channel_office_key").alias("_o")
    )
    rep_number = F.col("dscp_personnel_id").cast("string")
    reps = sources["dim_sales_personnel"].where(rep_key(rep_number, F.col("dscp_office_number")) == "").select(
        F.col("dscp_sales_channel_personnel_key").alias("_p")
    )
    x = ships.join(offices, ships["fs_sales_channel_office_key"] == offices["_o"], "left").join(
        reps, ships["fs_sales_channel_personnel_key"] == reps["_p"], "left"
    )
    a = x.agg(
        F.count_if(F.col("fs_product_key") == -1).alias("product"),
        F.count_if(F.col("fs_job_key") == -1).alias("job"),
        F.count_if(F.col("_o").isNotNull()).alias("office"),
        F.count_if(F.col("_p").isNotNull()).alias("rep"),
    )
    return a.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("sentinel"), F.col(n).cast("long").alias("shipments"))
        for n in ("product", "job", "office", "rep")
    ])).alias("s")).select("s.sentinel", "s.shipments")


def current_version_conflicts(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Bill-to customer numbers without exactly one current version."""
    b = sources["dim_billto"]
    g = b.groupBy(F.col("dcb_oracle_customer_number").alias("customer_number")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("dcb_current_row") == 1).alias("current_versions"),
    )
    return g.where(F.col("current_versions") != 1)


def order_variant_counts(orders: DataFrame) -> DataFrame:
    """Sales orders staged as several rows, with their distinct POs and entry dates."""
    g = orders.groupBy("so_number").agg(
        F.count(F.lit(1)).alias("variants"),
        F.count_distinct("customer_po").alias("customer_pos"),
        F.count_distinct("order_entry_date").alias("entry_dates"),
    )
    return g.where(F.col("variants") > 1)


def repeated_row_count(df: DataFrame, first: str, per_value: DataFrame | None = None) -> DataFrame:
    """Rows beyond the first copy of each group of identical rows (NULL equal to NULL), one row.

    Identical rows share their first column, so only rows whose first-column value
    occurs more than once are compared in full; all other rows shuffle just that
    one column, pre-aggregated on the map side.
    """
    per_value = per_value if per_value is not None else df.groupBy(first).agg(F.count(F.lit(1)).alias("_n"))
    repeated_keys = per_value.where(F.col("_n") > 1).select(F.col(first).alias("_rk"))
    candidates = df.join(repeated_keys, df[first].eqNullSafe(repeated_keys["_rk"]), "left_semi")
    copies = candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("violations"))


def _fact_keys() -> Column:
    """A fact row's dimension keys, as (dimension, key)."""
    return F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(fk).alias("key")) for name, fk, *_ in DIMENSIONS])


def _dimension_keys(sources: Sources) -> DataFrame:
    """The distinct keys (dimension, key) of all dimensions."""
    members = None
    for name, _, table, dk, _ in DIMENSIONS:
        more = distinct_keys(sources[table], dk, "key").withColumn("dimension", F.lit(name))
        members = more if members is None else members.unionByName(more)
    return members


def orphan_counts(fact: DataFrame, sources: Sources) -> DataFrame:
    """(check_name, violations): fact rows whose key finds no row, per dimension, in one pass over the fact."""
    counts = fact.select(F.inline(_fact_keys())).groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("_n"))
    orphans = counts.join(_dimension_keys(sources), ["dimension", "key"], "left_anti")
    names = [f"orphan_{name}" for name, *_ in DIMENSIONS]
    totals = [F.coalesce(F.sum(F.when(F.concat(F.lit("orphan_"), "dimension") == n, F.col("_n"))), F.lit(0)).alias(n) for n in names]
    return orphans.agg(*totals).unpivot([], names, "check_name", "violations")


def orphans_by_load_date(sources: Sources, days: Sequence[date]) -> DataFrame:
    """(load_date, dimension, orphans): rows loaded on each of the days whose key finds no row; 0 where all do."""
    asked = sources["fact_shipments"].sparkSession.createDataFrame([(day, name) for day in days for name, *_ in DIMENSIONS], "load_date date, dimension string")
    if not days:
        return asked.withColumn("orphans", F.lit(0).cast("long"))
    # One range of load dates reaches the scan; the last join leaves out days in between that weren't asked for.
    loaded = F.col("fs_etl_load_date")
    fact = sources["fact_shipments"].where((loaded >= F.lit(min(days))) & (loaded < F.lit(max(days) + timedelta(days=1))))
    keys = fact.select(F.to_date(loaded).alias("load_date"), F.inline(_fact_keys()))
    counts = keys.groupBy("load_date", "dimension", "key").agg(F.count(F.lit(1)).alias("n"))
    orphans = counts.join(_dimension_keys(sources), ["dimension", "key"], "left_anti").groupBy("load_date", "dimension").agg(F.sum("n").alias("n"))
    return asked.join(orphans, ["load_date", "dimension"], "left").select("load_date", "dimension", F.coalesce("n", F.lit(0)).alias("orphans"))


def orphan_key_history(spark: SparkSession, sources: Sources, days: Sequence[date], target: str) -> DataFrame:
    """Record how many keys of each day's load had no dimension row on the day they were first counted, and report all days.

    Dimensions are completed later, so the count of a past day can't be had again: a day that is
    recorded is left alone, and new days are appended together. The loads of the given days should be
    over. Returns (load_date, dimension, orphans, change), the change since the recorded day before.
    """
    path = f"{target}/orphan_keys"
    recorded = {row.load_date for row in scan_table(spark, path).select("load_date").distinct().collect()} if current_folders(spark, path) else None
    new = sorted(set(days) - (recorded or set()))
    if new or recorded is None:
        sink_append(orphans_by_load_date(sources, new), path)
    before = F.lag("orphans").over(Window.partitionBy("dimension").orderBy("load_date"))
    return scan_table(spark, path).select("load_date", "dimension", "orphans", (F.col("orphans") - before).alias("change"))


def source_quality_report(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Rows breaking basic promises in every source table, and orphan fact keys (43 rows)."""
    out = orphan_counts(sources["fact_shipments"], sources).select(F.lit("fact_shipments").alias("table_name"), "check_name", "violations")
    for table in SOURCE_SCHEMAS:
        df = sources[table]
        first = df.columns[0]
        per_value = df.groupBy(first).agg(F.count(F.lit(1)).alias("_n"))
        first_checks = per_value.agg(
            F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_n"))), F.lit(0)).alias("null_first_column"),
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("repeated_first_column"),
        ).unpivot([], ["null_first_column", "repeated_first_column"], "check_name", "violations")
        repeated = repeated_row_count(df, first, per_value).select(F.lit("repeated_row").alias("check_name"), "violations")
        out = out.unionByName(first_checks.unionByName(repeated).select(F.lit(table).alias("table_name"), "check_name", "violations"))
    return out


def fact_quarantine(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Window fact rows classified before staging: the first failing check per shipment, or NULL.

    Copies are compared in full only for shipment keys loaded more than once.
    """
    window = window_facts(sources, cfg).select(*FACT_COLUMNS)
    per_key = window.groupBy("fs_shipments_key").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("fs_equipment").isNull() | F.col("fs_returned").isNull()).alias("_null_flag"),
        *[F.first(d[1]).alias(d[1]) for d in DIMENSIONS[:5]],
    )
    repeated = per_key.where(F.col("_copies") > 1).select("fs_shipments_key")
    variants = (
        window.join(shuffled(repeated), "fs_shipments_key", "left_semi").distinct()
        .groupBy("fs_shipments_key").agg(F.count(F.lit(1)).alias("_variants"))
    )
    x = per_key.join(shuffled(variants), "fs_shipments_key", "left")
    checks = [(F.coalesce(F.col("_variants"), F.lit(1)) > 1, "conflicting_copies"), (F.col("_null_flag"), "null_flag")]
    for name, fk, table, dk, _ in DIMENSIONS[:5]:
        keys = distinct_keys(sources[table], dk, f"_has_{name}")
        x = spread_join(x, fk, keys, f"_has_{name}")
        checks.append((F.col(f"_has_{name}").isNull(), f"orphan_{name}"))
    reason = None
    for cond, label in checks:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    return x.select("fs_shipments_key", reason.alias("reason"), reason.isNotNull().alias("quarantined"))


def fact_quarantine_rows(sources: Sources, cfg: StagingConfig, verdict: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted window fact rows unchanged, quarantined window fact rows with their reason), by the verdict per shipment."""
    rows = window_facts(sources, cfg).select(*FACT_COLUMNS).distinct()
    x = rows.join(shuffled(verdict), "fs_shipments_key")
    accepted = x.where(~F.col("quarantined")).select(*FACT_COLUMNS)
    quarantined = x.where(F.col("quarantined")).select(*FACT_COLUMNS, "reason")
    return accepted, quarantined


def upsert_key_conflicts(stages) -> DataFrame:
    """External IDs held by more than one staged row, per table; an upsert by ID would keep one.

    stages maps table names to staged DataFrames. IDs compare exactly; NULL IDs
    are left out (they cannot be upserted at all).
    """
    parts = []
    for table, key in UPSERT_KEYS:
        df = stages[table]
        ids = df.select(F.col(key).cast("string").alias("external_id")).where(F.col("external_id").isNotNull())
        counts = ids.groupBy("external_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        parts.append(counts.select(F.lit(table).alias("table_name"), "external_id", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
