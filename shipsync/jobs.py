"""Runnable jobs: each takes a Spark session and the folder holding the source
tables (one ``<name>.parquet`` per table) and returns a DataFrame.

Business date and lookback come from ``cfg`` (a StagingConfig); jobs that write
take a target folder and default to a folder under the session's shared
checkpoint directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shipsync.config import StagingConfig
from shipsync.operators.tables import enforce_widths, materialised, width_violations
from shipsync.plans import accounts as A
from shipsync.plans import deltas as D
from shipsync.plans import lookups as L
from shipsync.plans import monitoring as M
from shipsync.plans import quality as Q
from shipsync.plans import refresh as R
from shipsync.plans import shipments as S
from shipsync.plans import sync as Y
from shipsync.session import work_path
from shipsync.sources.sinks import sink_replace
from shipsync.sources.tables import folder_reader, load_sources, read_source, table_path
from shipsync.streaming import orders as O
from shipsync.streaming import shipments as T


def _cfg(cfg: StagingConfig | None) -> StagingConfig:
    return cfg or StagingConfig()


def _src(spark: SparkSession, source_dir: str, *names: str):
    return load_sources(spark, source_dir, names or None)


def _work(spark: SparkSession, job: str, source_dir: str, *more: str) -> str:
    """A stable per-job, per-source working folder under the shared checkpoint directory."""
    tag = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:12]
    return work_path(spark, job, tag, *more)


FACT = "fact_shipments"
STAR = (FACT, "dim_order_info", "dim_billto", "dim_shipto", "dim_job", "dim_sales_personnel", "dim_sales_office")
ALL = (
    FACT, "dim_billto", "dim_shipto", "dim_job", "dim_order_info", "dim_product", "dim_sales_personnel",
    "dim_sales_office", "legacy_order_header", "legacy_order_line", "ods_order_header", "ods_order_line",
)


# ------------------------------------------------------------------ stages


def stage_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where a stage that runs on its own keeps its table."""
    return _work(spark, "staging", source_dir, name)


def publish_stage(spark: SparkSession, source_dir: str, name: str, rows: DataFrame, cfg: StagingConfig) -> DataFrame:
    """Replace the stage's table with the rows, checked against the declared widths, and return the table."""
    checked = enforce_widths(rows, cfg.declared_widths.get(name, {}))
    return spark.read.parquet(sink_replace(checked, stage_path(spark, source_dir, name)))


def eligible_shipments(spark: SparkSession, source_dir: str, cfg: StagingConfig | None = None) -> DataFrame:
    """Shipments that drive the daily staging: equipment, not returned, inside the load window."""
    return S.eligible_shipments(_src(spark, source_dir, FACT), _cfg(cfg))


def stg_accounts(spark: SparkSession, source_dir: str, cfg: StagingConfig | None = None) -> DataFrame:
    """Current bill-to customers with an eligible shipment, de-duplicated and numbered."""
    return publish_stage(spark, source_dir, "stg_accounts", S.stg_accounts(_src(spark, source_dir, FACT, "dim_billto"), _cfg(cfg)), _cfg(cfg))


def stg_addresses(spark: SparkSession, source_dir: str, cfg: StagingConfig | None = None) -> DataFrame:
    """Bill-to addresses (flag '0') then job-site addresses (flag '1'), each part de-duplicated,"""
    return publish_stage(spark, source_dir, "stg_addresses", S.stg_addresses(_src(spark, source_dir, FACT, "dim_billto", "dim_job"), _cfg(cfg)), _cfg(cfg))


def stg_order_extract(spark: SparkSession, source_dir: str, cfg: StagingConfig | None = None) -> DataFrame:
    """Eligible shipments flattened to order-level attributes."""
    return publish_stage(spark, source_dir, "stg_order_extract", S.stg_order_extract(_src(spark, source_dir, *STAR), _cfg(cfg)), _cfg(cfg))


def stg_order_enriched(spark: SparkSession, source_dir: str, cfg: StagingConfig | None = None) -> DataFrame:
    """Order rows with validated links and header values from the current store, else legacy."""
    src = _src(spark, source_dir, *STAR, "legacy_order_header", "ods_order_header")
    return publish_stage(spark, source_dir, "stg_order_enriched", S.stg_order_enriched(src, _cfg(cfg)), _cfg(cfg))


def stg_orders(spark: SparkSession, source_dir: str, cfg: StagingConfig | None = None) -> DataFrame:
    """One CRM order row per group of order variants; an independent maximum per attribute."""
    src = _src(spark, source_dir, *STAR, "legacy_order_header", "ods_order_header")
    return publish_stage(spark, source_dir, "stg_orders", S.stg_orders(src, _cfg(cfg)), _cfg(cfg))


def crm_orders(spark, source_dir, cfg=None, target: str | None = None):
    """One staged row per order for the CRM; the rows not chosen are written beside them, for review."""
    cfg, target = _cfg(cfg), target or _work(spark, "crm_orders", source_dir)
    src = _src(spark, source_dir, *STAR, "legacy_order_header", "ods_order_header")
    return Y.crm_orders(spark, Y.staged_tables(spark, src, cfg, f"{target}/staging", D.ORDER_STAGES)["stg_orders"], target)


def stg_products(spark: SparkSession, source_dir: str, cfg: StagingConfig | None = None) -> DataFrame:
    """Every product on any fact row of the window (flags ignored), under CRM field names."""
    return publish_stage(spark, source_dir, "stg_products", S.stg_products(_src(spark, source_dir, FACT, "dim_product"), _cfg(cfg)), _cfg(cfg))


def stg_asset_extract(spark: SparkSession, source_dir: str, cfg: StagingConfig | None = None) -> DataFrame:
    """Eligible shipments with product, order line, ship-to and job details, once per matching legacy tag."""
    src = _src(spark, source_dir, FACT, "dim_product", "dim_order_info", "dim_job", "dim_shipto",
               "dim_sales_personnel", "dim_sales_office", "legacy_order_line")
    return publish_stage(spark, source_dir, "stg_asset_extract", S.stg_asset_extract(src, _cfg(cfg)), _cfg(cfg))


def _assets(spark: SparkSession, source_dir: str, cfg: StagingConfig) -> DataFrame:
    """The staged assets. The keys of the addresses and orders that they refer to are written first: one plan of all stages takes over a gigabyte of the driver's memory."""
    src = _src(spark, source_dir, *ALL)
    addresses = materialised(S.stg_addresses(src, cfg, with_id=False).select("warehouse_id"))
    orders = S.stg_orders(src, cfg, S.stg_order_enriched(src, cfg, addresses=addresses))
    return S.stg_assets(src, cfg, orders=materialised(orders.select("warehouse_id")), addresses=addresses)


def stg_assets(spark: SparkSession, source_dir: str, cfg: StagingConfig | None = None) -> DataFrame:
    """One CRM asset per shipped unit with validated links, one chosen tag and sentinels cleared."""
    return publish_stage(spark, source_dir, "stg_assets", _assets(spark, source_dir, _cfg(cfg)), _cfg(cfg))


# ------------------------------------------------------------------ lookups


def touched_billto_customers(spark, source_dir, cfg=None):
    """Current bill-to rows used by at least one eligible shipment, each once."""
    return L.touched_billto_customers(_src(spark, source_dir, FACT, "dim_billto"), _cfg(cfg))


def shipto_current_lookup(spark, source_dir, cfg=None):
    """Each eligible shipment with its current ship-to name; stale or missing versions give NULL."""
    return L.shipto_current_lookup(_src(spark, source_dir, FACT, "dim_shipto"), _cfg(cfg))


def job_address_keys(spark, source_dir, cfg=None):
    """External key of every job-site address version."""
    return L.job_address_keys(_src(spark, source_dir, "dim_job"), _cfg(cfg))


def rep_key_cleanup(spark, source_dir, cfg=None):
    """Each sales rep's number and external key, blanked for house accounts and unknown offices."""
    return L.rep_key_cleanup(_src(spark, source_dir, "dim_sales_personnel"), _cfg(cfg))


def office_number_cleanup(spark, source_dir, cfg=None):
    """Each sales office's number with the unknown-member sentinel blanked."""
    return L.office_number_cleanup(_src(spark, source_dir, "dim_sales_office"), _cfg(cfg))


def source_system_codes(spark, source_dir, cfg=None):
    """Every source label of the customer and job dimensions with its CRM code and row count."""
    return L.source_system_codes(_src(spark, source_dir, "dim_billto", "dim_job"), _cfg(cfg))


def account_name_fallback(spark, source_dir, cfg=None):
    """Each bill-to customer's account name, the customer number when the name is blank."""
    return L.account_name_fallback(_src(spark, source_dir, "dim_billto"), _cfg(cfg))


def product_key_text(spark, source_dir, cfg=None):
    """Product keys as CRM text with the unknown-member '-1' removed, with shipment counts."""
    return L.product_key_text(_src(spark, source_dir, FACT), _cfg(cfg))


def line_number_padding(spark, source_dir, cfg=None):
    """Each distinct order line number zero-padded to four characters (NULL when longer)."""
    return L.line_number_padding(_src(spark, source_dir, "dim_order_info"), _cfg(cfg))


def legacy_line_tag_match(spark, source_dir, cfg=None):
    """Eligible shipments matched to legacy line tags by order and padded line prefix."""
    return L.legacy_line_tag_match(_src(spark, source_dir, FACT, "dim_order_info", "legacy_order_line"), _cfg(cfg))


def ods_header_match(spark, source_dir, cfg=None):
    """Each eligible order with its active current-store headers, order numbers compared as text."""
    return L.ods_header_match(_src(spark, source_dir, FACT, "dim_order_info", "ods_order_header"), _cfg(cfg))


def validated_order_links(spark, source_dir, cfg=None):
    """Order links kept only where the referenced account or address was staged in the same run."""
    return L.validated_order_links(_src(spark, source_dir, *STAR), _cfg(cfg))


def dense_row_ids(spark, source_dir, cfg=None):
    """Eligible shipments numbered 1..N in (load date, shipment key) order, without gaps."""
    return L.dense_row_ids(_src(spark, source_dir, FACT), _cfg(cfg))


def order_entry_dates(spark, source_dir, cfg=None):
    """Each eligible order's entry date: active current-store header first, else legacy header."""
    src = _src(spark, source_dir, FACT, "dim_order_info", "ods_order_header", "legacy_order_header")
    return L.order_entry_dates(src, _cfg(cfg))


def asset_tag_choice(spark, source_dir, cfg=None):
    """One tag per eligible shipment: the current-store line tag where a line matches, else the"""
    src = _src(spark, source_dir, FACT, "dim_order_info", "legacy_order_line", "ods_order_header", "ods_order_line")
    return L.asset_tag_choice(src, _cfg(cfg))


def touched_job_sites(spark, source_dir, cfg=None):
    """Current job-site versions used by eligible shipments, with key and shipment count."""
    return L.touched_job_sites(_src(spark, source_dir, FACT, "dim_job"), _cfg(cfg))


# ------------------------------------------------------------------ quality


def orphan_dimension_keys(spark, source_dir, cfg=None):
    """Eligible shipments (and distinct key values) whose key finds no row of each dimension."""
    src = _src(spark, source_dir, FACT, "dim_order_info", "dim_billto", "dim_shipto", "dim_job", "dim_product",
               "dim_sales_personnel", "dim_sales_office")
    return Q.orphan_dimension_keys(src, _cfg(cfg))


def stale_dimension_references(spark, source_dir, cfg=None):
    """Eligible shipments pointing at stale, current or missing versions of versioned dimensions."""
    return Q.stale_dimension_references(_src(spark, source_dir, FACT, "dim_billto", "dim_shipto", "dim_job"), _cfg(cfg))


def duplicate_fact_rows(spark, source_dir, cfg=None):
    """Shipment keys loaded more than once and whether all copies are identical."""
    return Q.duplicate_fact_rows(_src(spark, source_dir, FACT), _cfg(cfg))


def order_header_conflicts(spark, source_dir, cfg=None):
    """Sales orders with several legacy headers, with their distinct POs and entry dates."""
    return Q.order_header_conflicts(_src(spark, source_dir, FACT, "dim_order_info", "legacy_order_header"), _cfg(cfg))


def job_address_key_collisions(spark, source_dir, cfg=None):
    """Job-address keys shared by several jobs: spelling variants of one site vs different sites."""
    return Q.job_address_key_collisions(_src(spark, source_dir, "dim_job"), _cfg(cfg))


def quoted_key_breaks(spark, source_dir, cfg=None):
    """Eligible orders whose job-site key holds a double quote, which loses the staged address link."""
    return Q.quoted_key_breaks(_src(spark, source_dir, FACT, "dim_order_info", "dim_job"), _cfg(cfg))


def order_header_coverage(spark, source_dir, cfg=None):
    """Eligible orders by which order stores hold a header: both, legacy, ods or none."""
    src = _src(spark, source_dir, FACT, "dim_order_info", "ods_order_header", "legacy_order_header")
    return Q.order_header_coverage(src, _cfg(cfg))


def asset_link_gaps(spark, source_dir, cfg=None):
    """Staged assets missing their order link, job-address link or tag."""
    return Q.asset_link_gaps(_assets(spark, source_dir, _cfg(cfg)))


def late_arriving_shipments(spark, source_dir, cfg=None):
    """Per load date, shipments loaded more than a week after they shipped and the largest lag."""
    return Q.late_arriving_shipments(_src(spark, source_dir, FACT), _cfg(cfg))


def order_number_text_mismatch(spark, source_dir, cfg=None):
    """Order numbers that miss their current-store header only because of text vs numeric form."""
    return Q.order_number_text_mismatch(_src(spark, source_dir, "dim_order_info", "ods_order_header"), _cfg(cfg))


def unknown_member_usage(spark, source_dir, cfg=None):
    """Eligible shipments carrying unknown-member sentinels: product, job, office, rep."""
    src = _src(spark, source_dir, FACT, "dim_sales_office", "dim_sales_personnel")
    return Q.unknown_member_usage(src, _cfg(cfg))


def current_version_conflicts(spark, source_dir, cfg=None):
    """Bill-to customer numbers without exactly one current version."""
    return Q.current_version_conflicts(_src(spark, source_dir, "dim_billto"), _cfg(cfg))


def order_variant_counts(spark, source_dir, cfg=None):
    """Sales orders staged as several rows, with their distinct POs and entry dates."""
    src = _src(spark, source_dir, *STAR, "legacy_order_header", "ods_order_header")
    return Q.order_variant_counts(S.stg_orders(src, _cfg(cfg)))


def source_quality_report(spark, source_dir, cfg=None):
    """Rows breaking basic promises in every source table, and orphan fact keys (43 rows)."""
    return Q.source_quality_report(_src(spark, source_dir, *ALL), _cfg(cfg))


def warehouse_id_width_check(spark, source_dir, cfg=None):
    """Staged values longer than the widths the account and address tables declare."""
    cfg = _cfg(cfg)
    src = _src(spark, source_dir, FACT, "dim_billto", "dim_job")
    a = width_violations(S.stg_accounts(src, cfg, with_id=False), "stg_accounts", cfg.declared_widths["stg_accounts"])
    b = width_violations(S.stg_addresses(src, cfg, with_id=False), "stg_addresses", cfg.declared_widths["stg_addresses"])
    return a.unionByName(b)


def upsert_key_conflicts(spark, source_dir, cfg=None):
    """Staged rows sharing one external ID in the tables the CRM upserts by external ID."""
    return Q.upsert_key_conflicts(Y.staged_tables(spark, _src(spark, source_dir, *ALL), _cfg(cfg), _work(spark, "upsert_key_conflicts", source_dir)))


def fact_quarantine(spark, source_dir, cfg=None, target: str | None = None):
    """Classify window fact rows; write quarantined rows with their reason and accepted rows."""
    cfg = _cfg(cfg)
    src = _src(spark, source_dir, FACT, "dim_order_info", "dim_billto", "dim_shipto", "dim_job", "dim_product")
    target = target or _work(spark, "fact_quarantine", source_dir, f"as_of={cfg.as_of.isoformat()}")
    verdict = spark.read.parquet(sink_replace(Q.fact_quarantine(src, cfg), f"{target}/verdict"))
    accepted, quarantined = Q.fact_quarantine_rows(src, cfg, verdict)
    sink_replace(quarantined, f"{target}/quarantine")
    sink_replace(accepted, f"{target}/accepted")
    return verdict


# ------------------------------------------------------------------ monitoring


def approx_distinct_touched(spark, source_dir, cfg=None):
    """Per load date: exact eligible shipments and estimated distinct customers, products, order lines."""
    return M.approx_distinct_touched(_src(spark, source_dir, FACT), _cfg(cfg))


def approx_load_lag_quantiles(spark, source_dir, cfg=None):
    """Approximate 50th, 90th and 99th percentiles of the ship-to-load delay in hours."""
    return M.approx_load_lag_quantiles(_src(spark, source_dir, FACT), _cfg(cfg))


def daily_load_volume(spark, source_dir, cfg=None):
    """Per load date: fact rows, distinct shipments, eligible equipment shipments, midnight loads."""
    return M.daily_load_volume(_src(spark, source_dir, FACT), _cfg(cfg))


def top_billto_customers(spark, source_dir, cfg=None):
    """The customers with the most eligible shipments, with their share of all eligible shipments."""
    return M.top_billto_customers(_src(spark, source_dir, FACT, "dim_billto"), _cfg(cfg))


# ------------------------------------------------------------------ daily runs


def daily_sync(spark, source_dir, cfg=None, target: str | None = None):
    """Build and write every shipment staging table for one as_of; (table_name, row_count)."""
    cfg = _cfg(cfg)
    target = target or _work(spark, "daily_sync", source_dir)
    return Y.daily_sync(spark, _src(spark, source_dir, *ALL), cfg, target)


def daily_sync_backfill(spark, source_dir, cfg=None, first: date | None = None, last: date | None = None,
                        target: str | None = None):
    """One independent daily run per as_of from first to last (default: the week ending at as_of)."""
    cfg = _cfg(cfg)
    last = last or cfg.as_of
    first = first or last - timedelta(days=6)
    target = target or _work(spark, "daily_sync_backfill", source_dir)
    return Y.daily_sync_backfill(spark, _src(spark, source_dir, *ALL), cfg, Y.date_range(first, last), target)


def staging_rerun_check(spark, source_dir, cfg=None, target: str | None = None):
    """Run daily_sync twice and compare each table of the two runs as a multiset of rows,"""
    target = target or _work(spark, "staging_rerun_check", source_dir, uuid.uuid4().hex)
    return Y.staging_rerun_check(spark, _src(spark, source_dir, *ALL), _cfg(cfg), f"{target}/first", f"{target}/second")


def crm_csv_export(spark, source_dir, cfg=None, target: str | None = None):
    """Run the daily staging and write its tables as quoted CSV for the CRM loader."""
    cfg = _cfg(cfg)
    target = target or _work(spark, "crm_csv_export", source_dir, f"as_of={cfg.as_of.isoformat()}", uuid.uuid4().hex)
    Y.daily_sync(spark, _src(spark, source_dir, *ALL), cfg, f"{target}/staging")
    return Y.crm_csv_export(spark, f"{target}/staging", f"{target}/csv")


def source_snapshot_load(spark, source_dir, cfg=None, target: str | None = None):
    """Copy each source table, checked against its declared schema, into a dated snapshot folder."""
    cfg = _cfg(cfg)
    target = target or _work(spark, "source_snapshot", source_dir)
    return Y.source_snapshot_load(spark, lambda name: spark.read.parquet(table_path(source_dir, name)), target, cfg.as_of)


def account_mirror_upsert(spark, source_dir, cfg=None, days: int = 3, target: str | None = None):
    """Upsert the staged accounts of the days ending at as_of into a persistent mirror."""
    cfg = _cfg(cfg)
    target = target or _work(spark, "account_mirror", source_dir)
    dates = [cfg.as_of - timedelta(days=i) for i in reversed(range(days))]
    return Y.account_mirror_upsert(spark, _src(spark, source_dir, FACT, "dim_billto"), cfg, dates, target)


def staging_change_set(spark, source_dir, cfg=None):
    """Product change set between the previous day's staging and as_of's."""
    cfg = _cfg(cfg)
    src = _src(spark, source_dir, FACT, "dim_product")
    old = S.stg_products(src, cfg.replace(as_of=cfg.as_of - timedelta(days=1)))
    return Y.staging_change_set(old, S.stg_products(src, cfg))


def _fresh(spark: SparkSession, job: str, source_dir: str) -> str:
    """A new working folder, for jobs whose kept state belongs to one series of runs."""
    return _work(spark, job, source_dir, uuid.uuid4().hex)


def order_change_set(spark, source_dir, cfg=None):
    """Orders inserted, updated or expired since the day before, by external ID."""
    src = _src(spark, source_dir, *STAR, "legacy_order_header", "ods_order_header")
    return D.order_change_set(spark, src, _cfg(cfg), _work(spark, "order_change_set", source_dir))


def asset_change_set(spark, source_dir, cfg=None):
    """Assets inserted, updated or expired since the day before, by shipment key."""
    return D.asset_change_set(spark, _src(spark, source_dir, *ALL), _cfg(cfg), _work(spark, "asset_change_set", source_dir))


def daily_delta_sync(spark, source_dir, cfg=None, target: str | None = None):
    """Write only what changed since the day before for each of the five CRM objects; counts per table."""
    target = target or _work(spark, "daily_delta_sync", source_dir)
    return D.daily_delta_sync(spark, _src(spark, source_dir, *ALL), _cfg(cfg), target)


def _last_days(cfg: StagingConfig, days: int) -> list[date]:
    return [cfg.as_of - timedelta(days=i) for i in reversed(range(days))]


def staging_archive(spark, source_dir, cfg=None, days: int = 3, target: str | None = None):
    """Archive the CRM tables of the days ending at as_of; when each record was sent and whether it changed.

    Without a target the archive starts anew.
    """
    cfg, target = _cfg(cfg), target or _fresh(spark, "staging_archive", source_dir)
    return D.staging_archive(spark, _src(spark, source_dir, *ALL), cfg, _last_days(cfg, days), target)


def orphan_key_history(spark, source_dir, cfg=None, days: int = 7, target: str | None = None):
    """Record the orphan keys of the loads of the days before as_of, each day once, and how they change from day to day.

    Without a target the record starts anew.
    """
    cfg, target = _cfg(cfg), target or _fresh(spark, "orphan_key_history", source_dir)
    return Q.orphan_key_history(spark, _src(spark, source_dir, *ALL), _last_days(cfg, days + 1)[:-1], target)


def lasting_record_ids(spark, source_dir, cfg=None, days: int = 3, target: str | None = None):
    """Number accounts and addresses so that a record keeps its number; without a target numbering starts anew."""
    cfg, target = _cfg(cfg), target or _fresh(spark, "lasting_record_ids", source_dir)
    return D.lasting_record_ids(spark, _src(spark, source_dir, FACT, "dim_billto", "dim_job"), cfg, _last_days(cfg, days), target)


def warehouse_refresh(spark, source_dir, cfg=None, target: str | None = None):
    """Bring a local copy of the warehouse up to date; rows added and changed per table.

    A target without a copy first gets one of the shipments loaded before as_of. Without a target that is a new folder.
    """
    cfg, target = _cfg(cfg), target or _fresh(spark, "warehouse_refresh", source_dir)
    read = folder_reader(spark, source_dir)
    R.first_copy(spark, read, target, datetime.combine(cfg.as_of, datetime.min.time()))
    return R.refresh_copy(spark, read, target)


# ------------------------------------------------------------------ accounts


def job_party_accounts(spark, source_dir, cfg=None):
    """The customer accounts of each current job's owner and general contractor, matched by company name."""
    return A.job_party_accounts(_src(spark, source_dir, "dim_job", "dim_billto"))


def account_groups(spark, source_dir, cfg=None):
    """Customer accounts of the same company, linked by name or e-mail address."""
    return A.account_groups(_src(spark, source_dir, "dim_billto"))


def order_account_repair(spark, source_dir, cfg=None, target: str | None = None):
    """The customers of orders that lost their account link; accounts still missing are written to `<target>/accounts`."""
    cfg, target = _cfg(cfg), target or _work(spark, "order_account_repair", source_dir)
    orders, accounts = A.order_account_repair(_src(spark, source_dir, FACT, "dim_order_info", "dim_billto"), cfg)
    sink_replace(accounts, f"{target}/accounts")
    return orders


def account_installed_base(spark, source_dir, cfg=None, target: str | None = None):
    """Equipment each customer has received, by product family; with a target, totals of past loads are kept there."""
    target = target or _fresh(spark, "account_installed_base", source_dir)
    return A.account_installed_base(spark, _src(spark, source_dir, FACT, "dim_billto", "dim_product"), target)


# ------------------------------------------------------------------ streaming


def shipment_stream_extract(spark, source_dir, cfg=None, work: str | None = None, max_files_per_trigger=None):
    """Append each newly arrived eligible shipment once to a Parquet sink; return the sink."""
    cfg = _cfg(cfg)
    work = work or _work(spark, "shipment_stream_extract", source_dir, f"as_of={cfg.as_of.isoformat()}")
    return T.shipment_stream_extract(spark, table_path(source_dir, FACT), f"{work}/checkpoint", f"{work}/sink", cfg,
                                     max_files_per_trigger)


def stream_touched_accounts(spark, source_dir, cfg=None, work: str | None = None, max_files_per_trigger=None):
    """Maintain staged accounts from streaming shipments; return the folded account view."""
    cfg = _cfg(cfg)
    work = work or _work(spark, "touched_accounts_stream", source_dir, f"as_of={cfg.as_of.isoformat()}")
    billto = read_source(spark, source_dir, "dim_billto")
    return T.stream_touched_accounts(spark, table_path(source_dir, FACT), billto, f"{work}/checkpoint",
                                     f"{work}/sink", cfg, max_files_per_trigger)


def stream_order_extract(spark, source_dir, cfg=None, work: str | None = None, max_files_per_trigger=None):
    """Keep the order extract current from new shipments and dimension changes; return the extract."""
    cfg = _cfg(cfg)
    work = work or _work(spark, "stream_order_extract", source_dir, f"as_of={cfg.as_of.isoformat()}")
    return O.stream_order_extract(spark, source_dir, _src(spark, source_dir, *STAR[1:]), f"{work}/checkpoint", f"{work}/extract",
                                  cfg, max_files_per_trigger)


def stream_daily_load_counts(spark, source_dir, cfg=None, work: str | None = None, max_files_per_trigger=None):
    """Distinct shipments per load date, updated as rows arrive; return the latest counts."""
    work = work or _work(spark, "stream_daily_load_counts", source_dir)
    return T.stream_daily_load_counts(spark, table_path(source_dir, FACT), f"{work}/checkpoint", f"{work}/sink",
                                      max_files_per_trigger)
