"""Building blocks of the staging stages exposed as their own queries: key
builders, sentinel clean-up, decoding and the header/line matching rules.

Each function takes (sources, cfg) and returns a DataFrame; they reuse the
exact expressions of the stages, so a lookup here and the staged value agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsync.config import StagingConfig
from shipsync.functions.decode import source_system_code
from shipsync.functions.text import blank_fallback, fold_if, strip_sentinel, zero_pad
from shipsync.operators.aggregates import folded_max
from shipsync.operators.filters import filter_current_rows
from shipsync.operators.joins import (
    join_current_version, join_padded_prefix, join_validate_reference,
)
from shipsync.operators.tables import assign_identity
from shipsync.plans.shipments import (
    Sources, apply_tag_choice, eligible_facts, order_keys, job_address_key, legacy_tag_candidates,
    office_number, rep_key, stg_accounts, stg_addresses, stg_order_extract,
)


def eligible_shipment_keys(sources: Sources, cfg: StagingConfig, *columns: str) -> DataFrame:
    """One row per eligible shipment with the requested fact columns (copies are identical)."""
    return eligible_facts(sources, cfg).select("fs_shipments_key", *columns).distinct()


def touched_billto_customers(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Current bill-to rows used by at least one eligible shipment, each once."""
    billto = filter_current_rows(sources["dim_billto"], "dcb_current_row")
    keys = eligible_facts(sources, cfg).select(F.col("fs_customer_billto_key").alias("_k")).distinct()
    return billto.join(keys, billto["dcb_customer_billto_key"] == keys["_k"], "left_semi")


def shipto_current_lookup(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Each eligible shipment with its current ship-to name; stale or missing versions give NULL."""
    ships = eligible_shipment_keys(sources, cfg, "fs_customer_shipto_key")
    shipto = sources["dim_shipto"].select("dcs_customer_shipto_key", "dcs_current_row", "dcs_customer_name")
    out = join_current_version(ships, shipto, "fs_customer_shipto_key", "dcs_customer_shipto_key", "dcs_current_row")
    return out.select("fs_shipments_key", "fs_customer_shipto_key",
                      F.col("dcs_customer_name").alias("shipto_customer_name"))


def job_address_keys(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """External key of every job-site address version."""
    return sources["dim_job"].select("dj_job_key", job_address_key(cfg).alias("job_address_key"))


def rep_key_cleanup(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Each sales rep's number and external key, blanked for house accounts and unknown offices."""
    p = sources["dim_sales_personnel"]
    rep_number = F.col("dscp_personnel_id").cast("string")
    return p.select(
        "dscp_sales_channel_personnel_key",
        rep_number.alias("rep_number"),
        rep_key(rep_number, F.col("dscp_office_number")).alias("rep_key"),
    )


def office_number_cleanup(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Each sales office's number with the unknown-member sentinel blanked."""
    o = sources["dim_sales_office"]
    return o.select("dsco_sales_channel_office_key",
                    office_number(F.col("dsco_office_number"), cfg).alias("office_number"))


def source_system_codes(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Every source label of the customer and job dimensions with its CRM code and row count."""
    labels = sources["dim_billto"].select(F.col("dcb_source_orig").alias("source_label")).unionAll(
        sources["dim_job"].select(F.col("dj_source").alias("source_label"))
    )
    counts = labels.groupBy("source_label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("source_label", source_system_code("source_label", cfg).alias("code"), "rows")


def account_name_fallback(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Each bill-to customer's account name, the customer number when the name is blank."""
    b = sources["dim_billto"]
    return b.select("dcb_customer_billto_key",
                    blank_fallback("dcb_customer_name", "dcb_oracle_customer_number").alias("account_name"))


def product_key_text(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Product keys as CRM text with the unknown-member '-1' removed, with shipment counts."""
    counts = sources["fact_shipments"].groupBy("fs_product_key").agg(F.count(F.lit(1)).alias("shipments"))
    return counts.select("fs_product_key", strip_sentinel("fs_product_key", "-1").alias("product_key_text"), "shipments")


def line_number_padding(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Each distinct order line number zero-padded to four characters (NULL when longer)."""
    lines = sources["dim_order_info"].select(F.col("doi_sales_order_line_number").alias("line_number")).distinct()
    return lines.select("line_number", zero_pad("line_number", cfg.line_pad_width).alias("padded"))


def legacy_line_tag_match(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Eligible shipments matched to legacy line tags by order and padded line prefix."""
    ships = eligible_shipment_keys(sources, cfg, "fs_order_info_key")
    oi = sources["dim_order_info"].select("doi_order_info_key", "doi_sales_order_number", "doi_sales_order_line_number")
    x = ships.join(oi, ships["fs_order_info_key"] == oi["doi_order_info_key"], "inner")
    m = join_padded_prefix(
        x, legacy_tag_candidates(sources, cfg, order_keys(x, "doi_sales_order_number", cfg)), "doi_sales_order_number",
        "doi_sales_order_line_number",
        "sol_sales_order_number", "sol_sales_order_line_number", cfg.line_pad_width, cfg.fold_text,
    )
    matched = F.col("sol_sales_order_number").isNotNull()
    return m.select(
        "fs_shipments_key",
        F.col("sol_sales_order_line_number").alias("legacy_line"),
        F.col("sol_tagging").alias("tag"),
        matched.alias("matched"),
    )


def eligible_orders(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Distinct sales order numbers of the eligible shipments' order lines."""
    keys = eligible_facts(sources, cfg).select(F.col("fs_order_info_key").alias("_k")).distinct()
    oi = sources["dim_order_info"]
    return oi.join(keys, oi["doi_order_info_key"] == keys["_k"], "left_semi").select(
        F.col("doi_sales_order_number").alias("so_number")
    ).distinct()


def _active_ods_headers(sources: Sources, cfg: StagingConfig) -> DataFrame:
    h = sources["ods_order_header"].where(F.col("soh_active_record") == 1)
    return h.withColumn("_h_so", F.rtrim(F.col("soh_order_number").cast("string")))


def ods_header_match(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Each eligible order with its active current-store headers, order numbers compared as text."""
    orders = eligible_orders(sources, cfg)
    h = _active_ods_headers(sources, cfg).select("_h_so", "soh_source_header_id")
    m = orders.join(h, F.rtrim("so_number") == h["_h_so"], "left")
    return m.select("so_number", "soh_source_header_id")


def validated_order_links(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Order links kept only where the referenced account or address was staged in the same run."""
    extract = stg_order_extract(sources, cfg)
    v = join_validate_reference(extract, "billto_cust_warehouse_id", stg_accounts(sources, cfg, with_id=False),
                                "warehouse_id", fold_text=cfg.fold_text)
    v = join_validate_reference(v, "job_addr_warehouse_id", stg_addresses(sources, cfg, with_id=False),
                                "warehouse_id", fold_text=cfg.fold_text)
    return v.select("dw_order_info_key", "so_number", "billto_cust_warehouse_id", "job_addr_warehouse_id")


def dense_row_ids(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Eligible shipments numbered 1..N in (load date, shipment key) order, without gaps."""
    ships = eligible_shipment_keys(sources, cfg, "fs_etl_load_date")
    ids = assign_identity(ships, ["fs_etl_load_date", "fs_shipments_key"], name="row_id")
    return ids.select("fs_shipments_key", "row_id")


def order_entry_dates(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Each eligible order's entry date: active current-store header first, else legacy header."""
    orders = eligible_orders(sources, cfg)
    h = _active_ods_headers(sources, cfg).select("_h_so", F.to_date("soh_entered_date").alias("ods_date"))
    leg = sources["legacy_order_header"].select(
        fold_if("soh_sales_order_number", cfg.fold_text).alias("_l_so"),
        F.to_date("soh_order_entry_date").alias("legacy_date"),
    )
    x = orders.join(h, F.rtrim("so_number") == h["_h_so"], "left")
    x = x.join(leg, fold_if("so_number", cfg.fold_text) == leg["_l_so"], "left")
    out = x.select(
        "so_number", "ods_date", "legacy_date",
        F.date_format(F.coalesce("ods_date", "legacy_date"), "yyyy-MM-dd").alias("order_entry_date"),
    )
    return out.distinct()


def asset_tag_choice(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """One tag per eligible shipment: the current-store line tag where a line matches, else the
    legacy tag, then the greatest over all candidates."""
    f = cfg.fold_text
    cands = legacy_line_tag_match(sources, cfg)
    legacy = cands.groupBy("fs_shipments_key").agg((folded_max("tag") if f else F.max("tag")).alias("_legacy_tag"))
    ships = eligible_shipment_keys(sources, cfg, "fs_order_info_key")
    oi = sources["dim_order_info"].select("doi_order_info_key", "doi_sales_order_number", "doi_sales_order_line_number")
    so = ships.join(oi, ships["fs_order_info_key"] == oi["doi_order_info_key"], "left").select(
        "fs_shipments_key", "doi_sales_order_number", "doi_sales_order_line_number"
    )
    rows = so.join(legacy, "fs_shipments_key", "left")
    out = apply_tag_choice(rows, sources, cfg, "doi_sales_order_number", "doi_sales_order_line_number", "_legacy_tag")
    return out.select("fs_shipments_key", "tag")


def touched_job_sites(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Current job-site versions used by eligible shipments, with key and shipment count."""
    counts = eligible_shipment_keys(sources, cfg, "fs_job_key").groupBy("fs_job_key").agg(
        F.count(F.lit(1)).alias("shipments")
    )
    jobs = filter_current_rows(sources["dim_job"], "dj_current_row")
    x = jobs.join(counts, jobs["dj_job_key"] == counts["fs_job_key"], "inner")
    return x.select("dj_job_key", "dj_source", job_address_key(cfg).alias("job_address_key"), "shipments")
