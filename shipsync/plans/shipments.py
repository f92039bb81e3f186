"""The shipment staging stages: accounts, addresses, orders, products and assets.

Each stage is a function (sources, cfg) -> DataFrame, where sources maps source
table names to DataFrames. Stages that depend on other stages take those as
optional arguments, so a daily run builds each shared stage once.

Scale notes
-----------
* The load-window predicate is a comparison with a constant, so it reaches the
  Parquet scan (and prunes partitions when the fact is partitioned by load date).
* Facts are reduced to distinct dimension-key tuples before any dimension join
  wherever the output depends only on the dimensions (accounts, addresses, order
  extract, products). The reduction is a hash aggregate with a map-side partial
  step, so a customer holding a large share of all shipments shrinks to one row
  per input partition before anything is shuffled.
* Parent keys used for validation are de-duplicated (after folding) before the
  join, so staged keys that repeat never multiply rows.
* Tables that grow with customers and orders are shuffled in joins, never broadcast.
  For small ones (products, offices, people) Spark chooses. Adaptive execution splits
  skewed partitions.
* Wide attributes are joined last, so that earlier shuffles carry few columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipsync.config import StagingConfig
from shipsync.functions.dates import date_from_key, date_text
from shipsync.functions.decode import source_system_code
from shipsync.functions.text import (
    blank_fallback, coalesce_sources, escape_if, fold, fold_if, key_concat_strict, strip_quotes, strip_sentinel, trim_spaces, upper_case,
)
from shipsync.operators.aggregates import agg_survivorship_max, distinct_rows, folded_max
from shipsync.operators.changes import digest, row_digest
from shipsync.operators.filters import filter_current_rows, filter_equals, filter_load_window
from shipsync.operators.joins import (
    join_padded_prefix, join_star, join_touched_members, join_validate_reference, shuffled,
)
from shipsync.operators.tables import assign_identity

Sources = Mapping[str, DataFrame]

FACT_COLUMNS = (
    "fs_shipments_key", "fs_order_info_key", "fs_customer_billto_key", "fs_customer_shipto_key", "fs_job_key",
    "fs_product_key", "fs_code_string_key", "fs_sales_channel_personnel_key", "fs_sales_channel_office_key",
    "fs_geography_key", "fs_shipdate_key", "fs_serial_number", "fs_model", "fs_quantity", "fs_fact_source",
    "fs_equipment", "fs_returned", "fs_etl_load_date",
)

JOB_ADDRESS_PARTS = (
    "dj_job_address_line1", "dj_job_address_line2", "dj_job_city", "dj_job_county",
    "dj_job_state_province_code", "dj_job_country_code", "dj_job_postal_code",
)

ORDER_GROUP_KEYS = (
    "go_number", "so_number", "warehouse_id", "owner_name", "owner_phone", "owner_contact",
    "job_owner_address_1", "job_owner_address_2", "job_owner_city", "job_owner_state", "job_owner_postal_code",
    "general_contractor_name", "general_contractor_phone", "dj_general_contractor_address_line1",
    "dj_general_contractor_address_line2", "dj_general_contractor_city",
    "dj_general_contractor_state_province_code", "dj_general_contractor_postal_code",
    "customer_po", "rep_po", "order_entry_date", "dcw_sales_office_number",
)
ORDER_MAX_COLUMNS = (
    "dw_source_system", "dcw_sales_rep_key", "dcw_sales_rep_number", "job_name", "billto_cust_warehouse_id",
    "billto_addr_warehouse_id", "vertical_market", "tools_job_number", "job_addr_warehouse_id",
)

ASSET_COLUMNS = (
    "serial_number", "ship_date", "accountid", "dcw_sales_office_number", "dcw_sales_rep_number",
    "equipment_model", "equipment_description", "asset_name", "equipment_product_line",
    "equipment_product_family", "go_line_number", "so_line_number", "order_warehouse_id", "quantity",
    "dw_equipment_key", "dw_shipments_key", "dw_product_key", "dw_code_string_key",
    "dw_sales_channel_office_key", "dw_sales_channel_personnel_key", "dw_source_system",
    "shipto_customer_name", "shipto_customer_address_1", "shipto_customer_address_2",
    "shipto_customer_address_3", "shipto_customer_address_4", "shipto_customer_postal",
    "shipto_customer_city", "shipto_customer_county", "shipto_customer_state_province",
    "shipto_customer_country", "job_address_warehouse_id", "owner_contact", "owner_phone", "owner_name",
    "general_contractor_name", "so_number", "tag",
)

# The extract also has the customer keys of the shipment, after the personnel key.
_AFTER_PERSONNEL = ASSET_COLUMNS.index("dw_sales_channel_personnel_key") + 1
ASSET_EXTRACT_COLUMNS = (
    *ASSET_COLUMNS[:_AFTER_PERSONNEL], "dw_customer_billto_key", "dw_customer_shipto_key", *ASSET_COLUMNS[_AFTER_PERSONNEL:],
)

SHIPMENT_KEYS = (
    "fs_order_info_key", "fs_customer_billto_key", "fs_customer_shipto_key", "fs_job_key",
    "fs_sales_channel_personnel_key", "fs_sales_channel_office_key",
)

ADDRESS_COLUMNS = (
    "oracle_address_key", "warehouse_id", "dw_source_system", "address_1", "address_2", "address_3",
    "address_4", "postal_code", "city", "county", "state", "country", "oracle_customer_number",
    "oracle_entity_warehouse_key", "is_primary_bill_to", "equipment_address", "owner_account_name", "id",
    "job_owner_key", "job_contractor_owner_key",
)


# ---------------------------------------------------------------- fact window


def window_facts(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Fact rows loaded inside the window, whatever their flags."""
    return filter_load_window(sources["fact_shipments"], "fs_etl_load_date", cfg.as_of, cfg.lookback_days, cfg.closed_day)


def eligible_facts(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Equipment, not returned, inside the window. NULL flags fail."""
    return filter_equals(window_facts(sources, cfg), {"fs_equipment": 1, "fs_returned": 0})


def eligible_shipments(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """One row per distinct eligible fact row, all fact columns unchanged."""
    return eligible_facts(sources, cfg).select(*FACT_COLUMNS).distinct()


def job_address_key(cfg: StagingConfig, prefix: str | None = None) -> Column:
    """'J-' + the seven trimmed job address parts, original case, no separator; NULL if a part is NULL."""
    return key_concat_strict([trim_spaces(p) for p in JOB_ADDRESS_PARTS], prefix or cfg.job_key_prefix)


def rep_key(rep_number: Column, office_number: Column) -> Column:
    """Rep number + '-' + office, blanked for house accounts ('0-...') and unknown offices."""
    key = F.concat(rep_number, F.lit("-"), office_number)
    blank = key.startswith("0-") | F.lower(key).endswith("unknown")
    return F.when(blank, F.lit("")).otherwise(key)


def office_number(c: Column, cfg: StagingConfig) -> Column:
    """The unknown-member office becomes ''."""
    is_unknown = fold_if(c, cfg.fold_text) == (cfg.unknown_office.lower() if cfg.fold_text else cfg.unknown_office)
    return F.when(is_unknown, F.lit("")).otherwise(c)


def order_keys(df: DataFrame, so_col: str, cfg: StagingConfig, alias: str = "_ok") -> DataFrame:
    """Distinct comparison forms of the order numbers in df (the window's orders).

    Tables that hold all history (legacy headers and lines, the current order
    store) are semi-joined to this small set before they are de-duplicated or
    joined, so they are filtered where they are scanned instead of shuffled whole.
    """
    return df.select(fold_if(F.col(so_col).cast("string"), cfg.fold_text).alias(alias)).where(
        F.col(alias).isNotNull()
    ).distinct()


def only_orders(df: DataFrame, order_expr: Column, orders: DataFrame | None, alias: str = "_ok") -> DataFrame:
    """Rows of df whose order (in comparison form) is among orders; all rows when orders is None."""
    if orders is None:
        return df
    return df.join(shuffled(orders), order_expr == orders[alias], "left_semi")


def _escaper(cfg: StagingConfig):
    """The quote-doubling step, or a plain text cast when pre-escaping is off."""
    return lambda c: escape_if(c, cfg.pre_escape)


def _upper_trimmed(esc, c: str) -> Column:
    return esc(upper_case(trim_spaces(c)))


def _text(c: str) -> Column:
    return F.col(c).cast("string")


# ---------------------------------------------------------------- accounts


def stg_accounts(sources: Sources, cfg: StagingConfig, with_id: bool = True) -> DataFrame:
    """Current bill-to customers with an eligible shipment, de-duplicated and numbered."""
    billto = filter_current_rows(sources["dim_billto"], "dcb_current_row")
    touched = join_touched_members(billto, eligible_facts(sources, cfg), "dcb_customer_billto_key",
                                   "fs_customer_billto_key")
    rows = account_rows(touched, cfg)
    if not with_id:
        return rows
    return assign_identity(rows, rows.columns)


def account_rows(billto: DataFrame, cfg: StagingConfig) -> DataFrame:
    """The CRM accounts of bill-to versions, each once."""
    rows = billto.select(
        F.lit(cfg.account_record_type).alias("recordtypeid"),
        blank_fallback("dcb_customer_name", "dcb_oracle_customer_number").alias("name"),
        F.col("dcb_phone").alias("phone"),
        F.col("dcb_phone2").alias("phone2"),
        F.col("dcb_email").alias("email"),
        F.col("dcb_oracle_customer_number").alias("oracle_customer_number"),
        source_system_code("dcb_source_orig", cfg).alias("dw_source_system"),
        F.col("dcb_oracle_customer_number").alias("warehouse_id"),
    )
    return distinct_rows(rows, cfg.fold_text)


# ---------------------------------------------------------------- addresses


def billto_address_rows(sources: Sources, cfg: StagingConfig) -> DataFrame:
    esc = _escaper(cfg)
    billto = filter_current_rows(sources["dim_billto"], "dcb_current_row")
    touched = join_touched_members(billto, eligible_facts(sources, cfg), "dcb_customer_billto_key",
                                   "fs_customer_billto_key")
    key = F.col("dcb_oracle_address_key").cast("string")
    rows = touched.select(
        key.alias("oracle_address_key"),
        key.alias("warehouse_id"),
        source_system_code("dcb_source_orig", cfg).alias("dw_source_system"),
        esc("dcb_address_line1").alias("address_1"),
        esc("dcb_address_line2").alias("address_2"),
        esc("dcb_address_line3").alias("address_3"),
        esc("dcb_address_line4").alias("address_4"),
        esc("dcb_postal_code").alias("postal_code"),
        esc("dcb_city").alias("city"),
        esc("dcb_county").alias("county"),
        esc("dcb_state_province_code").alias("state"),
        esc("dcb_country_code").alias("country"),
        esc("dcb_oracle_customer_number").alias("oracle_customer_number"),
        esc("dcb_oracle_customer_number").alias("oracle_entity_warehouse_key"),
        esc("dcb_is_primary_billto").alias("is_primary_bill_to"),
        F.lit("0").alias("equipment_address"),
    )
    return distinct_rows(rows, cfg.fold_text)


def job_address_rows(sources: Sources, cfg: StagingConfig) -> DataFrame:
    esc = _escaper(cfg)
    jobs = filter_current_rows(sources["dim_job"], "dj_current_row")
    touched = join_touched_members(jobs, eligible_facts(sources, cfg), "dj_job_key", "fs_job_key")
    rows = touched.select(
        _upper_trimmed(esc, "dj_job_address_line1").alias("address_1"),
        _upper_trimmed(esc, "dj_job_address_line2").alias("address_2"),
        _upper_trimmed(esc, "dj_job_city").alias("city"),
        _upper_trimmed(esc, "dj_job_county").alias("county"),
        _upper_trimmed(esc, "dj_job_state_province_code").alias("state"),
        _upper_trimmed(esc, "dj_job_country_code").alias("country"),
        _upper_trimmed(esc, "dj_job_postal_code").alias("postal_code"),
        esc(job_address_key(cfg)).alias("warehouse_id"),
        source_system_code("dj_source", cfg).alias("dw_source_system"),
        F.lit("1").alias("equipment_address"),
    )
    return distinct_rows(rows, cfg.fold_text)


def stg_addresses(sources: Sources, cfg: StagingConfig, with_id: bool = True) -> DataFrame:
    """Bill-to addresses (flag '0') then job-site addresses (flag '1'), each part de-duplicated,
    numbered with bill-to rows first."""
    both = billto_address_rows(sources, cfg).unionByName(job_address_rows(sources, cfg), allowMissingColumns=True)
    both = both.withColumns(
        {
            "owner_account_name": F.lit(None).cast("string"),
            "job_owner_key": F.lit(None).cast("string"),
            "job_contractor_owner_key": F.lit(None).cast("string"),
        }
    )
    if with_id:
        order = ["equipment_address"] + [c for c in ADDRESS_COLUMNS if c not in ("id", "equipment_address")]
        both = assign_identity(both, order)
    else:
        both = both.withColumn("id", F.lit(None).cast("long"))
    return both.select(*ADDRESS_COLUMNS)


# ---------------------------------------------------------------- orders


def stg_order_extract(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Eligible shipments flattened to order-level attributes.

    Only dimension attributes reach the output, so the fact is first reduced to
    its distinct dimension-key tuples.
    """
    keys = eligible_facts(sources, cfg).select(*SHIPMENT_KEYS).distinct()
    return distinct_rows(order_attributes(keys, sources, cfg).drop(*SHIPMENT_KEYS), cfg.fold_text)


def order_attributes(keys: DataFrame, sources: Sources, cfg: StagingConfig) -> DataFrame:
    """The order-level attributes of each tuple of dimension keys, beside the keys; tuples without an order drop."""
    x = join_star(keys, [
        (shuffled(sources["dim_order_info"]), "fs_order_info_key", "doi_order_info_key", "inner", None),
        (shuffled(sources["dim_billto"]), "fs_customer_billto_key", "dcb_customer_billto_key", "left", "dcb_current_row"),
        (shuffled(sources["dim_shipto"]), "fs_customer_shipto_key", "dcs_customer_shipto_key", "left", "dcs_current_row"),
        (shuffled(sources["dim_job"]), "fs_job_key", "dj_job_key", "left", "dj_current_row"),
        (sources["dim_sales_personnel"], "fs_sales_channel_personnel_key", "dscp_sales_channel_personnel_key", "left", None),
        (sources["dim_sales_office"], "fs_sales_channel_office_key", "dsco_sales_channel_office_key", "left", None),
    ])

    t = trim_spaces
    rep_number = F.col("dscp_personnel_id").cast("string")
    return x.select(
        *SHIPMENT_KEYS,
        F.col("doi_go_number").alias("go_number"),
        F.col("doi_sales_order_number").alias("so_number"),
        F.col("doi_job_name").alias("job_name"),
        F.col("doi_end_use").alias("vertical_market"),
        t("dj_owner_contact").alias("owner_contact"),
        t("dj_owner_address_line1").alias("job_owner_address_1"),
        t("dj_owner_address_line2").alias("job_owner_address_2"),
        t("dj_owner_city").alias("job_owner_city"),
        t("dj_owner_state_province_code").alias("job_owner_state"),
        t("dj_owner_postal_code").alias("job_owner_postal_code"),
        t("dj_owner_name").alias("owner_name"),
        t("dj_owner_phone").alias("owner_phone"),
        t("dj_general_contractor_name").alias("general_contractor_name"),
        t("dj_general_contractor_phone").alias("general_contractor_phone"),
        t("dj_general_contractor_address_line1").alias("dj_general_contractor_address_line1"),
        t("dj_general_contractor_address_line2").alias("dj_general_contractor_address_line2"),
        t("dj_general_contractor_city").alias("dj_general_contractor_city"),
        t("dj_general_contractor_state_province_code").alias("dj_general_contractor_state_province_code"),
        t("dj_general_contractor_postal_code").alias("dj_general_contractor_postal_code"),
        F.col("dcb_oracle_customer_number").alias("billto_cust_warehouse_id"),
        F.col("dcs_source_system_customer_number").alias("shipto_cust_warehouse_id"),
        office_number(F.col("dsco_office_number"), cfg).alias("dcw_sales_office_number"),
        rep_key(rep_number, F.col("dscp_office_number")).alias("dcw_sales_rep_key"),
        rep_number.alias("dcw_sales_rep_number"),
        F.col("fs_order_info_key").alias("dw_order_info_key"),
        F.col("dcb_oracle_address_key").cast("string").alias("billto_addr_warehouse_id"),
        F.col("dcs_original_system_address_id").cast("string").alias("shipto_addr_warehouse_id"),
        job_address_key(cfg).alias("job_addr_warehouse_id"),
    )


def _ods_headers(sources: Sources, cfg: StagingConfig, orders: DataFrame | None = None) -> DataFrame:
    """Active current-store headers keyed by the text form of their order number."""
    h = sources["ods_order_header"].where(F.col("soh_active_record") == 1)
    h = only_orders(h, fold_if(F.col("soh_order_number").cast("string"), cfg.fold_text), orders)
    return h.select(
        fold_if(F.col("soh_order_number").cast("string"), cfg.fold_text).alias("_ods_so"),
        F.col("soh_source_header_id").alias("ods_header_id"),
        F.col("soh_cust_po_number").alias("ods_cust_po"),
        F.col("soh_rep_po").alias("ods_rep_po"),
        F.col("soh_job_number").alias("ods_job_number"),
        F.col("soh_entered_date").alias("ods_entered_date"),
    )


def _legacy_headers(sources: Sources, cfg: StagingConfig, orders: DataFrame | None = None) -> DataFrame:
    h = only_orders(sources["legacy_order_header"], fold_if("soh_sales_order_number", cfg.fold_text), orders)
    return h.select(
        fold_if("soh_sales_order_number", cfg.fold_text).alias("_leg_so"),
        F.col("soh_header_key").alias("leg_header_key"),
        F.col("soh_orig_system_header_id").alias("leg_orig_header_id"),
        F.col("soh_customer_po_number").alias("leg_cust_po"),
        F.col("soh_sales_office_po_number").alias("leg_rep_po"),
        F.col("soh_job_number").alias("leg_job_number"),
        F.col("soh_order_entry_date").alias("leg_entry_date"),
    )


def stg_order_enriched(
    sources: Sources,
    cfg: StagingConfig,
    extract: DataFrame | None = None,
    accounts: DataFrame | None = None,
    addresses: DataFrame | None = None,
) -> DataFrame:
    """Order rows with validated links and header values from the current store, else legacy."""
    extract = extract if extract is not None else stg_order_extract(sources, cfg)
    accounts = accounts if accounts is not None else stg_accounts(sources, cfg, with_id=False)
    addresses = addresses if addresses is not None else stg_addresses(sources, cfg, with_id=False)
    f = cfg.fold_text
    esc = _escaper(cfg)

    v = join_validate_reference(extract, "billto_cust_warehouse_id", accounts, "warehouse_id", fold_text=f)
    v = join_validate_reference(v, "billto_addr_warehouse_id", addresses, "warehouse_id", fold_text=f)
    v = v.withColumn("billto_addr_warehouse_id", strip_sentinel("billto_addr_warehouse_id", "unknown", any_case=True))
    v = join_validate_reference(v, "job_addr_warehouse_id", addresses, "warehouse_id", fold_text=f)

    v = v.withColumn("_so", fold_if("so_number", f))
    orders = order_keys(extract, "so_number", cfg)
    ods, leg = _ods_headers(sources, cfg, orders), _legacy_headers(sources, cfg, orders)
    v = v.join(shuffled(ods), v["_so"] == ods["_ods_so"], "left")
    v = v.join(shuffled(leg), v["_so"] == leg["_leg_so"], "left")

    entry = F.coalesce(F.to_date("ods_entered_date"), F.to_date("leg_entry_date"))
    rows = v.select(
        esc("go_number").alias("go_number"),
        esc("so_number").alias("so_number"),
        esc("job_name").alias("job_name"),
        esc("vertical_market").alias("vertical_market"),
        esc("so_number").alias("warehouse_id"),
        esc("owner_name").alias("owner_name"),
        esc("owner_phone").alias("owner_phone"),
        esc("owner_contact").alias("owner_contact"),
        esc("job_owner_address_1").alias("job_owner_address_1"),
        esc("job_owner_address_2").alias("job_owner_address_2"),
        esc("job_owner_city").alias("job_owner_city"),
        esc("job_owner_state").alias("job_owner_state"),
        esc("job_owner_postal_code").alias("job_owner_postal_code"),
        esc("general_contractor_name").alias("general_contractor_name"),
        esc("general_contractor_phone").alias("general_contractor_phone"),
        esc("dj_general_contractor_address_line1").alias("dj_general_contractor_address_line1"),
        esc("dj_general_contractor_address_line2").alias("dj_general_contractor_address_line2"),
        esc("dj_general_contractor_city").alias("dj_general_contractor_city"),
        esc("dj_general_contractor_state_province_code").alias("dj_general_contractor_state_province_code"),
        esc("dj_general_contractor_postal_code").alias("dj_general_contractor_postal_code"),
        F.col("billto_cust_warehouse_id"),
        esc("billto_addr_warehouse_id").alias("billto_addr_warehouse_id"),
        esc("job_addr_warehouse_id").alias("job_addr_warehouse_id"),
        esc(coalesce_sources("ods_cust_po", "leg_cust_po")).alias("customer_po"),
        esc(coalesce_sources("ods_rep_po", "leg_rep_po")).alias("rep_po"),
        esc(coalesce_sources("ods_job_number", "leg_job_number")).alias("tools_job_number"),
        esc(F.col("leg_header_key").cast("string")).alias("oh_header_key"),
        esc(F.col("leg_orig_header_id").cast("string")).alias("oh_orig_system_header_id"),
        esc(date_text(entry)).alias("order_entry_date"),
        esc("dcw_sales_office_number").alias("dcw_sales_office_number"),
        esc("dcw_sales_rep_key").alias("dcw_sales_rep_key"),
        esc("dcw_sales_rep_number").alias("dcw_sales_rep_number"),
        F.when(F.col("leg_header_key").isNotNull(), F.lit("1")).otherwise(F.lit("2")).alias("dw_source_system"),
    )
    return distinct_rows(rows, f)


def stg_orders(sources: Sources, cfg: StagingConfig, enriched: DataFrame | None = None) -> DataFrame:
    """One CRM order row per group of order variants; an independent maximum per attribute."""
    enriched = enriched if enriched is not None else stg_order_enriched(sources, cfg)
    return agg_survivorship_max(enriched, ORDER_GROUP_KEYS, ORDER_MAX_COLUMNS, cfg.fold_text)


def one_row_per_order(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The staged row of each order that the CRM gets, with `staged_rows`, and all other rows unchanged.

    The row with the latest entry date is taken whole; of several, the greatest by its columns in order. An order is a
    warehouse_id, ignoring case and trailing spaces.
    """
    record = fold("warehouse_id")
    # Structs compare field by field, text by code point and NULL first.
    best = F.max(F.struct(F.col("order_entry_date").alias("latest"), *orders.columns))
    chosen = orders.groupBy(record.alias("_record")).agg(best.alias("_best"), F.count("*").alias("staged_rows"))
    kept = chosen.select(F.col("_record"), row_digest(orders, prefix="_best.").alias("_digest"))
    rest = orders.withColumns({"_record": record, "_own": row_digest(orders)}).join(shuffled(kept), "_record").where(F.col("_own") != F.col("_digest"))
    return chosen.select(*(f"_best.{c}" for c in orders.columns), "staged_rows"), rest.select(orders.columns)


# ---------------------------------------------------------------- products


def stg_products(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Every product on any fact row of the window (flags ignored), under CRM field names."""
    products = join_touched_members(sources["dim_product"], window_facts(sources, cfg),
                                    "dep_equipment_product_key", "fs_product_key")
    return products.select(
        F.col("dep_equipment_description").alias("name"),
        F.col("dep_equipment_model").alias("productcode"),
        F.col("dep_equipment_product_family").alias("dw_product_family__c"),
        F.col("dep_equipment_product_line").alias("dw_product_line__c"),
        F.col("dep_equipment_business_unit").alias("dw_product_business_unit__c"),
        F.col("dep_equipment_product_class").alias("dw_product_class__c"),
        F.col("dep_equipment_pcl_description").alias("dw_pcl_description__c"),
        F.col("dep_active_date").alias("dw_active_date__c"),
        F.col("dep_inactive_date").alias("dw_inactive_date__c"),
        F.col("dep_equipment_product_key").alias("warehouse_id__c"),
    ).distinct()


# ---------------------------------------------------------------- assets


def window_order_lines(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """The order lines of the eligible shipments."""
    keys = eligible_facts(sources, cfg).select(F.col("fs_order_info_key").alias("_oi")).distinct()
    oi = sources["dim_order_info"]
    return oi.join(shuffled(keys), oi["doi_order_info_key"] == keys["_oi"], "left_semi")


def legacy_tag_candidates(sources: Sources, cfg: StagingConfig, orders: DataFrame | None = None) -> DataFrame:
    """Distinct (order, line, tag) of legacy lines counted in units with no subtype.

    With orders, only lines of those orders are considered (before de-duplication).
    """
    lines = only_orders(sources["legacy_order_line"], fold_if("sol_sales_order_number", cfg.fold_text), orders)
    unit_ok = fold_if("sol_unit_of_measure", cfg.fold_text) == (cfg.unit_each.lower() if cfg.fold_text else cfg.unit_each)
    cands = lines.where(unit_ok & F.col("sol_subtype").isNull()).select(
        "sol_sales_order_number", "sol_sales_order_line_number", "sol_tagging"
    )
    return distinct_rows(cands, cfg.fold_text)


def stg_asset_extract(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Eligible shipments with product, order line, ship-to and job details, once per matching legacy tag.

    Tags are matched to order lines before shipments meet them, and copies of a shipment go with the last
    de-duplication, so that the shipments are shuffled once per dimension.
    """
    esc = _escaper(cfg)
    lines = window_order_lines(sources, cfg)
    tagged = join_padded_prefix(
        lines, legacy_tag_candidates(sources, cfg, order_keys(lines, "doi_sales_order_number", cfg)), "doi_sales_order_number",
        "doi_sales_order_line_number",
        "sol_sales_order_number", "sol_sales_order_line_number", cfg.line_pad_width, cfg.fold_text,
    )
    x = eligible_facts(sources, cfg).join(shuffled(tagged), F.col("fs_order_info_key") == F.col("doi_order_info_key"), "left")
    x = join_star(x, [
        (shuffled(sources["dim_shipto"]), "fs_customer_shipto_key", "dcs_customer_shipto_key", "left", None),
        (shuffled(sources["dim_job"]), "fs_job_key", "dj_job_key", "left", None),
        (sources["dim_product"], "fs_product_key", "dep_equipment_product_key", "left", None),
        (sources["dim_sales_personnel"], "fs_sales_channel_personnel_key", "dscp_sales_channel_personnel_key", "left", None),
        (sources["dim_sales_office"], "fs_sales_channel_office_key", "dsco_sales_channel_office_key", "left", None),
    ])
    rows = x.select(
        esc("fs_serial_number").alias("serial_number"),
        date_from_key("fs_shipdate_key").alias("ship_date"),
        esc("dsco_office_number").alias("dcw_sales_office_number"),
        esc(_text("dscp_personnel_id")).alias("dcw_sales_rep_number"),
        esc("fs_model").alias("equipment_model"),
        esc("dep_equipment_description").alias("equipment_description"),
        esc("dep_equipment_product_line").alias("equipment_product_line"),
        esc("dep_equipment_product_family").alias("equipment_product_family"),
        esc("doi_go_line_number").alias("go_line_number"),
        esc("doi_sales_order_line_number").alias("so_line_number"),
        esc(_text("fs_quantity")).alias("quantity"),
        esc(_text("dep_equipment_product_key")).alias("dw_equipment_key"),
        esc(_text("fs_shipments_key")).alias("dw_shipments_key"),
        esc(_text("fs_product_key")).alias("dw_product_key"),
        esc(_text("fs_code_string_key")).alias("dw_code_string_key"),
        esc(_text("fs_sales_channel_office_key")).alias("dw_sales_channel_office_key"),
        esc(_text("fs_sales_channel_personnel_key")).alias("dw_sales_channel_personnel_key"),
        esc(_text("fs_customer_billto_key")).alias("dw_customer_billto_key"),
        esc(_text("fs_customer_shipto_key")).alias("dw_customer_shipto_key"),
        esc("fs_fact_source").alias("dw_source_system"),
        esc("dcs_customer_name").alias("shipto_customer_name"),
        esc("dcs_address_line1").alias("shipto_customer_address_1"),
        esc("dcs_address_line2").alias("shipto_customer_address_2"),
        esc("dcs_address_line3").alias("shipto_customer_address_3"),
        esc("dcs_address_line4").alias("shipto_customer_address_4"),
        esc("dcs_postal_code").alias("shipto_customer_postal"),
        esc("dcs_city").alias("shipto_customer_city"),
        esc("dcs_county").alias("shipto_customer_county"),
        esc("dcs_state_province_code").alias("shipto_customer_state_province"),
        esc("dcs_country_code").alias("shipto_customer_country"),
        esc(strip_quotes(job_address_key(cfg))).alias("job_address_warehouse_id"),
        esc(trim_spaces("dj_owner_contact")).alias("owner_contact"),
        esc(trim_spaces("dj_owner_phone")).alias("owner_phone"),
        esc(trim_spaces("dj_owner_name")).alias("owner_name"),
        esc("dj_general_contractor_name").alias("general_contractor_name"),
        esc("doi_sales_order_number").alias("so_number"),
        esc("sol_tagging").alias("tag"),
    )
    # Rows of one order are much alike, so they are shuffled together and compress well; those without an order are
    # dealt by shipment. Columns that repeat others or hold one value are added after the shuffle.
    together = F.xxhash64(F.coalesce(fold("so_number"), F.col("dw_shipments_key")), "ship_date")
    dealt = rows.withColumn("_together", together).repartition("_together")
    return distinct_rows(dealt, cfg.fold_text).withColumns({
        "accountid": esc(F.lit(cfg.default_asset_account)),
        "asset_name": F.col("equipment_description"),
        "order_warehouse_id": F.col("so_number"),
    }).select(*ASSET_EXTRACT_COLUMNS)


def ods_line_tags(sources: Sources, cfg: StagingConfig, orders: DataFrame | None = None) -> DataFrame:
    """Current-store tag evidence per (order, line number), keyed by folded text.

    Each row has the number of active headers of the order, the number of those
    holding an active line of that number in units, the greatest quote-doubled
    line tag and whether any such line has no tag.
    Aggregating here keeps the choice linear: no row is paired with every line.
    """
    f = cfg.fold_text
    esc = _escaper(cfg)
    h = sources["ods_order_header"].where(F.col("soh_active_record") == 1)
    h = only_orders(h, fold_if(F.col("soh_order_number").cast("string"), f), orders).select(
        fold_if(F.col("soh_order_number").cast("string"), f).alias("_t_so"),
        F.col("soh_source_header_id").alias("_t_hid"),
    )
    headers = h.groupBy("_t_so").agg(F.count(F.lit(1)).alias("_t_headers"))
    unit_ok = fold_if("sol_order_quantity_uom", f) == (cfg.unit_each.lower() if f else cfg.unit_each)
    ln = sources["ods_order_line"].where((F.col("sol_active_record") == 1) & unit_ok).select(
        F.col("sol_source_header_id").alias("_t_hid"),
        fold_if(F.col("sol_line_number").cast("string"), f).alias("_t_line"),
        "sol_line_tag",
    )
    hl = h.join(shuffled(ln), "_t_hid")
    tag = esc("sol_line_tag")
    lines = hl.groupBy("_t_so", "_t_line").agg(
        F.count_distinct("_t_hid").alias("_t_with_line"),
        (folded_max(tag) if f else F.max(tag)).alias("_t_ods_tag"),
        F.max(F.col("sol_line_tag").isNull()).alias("_t_any_null"),
    )
    return lines.join(shuffled(headers), "_t_so")


def greatest_text(a: Column, b: Column, fold_text: bool = True) -> Column:
    """The greater of two texts ignoring case (ties to the code-point-larger); NULLs skipped."""
    if not fold_text:
        return F.greatest(a, b)
    sa = F.when(a.isNotNull(), F.struct(F.lower(a).alias("k"), a.alias("v")))
    sb = F.when(b.isNotNull(), F.struct(F.lower(b).alias("k"), b.alias("v")))
    return F.greatest(sa, sb)["v"]


def stg_assets(
    sources: Sources,
    cfg: StagingConfig,
    asset_extract: DataFrame | None = None,
    orders: DataFrame | None = None,
    addresses: DataFrame | None = None,
) -> DataFrame:
    """One CRM asset per shipped unit with validated links, one chosen tag and sentinels cleared.

    Links and tags are settled on a few columns and digests of the others. The wide rows are shuffled once, when
    one row of each asset gets what was settled for it.
    """
    sa = asset_extract if asset_extract is not None else stg_asset_extract(sources, cfg)
    orders = orders if orders is not None else stg_orders(sources, cfg)
    addresses = addresses if addresses is not None else stg_addresses(sources, cfg, with_id=False)
    f = cfg.fold_text

    rows = sa.withColumns(
        {
            "_row": row_digest(sa, ignore=()),
            "dw_equipment_key": strip_sentinel("dw_equipment_key", "-1"),
            "dw_product_key": strip_sentinel("dw_product_key", "-1"),
            "dw_source_system": F.coalesce("dw_source_system", F.lit("2")),
        }
    )
    links = ("order_warehouse_id", "job_address_warehouse_id")
    settled = (*links, "tag")
    line = ("so_number", "so_line_number")
    others = digest([F.col(c) for c in ASSET_COLUMNS if c not in (*settled, *line)])
    v = rows.select("_row", *settled, *line, others.alias("_others"))
    v = join_validate_reference(v, "order_warehouse_id", orders, "warehouse_id", fold_text=f, keep="parent")
    v = join_validate_reference(v, "job_address_warehouse_id", addresses, "warehouse_id", fold_text=f, keep="parent")
    legacy = folded_max("tag") if f else F.max("tag")
    grouped = v.groupBy("_others", *line, *links).agg(F.min("_row").alias("_kept"), legacy.alias("_legacy_tag"))
    # The orders are the same here, and they are read without the joins and the grouping above.
    known = order_keys(sa, "so_number", cfg) if asset_extract is not None else order_keys(window_order_lines(sources, cfg), "doi_sales_order_number", cfg)
    grouped = apply_tag_choice(grouped, sources, cfg, "so_number", "so_line_number", "_legacy_tag", orders=known)
    assets = rows.drop(*settled).join(shuffled(grouped.select("_kept", *settled)), F.col("_row") == F.col("_kept"))
    # An extract with copies of a row has several rows of one digest.
    assets = assets.dropDuplicates(["_row"]).withColumn("dcw_sales_office_number", office_number(F.col("dcw_sales_office_number"), cfg))
    return assets.select(*ASSET_COLUMNS)


def apply_tag_choice(rows: DataFrame, sources: Sources, cfg: StagingConfig, so_col: str, line_col: str,
                     own_tag: str, out: str = "tag", orders: DataFrame | None = None) -> DataFrame:
    """Add the chosen tag: the greatest of the current-store line tags of the row's order line and,
    where some active header lacks that line or a line has no tag (or no header exists), the row's
    own tag. `orders` are the order_keys of the rows, where they are cheaper to get elsewhere."""
    f = cfg.fold_text
    lines = ods_line_tags(sources, cfg, orders if orders is not None else order_keys(rows, so_col, cfg))
    x = rows.withColumn("_r_so", fold_if(F.col(so_col).cast("string"), f)).withColumn(
        "_r_line", fold_if(F.col(line_col).cast("string"), f)
    )
    x = x.join(shuffled(lines), (x["_r_so"] == lines["_t_so"]) & (x["_r_line"] == lines["_t_line"]), "left")
    own_counts = (
        F.col("_t_with_line").isNull()
        | (F.col("_t_with_line") < F.col("_t_headers"))
        | F.coalesce(F.col("_t_any_null"), F.lit(False))
    )
    chosen = greatest_text(F.col("_t_ods_tag"), F.when(own_counts, F.col(own_tag)), f)
    return x.withColumn(out, chosen).drop(
        "_r_so", "_r_line", "_t_so", "_t_line", "_t_headers", "_t_with_line", "_t_ods_tag", "_t_any_null"
    )


# ---------------------------------------------------------------- all stages


def build_shipment_stages(sources: Sources, cfg: StagingConfig, with_ids: bool = True) -> dict[str, DataFrame]:
    """Every shipment stage for one as_of, each shared stage defined once."""
    accounts = stg_accounts(sources, cfg, with_id=with_ids)
    addresses = stg_addresses(sources, cfg, with_id=with_ids)
    extract = stg_order_extract(sources, cfg)
    enriched = stg_order_enriched(sources, cfg, extract, accounts, addresses)
    orders = stg_orders(sources, cfg, enriched)
    products = stg_products(sources, cfg)
    asset_extract = stg_asset_extract(sources, cfg)
    assets = stg_assets(sources, cfg, asset_extract, orders, addresses)
    return {
        "stg_accounts": accounts,
        "stg_addresses": addresses,
        "stg_order_extract": extract,
        "stg_order_enriched": enriched,
        "stg_orders": orders,
        "stg_products": products,
        "stg_asset_extract": asset_extract,
        "stg_assets": assets,
    }
