"""Declared schemas of the source tables and column order of the staging tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

_TYPES = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """A nullable StructType from 'name TYPE, name TYPE, ...' (flat columns only)."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SOURCE_SCHEMAS: dict[str, StructType] = {
    "fact_shipments": _schema(
        "fs_shipments_key BIGINT, fs_order_info_key BIGINT, fs_customer_billto_key BIGINT, "
        "fs_customer_shipto_key BIGINT, fs_job_key BIGINT, fs_product_key BIGINT, fs_code_string_key BIGINT, "
        "fs_sales_channel_personnel_key BIGINT, fs_sales_channel_office_key BIGINT, fs_geography_key BIGINT, "
        "fs_shipdate_key INT, fs_serial_number STRING, fs_model STRING, fs_quantity INT, fs_fact_source STRING, "
        "fs_equipment INT, fs_returned INT, fs_etl_load_date TIMESTAMP_NTZ"
    ),
    "dim_billto": _schema(
        "dcb_customer_billto_key BIGINT, dcb_current_row INT, dcb_customer_name STRING, "
        "dcb_oracle_customer_number STRING, dcb_oracle_address_key BIGINT, dcb_source_orig STRING, "
        "dcb_phone STRING, dcb_phone2 STRING, dcb_email STRING, dcb_address_line1 STRING, dcb_address_line2 STRING, "
        "dcb_address_line3 STRING, dcb_address_line4 STRING, dcb_city STRING, dcb_county STRING, "
        "dcb_state_province_code STRING, dcb_postal_code STRING, dcb_country_code STRING, dcb_is_primary_billto STRING"
    ),
    "dim_shipto": _schema(
        "dcs_customer_shipto_key BIGINT, dcs_current_row INT, dcs_customer_name STRING, "
        "dcs_source_system_customer_number STRING, dcs_original_system_address_id BIGINT, dcs_address_line1 STRING, "
        "dcs_address_line2 STRING, dcs_address_line3 STRING, dcs_address_line4 STRING, dcs_city STRING, "
        "dcs_county STRING, dcs_state_province_code STRING, dcs_postal_code STRING, dcs_country_code STRING"
    ),
    "dim_job": _schema(
        "dj_job_key BIGINT, dj_current_row INT, dj_source STRING, dj_job_address_line1 STRING, "
        "dj_job_address_line2 STRING, dj_job_city STRING, dj_job_county STRING, dj_job_state_province_code STRING, "
        "dj_job_country_code STRING, dj_job_postal_code STRING, dj_owner_name STRING, dj_owner_phone STRING, "
        "dj_owner_contact STRING, dj_owner_address_line1 STRING, dj_owner_address_line2 STRING, dj_owner_city STRING, "
        "dj_owner_state_province_code STRING, dj_owner_postal_code STRING, dj_general_contractor_name STRING, "
        "dj_general_contractor_phone STRING, dj_general_contractor_address_line1 STRING, "
        "dj_general_contractor_address_line2 STRING, dj_general_contractor_city STRING, "
        "dj_general_contractor_state_province_code STRING, dj_general_contractor_postal_code STRING"
    ),
    "dim_order_info": _schema(
        "doi_order_info_key BIGINT, doi_go_number STRING, doi_go_line_number STRING, doi_sales_order_number STRING, "
        "doi_sales_order_line_number STRING, doi_job_name STRING, doi_end_use STRING"
    ),
    "dim_product": _schema(
        "dep_equipment_product_key BIGINT, dep_equipment_description STRING, dep_equipment_model STRING, "
        "dep_equipment_product_family STRING, dep_equipment_product_line STRING, dep_equipment_business_unit STRING, "
        "dep_equipment_product_class STRING, dep_equipment_pcl_description STRING, dep_active_date DATE, "
        "dep_inactive_date DATE"
    ),
    "dim_sales_personnel": _schema(
        "dscp_sales_channel_personnel_key BIGINT, dscp_personnel_id BIGINT, dscp_office_number STRING"
    ),
    "dim_sales_office": _schema("dsco_sales_channel_office_key BIGINT, dsco_office_number STRING"),
    "legacy_order_header": _schema(
        "soh_header_key BIGINT, soh_sales_order_number STRING, soh_order_entry_date TIMESTAMP_NTZ, "
        "soh_customer_po_number STRING, soh_sales_office_po_number STRING, soh_job_number STRING, "
        "soh_sales_office_number STRING, soh_sales_office_name STRING, soh_salesperson_name STRING, "
        "soh_orig_system_header_id BIGINT, soh_orig_system_cust_id BIGINT"
    ),
    "legacy_order_line": _schema(
        "sol_sales_order_number STRING, sol_sales_order_line_number STRING, sol_tagging STRING, "
        "sol_unit_of_measure STRING, sol_subtype STRING"
    ),
    "ods_order_header": _schema(
        "soh_source_header_id BIGINT, soh_order_number BIGINT, soh_active_record INT, soh_cust_po_number STRING, "
        "soh_rep_po STRING, soh_job_number STRING, soh_entered_date TIMESTAMP_NTZ"
    ),
    "ods_order_line": _schema(
        "sol_source_header_id BIGINT, sol_line_number INT, sol_active_record INT, sol_order_quantity_uom STRING, "
        "sol_line_tag STRING"
    ),
}

# Feeds of changed dimension rows: the dimension, its key and its feed. A change is the full new state of a row.
CHANGE_FEEDS = (
    ("dim_billto", "dcb_customer_billto_key", "billto_changes"),
    ("dim_shipto", "dcs_customer_shipto_key", "shipto_changes"),
    ("dim_job", "dj_job_key", "job_changes"),
)
CHANGE_SCHEMAS = {
    feed: StructType([StructField("change_key", LongType()), *SOURCE_SCHEMAS[dimension].fields]) for dimension, _, feed in CHANGE_FEEDS
}

# Channel directory (full snapshot source of the channel staging tables).
CHANNEL_SCHEMAS: dict[str, StructType] = {
    "channels": _schema(
        "dc_key BIGINT, dc_id_no STRING, dc_parent_id_no STRING, dc_agent_type STRING, dc_con_key INT, "
        "dc_co_name STRING, dc_location STRING, dc_phone STRING, dc_co_email STRING, dc_co_website STRING, "
        "dc_co_fax STRING, dc_speed_no STRING, dc_mail_qty INT, dc_dist_notes STRING, dc_active_flag INT, "
        "dc_reg_office STRING, dc_ship_addr1 STRING, dc_ship_addr2 STRING, dc_ship_addr3 STRING, "
        "dc_ship_city STRING, dc_ship_state STRING, dc_ship_zip STRING, dc_ship_country STRING"
    ),
    "continents": _schema("con_key INT, con_name STRING"),
    "channel_products": _schema("pro_code STRING, pro_desc STRING"),
    "channel_regions": _schema("dr_dc_key BIGINT, dr_pro_code STRING"),
    "personnel": _schema(
        "per_id_no BIGINT, per_dc_key BIGINT, per_first_name STRING, per_last_name STRING, per_mi STRING, "
        "per_email STRING, per_emp_title STRING, per_roletype STRING, per_phone STRING, per_principal INT, "
        "per_lit_contact INT, per_active INT, per_biz_record INT, per_inactive_date DATE"
    ),
}

# Shipment staging tables in build order.
SHIPMENT_STAGES = (
    "stg_accounts",
    "stg_addresses",
    "stg_order_extract",
    "stg_order_enriched",
    "stg_orders",
    "stg_products",
    "stg_asset_extract",
    "stg_assets",
)

# Staged tables the CRM upserts by external ID, with that ID's column.
UPSERT_KEYS = (
    ("stg_accounts", "warehouse_id"),
    ("stg_addresses", "warehouse_id"),
    ("stg_orders", "warehouse_id"),
    ("stg_products", "warehouse_id__c"),
    ("stg_assets", "dw_shipments_key"),
)

CHANNEL_STAGES = ("stg_channel_products", "stg_channel_accounts", "stg_channel_addresses", "stg_channel_contacts")
