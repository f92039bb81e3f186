"""The shipment stages on a few literal source rows, made up for the test, with written-out results.

Order A1 has two legacy headers and two spellings of its job name; its ship-to
version is stale and its job address holds quotes. Order 7 is in the current
store. One shipment has no order row at all.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shipsync.config import StagingConfig
from shipsync.plans import shipments as S
from shipsync.plans.lookups import asset_tag_choice
from shipsync.schemas import SOURCE_SCHEMAS

CFG = StagingConfig(as_of=dt.date(2026, 12, 1))
SHIPMENT = {
    "fs_customer_billto_key": 10, "fs_customer_shipto_key": 20, "fs_job_key": 30, "fs_product_key": 40, "fs_code_string_key": 1,
    "fs_sales_channel_personnel_key": 50, "fs_sales_channel_office_key": 60, "fs_shipdate_key": 20261124, "fs_quantity": 1,
    "fs_equipment": 1, "fs_returned": 0, "fs_etl_load_date": dt.datetime(2026, 11, 25, 3),
}
JOB_ADDRESS = {
    "dj_job_address_line1": '5 "Oak" St ', "dj_job_address_line2": "", "dj_job_city": "Erie", "dj_job_county": "",
    "dj_job_state_province_code": "PA", "dj_job_country_code": "US", "dj_job_postal_code": "16501",
}
ROWS = {
    "fact_shipments": [
        SHIPMENT | {"fs_shipments_key": 1, "fs_order_info_key": 1, "fs_serial_number": "S1"},
        SHIPMENT | {"fs_shipments_key": 2, "fs_order_info_key": 2, "fs_serial_number": "S2"},
        SHIPMENT | {"fs_shipments_key": 3, "fs_order_info_key": 3, "fs_serial_number": "S3", "fs_job_key": 31, "fs_fact_source": "1"},
        SHIPMENT | {"fs_shipments_key": 4, "fs_order_info_key": 99, "fs_serial_number": "S4", "fs_product_key": -1},
        SHIPMENT | {"fs_shipments_key": 5, "fs_order_info_key": 1, "fs_returned": 1},
        SHIPMENT | {"fs_shipments_key": 6, "fs_order_info_key": 1, "fs_etl_load_date": dt.datetime(2026, 11, 21)},
    ],
    "dim_billto": [{"dcb_customer_billto_key": 10, "dcb_current_row": 1, "dcb_customer_name": "Acme", "dcb_oracle_customer_number": "C10",
                    "dcb_oracle_address_key": 700, "dcb_source_orig": "ERPR12"}],
    "dim_shipto": [{"dcs_customer_shipto_key": 20, "dcs_current_row": 0, "dcs_customer_name": "Dock", "dcs_source_system_customer_number": "C20"}],
    "dim_job": [
        JOB_ADDRESS | {"dj_job_key": 30, "dj_current_row": 1},
        JOB_ADDRESS | {"dj_job_key": 31, "dj_current_row": 1, "dj_job_address_line1": "9 Elm"},
    ],
    "dim_order_info": [
        {"doi_order_info_key": 1, "doi_go_number": "G1", "doi_sales_order_number": "A1", "doi_sales_order_line_number": "1", "doi_job_name": "Alpha"},
        {"doi_order_info_key": 2, "doi_go_number": "G1", "doi_sales_order_number": "A1", "doi_sales_order_line_number": "2", "doi_job_name": "beta"},
        {"doi_order_info_key": 3, "doi_go_number": "G7", "doi_sales_order_number": "7", "doi_sales_order_line_number": "1", "doi_job_name": "Gamma"},
    ],
    "dim_product": [{"dep_equipment_product_key": 40, "dep_equipment_description": 'Fan 8"'}],
    "dim_sales_personnel": [{"dscp_sales_channel_personnel_key": 50, "dscp_personnel_id": 5, "dscp_office_number": "R1"}],
    "dim_sales_office": [{"dsco_sales_channel_office_key": 60, "dsco_office_number": "Unknown"}],
    "legacy_order_header": [
        {"soh_header_key": 1001, "soh_sales_order_number": "A1", "soh_order_entry_date": dt.datetime(2026, 10, 1, 9), "soh_customer_po_number": "PO-1"},
        {"soh_header_key": 1002, "soh_sales_order_number": "a1 ", "soh_order_entry_date": dt.datetime(2026, 10, 2, 9), "soh_customer_po_number": "PO-2"},
    ],
    "legacy_order_line": [
        {"sol_sales_order_number": "A1", "sol_sales_order_line_number": "0001.0001", "sol_tagging": "line one", "sol_unit_of_measure": "EA"},
        {"sol_sales_order_number": "A1", "sol_sales_order_line_number": None, "sol_tagging": "any line", "sol_unit_of_measure": "EA"},
        {"sol_sales_order_number": "A1", "sol_sales_order_line_number": "0001.0002", "sol_tagging": "per foot", "sol_unit_of_measure": "FT"},
        {"sol_sales_order_number": "7", "sol_sales_order_line_number": "0001.0001", "sol_tagging": "old tag", "sol_unit_of_measure": "EA"},
    ],
    "ods_order_header": [{"soh_source_header_id": 70, "soh_order_number": 7, "soh_active_record": 1, "soh_cust_po_number": "PO-7",
                          "soh_entered_date": dt.datetime(2026, 11, 2, 23)}],
    "ods_order_line": [{"sol_source_header_id": 70, "sol_line_number": 1, "sol_active_record": 1, "sol_order_quantity_uom": "EA", "sol_line_tag": "new tag"}],
}


@pytest.fixture(scope="module")
def sources(spark):
    return {name: spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in ROWS[name]], schema)
            for name, schema in SOURCE_SCHEMAS.items()}


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_order_extract(sources):
    """Stale ship-to versions give NULL; the shipment without an order row, the returned and the early one are left out."""
    key = 'J-5 "Oak" StEriePAUS16501'
    assert rows(S.stg_order_extract(sources, CFG), "so_number", "job_name", "billto_cust_warehouse_id", "shipto_cust_warehouse_id",
                "dcw_sales_office_number", "dcw_sales_rep_key", "job_addr_warehouse_id") == [
        ("7", "Gamma", "C10", None, "", "5-R1", "J-9 ElmEriePAUS16501"),
        ("A1", "Alpha", "C10", None, "", "5-R1", key),
        ("A1", "beta", "C10", None, "", "5-R1", key),
    ]


def test_order_enriched(sources):
    """One row per legacy header; the staged address key has doubled quotes, so the link to it is lost."""
    assert rows(S.stg_order_enriched(sources, CFG), "so_number", "job_name", "customer_po", "order_entry_date", "oh_header_key",
                "billto_addr_warehouse_id", "job_addr_warehouse_id", "dw_source_system") == [
        ("7", "Gamma", "PO-7", "2026-11-02", None, "700", "J-9 ElmEriePAUS16501", "2"),
        ("A1", "Alpha", "PO-1", "2026-10-01", "1001", "700", None, "1"),
        ("A1", "Alpha", "PO-2", "2026-10-02", "1002", "700", None, "1"),
        ("A1", "beta", "PO-1", "2026-10-01", "1001", "700", None, "1"),
        ("A1", "beta", "PO-2", "2026-10-02", "1002", "700", None, "1"),
    ]


def test_orders(sources):
    """Job name spellings merge into the greatest, ignoring case; different purchase orders stay apart."""
    assert rows(S.stg_orders(sources, CFG), "warehouse_id", "customer_po", "job_name") == [
        ("7", "PO-7", "Gamma"), ("A1", "PO-1", "beta"), ("A1", "PO-2", "beta"),
    ]


def test_asset_extract(sources):
    """Once per legacy tag of the line; a legacy line without a number belongs to every line of its order."""
    assert rows(S.stg_asset_extract(sources, CFG), "serial_number", "so_number", "tag", "shipto_customer_name", "ship_date", "asset_name") == [
        ("S1", "A1", "any line", "Dock", dt.date(2026, 11, 24), 'Fan 8""'),
        ("S1", "A1", "line one", "Dock", dt.date(2026, 11, 24), 'Fan 8""'),
        ("S2", "A1", "any line", "Dock", dt.date(2026, 11, 24), 'Fan 8""'),
        ("S3", "7", "old tag", "Dock", dt.date(2026, 11, 24), 'Fan 8""'),
        ("S4", None, None, "Dock", dt.date(2026, 11, 24), None),
    ]


def test_assets(sources):
    """One row per unit; the current store's tag wins, unknown members are cleared and lost links are NULL."""
    assert rows(S.stg_assets(sources, CFG), "serial_number", "order_warehouse_id", "tag", "job_address_warehouse_id", "dw_product_key",
                "dw_source_system", "dcw_sales_office_number") == [
        ("S1", "A1", "line one", None, "40", "2", ""),
        ("S2", "A1", "any line", None, "40", "2", ""),
        ("S3", "7", "new tag", "J-9 ElmEriePAUS16501", "40", "1", ""),
        ("S4", None, None, None, "", "2", ""),
    ]


def test_tag_choice_keeps_a_shipment_without_an_order_row(sources):
    chosen = asset_tag_choice(sources, CFG)
    assert sorted(r["fs_shipments_key"] for r in chosen.collect()) == [1, 2, 3, 4]
