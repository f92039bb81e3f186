"""Physical plans of the stages: the load window reaches the fact scan, the fact scan
reads only the needed columns, and no plan runs Python per row, builds a Cartesian
product or a nested-loop join."""

from __future__ import annotations

import re

import pytest

from shipsync.config import StagingConfig
from shipsync.plans import lookups as L
from shipsync.plans import shipments as S
from shipsync.sources.tables import load_sources

CFG = StagingConfig()
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def sources(spark, sf001):
    return load_sources(spark, sf001)


STAGES = {
    "stg_accounts": lambda s: S.stg_accounts(s, CFG, with_id=False),
    "stg_addresses": lambda s: S.stg_addresses(s, CFG, with_id=False),
    "stg_order_extract": lambda s: S.stg_order_extract(s, CFG),
    "stg_order_enriched": lambda s: S.stg_order_enriched(s, CFG),
    "stg_orders": lambda s: S.stg_orders(s, CFG),
    "stg_products": lambda s: S.stg_products(s, CFG),
    "stg_asset_extract": lambda s: S.stg_asset_extract(s, CFG),
    "stg_assets": lambda s: S.stg_assets(s, CFG),
    "asset_tag_choice": lambda s: L.asset_tag_choice(s, CFG),
}


@pytest.mark.parametrize("name", sorted(STAGES))
def test_stage_plan_shape(sources, capsys, name):
    text = plan_text(STAGES[name](sources), capsys)
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"
    fact_scans = [block for block in text.split("\n\n") if "fact_shipments.parquet" in block]
    assert fact_scans
    for block in fact_scans:
        assert "GreaterThan(fs_etl_load_date,2026-11-21T00:00)" in block


def broadcast_tables(text: str) -> set[str]:
    """The source tables that a formatted plan reads below a broadcast."""
    tables = dict(re.findall(r"^\((\d+)\) Scan parquet.*?/(\w+)\.parquet", text, re.M | re.S))
    found, depth = set(), None
    for line in text.split("\n\n")[0].splitlines():
        at = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and at <= depth:
            depth = None
        if depth is None and "BroadcastExchange" in line:
            depth = at
        if depth is not None and (scan := re.search(r"Scan parquet\s+\((\d+)\)", line)):
            found.add(tables[scan[1]])
    return found


@pytest.mark.parametrize("name", [name for name in sorted(STAGES) if name.startswith("stg_")])
def test_tables_that_grow_are_not_broadcast(sources, capsys, name):
    text = plan_text(STAGES[name](sources), capsys)
    assert broadcast_tables(text) <= {"dim_product", "dim_sales_office", "dim_sales_personnel"}


def test_fact_scan_is_pruned(sources, capsys):
    text = plan_text(STAGES["stg_accounts"](sources), capsys)
    block = next(b for b in text.split("\n\n") if "fact_shipments.parquet" in b)
    read_schema = next(line for line in block.splitlines() if line.startswith("ReadSchema"))
    assert "fs_customer_billto_key" in read_schema
    assert "fs_serial_number" not in read_schema and "fs_model" not in read_schema


def test_fact_keys_are_reduced_before_the_shuffle(sources, capsys):
    text = plan_text(STAGES["stg_order_extract"](sources), capsys)
    tree = text.split("\n\n")[0]
    scan_line = next(i for i, line in enumerate(tree.splitlines()) if "Scan parquet" in line and "(1)" in line)
    above = tree.splitlines()[:scan_line]
    assert any("HashAggregate" in line for line in above[-4:]), "partial aggregate right above the fact scan"


def test_channel_addresses_are_not_sorted_where_they_are_read(spark, capsys):
    from shipsync.plans.channels import SHIP_ADDRESS_PARTS, stg_channel_addresses

    names = ["dc_id_no", "dc_agent_type", *SHIP_ADDRESS_PARTS]
    channels = spark.createDataFrame([(f"C{i}", "REP", *"abcdefg", 1) for i in range(20)] * 2, ", ".join(f"{n} string" for n in names) + ", dc_active_flag int")
    rows = stg_channel_addresses({"channels": channels}, StagingConfig())
    capsys.readouterr()
    rows.explain()
    plan = capsys.readouterr().out
    assert plan.rfind("REBALANCE") > plan.rfind("Aggregate") > 0  # the plan is printed from its last step to the scan
    assert rows.count() == 40


def test_asset_plan_leaves_out_the_stages_it_refers_to(spark, sf001, capsys):
    from shipsync.jobs import _assets

    plan = plan_text(_assets(spark, sf001, CFG), capsys)
    assert "dim_product" in plan and "dim_billto" not in plan  # only accounts, addresses and orders read bill-to versions


def test_wide_assets_are_shuffled_once(spark, sources, scratch, capsys):
    """The links and tags of a written extract are settled without the names and addresses of the assets."""
    S.stg_asset_extract(sources, CFG).write.parquet(f"{scratch}/extract")
    keys = spark.createDataFrame([("A1",)], "warehouse_id string")
    plan = plan_text(S.stg_assets(sources, CFG, spark.read.parquet(f"{scratch}/extract"), keys, keys), capsys)
    exchanges = [block for block in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", block)]
    assert len([block for block in exchanges if "shipto_customer_address_1" in block]) == 1


def test_rows_for_review_are_found_without_a_broadcast(spark, capsys):
    """Orders made up for the test, few enough for Spark to broadcast them by itself."""
    orders = spark.createDataFrame([("A1", "2026-10-01"), ("A1", "2026-10-02"), ("B2", None)], "warehouse_id string, order_entry_date string")
    _, rest = S.one_row_per_order(orders)
    assert "BroadcastHashJoin" not in plan_text(rest, capsys)
    assert [tuple(row) for row in rest.collect()] == [("A1", "2026-10-01")]


def test_quarantine_needs_no_broadcast(sources, capsys):
    from shipsync.plans.quality import fact_quarantine

    assert "BroadcastHashJoin" not in plan_text(fact_quarantine(sources, CFG), capsys)
