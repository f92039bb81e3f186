"""Approximate monitors against exact answers computed from the same sample."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import functions as F

from shipsync import jobs
from shipsync.config import StagingConfig
from shipsync.functions.dates import date_from_key
from shipsync.plans import monitoring as M
from shipsync.plans import quality as Q
from shipsync.plans.lookups import eligible_shipment_keys
from shipsync.sources.tables import load_sources

CFG = StagingConfig()


def test_distinct_estimates_within_five_percent(spark, sf01):
    src = load_sources(spark, sf01, ["fact_shipments"])
    est = {r["load_date"]: r for r in M.approx_distinct_touched(src, CFG).collect()}
    ships = eligible_shipment_keys(src, CFG, "fs_etl_load_date", "fs_customer_billto_key", "fs_product_key",
                                   "fs_order_info_key")
    exact = ships.groupBy(F.to_date("fs_etl_load_date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("fs_customer_billto_key").alias("c"),
        F.count_distinct("fs_product_key").alias("p"), F.count_distinct("fs_order_info_key").alias("o"),
    ).collect()
    assert exact and set(est) == {r["load_date"] for r in exact}
    for r in exact:
        e = est[r["load_date"]]
        assert e["shipments"] == r["n"]
        for got, want in ((e["est_customers"], r["c"]), (e["est_products"], r["p"]), (e["est_order_lines"], r["o"])):
            assert abs(got - want) <= 0.05 * want


def test_lag_quantiles_within_rank_bound(spark, sf01):
    src = load_sources(spark, sf01, ["fact_shipments"])
    out = {r["q"]: r["lag_hours"] for r in M.approx_load_lag_quantiles(src, CFG).collect()}
    ships = src["fact_shipments"].select("fs_shipments_key", "fs_shipdate_key", "fs_etl_load_date").distinct()
    ship_date = date_from_key("fs_shipdate_key")
    lags = sorted(r[0] for r in ships.where(ship_date.isNotNull()).select(
        M.load_lag_hours("fs_etl_load_date", ship_date)).collect())
    n = len(lags)
    for q in (0.5, 0.9, 0.99):
        v = out[q]
        ranks = [i + 1 for i, x in enumerate(lags) if math.isclose(x, v, rel_tol=1e-9, abs_tol=1e-9)]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_orphan_keys_are_recorded_once_a_day(spark, sf001, scratch):
    names = ["fact_shipments", *(table for _, _, table, *_ in Q.DIMENSIONS)]
    tables = {name: rows.toPandas() for name, rows in load_sources(spark, sf001, names).items()}
    fact, want = tables["fact_shipments"], {}
    for i in range(1, 6):
        day = CFG.as_of - timedelta(days=i)
        loaded = fact[fact["fs_etl_load_date"].dt.date == day]
        want |= {(day, name): int((~loaded[fk].isin(tables[table][dk].dropna())).sum()) for name, fk, table, dk, _ in Q.DIMENSIONS}
    assert any(want.values())
    earlier = jobs.orphan_key_history(spark, sf001, CFG.replace(as_of=CFG.as_of - timedelta(days=2)), days=3, target=scratch)
    assert earlier.count() == 3 * len(Q.DIMENSIONS)
    for _ in range(2):
        rows = jobs.orphan_key_history(spark, sf001, CFG, days=5, target=scratch).collect()
        assert len(rows) == len(want) and {(r.load_date, r.dimension): r.orphans for r in rows} == want
        assert all(r.change == (want[r.load_date, r.dimension] - want[before] if (before := (r.load_date - timedelta(days=1), r.dimension)) in want else None) for r in rows)
