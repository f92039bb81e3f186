"""Load monitoring: volumes per load date, load lags, touched-entity estimates and
the skew that dominates the staging joins. All are distributed aggregates; the
estimates use mergeable sketches, so their cost does not grow with the number of
distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipsync.config import StagingConfig
from shipsync.functions.dates import date_from_key
from shipsync.plans.lookups import eligible_shipment_keys
from shipsync.plans.shipments import Sources

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_touched(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Per load date: exact eligible shipments and estimated distinct customers, products, order lines."""
    ships = eligible_shipment_keys(
        sources, cfg, "fs_etl_load_date", "fs_customer_billto_key", "fs_product_key", "fs_order_info_key"
    )
    return ships.groupBy(F.to_date("fs_etl_load_date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.approx_count_distinct("fs_customer_billto_key", DISTINCT_RSD).cast("double").alias("est_customers"),
        F.approx_count_distinct("fs_product_key", DISTINCT_RSD).cast("double").alias("est_products"),
        F.approx_count_distinct("fs_order_info_key", DISTINCT_RSD).cast("double").alias("est_order_lines"),
    )


def load_lag_hours(ts: str, ship_date) -> F.Column:
    """Hours, as a fraction, from midnight of the ship date to a zone-less load timestamp."""
    t = F.col(ts)
    seconds_of_day = (
        F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t) + F.date_format(t, "SSSSSS").cast("double") / 1e6
    )
    return F.datediff(F.to_date(t), ship_date) * 24.0 + seconds_of_day / 3600.0


def approx_load_lag_quantiles(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of the ship-to-load delay in hours."""
    ships = sources["fact_shipments"].select("fs_shipments_key", "fs_shipdate_key", "fs_etl_load_date").distinct()
    ship_date = date_from_key("fs_shipdate_key")
    lags = ships.where(ship_date.isNotNull()).select(load_lag_hours("fs_etl_load_date", ship_date).alias("lag"))
    qs = [0.5, 0.9, 0.99]
    a = lags.agg(F.percentile_approx("lag", qs, QUANTILE_ACCURACY).alias("v"))
    return a.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("lag_hours"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.lag_hours").cast("double").alias("lag_hours"))


def daily_load_volume(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Per load date: fact rows, distinct shipments, eligible equipment shipments, midnight loads."""
    fact = sources["fact_shipments"]
    eligible = (F.col("fs_equipment") == 1) & (F.col("fs_returned") == 0)
    midnight = F.col("fs_etl_load_date") == F.to_date("fs_etl_load_date").cast("timestamp_ntz")
    loaded = fact.where(F.col("fs_etl_load_date").isNotNull())
    per_ship = loaded.groupBy(F.to_date("fs_etl_load_date").alias("load_date"), "fs_shipments_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.coalesce(eligible, F.lit(False))).alias("_eq"),
        F.max(midnight).alias("_mid"),
    )
    return per_ship.groupBy("load_date").agg(
        F.sum("_rows").alias("fact_rows"),
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("_eq")).alias("equipment_shipments"),
        F.count_if(F.col("_mid")).alias("midnight_shipments"),
    )


def top_billto_customers(sources: Sources, cfg: StagingConfig, top: int = 10) -> DataFrame:
    """The customers with the most eligible shipments, with their share of all eligible shipments.

    The ranking is a top-k (per-partition top-k, then a merge of k rows per
    partition), never a global sort; the share's denominator is a scalar subquery.
    """
    ships = eligible_shipment_keys(sources, cfg, "fs_customer_billto_key")
    billto = sources["dim_billto"].select("dcb_customer_billto_key", "dcb_oracle_customer_number")
    x = ships.join(billto, ships["fs_customer_billto_key"] == billto["dcb_customer_billto_key"])
    per_customer = x.groupBy(F.col("dcb_oracle_customer_number").alias("customer_number")).agg(
        F.count(F.lit(1)).alias("shipments")
    )
    ranked = per_customer.orderBy(F.col("shipments").desc(), F.col("customer_number").asc_nulls_first()).limit(top)
    total = ships.agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the ten ranked rows only.
    order = Window.orderBy(F.col("shipments").desc(), F.col("customer_number").asc_nulls_first())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "customer_number",
        "shipments",
        (F.col("shipments") / total.scalar()).cast("double").alias("share"),
    )
