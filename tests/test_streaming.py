"""Streaming jobs against the batch results: files arrive in several batches, copies of
a row land in different batches, and the query restarts from its checkpoint midway."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shipsync.config import StagingConfig
from shipsync.plans import shipments as S
from shipsync.sources.tables import load_sources, read_source
from shipsync.streaming import shipments as T

CFG = StagingConfig()


def split_fact(source_dir: str, landing: str, parts: int) -> list[str]:
    """Write the fact table as `parts` files in shuffled order, each copy of a repeated row in a
    different file (the test's own arrival pattern)."""
    table = pq.read_table(os.path.join(source_dir, "fact_shipments.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    paths = []
    for p in range(parts):
        idx = order[p::parts]
        path = os.path.join(landing, f"part-{p:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_extract_stream_survives_restart(spark, sf001, scratch):
    staging = os.path.join(scratch, "staging")
    landing = os.path.join(scratch, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    files = split_fact(sf001, staging, 4)
    ckpt, sink = os.path.join(scratch, "ckpt"), os.path.join(scratch, "sink")
    for f in files[:2]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    T.shipment_stream_extract(spark, landing, ckpt, sink, CFG, max_files_per_trigger=1)
    for f in files[2:]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    out = T.shipment_stream_extract(spark, landing, ckpt, sink, CFG, max_files_per_trigger=1)
    again = T.shipment_stream_extract(spark, landing, ckpt, sink, CFG, max_files_per_trigger=1)
    expected = S.eligible_shipments(load_sources(spark, sf001, ["fact_shipments"]), CFG)
    assert rows(out) == rows(expected) == rows(again)
    assert out.count() == out.select("fs_shipments_key").distinct().count()


def test_daily_counts_stream(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    split_fact(sf001, landing, 3)
    out = T.stream_daily_load_counts(spark, landing, os.path.join(scratch, "c"), os.path.join(scratch, "s"), 1)
    fact = read_source(spark, sf001, "fact_shipments")
    expected = fact.groupBy(F.to_date("fs_etl_load_date").alias("load_date")).agg(
        F.count_distinct("fs_shipments_key").alias("shipments"))
    assert rows(out) == rows(expected)


def test_touched_accounts_stream(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    split_fact(sf001, landing, 3)
    billto = read_source(spark, sf001, "dim_billto")
    out = T.stream_touched_accounts(spark, landing, billto, os.path.join(scratch, "c"), os.path.join(scratch, "s"),
                                    CFG, 1)
    expected = S.stg_accounts(load_sources(spark, sf001, ["fact_shipments", "dim_billto"]), CFG, with_id=False)
    assert rows(out) == rows(expected)


def test_extract_stream_before_any_file_arrives(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out = T.shipment_stream_extract(spark, landing, os.path.join(scratch, "c"), os.path.join(scratch, "s"), CFG)
    assert out.count() == 0 and out.columns == list(S.FACT_COLUMNS)


def test_touched_accounts_are_emitted_once_across_restarts(spark, sf001, scratch):
    """The sink itself holds no row twice, though shipments of the same customers arrive in several runs."""
    staging, landing = os.path.join(scratch, "staging"), os.path.join(scratch, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    billto = read_source(spark, sf001, "dim_billto")
    for file in split_fact(sf001, staging, 2):
        os.rename(file, os.path.join(landing, os.path.basename(file)))
        out = T.stream_touched_accounts(spark, landing, billto, os.path.join(scratch, "c"), os.path.join(scratch, "s"), CFG)
    emitted = spark.read.parquet(os.path.join(scratch, "s"))
    assert emitted.count() == emitted.distinct().count() >= out.count()
    expected = S.stg_accounts(load_sources(spark, sf001, ["fact_shipments", "dim_billto"]), CFG, with_id=False)
    assert rows(out) == rows(expected)
