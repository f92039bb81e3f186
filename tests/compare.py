"""Compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "fact_shipments", "dim_billto", "dim_shipto", "dim_job", "dim_order_info", "dim_product", "dim_sales_personnel",
    "dim_sales_office", "legacy_order_header", "legacy_order_line", "ods_order_header", "ods_order_line",
    "customer", "orders", "part", "region", "billto_changes", "shipto_changes", "job_changes",
)


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    return v


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, source_dir: str, sql: str, ignore=()):
    cols, expected = duckdb_rows(source_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    keep = [i for i, c in enumerate(spark_df.columns) if c not in ignore]
    got = bag(tuple(r[i] for i in keep) for r in spark_df.collect())
    want = bag(tuple(r[i] for i in keep) for r in expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected;"
        f" e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}"
    )
