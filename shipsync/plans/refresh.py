"""A local copy of the warehouse that is brought up to date instead of being copied again.

Shipments are only ever added, so a refresh asks the source for those loaded since
the last one and adds them as a partition of their own. Dimensions are changed row
by row: the source keeps a feed of new states, and a refresh writes a dimension
anew only if the feed holds something that the copy hasn't seen. All tables of a
refresh are published together; until then readers see the copy as it was.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipsync.operators.changes import newest_changes
from shipsync.schemas import CHANGE_FEEDS
from shipsync.session import ensure_checkpoint_dir
from shipsync.sources.loads import LoadStore
from shipsync.sources.tables import Reader

FACT, FACT_KEY, LOADED = "fact_shipments", "fs_shipments_key", "fs_etl_load_date"
COUNTS = "table_name string, rows_before long, inserted long, updated long, rows_after long"
#: Greatest change applied to a dimension row, kept in the copy so that older ones that arrive later are ignored.
APPLIED = "applied_change"


def read_copy(spark: SparkSession, target: str, table: str) -> DataFrame:
    """A table of the copy as of its last complete refresh."""
    return LoadStore(spark, target).read(table, newest=table != FACT).drop("load", APPLIED)


def first_copy(spark: SparkSession, read: Reader, target: str, before: datetime) -> bool:
    """Copy the shipments loaded before a time, one row per key, and the dimensions; false if there is a copy already."""
    tables = {FACT: read(FACT, f"{LOADED} < '{before}'").dropDuplicates([FACT_KEY])}
    for name, _, _ in CHANGE_FEEDS:
        tables[name] = read(name, "").withColumn(APPLIED, F.lit(None).cast("long"))
    return LoadStore(spark, target).append("first copy", tables, str(before)) is not None


def _changed_rows(copy: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Rows that the copy lacks or holds in an older state: (state, change_key, added, differs)."""
    columns = [c for c in copy.columns if c not in ("load", APPLIED)]
    own = copy.select(key, F.struct(*columns).alias("own"), APPLIED)
    joined = newest_changes(feed, key).select(key, "change_key", F.struct(*columns).alias("state")).join(own, key, "left")
    unseen = F.coalesce(F.col("change_key") > F.col(APPLIED), F.lit(True))
    return joined.where(unseen).select("state", "change_key", F.col("own").isNull().alias("added"), (~F.col("own").eqNullSafe(F.col("state"))).alias("differs"))


def refresh_copy(spark: SparkSession, read: Reader, target: str) -> DataFrame:
    """Bring the copy up to date: (table_name, rows_before, inserted, updated, rows_after).

    The source is asked only for shipments loaded since the last refresh; the few of that very moment that the copy
    has already are dropped by their key. Refreshing again without news writes nothing.
    """
    ensure_checkpoint_dir(spark)
    store = LoadStore(spark, target)
    last, written, counts = store.loads()[-1], {}, []

    own = store.read(FACT)
    recent = own.where(f"{LOADED} >= '{last.mark}'").select(FACT_KEY)
    added = read(FACT, f"{LOADED} >= '{last.mark}'").dropDuplicates([FACT_KEY]).join(recent, FACT_KEY, "left_anti").select(own.drop("load").columns).checkpoint()
    inserted, newest = added.agg(F.count("*"), F.max(LOADED)).first()
    if inserted:
        written[FACT] = added
    counts.append((FACT, own.count(), inserted, 0))

    for name, key, feed in CHANGE_FEEDS:
        copy = store.read(name, newest=True)
        changed = _changed_rows(copy, read(feed, ""), key).checkpoint()
        unseen, inserted, updated = changed.agg(F.count("*"), F.count_if("added"), F.count_if(~F.col("added") & F.col("differs"))).first()
        if unseen:
            rows = changed.select("state.*", F.col("change_key").alias(APPLIED))
            written[name] = copy.drop("load").join(rows.select(key), key, "left_anti").select(rows.columns).unionByName(rows)
        counts.append((name, copy.count(), inserted, updated))

    if written:
        store.append(f"refresh {last.number}", written, str(newest or last.mark))
    return spark.createDataFrame([(*row, row[1] + row[2]) for row in counts], COUNTS)
