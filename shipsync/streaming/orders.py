"""The order extract kept current from streams of shipments and of dimension changes.

An extract row depends only on the dimension keys of a shipment. So what is kept is
one entry per distinct tuple of keys, with the rows it yields now. A micro-batch
looks up two kinds of tuples: those seen for the first time, and those that hold a
key whose dimension row has just changed. Their new rows replace the old ones of the
same tuples; a row that another tuple yields as well stays through that one.

Of several changes to one dimension row the greatest change_key wins. All changes
are kept, so one that arrives late is compared with those applied before it. Each
micro-batch is published whole under its number and skipped if it is repeated after
a restart; a new checkpoint reads everything again, which changes nothing. The result is that of the batch stage over the changed dimensions, however
the rows were dealt over batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipsync.config import StagingConfig
from shipsync.operators.aggregates import distinct_rows
from shipsync.operators.changes import with_changes
from shipsync.plans.shipments import SHIPMENT_KEYS, Sources, order_attributes
from shipsync.schemas import CHANGE_FEEDS, CHANGE_SCHEMAS, SOURCE_SCHEMAS
from shipsync.sources.loads import LoadStore
from shipsync.sources.sinks import sink_replace
from shipsync.sources.tables import table_path
from shipsync.streaming.shipments import eligible_stream, read_stream, run_to_end

FACT = "fact_shipments"
#: The column of a shipment that refers to each changing dimension.
REFERENCES = {"dim_billto": "fs_customer_billto_key", "dim_shipto": "fs_customer_shipto_key", "dim_job": "fs_job_key"}


def _events(spark: SparkSession, source_dir: str, cfg: StagingConfig, max_files: int | None) -> DataFrame:
    """All four streams as one: each row fills the column of its own table and leaves the others NULL."""
    shipments = eligible_stream(read_stream(spark, table_path(source_dir, FACT), SOURCE_SCHEMAS[FACT], max_files), cfg)
    streams = {FACT: shipments.select(*SHIPMENT_KEYS)}
    for _, _, feed in CHANGE_FEEDS:
        streams[feed] = read_stream(spark, table_path(source_dir, feed), CHANGE_SCHEMAS[feed], max_files)
    return reduce(
        lambda all_rows, more: all_rows.unionByName(more, allowMissingColumns=True),
        (rows.select(F.struct("*").alias(name)) for name, rows in streams.items()),
    )


def _apply(store: LoadStore, dimensions: Sources, cfg: StagingConfig, batch: DataFrame, label: str) -> None:
    """Publish the extract rows that a micro-batch adds or corrects, once per label."""
    if label in (load.label for load in store.loads()):
        return
    batch = batch.persist()
    arrived = {name: batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in batch.columns}
    current, written = dict(dimensions), {}
    published = store.read("rows")
    keys = arrived[FACT].distinct()
    if published is not None:
        known = published.select(*SHIPMENT_KEYS).distinct()
        keys = keys.join(known, list(SHIPMENT_KEYS), "left_anti")
    for dimension, key, feed in CHANGE_FEEDS:
        changes, earlier = arrived[feed], store.read(feed)
        written[feed] = changes
        current[dimension] = with_changes(dimensions[dimension], changes if earlier is None else changes.unionByName(earlier.drop("load")), key)
        if published is not None:
            keys = keys.unionByName(known.join(changes.select(F.col(key).alias(REFERENCES[dimension])), REFERENCES[dimension], "left_semi").select(*SHIPMENT_KEYS))
    written["rows"] = order_attributes(keys.distinct(), current, cfg)
    store.append(label, written)
    batch.unpersist()


def current_rows(store: LoadStore, cfg: StagingConfig) -> DataFrame | None:
    """The extract: the newest rows of every tuple of keys, each once."""
    rows = store.read("rows")
    if rows is None:
        return None
    newest = rows.groupBy(*SHIPMENT_KEYS).agg(F.max("load").alias("load"))
    return distinct_rows(rows.join(newest, [*SHIPMENT_KEYS, "load"], "left_semi").drop("load", *SHIPMENT_KEYS), cfg.fold_text)


def stream_order_extract(
    spark: SparkSession, source_dir: str, dimensions: Sources, checkpoint: str, target: str, cfg: StagingConfig,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the shipments and changes available now and return the current extract.

    `dimensions` are the tables before any change of the feeds. The extract is published as the table
    `<target>/current`; readers see the previous one until then.
    """
    store = LoadStore(spark, target)

    def apply(batch: DataFrame, number: int) -> None:
        # Spark writes this file once per checkpoint, before the first batch.
        own = spark.read.text(f"{checkpoint}/metadata", wholetext=True).first()[0]
        _apply(store, dimensions, cfg, batch, f"{own} batch {number}")

    query = (
        _events(spark, source_dir, cfg, max_files_per_trigger).writeStream
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_to_end(query)
    rows = current_rows(store, cfg)
    if rows is None:
        return distinct_rows(order_attributes(spark.createDataFrame([], ", ".join(f"{key} long" for key in SHIPMENT_KEYS)), dimensions, cfg).drop(*SHIPMENT_KEYS))
    return spark.read.parquet(sink_replace(rows, f"{target}/current"))
