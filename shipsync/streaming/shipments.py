"""Incremental staging from the fact table read as a stream.

Eligibility always uses the configured as_of, never arrival time, so a late or
out-of-order row is handled exactly as in the batch job. No watermark is used:
a watermark would drop rows that arrive late, and every row must count. Instead
the de-duplication state is keyed by shipment and bounded by the rows the
stream filters in (the load window for the extract). Progress and state live in
the checkpoint folder, so a restarted query resumes without loss or duplicates.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shipsync.config import StagingConfig
from shipsync.functions.decode import source_system_code
from shipsync.functions.text import blank_fallback
from shipsync.operators.aggregates import distinct_rows
from shipsync.operators.filters import filter_current_rows, load_window
from shipsync.plans.shipments import FACT_COLUMNS
from shipsync.schemas import SOURCE_SCHEMAS
from shipsync.sources.loads import read_written
from shipsync.sources.sinks import current_folders, sink_replace

ACCOUNT_COLUMNS = (
    "recordtypeid", "name", "phone", "phone2", "email", "oracle_customer_number", "dw_source_system", "warehouse_id",
)


def read_fact_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The fact table as a stream of Parquet files with the declared schema."""
    return read_stream(spark, path, SOURCE_SCHEMAS["fact_shipments"], max_files_per_trigger)


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream of Parquet files.

    path is normally a landing folder that receives new files. A single file is
    read through a glob that matches exactly that file, since the file source
    lists folders or globs.
    """
    reader = spark.readStream.schema(schema)
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def eligible_stream(stream: DataFrame, cfg: StagingConfig) -> DataFrame:
    return stream.where(
        load_window("fs_etl_load_date", cfg.as_of, cfg.lookback_days, cfg.closed_day)
        & (F.col("fs_equipment") == 1)
        & (F.col("fs_returned") == 0)
    )


def run_to_end(query, timeout_s: float | None = None) -> None:
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def _append(spark: SparkSession, stream: DataFrame, checkpoint: str, sink: str, schema: StructType) -> DataFrame:
    """Append what is available now to a Parquet sink, which commits each micro-batch atomically; return the sink."""
    q = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    rows = read_written(spark, sink, schema)
    # Without any file yet the sink is empty.
    return spark.createDataFrame([], schema) if rows is None else rows


def shipment_stream_extract(
    spark: SparkSession, fact_path: str, checkpoint: str, sink: str, cfg: StagingConfig,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each newly arrived eligible shipment once to a Parquet sink; return the sink.

    Runs until the data available now is processed. The file sink commits each
    micro-batch atomically through its metadata log, and the state store
    remembers seen shipment keys across batches and restarts.
    """
    stream = eligible_stream(read_fact_stream(spark, fact_path, max_files_per_trigger), cfg)
    deduped = stream.select(*FACT_COLUMNS).dropDuplicates(["fs_shipments_key"])
    return _append(spark, deduped, checkpoint, sink, SOURCE_SCHEMAS["fact_shipments"])


def stream_touched_accounts(
    spark: SparkSession, fact_path: str, billto: DataFrame, checkpoint: str, sink: str, cfg: StagingConfig,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain staged accounts from streaming shipments; return the folded account view.

    Each bill-to key is looked up once and each account row is emitted once: the
    state store remembers both across micro-batches and restarts, so no earlier
    output is read again. The view folds case and trailing-space variants like
    the batch stage.
    """
    stream = eligible_stream(read_fact_stream(spark, fact_path, max_files_per_trigger), cfg)
    keys = stream.select("fs_customer_billto_key").dropDuplicates(["fs_customer_billto_key"])
    current = filter_current_rows(billto, "dcb_current_row")
    touched = keys.join(current, keys["fs_customer_billto_key"] == current["dcb_customer_billto_key"])
    accounts = touched.select(
        F.lit(cfg.account_record_type).alias("recordtypeid"),
        blank_fallback("dcb_customer_name", "dcb_oracle_customer_number").alias("name"),
        F.col("dcb_phone").alias("phone"),
        F.col("dcb_phone2").alias("phone2"),
        F.col("dcb_email").alias("email"),
        F.col("dcb_oracle_customer_number").alias("oracle_customer_number"),
        source_system_code("dcb_source_orig", cfg).alias("dw_source_system"),
        F.col("dcb_oracle_customer_number").alias("warehouse_id"),
    ).dropDuplicates(list(ACCOUNT_COLUMNS))
    emitted = _append(spark, accounts, checkpoint, sink, StructType([StructField(c, StringType()) for c in ACCOUNT_COLUMNS]))
    return distinct_rows(emitted, cfg.fold_text)


def stream_daily_load_counts(
    spark: SparkSession, fact_path: str, checkpoint: str, sink: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct shipments per load date, updated as rows arrive; return the latest counts.

    Each micro-batch replaces the small per-date table as a whole.
    """
    stream = read_fact_stream(spark, fact_path, max_files_per_trigger)
    per_day = (
        stream.select("fs_shipments_key", F.to_date("fs_etl_load_date").alias("load_date"))
        .dropDuplicates(["fs_shipments_key"])
        .groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("shipments"))
    )
    def publish(batch: DataFrame, batch_id: int) -> None:
        sink_replace(batch, sink)

    q = (
        per_day.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_to_end(q)
    latest = current_folders(spark, sink)
    if not latest:
        return spark.createDataFrame([], "load_date date, shipments long")
    return spark.read.parquet(*latest).select("load_date", F.col("shipments").cast("long"))
