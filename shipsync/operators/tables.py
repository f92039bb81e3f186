"""Table-shaping operators: projection, constants, added and retyped columns,
conditional updates, dense identity numbers and results written between steps."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, LongType, IntegerType

from shipsync.functions.text import ColumnOrName, col
from shipsync.session import ensure_checkpoint_dir

#: Rows that share a file where a table of a few narrow columns is known to be small.
FILE_ROWS = 100_000


def materialised(df: DataFrame, rows: int | None = None) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so that later steps read them instead of computing them again.

    Where `rows` tells how many there are at most, a small table goes to few files, and few tasks read it later. The last
    stage of `df` runs in as few tasks, so it should be a cheap one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return (df if rows is None else in_few_parts(df, rows)).checkpoint()


def in_few_parts(df: DataFrame, rows: int) -> DataFrame:
    return df.coalesce(max(1, math.ceil(rows / FILE_ROWS)))


def project_mapping(df: DataFrame, mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select, rename and duplicate columns: {target name: source column or expression}."""
    return df.select(*[col(c).alias(name) for name, c in mapping.items()])


def project_constants(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Stamp constant columns (record types, role flags, default account)."""
    return df.withColumns({name: F.lit(v) for name, v in constants.items()})


def add_columns(df: DataFrame, columns: Mapping[str, DataType | str]) -> DataFrame:
    """Add empty nullable columns of the given types."""
    return df.withColumns({name: F.lit(None).cast(t) for name, t in columns.items()})


def retype_columns(df: DataFrame, columns: Mapping[str, DataType | str]) -> DataFrame:
    return df.withColumns({name: F.col(name).cast(t) for name, t in columns.items()})


def update_where(df: DataFrame, cond: Column, values: Mapping[str, ColumnOrName]) -> DataFrame:
    """Set columns on rows matching cond; other rows keep their values."""
    return df.withColumns({name: F.when(cond, col(v)).otherwise(F.col(name)) for name, v in values.items()})


def width_violations(df: DataFrame, table_name: str, widths: Mapping[str, int]) -> DataFrame:
    """(table_name, column_name, value, length) for each distinct value longer than its declared width."""
    parts = []
    for name, width in widths.items():
        v = F.col(name).cast("string")
        parts.append(
            df.select(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), v.alias("value"))
            .where(F.length("value") > width)
            .withColumn("length", F.length("value").cast("int"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def enforce_widths(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Fail the query (and so the write) when a value is longer than its declared width.

    The check is a per-row expression inside the write's own job: no extra pass.
    """
    out = df
    for name, width in widths.items():
        if name not in df.columns:
            continue
        v = F.col(name).cast("string")
        out = out.withColumn(
            name,
            F.when(
                F.length(v) > width,
                F.raise_error(F.concat(F.lit(f"value longer than {width} characters in {name}: "), v)),
            ).otherwise(F.col(name)),
        )
    return out


def assign_identity(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "id", start: int = 1, partitions: int | None = None
) -> DataFrame:
    """Number rows start..start+N-1 without gaps, in the given order.

    A global row_number() would pull every row into one task. Instead rows are
    range-partitioned on the order columns and sorted inside each partition; the
    partition-local position is fixed by a reliable checkpoint (which also cuts
    the lineage, so a lost executor recomputes nothing upstream). The per-partition
    row counts, one small row per partition, give each partition its offset.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_id_part", F.spark_partition_id()).withColumn(
        "_id_pos", F.monotonically_increasing_id()
    )
    # Persist first so the checkpoint writes from the cache instead of recomputing the input.
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    cached = tagged
    tagged = tagged.checkpoint(eager=True)
    cached.unpersist()
    counts = (
        tagged.groupBy("_id_part")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_id_pos").alias("first"))
        .orderBy("_id_part")
        .collect()
    )
    offsets, running = [], start
    for r in counts:
        offsets.append((int(r["_id_part"]), running - int(r["first"])))
        running += int(r["n"])
    schema = StructType([StructField("_id_part", IntegerType(), False), StructField("_id_delta", LongType(), False)])
    if offsets:
        delta = spark.createDataFrame(offsets, schema)
        # One row per partition: the broadcast side is bounded by the partition count.
        out = tagged.join(F.broadcast(delta), "_id_part")
        out = out.withColumn(name, (F.col("_id_pos") + F.col("_id_delta")).cast("long"))
    else:
        out = tagged.withColumn(name, F.lit(None).cast("long"))
    return out.drop("_id_part", "_id_pos", "_id_delta")
