"""Reading source tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DataType, IntegerType, LongType, ShortType, StringType, StructType, TimestampNTZType,
)

from shipsync.schemas import CHANGE_SCHEMAS, CHANNEL_SCHEMAS, SOURCE_SCHEMAS
from shipsync.sources.sinks import current_folders


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it in an incompatible type."""


_WIDENING = {
    LongType(): (ByteType(), ShortType(), IntegerType(), LongType()),
    IntegerType(): (ByteType(), ShortType(), IntegerType()),
    TimestampNTZType(): (TimestampNTZType(),),
    StringType(): (StringType(),),
}


def _compatible(declared: DataType, actual: DataType) -> bool:
    allowed = _WIDENING.get(declared)
    if allowed is None:
        return declared == actual
    return actual in allowed


def conform(df: DataFrame, schema: StructType, table: str = "") -> DataFrame:
    """Select the declared columns in declared order and types, or raise SchemaMismatch.

    Only lossless widenings are accepted (int to bigint); anything else, such as
    a local-time timestamp where a zone-less one is declared, is refused rather
    than silently shifted.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    cols = []
    for f in schema.fields:
        a = actual.get(f.name.lower())
        if a is None:
            problems.append(f"missing column {f.name}")
        elif not _compatible(f.dataType, a.dataType):
            problems.append(f"{f.name} is {a.dataType.simpleString()}, declared {f.dataType.simpleString()}")
        else:
            c = F.col(a.name)
            cols.append((c if a.dataType == f.dataType else c.cast(f.dataType)).alias(f.name))
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """One source table as a DataFrame with its declared schema.

    The Parquet footer is checked against the declaration; column pruning and
    filters of later steps still reach the scan.
    """
    schema = schema or SOURCE_SCHEMAS.get(name) or CHANGE_SCHEMAS.get(name) or CHANNEL_SCHEMAS[name]
    return conform(spark.read.parquet(table_path(root, name)), schema, name)


def load_sources(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    names = list(names) if names is not None else list(SOURCE_SCHEMAS)
    return {n: read_source(spark, root, n) for n in names}


def scan_remote_query(
    spark: SparkSession,
    url: str,
    sql: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Run a query on a remote database over JDBC and read its result.

    With a partition column the read is split into num_partitions parallel range
    queries; the query is then wrapped as a derived table, since the JDBC source
    refuses ``query`` together with ``partitionColumn``.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("dbtable", f"({sql}) remote_query")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    else:
        reader = reader.option("query", sql)
    df = reader.load()
    return conform(df, schema, "remote query") if schema is not None else df


#: Reads the rows of a table that meet a condition, given as SQL that Spark and remote databases both understand.
Reader = Callable[[str, str], DataFrame]


def folder_reader(spark: SparkSession, root: str) -> Reader:
    """Tables of a folder; the condition reaches the Parquet scan."""
    return lambda name, where="": read_source(spark, root, name).where(where or "true")


def remote_reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None) -> Reader:
    """Tables of a remote database; the condition is part of the query that the database runs."""
    properties = {"preferTimestampNTZ": "true", **(properties or {})}
    schemas = SOURCE_SCHEMAS | CHANGE_SCHEMAS

    def read(name: str, where: str = "") -> DataFrame:
        query = f"SELECT {', '.join(schemas[name].names)} FROM {name}" + (f" WHERE {where}" if where else "")
        return scan_remote_query(spark, url, query, properties, schema=schemas[name])

    return read


def scan_table(spark: SparkSession, path_or_name: str) -> DataFrame:
    """A staging table by catalog name or by Parquet folder (its current version when versioned)."""
    if "/" in path_or_name or ":" in path_or_name:
        return spark.read.parquet(*(current_folders(spark, path_or_name) or [path_or_name]))
    return spark.table(path_or_name)
