"""Tables that grow by whole loads, each seen by readers completely or not at all.

Spark writes the rows of a load as one partition of each table it touches, then
appends one row to the small table of complete loads::

    <root>/<table>/load=<name>/    rows of one load
    <root>/load_records/           one row per complete load, written last

Readers keep to the partitions of complete loads. What a stopped load left behind
is never read, and no earlier load is ever changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMA = "number long, load string, label string, tables array<string>, mark string"


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at path, or None if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_records(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """The rows of a small table of records, in no order."""
    rows = read_written(spark, path, schema)
    return [] if rows is None else rows.drop("entry").collect()


def add_record(spark: SparkSession, path: str, schema: str, *values: object) -> Row:
    """Add a row to a small table of records. It is a partition of its own, so that several jobs can add rows at once."""
    row = spark.createDataFrame([values], schema).coalesce(1)
    row.write.mode("errorifexists").parquet(f"{path}/entry={uuid.uuid4().hex}")
    return Row(*row.columns)(*values)


class LoadStore:
    """The tables under one root and their complete loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._record = f"{self.root}/load_records"

    def loads(self) -> list[Row]:
        """Complete loads in order, one row each: (number, load, label, tables, mark)."""
        rows = sorted(read_records(self.spark, self._record, SCHEMA), key=lambda row: (row.number, row.load))
        return list({row.label: row for row in reversed(rows)}.values())[::-1]

    def append(self, label: str, tables: Mapping[str, DataFrame], mark: str = "") -> str | None:
        """Add a load to each of the tables, publish it and return its name; None if one with this label is complete already.

        `mark` is any text that a later load wants to know, such as how far the source was read.
        """
        loads = self.loads()
        if label in (row.label for row in loads):
            return None
        number = loads[-1].number + 1 if loads else 1
        name = f"n{number:08d}-{uuid.uuid4().hex[:8]}"
        for table, rows in tables.items():
            rows.write.mode("errorifexists").parquet(self.folder(table, name))
        add_record(self.spark, self._record, SCHEMA, number, name, label, list(tables), mark)
        return name

    def folder(self, table: str, load: str) -> str:
        """Where Spark keeps the rows that a load added to a table."""
        return f"{self.root}/{table}/load={load}"

    def read(self, table: str, newest: bool = False, label: str | None = None) -> DataFrame | None:
        """The table's rows with a column `load`: those of all loads, of the newest, or of the one with a label. None without a load."""
        names = [row.load for row in self.loads() if table in row.tables and label in (None, row.label)]
        if not names:
            return None
        rows = self.spark.read.option("basePath", f"{self.root}/{table}").parquet(self.folder(table, names[-1]))
        if newest or len(names) == 1:
            return rows
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{table}").where(F.col("load").isin(names))
