"""Writing staging tables: replace, append, CSV export, and the runs that publish
several tables together.

Every table is Parquet that Spark writes in partitions, and small tables of
records, to which Spark adds a row last, tell which partitions are complete::

    <target>/<table>/<label>/run=<n>/attempt=<id>/   rows of one attempt at a table, such as as_of=2026-12-01/run=1
    <target>/run_records/                            a row per run begun, table written and run completed

Readers keep to the newest complete run and the attempts recorded for it, so they
see either the previous run or the new one, never a mix or a partial write. A run
that stopped part-way is resumed: recorded tables are kept, the others are written
again by a new attempt. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shipsync.sources.loads import LoadStore, add_record, read_records

#: Mark of a load that replaces the rows of earlier ones.
REPLACES = "replaces"


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """The partitions that together hold the table at path as readers see it; none if it was written by other means."""
    store = LoadStore(spark, path)
    loads = store.loads()
    first = max((i for i, load in enumerate(loads) if load.mark == REPLACES), default=0)
    return [store.folder("rows", load.load) for load in loads[first:]]


def sink_replace(df: DataFrame, path: str) -> str:
    """Replace the table at path with df (DROP + SELECT INTO); return the folder of its rows.

    Readers see the previous rows until all new ones are written.
    """
    store = LoadStore(df.sparkSession, path)
    return store.folder("rows", store.append(uuid.uuid4().hex, {"rows": df}, REPLACES))


def sink_append(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Insert rows by column list: columns the rows lack become typed NULLs of the target schema.

    Readers see all of an insert or nothing. A plain Parquet folder is appended to in place.
    """
    spark = df.sparkSession
    folders = current_folders(spark, path)
    try:
        target = spark.read.parquet(*(folders or [path])).schema
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        sink_replace(df, path)
        return
    cols = columns or df.columns
    aligned = df.select(
        *[
            (F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    if folders:
        LoadStore(spark, path).append(uuid.uuid4().hex, {"rows": aligned})
    else:
        aligned.write.mode("append").parquet(path)


def csv_line(df: DataFrame) -> DataFrame:
    """Each row as one CSV record: text quoted with inner quotes doubled, NULL as an empty
    unquoted field, '' as two quotes, dates as yyyy-MM-dd, numbers as decimal text."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        kind = f.dataType.typeName()
        if kind == "string":
            v = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        elif kind == "date":
            v = F.date_format(c, "yyyy-MM-dd")
        else:
            v = c.cast("string")
        fields.append(F.coalesce(v, F.lit("")))
    return df.select(F.concat_ws(",", *fields).alias("value"))


def sink_csv_export(df: DataFrame, path: str) -> None:
    """Write df as quoted CSV with a header line in every file.

    The header goes before the first record of each partition, which is the one
    whose lower 33 bits of the running id are 0. The first file holds the header
    alone, so an empty table has one too.
    """
    header = F.lit(",".join(df.columns))
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = csv_line(df).select(F.when(first, F.concat(header, F.lit("\n"), "value")).otherwise(F.col("value")).alias("value"))
    alone = df.sparkSession.range(0, 1, 1, 1).select(header.alias("value"))
    alone.unionAll(lines).write.mode("errorifexists").text(path)


def read_csv_export(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a folder written by sink_csv_export back (quoted fields may span lines).

    An empty unquoted field is NULL and "" is empty text: the NULL marker is set
    to a string that never occurs, so only truly empty fields become NULL.
    """
    reader = (
        spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0001<null>\u0001").option("emptyValue", "")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


class RunStore:
    """Atomic, restartable multi-table runs under one target folder."""

    SCHEMA = "event string, run string, number long, settings string, table string, rows long, folder string"

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")
        self._path = f"{self.target}/run_records"
        self._written: dict[tuple[str, str], Row] = {}

    def _records(self, event: str) -> list[Row]:
        """Records of an event in order. Those of written tables never change, so they are kept."""
        rows = read_records(self.spark, self._path, self.SCHEMA)
        self._written.update({(row.run, row.table): row for row in rows if row.event == "written"})
        return sorted((row for row in rows if row.event == event), key=lambda row: row.number)

    def _add(self, event: str, run: str, number: int = 0, settings: str = "", table: str = "", rows: int = 0, folder: str = "") -> Row:
        return add_record(self.spark, self._path, self.SCHEMA, event, run, number, settings, table, rows, folder)

    # -- runs
    def current_run(self) -> str | None:
        """The run that was completed last."""
        complete = self._records("complete")
        return complete[-1].run if complete else None

    def open_run(self, label: str, settings: str = "") -> str:
        """Resume the newest unfinished run with this label and the same settings, or start a new one."""
        begun = [row for row in self._records("begun") if row.run.rpartition("/")[0] == label]
        if begun and begun[-1].settings == settings and begun[-1].run not in (row.run for row in self._records("complete")):
            return begun[-1].run
        number = begun[-1].number + 1 if begun else 1
        return self._add("begun", f"{label}/run={number}", number, settings).run

    def complete(self, run: str) -> None:
        """Point readers at the run, whose tables are all written."""
        earlier = self._records("complete")
        self._add("complete", run, earlier[-1].number + 1 if earlier else 1)

    # -- tables
    def _record(self, run: str, table: str) -> Row | None:
        if (run, table) not in self._written:
            self._records("written")
        return self._written.get((run, table))

    def done_rows(self, run: str, table: str) -> int | None:
        """How many rows the run wrote to a table, or None if it isn't finished."""
        record = self._record(run, table)
        return None if record is None else record.rows

    def new_attempt_path(self, run: str, table: str) -> str:
        return f"{self.target}/{table}/{run}/attempt={uuid.uuid4().hex}"

    def write_table(self, run: str, table: str, df: DataFrame) -> int:
        """Write one table of the run by a new attempt, then record it as done."""
        path = self.new_attempt_path(run, table)
        df.write.mode("errorifexists").parquet(path)
        rows = self.spark.read.parquet(path).count()
        self._written[run, table] = self._add("written", run, table=table, rows=rows, folder=path.removeprefix(f"{self.target}/"))
        return rows

    def read_table(self, run: str, table: str) -> DataFrame:
        record = self._record(run, table)
        if record is None:
            raise FileNotFoundError(f"{table} is not recorded in run {run}")
        return self.spark.read.parquet(f"{self.target}/{record.folder}")

    def read_current(self, table: str) -> DataFrame:
        run = self.current_run()
        if run is None:
            raise FileNotFoundError(f"no complete run under {self.target}")
        return self.read_table(run, table)


def as_of_label(as_of: date) -> str:
    return f"as_of={as_of.isoformat()}"
