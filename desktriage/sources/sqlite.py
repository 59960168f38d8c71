"""Parallel, read-only ingestion of SQLite database files.

The files must be on a path mounted by every executor. A planning stage splits each table into rowid ranges of equal
row count, so gaps in the ids do not cause skew. A second stage then reads one range per task.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from desktriage.runtime import run_concurrently, create_local_df, materialize
from desktriage.sources.schemas import SCHEMAS
from desktriage.sources.tables import TicketStore

ROWS_PER_TASK = 250_000
_ROWS_PER_BATCH = 10_000
_ROWID_RANGE_SCHEMA = "file string, table string, first long, last long, problem string"


def mounted_path(location: str, spark: SparkSession | None = None) -> Path:
    """Resolve a location mounted by every executor to a local path. SQLite cannot open any other kind of location.

    If a session is given, a location without a scheme uses its default file system, matching Spark's behavior.
    """
    default_fs = (
        spark._jsc.hadoopConfiguration().get("fs.defaultFS") if spark else "file:///"
    )
    uri = urlparse(str(location))
    if (scheme := uri.scheme or urlparse(default_fs).scheme) != "file":
        raise ValueError(
            f"SQLite needs a file system that all executors have mounted; {location} is on '{scheme}'."
        )
    return Path(uri.path if uri.scheme else location).resolve()


def read_sqlite_store(
    spark: SparkSession, paths: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> TicketStore:
    """Read the ticket store from one or more database files, each of which must contain all three tables."""
    return TicketStore(
        **read_sqlite(
            spark,
            paths,
            {name: SCHEMAS[name] for name in TicketStore._fields},
            rows_per_task,
        )
    )


def read_sqlite(
    spark: SparkSession,
    paths: Sequence[str],
    schemas: Mapping[str, StructType],
    rows_per_task: int = ROWS_PER_TASK,
) -> dict[str, DataFrame]:
    """Read each named table as the union of its rows across all files. Fail fast on a missing file, table or column.

    Rows are eagerly materialized in the shared directory. Otherwise Spark would estimate a table's size from its
    small list of rowid ranges and broadcast the entire table in any join.
    """
    db_paths = sorted(set(map(mounted_path, paths)))
    missing_paths = [str(path) for path in db_paths if not path.is_file()]
    if missing_paths or not db_paths:
        raise FileNotFoundError(
            f"SQLite files are missing: {', '.join(missing_paths) or 'none was named'}."
        )

    columns = {table: schema.names for table, schema in schemas.items()}
    sources = [(str(path), table) for path in db_paths for table in schemas]
    plan_ranges = partial(
        _plan_read_ranges,
        columns,
        rows_per_task,
        to_arrow_schema(StructType.fromDDL(_ROWID_RANGE_SCHEMA)),
    )
    ranges = materialize(
        create_local_df(spark, sources, "file string, table string").mapInArrow(
            plan_ranges, _ROWID_RANGE_SCHEMA
        ),
        "ranges",
    )

    table_stats = (
        ranges.groupBy("table")
        .agg(F.count("first").alias("tasks"), F.min("problem").alias("problem"))
        .collect()
    )
    if errors := [row.problem for row in table_stats if row.problem]:
        raise ValueError(" ".join(sorted(errors)))
    task_counts = {row.table: row.tasks for row in table_stats}

    def load_table(table: str, schema: StructType) -> DataFrame:
        table_ranges = ranges.where(F.col("table") == table).repartitionByRange(
            task_counts.get(table, 1), "file", "first"
        )
        return materialize(
            table_ranges.mapInArrow(
                partial(_read_ranges, to_arrow_schema(schema)), schema
            ),
            "sqlite-rows",
        )

    return dict(
        zip(
            schemas,
            run_concurrently(
                spark, [partial(load_table, *entry) for entry in schemas.items()]
            ),
            strict=True,
        )
    )


def _connect(path: str) -> closing[sqlite3.Connection]:
    return closing(sqlite3.connect(f"{Path(path).as_uri()}?mode=ro", uri=True))


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _plan_read_ranges(
    columns: Mapping[str, list[str]],
    rows_per_task: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for source in (source for batch in batches for source in batch.to_pylist()):
        path, table = source["file"], source["table"]
        with _connect(path) as conn:
            actual_columns = {
                name
                for (name,) in conn.execute(
                    "SELECT name FROM pragma_table_info(?)", [table]
                )
            }
            missing_columns = [
                name for name in columns[table] if name not in actual_columns
            ]
            if not actual_columns:
                records = [{"problem": f"Table '{table}' is missing from {path}."}]
            elif missing_columns:
                records = [
                    {
                        "problem": f"Table '{table}' in {path} lacks the columns {', '.join(missing_columns)}."
                    }
                ]
            else:
                records = list(
                    _iter_rowid_ranges(conn, _quote_identifier(table), rows_per_task)
                )
        yield pa.RecordBatch.from_pylist(
            [source | record for record in records], schema
        )


def _iter_rowid_ranges(
    conn: sqlite3.Connection, table: str, rows_per_task: int
) -> Iterator[dict[str, int]]:
    (start,) = conn.execute(f"SELECT min(rowid) FROM {table}").fetchone()
    (max_rowid,) = conn.execute(f"SELECT max(rowid) FROM {table}").fetchone()
    next_start_query = (
        f"SELECT rowid FROM {table} WHERE rowid >= ? ORDER BY rowid LIMIT 1 OFFSET ?"
    )
    while start is not None:
        (next_start,) = conn.execute(
            next_start_query, [start, rows_per_task]
        ).fetchone() or (None,)
        yield {
            "first": start,
            "last": max_rowid if next_start is None else next_start - 1,
        }
        start = next_start


def _read_ranges(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    select_list = ", ".join(map(_quote_identifier, schema.names))
    for rowid_range in (
        rowid_range for batch in batches for rowid_range in batch.to_pylist()
    ):
        with _connect(rowid_range["file"]) as conn:
            query = f"SELECT {select_list} FROM {_quote_identifier(rowid_range['table'])} WHERE rowid BETWEEN ? AND ?"
            cursor = conn.execute(query, [rowid_range["first"], rowid_range["last"]])
            while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                yield pa.record_batch(
                    list(map(_to_arrow, zip(*rows, strict=True), schema.types)), schema
                )


def _to_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
    """Convert values to an Arrow array. SQLite has no date type, so dates are parsed from YYYY-MM-DD text."""
    return (
        pa.array(values, pa.string()).cast(data_type)
        if pa.types.is_date(data_type)
        else pa.array(values, data_type)
    )
