"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from desktriage.runtime import create_local_df
from desktriage.sources.schemas import SCHEMAS

FIXED_TIMESTAMP = datetime.datetime(2026, 1, 15, tzinfo=datetime.timezone.utc)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's declared schema. Missing fields are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` and return its path. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_ticket(row_id: int, ticket_id: str, text: str | None = None, **fields) -> dict:
    """Build a synthetic row for the ``tickets`` table."""
    defaults = {
        "created_at": FIXED_TIMESTAMP.date(),
        "customer_id": "CUST-1",
        "department": "billing",
        "priority": "low",
    }
    return (
        {"id": row_id, "ticket_id": ticket_id, "ticket_text": text} | defaults | fields
    )


def make_intake_record(
    record_id: int, ticket_id: str | None, metrics: dict | None = None, **fields
) -> dict:
    """Build a synthetic intake record with valid defaults, which ``fields`` can override."""
    ticket = make_ticket(0, ticket_id) | {"created_at": "2026-01-15"} | fields
    return {
        "record_id": record_id,
        "received_at": FIXED_TIMESTAMP,
        "ticket": ticket,
        "metrics": metrics,
    }


def evaluate_expression(
    spark, column_fn, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_local_df(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(2)
    return [
        result
        for _, result in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def make_examples_df(spark, points: np.ndarray, labels) -> DataFrame:
    """Build an ``id, label, features`` DataFrame from a feature matrix, using the row index as the id."""
    rows = zip(range(len(points)), map(str, labels), points.tolist(), strict=True)
    df = create_local_df(spark, rows, "id long, label string, features array<double>")
    return df.withColumn("features", array_to_vector("features")).coalesce(2)


def brute_force_knn(
    points: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and rounded squared distances of each query's k nearest neighbours, breaking ties by lowest index."""
    distances = np.array(
        [((points - query) ** 2).sum(axis=1).round(9) for query in queries]
    )
    indices = distances.argsort(axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def sort_rows(table: pa.Table | DataFrame) -> pa.Table:
    """Sort by all non-nested columns, with floating-point columns last so that rounding noise does not affect the order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    return table.sort_by(
        [
            (f.name, "ascending")
            for f in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
        ]
    )


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=2e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


@contextmanager
def setting(spark, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
