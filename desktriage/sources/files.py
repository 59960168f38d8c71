"""Small-file I/O and directory listings via the Hadoop FileSystem API. These helpers never delete or overwrite."""

from __future__ import annotations

import json
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names of the entries in ``directory`` that match a glob pattern."""
    fs, hadoop_path = locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file at {path}.")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a new single-line JSON file. Floats round-trip exactly."""
    write_bytes(spark, path, json.dumps(document).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def write_table(spark: SparkSession, path: str, table: pa.Table) -> None:
    """Write a small driver-side Arrow table to a single new Parquet file."""
    pq.write_table(table, buffer := pa.BufferOutputStream())
    write_bytes(spark, path, buffer.getvalue().to_pybytes())


def read_table(spark: SparkSession, path: str) -> pa.Table:
    """Read an Arrow table written by :func:`write_table`."""
    return pq.read_table(pa.BufferReader(read_bytes(spark, path)))
