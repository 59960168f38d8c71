"""Batch and streaming readers that load Parquet tables by name and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from desktriage.runtime import run_concurrently
from desktriage.sources import files
from desktriage.sources.releases import find_latest_release
from desktriage.sources.schemas import SCHEMAS

# A stream's state partition count is fixed, so a backlog is read in micro-batches of this many bytes per partition.
BATCH_BYTES_PER_PARTITION = 4 * 2**20


class TicketStore(NamedTuple):
    """The three ticket tables. They share the join key ``ticket_id``, which is not unique in any of them."""

    tickets: DataFrame
    customer_metrics: DataFrame
    ticket_metadata: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` with exactly its declared columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        _validate_table_path(spark, data_dir, name)
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table ``name`` exists in ``data_dir``."""
    return _find_table_path(spark, data_dir, name) is not None


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, listing files and validating schemas concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )


def read_store(spark: SparkSession, data_dir: str) -> TicketStore:
    """Read the three ticket store tables from ``data_dir``."""
    return TicketStore(*read_tables(spark, data_dir, TicketStore._fields))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table ``name`` as a stream of its existing and newly arriving files."""
    max_bytes = BATCH_BYTES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": max_bytes}
    )
    parent_dir, _, basename = _validate_table_path(spark, data_dir, name).rpartition(
        "/"
    )
    # The file stream source requires a directory unless its path is a glob; this glob matches a file or a directory.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**rate_limit)
        .parquet(f"{parent_dir}/{{{basename}}}")
    )


def fingerprint_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Compute a fingerprint that changes whenever a file of the named tables is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([_require_table_path(spark, data_dir, name) for name in names])
    )
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


def _find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Look up a table's path in the latest release of ``data_dir``, if any, falling back to ``data_dir`` itself."""
    release = find_latest_release(spark, data_dir)
    paths = [
        f"{directory}/{name}.parquet"
        for directory in ((release.folder, data_dir) if release else (data_dir,))
    ]
    return next(filter(partial(files.exists, spark), paths), None)


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    if not (path := _find_table_path(spark, data_dir, name)):
        raise FileNotFoundError(f"Table '{name}' is missing from {data_dir}.")
    return path


def _validate_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's path after checking for missing columns, which an explicit schema silently reads as null."""
    path = _require_table_path(spark, data_dir, name)
    try:
        actual_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        # Treat a directory with no files, such as a feed that has not received data yet, as an empty table.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return path
        raise
    if missing_fields := list(_find_missing_fields(SCHEMAS[name], actual_schema)):
        raise ValueError(
            f"Table '{name}' in {data_dir} lacks the columns {', '.join(missing_fields)}."
        )
    return path


def _find_missing_fields(
    expected_schema: StructType, actual_schema: StructType
) -> Iterator[str]:
    for field in expected_schema:
        if field.name not in actual_schema.names:
            yield field.name
        elif isinstance(field.dataType, StructType) and isinstance(
            actual_schema[field.name].dataType, StructType
        ):
            for nested_name in _find_missing_fields(
                field.dataType, actual_schema[field.name].dataType
            ):
                yield f"{field.name}.{nested_name}"
