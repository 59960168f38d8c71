"""Shared runtime utilities: materialized intermediate tables, bounded collects and concurrent actions."""

from __future__ import annotations

import atexit
import math
import re
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from desktriage.sources import files

MAX_BROADCAST_ROWS = 100_000
MAX_CONCURRENT_ACTIONS = 8

_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("made_in_scope")

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_release_lock = Lock()
_releasing = Counter()
_setting_before = {}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="desktriage-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's shared subdirectory, which can be deleted after the application ends."""
    path = f"{get_shared_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"
    _scoped_scratch_dirs.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created inside the block.

    Steps that repeat indefinitely, such as streaming micro-batches, would otherwise fill the shared directory.
    """
    token = _scoped_scratch_dirs.set(scratch_dirs := [])
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for fs, hadoop_path in (files.locate(spark, path) for path in scratch_dirs):
            fs.delete(hadoop_path, True)


def run_outside_scratch_scope(action: Callable[[], Any]) -> Any:
    """Run an action whose scratch directories must outlive any enclosing :func:`scratch_scope`."""
    return Context().run(action)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as a query built in the block ends, without waiting for garbage collection.

    Blocks may overlap across threads; the last one to exit restores the session's original setting.
    """
    with _release_lock:
        if not _releasing[spark]:
            _setting_before[spark] = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
        _releasing[spark] += 1
    try:
        yield
    finally:
        with _release_lock:
            _releasing[spark] -= 1
            if not _releasing[spark]:
                del _releasing[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, _setting_before.pop(spark))


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared directory and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss, and later reads benefit from column pruning.
    The upstream shuffle files are no longer needed, so they are cleaned up.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Found more than {limit:,} {description}; that is too many to hold in a model."
        )
    return rows


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table of up to ``max_rows`` rows; leave larger ones to a shuffle join."""
    head = lookup_df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return lookup_df
    return F.broadcast(lookup_df.sparkSession.createDataFrame(head, lookup_df.schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Using Arrow keeps Python workers out of its plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def compute_num_tasks(
    spark: SparkSession, total_work: float, min_per_task: float, max_per_task: float
) -> int:
    """Return a task count: one per core if ``min_per_task`` allows, or more to stay within ``max_per_task``."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.floor(total_work / min_per_task)
    )
    return max(1, parallelism, math.ceil(total_work / max_per_task))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than there are cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization. Results are in input order."""
    with_inherited_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, with_inherited_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
