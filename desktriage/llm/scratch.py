"""Intermediate tables in the shared folder. They cut lineage, outlive executors, and go when their work is done."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from desktriage.runtime import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once into a Parquet table and return a scan of it.

    Nothing can need the shuffle files behind a written table again, so Spark is asked to release them at once. The
    disk that an operator takes is then that of its largest step, not that of all its steps together.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, purpose))


def join_aggregate(
    rows: DataFrame, summary: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate by the same keys. It is stored first, or Spark could not split a hot key."""
    return rows.join(store(summary, "summary"), keys, how)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator store its result, and then drop the tables that it stored on the way there."""

    @wraps(operator)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, operator.__name__.strip("_"))
        with scratch_scope(rows.sparkSession):
            return _write_and_reload(operator(rows, *args, **kwargs), path)

    return run


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(rows.schema).parquet(path)
