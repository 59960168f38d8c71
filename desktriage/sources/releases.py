"""Atomic, versioned job outputs.

A job writes its tables and models to a new numbered directory under its target, and writes a commit marker last::

    target/release-000002/tickets.parquet
    target/release-000002/_SEALED

Readers use the latest committed release. A rerun therefore replaces all outputs atomically, a job that fails partway
leaves the previous release in place, and no job ever deletes anything from a caller-supplied directory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from desktriage.runtime import run_concurrently, new_scratch_path
from desktriage.sources import files

_RELEASE_PREFIX = "release-"
_COMMIT_MARKER = "_SEALED"
_METADATA_FILE = "facts.json"


@dataclass
class Release:
    """The outputs of one run. ``facts`` holds lightweight run metadata, which is persisted on commit."""

    spark: SparkSession
    folder: str
    facts: dict[str, Any] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of the entry ``name`` in this release."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table as Parquet and return a DataFrame that reads it back."""
        path = self.path(f"{name}.parquet")
        (df.coalesce(1) if df.isLocal() else df).write.parquet(
            path, partitionBy=partition_by
        )
        self.facts.setdefault("schemas", {})[name] = df.schema.jsonValue()
        return self.read(name)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write multiple tables concurrently."""
        written_dfs = run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written_dfs, strict=True))

    def read(self, name: str) -> DataFrame:
        """Read a table from this release using its recorded schema."""
        if name not in self.facts.get("schemas", {}):
            raise FileNotFoundError(f"Table '{name}' is missing from {self.folder}.")
        schema = StructType.fromJson(self.facts["schemas"][name])
        return self.spark.read.schema(schema).parquet(self.path(f"{name}.parquet"))


def _list_release_numbers(spark: SparkSession, target: str) -> list[int]:
    suffixes = [
        name.removeprefix(_RELEASE_PREFIX)
        for name in files.list_names(spark, target, f"{_RELEASE_PREFIX}*")
    ]
    return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())


def _release_path(target: str, number: int) -> str:
    return f"{target}/{_RELEASE_PREFIX}{number:06d}"


def _load_if_committed(spark: SparkSession, release_dir: str) -> Release | None:
    is_committed = files.exists(spark, f"{release_dir}/{_COMMIT_MARKER}")
    return (
        Release(
            spark,
            release_dir,
            files.read_json(spark, f"{release_dir}/{_METADATA_FILE}"),
        )
        if is_committed
        else None
    )


@contextmanager
def publish(spark: SparkSession, target: str | None, **facts: Any) -> Iterator[Release]:
    """Open the next release of ``target``, and commit it if the block succeeds.

    If no target is given, the release is written to a new scratch path in the session's shared directory.
    """
    target = target or new_scratch_path(spark, "output")
    release = Release(
        spark,
        _release_path(target, max(_list_release_numbers(spark, target), default=0) + 1),
        facts,
    )
    yield release
    files.write_json(spark, release.path(_METADATA_FILE), release.facts)
    files.write_bytes(spark, release.path(_COMMIT_MARKER), b"")


def iter_committed_releases(spark: SparkSession, target: str) -> Iterator[Release]:
    """Iterate over the committed releases of ``target``, newest first."""
    return filter(
        None,
        (
            _load_if_committed(spark, _release_path(target, number))
            for number in reversed(_list_release_numbers(spark, target))
        ),
    )


def find_latest_release(spark: SparkSession, target: str) -> Release | None:
    """Return the latest committed release of ``target``, or ``None`` if there is none."""
    return next(iter_committed_releases(spark, target), None)


def resolve_release(spark: SparkSession, path: str) -> Release:
    """Return the latest committed release under ``path``, or the release at ``path`` itself."""
    release = find_latest_release(spark, path) or _load_if_committed(spark, path)
    if release is None:
        raise FileNotFoundError(f"No job has published to {path}.")
    return release
