"""SHA-256 digests of groups of integers that may be too large to collect into a single row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from desktriage.llm.arrays import find_run_bounds
from desktriage.llm.batches import Columns, to_list_column, map_batches

_GROUPS_PER_BATCH = 10_000


def sha256_per_group(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``key_cols`` and the ``sha256`` of its comma-separated values in ascending order.

    Keys and values must be non-null longs. Large groups are sorted and serialized across many tasks. SHA-256 is
    sequential, so a single task hashes each group, streaming the serialized text one chunk at a time.
    """

    def serialize_values(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            bounds = find_run_bounds(*(batch[key].to_numpy() for key in key_cols))
            yield *batch.take(bounds[:-1]).columns, pc.binary_join(
                to_list_column(batch[value_col].cast(pa.string()), bounds), ","
            )

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(*batch.to_pydict().values(), strict=True)
        )
        digests = (
            (*key, _sha256_of_parts(group))
            for key, group in groupby(chunks, lambda chunk: chunk[: len(key_cols)])
        )
        while output_rows := list(islice(digests, _GROUPS_PER_BATCH)):
            yield list(map(list, zip(*output_rows, strict=True)))

    key_schema = "".join(f"{key} long, " for key in key_cols)
    sorted_df = (
        df.select(*key_cols, value_col)
        .repartitionByRange(*key_cols, value_col)
        .sortWithinPartitions(*key_cols, value_col)
    )
    chunks = map_batches(
        sorted_df, serialize_values, f"{key_schema}{value_col} long, text string"
    )
    return map_batches(
        chunks.repartition(*key_cols).sortWithinPartitions(*key_cols, value_col),
        hash_groups,
        f"{key_schema}sha256 string",
    )


def _sha256_of_parts(parts: Iterator[tuple]) -> str:
    hasher = hashlib.sha256(next(parts)[-1].encode())
    for *_, text in parts:
        hasher.update(f",{text}".encode())
    return hasher.hexdigest()
