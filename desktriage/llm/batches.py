"""Apply NumPy functions to a DataFrame in Arrow batches that fit in Python worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from desktriage.llm.arrays import sizes_to_bounds, find_run_bounds

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**18

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20

Columns = Sequence[np.ndarray | pa.Array | list]
TextChunks = Iterator[tuple[np.ndarray, list[bytes]]]


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to the batches of each partition. Each result it yields has one column per ``schema`` field.

    Sets a byte limit for Arrow batches if the session has none. With long texts, Spark's default of 10,000 rows per
    batch would transfer hundreds of megabytes at a time between the JVM and a worker.
    """
    if rows.sparkSession.conf.get(_BATCH_LIMIT, None) is None:
        rows.sparkSession.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(
                [_to_signed(column) for column in columns], schema=arrow_schema
            )

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    texts: DataFrame,
    work: Callable[[TextChunks], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``work`` to the text chunks of each partition, as produced by :func:`iter_text_chunks`."""
    return map_batches(
        texts, lambda batches: work(iter_text_chunks(batches, chunk_bytes)), schema
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> TextChunks:
    """Yield the first column (usually the ID) and the untruncated ``text`` values for each chunk of rows."""
    return (
        (chunk.column(0).to_numpy(), chunk["text"].to_pylist())
        for chunk in split_batches(batches, chunk_bytes)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones, each holding about ``chunk_bytes`` of the binary ``column``."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by the integer ``keys`` and apply ``work`` to batches of complete groups and their bounds.

    Groups are batched because the overhead of one call per group would exceed the cost of processing most groups.
    The caller must ensure that group sizes are bounded.
    """

    def find_group_bounds(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_bounds(*(batch[key].to_numpy() for key in keys))

    def process_groups(slices: list[pa.RecordBatch]) -> Iterator[Columns]:
        if slices:
            groups = pa.concat_batches(slices) if len(slices) > 1 else slices[0]
            yield from work(groups, find_group_bounds(groups))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Process complete groups, buffering the last group of each batch because it may continue in the next."""
        pending = []
        for batch in batches:
            bounds = find_group_bounds(batch)
            if pending and all(batch[key][0] == pending[0][key][0] for key in keys):
                pending, bounds = [*pending, batch[: bounds[1]]], bounds[1:]
            if len(bounds) > 1:
                yield from process_groups(pending)
                yield from process_groups(
                    [batch[bounds[0] : bounds[-2]]] * (len(bounds) > 2)
                )
                pending = [batch[bounds[-2] :]]
        yield from process_groups(pending)

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total weight exceeds ``budget`` by at most that of their last item."""
    return (
        slice(start, stop)
        for start, stop in pairwise(
            find_run_bounds(sizes_to_bounds(weights)[:-1] // budget).tolist()
        )
    )


def to_list_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flat ``values`` and the row offsets ``bounds``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), _to_signed(values))


def pack_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like :func:`to_list_column`, but build a binary column, which Spark transfers without per-element overhead."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_binary_column(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row bounds of a column built by :func:`pack_binary_column`."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return values, sizes_to_bounds(
        pc.binary_length(column).to_numpy() // values.itemsize
    )


def flatten_list_column(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and row bounds of a list column, treating null lists as empty."""
    return column.flatten(), sizes_to_bounds(
        column.value_lengths().fill_null(0).to_numpy()
    )


def _to_signed(column: np.ndarray | pa.Array | list) -> np.ndarray | pa.Array | list:
    """Reinterpret uint64 hashes as int64, since Spark has no unsigned types."""
    return (
        column.view(np.int64)
        if isinstance(column, np.ndarray) and column.dtype == np.uint64
        else column
    )
