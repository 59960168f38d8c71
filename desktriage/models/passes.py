"""Repeated aggregation of array statistics over cached training examples, for iterative solvers."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from copy import copy
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desktriage.functions.vectors import iter_batch_slices, stored_entries
from desktriage.models.base import MAX_ROWS_PER_TASK, Examples
from desktriage.runtime import compute_num_tasks

# Maps a batch's features and class indices to arrays whose shapes do not depend on the batch.
StatisticsFn = Callable[[np.ndarray, np.ndarray], list[np.ndarray]]
# Maps the index of one of those arrays and its sum to the final result.
FinalizeFn = Callable[[int, np.ndarray], np.ndarray]

_MIN_ROWS_PER_TASK = 2_000
_FAN_IN = 16
# The allocator reuses matrices of this size, whereas larger ones would be mapped and zeroed on every allocation.
_MAX_SLICE_ENTRIES = 2**19
_BLOCK_FIELDS = ["classes", "positions", "values", "full_columns", "full_values"]
_BLOCKS_SCHEMA = ", ".join(f"{name} binary" for name in _BLOCK_FIELDS)
_PARTIAL_SUMS_SCHEMA = "part long, sum binary"


class FeatureBlock(NamedTuple):
    """A batch of features, with dense columns stored in ``full`` and all other entries in sparse COO format."""

    width: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    full_columns: np.ndarray
    full: np.ndarray

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        sparse_sums = [
            np.bincount(
                self.rows, self.values * weight_col.take(self.columns), len(self.full)
            )
            for weight_col in weights.T
        ]
        return self.full @ weights[self.full_columns] + np.transpose(sparse_sums)

    def weighted_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the transposed feature matrix multiplied by ``row_weights``."""
        sums = [
            np.bincount(
                self.columns, self.values * weight_col.take(self.rows), self.width
            )
            for weight_col in row_weights.T
        ]
        sums = np.array(sums, float)
        sums[:, self.full_columns] = row_weights.T @ self.full
        return sums.T

    def dense(self, precision: type = np.float64) -> np.ndarray:
        """Return the features as a dense matrix."""
        matrix = np.zeros((len(self.full), self.width), precision)
        matrix[:, self.full_columns] = self.full
        matrix.put(self.rows * self.width + self.columns, self.values)
        return matrix


class BlockAggregator:
    """Aggregates statistics over cached feature blocks and tracks the dataset's dimensions."""

    def __init__(self, blocks_df: DataFrame, tasks: int, examples: Examples):
        self.pieces = _cache_blocks(blocks_df)
        self.count = examples.count
        self._precision = np.float64
        self.tasks = tasks
        self.width = examples.width
        self.classes = len(examples.classes)

    def map_features(
        self,
        feature_map: Callable[[FeatureBlock], np.ndarray],
        width: int,
        precision: type = float,
    ) -> None:
        """Replace the cached features with the ``width`` outputs of ``feature_map`` to avoid recomputing them."""
        map_fn = partial(_map_blocks, feature_map, precision, self._reader)
        previous_df, self.pieces = self.pieces, _cache_blocks(
            self.pieces.mapInArrow(map_fn, _BLOCKS_SCHEMA)
        )
        previous_df.unpersist()
        self.width, self._precision = width, precision

    @contextmanager
    def thinned(self, stride: int) -> Iterator[BlockAggregator]:
        """Yield an aggregator over one in every ``stride`` blocks, cached separately until the context exits."""
        subsample = copy(self)
        subsample.pieces = _cache_blocks(
            self.pieces.where(F.monotonically_increasing_id() % stride == 0)
        )
        subsample.count = self.count // stride
        try:
            yield subsample
        finally:
            subsample.pieces.unpersist()

    @property
    def _reader(self) -> Callable:
        return partial(_read_blocks, self.width, self._precision)

    def totals(
        self, statistics: StatisticsFn, finish: FinalizeFn | None = None
    ) -> list[np.ndarray]:
        """Sum each statistic over all examples using tree aggregation. ``finish`` also runs on the executors."""
        return self.piece_totals(
            lambda block, classes: statistics(block.dense(), classes), finish
        )

    def piece_totals(
        self, statistics: Callable, finish: FinalizeFn | None = None
    ) -> list[np.ndarray]:
        """Like :meth:`totals`, but ``statistics`` takes a :class:`FeatureBlock`, which avoids densifying it."""
        sums_df = self.pieces.mapInArrow(
            partial(_sum_batches, statistics, self._reader), _PARTIAL_SUMS_SCHEMA
        )
        tasks = self.tasks
        while tasks > _FAN_IN:
            tasks = math.ceil(tasks / _FAN_IN)
            sums_df = sums_df.withColumn(
                "branch", F.spark_partition_id()
            ).repartitionById(tasks, "branch")
            sums_df = sums_df.mapInArrow(
                partial(_merge_partial_sums, None), _PARTIAL_SUMS_SCHEMA
            )
        if finish:
            sums_df = sums_df.repartitionById(self.classes, F.col("part").cast("int"))
            sums_df = sums_df.mapInArrow(
                partial(_merge_partial_sums, finish), _PARTIAL_SUMS_SCHEMA
            )
        return list(_sum_by_part(sums_df.toArrow().to_batches()).values())


@contextmanager
def passes_over(
    examples: Examples, tasks: int | None = None
) -> Iterator[BlockAggregator]:
    """Cache the examples as binary blocks until the context exits, avoiding row-by-row conversion on each pass."""
    tasks = tasks or compute_num_tasks(
        examples.spark, examples.count, _MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
    )
    with examples.cached(tasks) as cached_df:
        examples_df = cached_df.select(
            F.unwrap_udt("features"), F.col("class").cast("int")
        )
        aggregator = BlockAggregator(
            examples_df.mapInArrow(partial(_to_blocks, examples.width), _BLOCKS_SCHEMA),
            tasks,
            examples,
        )
    try:
        yield aggregator
    finally:
        aggregator.pieces.unpersist()


def _cache_blocks(blocks_df: DataFrame) -> DataFrame:
    """Eagerly cache the blocks with a unique tag, so another fit on the same examples cannot unpersist them."""
    blocks_df = blocks_df.withColumn("_owner", F.lit(uuid.uuid4().hex)).persist()
    blocks_df.count()
    return blocks_df


def _to_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize batches into blocks. Mostly populated columns are stored densely to be multiplied as one matrix."""
    for batch in (
        chunk
        for input_batch in batches
        for chunk in iter_batch_slices(input_batch, width, _MAX_SLICE_ENTRIES)
    ):
        rows, columns, values = stored_entries(batch[0])
        is_dense = 2 * np.bincount(columns, minlength=width) > len(batch)
        dense_columns = np.flatnonzero(is_dense).astype(np.int32)
        in_dense_column = is_dense.take(columns)
        dense_values = np.zeros((len(batch), len(dense_columns)))
        dense_values[
            rows[in_dense_column],
            (is_dense.cumsum() - 1).take(columns[in_dense_column]),
        ] = values[in_dense_column]
        positions = (rows * width + columns)[~in_dense_column].astype(np.int32)
        arrays = (
            batch[1].to_numpy(),
            positions,
            values[~in_dense_column],
            dense_columns,
            dense_values,
        )
        yield pa.record_batch([[array.tobytes()] for array in arrays], _BLOCK_FIELDS)


def _map_blocks(
    feature_map: Callable,
    precision: type,
    read: Callable,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``feature_map`` to each block. Mostly non-zero columns are stored densely to avoid storing indices."""
    for features, classes in read(batches):
        mapped = feature_map(features).astype(precision, copy=False)
        is_stored = mapped != 0
        is_dense = 2 * is_stored.sum(axis=0, dtype=np.int32) > len(mapped)
        positions, dense_columns = (
            np.flatnonzero(mask).astype(np.int32)
            for mask in (is_stored & ~is_dense, is_dense)
        )
        arrays = (
            classes,
            positions,
            mapped.take(positions),
            dense_columns,
            mapped.take(dense_columns, axis=1),
        )
        yield pa.record_batch([[array.tobytes()] for array in arrays], _BLOCK_FIELDS)


def _read_blocks(
    width: int, precision: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[FeatureBlock, np.ndarray]]:
    for batch, row in ((batch, row) for batch in batches for row in range(len(batch))):
        dtypes = dict.fromkeys(["classes", "positions", "full_columns"], np.int32)
        classes, positions, dense_columns, values, dense_values = (
            np.frombuffer(batch[name][row].as_py(), dtypes.get(name, precision))
            for name in (*dtypes, "values", "full_values")
        )
        rows = positions.astype(int) // width
        dense_values = np.asarray(dense_values, float).reshape(len(classes), -1)
        yield FeatureBlock(
            width,
            rows,
            positions - rows * width,
            np.asarray(values, float),
            dense_columns,
            dense_values,
        ), classes


def _sum_batches(
    statistics: StatisticsFn, read: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for features, classes in read(batches):
        for part, values in enumerate(statistics(features, classes)):
            sums[part] = (
                np.add(sums[part], values, out=sums[part])
                if part in sums
                else np.array(values)
            )
    return map(_serialize_partial_sum, sums, sums.values())


def _merge_partial_sums(
    finish: FinalizeFn | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _serialize_partial_sum(part, finish(part, total) if finish else total)
        for part, total in _sum_by_part(batches).items()
    )


def _serialize_partial_sum(part: int, values: np.ndarray) -> pa.RecordBatch:
    np.save(buffer := io.BytesIO(), values)
    return pa.record_batch({"part": [part], "sum": [buffer.getvalue()]})


def _sum_by_part(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """Merge partial sums by ``part``, sorting first so floating-point results do not depend on arrival order."""
    sums: dict[int, np.ndarray] = {}
    for part, serialized in sorted(
        (row["part"], row["sum"]) for batch in batches for row in batch.to_pylist()
    ):
        sums[part] = sums.get(part, 0) + np.load(io.BytesIO(serialized))
    return sums
