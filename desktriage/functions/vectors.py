"""Convert MLlib vectors between Spark, Arrow and NumPy, keeping them sparse during transfer."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

MAX_DENSE_ENTRIES = 8_000_000

ArrowRows = TypeVar("ArrowRows", pa.Array, pa.RecordBatch)

_ARROW_VECTOR = to_arrow_type(VectorUDT.sqlType())
_SPARSE_VECTOR_TYPE = 0
_CACHE_SLICE_ENTRIES = 65_536
_MAX_CACHE_SLICE_ROWS = 256


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length, including zero, with one JVM call rather than one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def select_elements(values: Column, positions: Iterable[int]) -> Column:
    """Select the elements at the given zero-based positions from an array of doubles."""
    return F.array(*[F.get(values, position) for position in positions]).cast(
        "array<double>"
    )


def sparse_entries(vector: Column) -> Column:
    """Return a vector's stored entries as an array of ``(index, value)``. Dense vectors store every entry."""
    unwrapped = F.unwrap_udt(vector)
    indices = F.coalesce(
        unwrapped["indices"], F.sequence(F.lit(0), F.size(unwrapped["values"]) - 1)
    )
    return F.arrays_zip(indices, unwrapped["values"]).cast(
        "array<struct<index:int,value:double>>"
    )


def iter_batch_slices(
    batch: ArrowRows, width: int, max_entries: int = MAX_DENSE_ENTRIES
) -> Iterator[ArrowRows]:
    """Split a batch into consecutive slices whose vectors fit in memory as a dense matrix."""
    rows_per_slice = max(1, max_entries // width)
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, len(batch), rows_per_slice)
    )


def stored_entries(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stored entries of an Arrow column of ``unwrap_udt`` vectors in COO format: rows, columns, values."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    vector_types, _, indices, values = vectors.flatten()
    lengths = values.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    columns = indices.flatten().to_numpy()
    if len(columns) < len(rows):
        positions = np.arange(len(rows)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        positions[(vector_types.to_numpy() == _SPARSE_VECTOR_TYPE)[rows]] = columns
        columns = positions
    return rows, columns, values.flatten().to_numpy()


def to_dense_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of ``unwrap_udt`` vectors to a dense matrix with one row per vector."""
    rows, columns, values = stored_entries(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[rows, columns] = values
    return matrix


def to_sparse_vectors(
    matrix: np.ndarray, columns: np.ndarray, width: int
) -> pa.StructArray:
    """Convert each row of ``matrix`` to a sparse vector of size ``width``, at the ascending indices ``columns``."""
    is_nonzero = matrix != 0
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(is_nonzero.sum(axis=1))]), pa.int32()
    )
    indices = np.broadcast_to(columns.astype(np.int32), matrix.shape)[is_nonzero]
    fields = list(_ARROW_VECTOR)
    field_arrays = [
        pa.array(np.full(len(matrix), _SPARSE_VECTOR_TYPE, np.int8)),
        pa.array(np.full(len(matrix), width, np.int32)),
        pa.ListArray.from_arrays(offsets, indices, fields[2].type),
        pa.ListArray.from_arrays(offsets, matrix[is_nonzero], fields[3].type),
    ]
    return pa.StructArray.from_arrays(field_arrays, fields=fields)


def squared_row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values
    )


def map_vectors(
    func: Callable[[np.ndarray], np.ndarray], vector_col: str, width: int
) -> Column:
    """Apply a matrix-to-matrix function to cache-sized slices of vectors, returning an array of doubles per vector.

    Short slices are padded to a fixed shape. Floating-point rounding in matrix products depends on the shape, and
    identical vectors must give identical results regardless of their position in the table.
    """
    rows_per_slice = max(1, min(_CACHE_SLICE_ENTRIES // width, _MAX_CACHE_SLICE_ROWS))

    def apply_to_slice(chunk: pa.Array) -> np.ndarray:
        matrix = to_dense_matrix(chunk, width)
        return func(
            matrix
            if len(chunk) == rows_per_slice
            else np.resize(matrix, (rows_per_slice, width))
        )[: len(chunk)]

    @F.arrow_udf("array<double>")
    def map_vectors_udf(vectors: pa.Array) -> pa.Array:
        with np.errstate(over="ignore", invalid="ignore"):
            results = np.concatenate(
                [
                    apply_to_slice(chunk)
                    for chunk in iter_batch_slices(
                        vectors, width, rows_per_slice * width
                    )
                ]
            )
        return to_list_array(results.ravel(), np.full(len(results), results.shape[1]))

    return map_vectors_udf(F.unwrap_udt(vector_col))
