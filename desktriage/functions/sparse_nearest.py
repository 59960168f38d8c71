"""Nearest-neighbour search between two bounded-size blocks of vectors that may be far too large to densify."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa

from desktriage.functions.nearest import (
    CandidateFilter,
    nearest,
    is_projection_effective,
    max_projection_width,
    search,
)
from desktriage.functions.vectors import (
    iter_batch_slices,
    squared_row_norms,
    stored_entries,
    to_dense_matrix,
)

_MAX_SLICE_ENTRIES = 2**21
_DISTANCE_BATCH_ENTRIES = 2**16
# Columns below this fraction of the top columns' energy (sum of squares) prune too little to justify their cost.
_MIN_COLUMN_STRENGTH = 1 / 60
# Tolerance relative to the product of the norms, well above the rounding error of a dot product.
_DOT_PRODUCT_TOLERANCE = 1e-9


def find_nearest_vectors(
    queries: pa.Array, points: pa.Array, width: int, k: int, max_sq_dist: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as :func:`nearest` for two Arrow columns of ``unwrap_udt`` vectors."""
    k = min(k, len(points))
    if k and len(queries) and (n_top_cols := max_projection_width(width)) < width:
        with np.errstate(over="ignore", invalid="ignore"):
            entries = map(
                stored_entries, iter_batch_slices(points, width, _MAX_SLICE_ENTRIES)
            )
            energy = sum(
                np.bincount(columns, values * values, width)
                for _, columns, values in entries
            )
            top_cols = energy.argsort()[-n_top_cols:]
            top_cols = top_cols[
                energy[top_cols]
                >= _MIN_COLUMN_STRENGTH * np.quantile(energy[top_cols], 0.75)
            ]
            query_proj, point_proj = (
                _ProjectedVectors(vectors, width, top_cols)
                for vectors in (queries, points)
            )
            slack = (
                (4 if query_proj.is_signed or point_proj.is_signed else 2)
                * query_proj.lengths
                * point_proj.lengths.max()
            )
            if is_projection_effective(
                query_proj.outline.T, point_proj.outline.T, slack, k
            ):
                distance_fn = partial(_measure, queries, points, width)
                residual_fn = partial(_residual_lower_bound, query_proj, point_proj)
                return search(
                    CandidateFilter(
                        query_proj.outline.T,
                        point_proj.outline.T,
                        slack,
                        distance_fn,
                        residual_fn,
                    ),
                    k,
                    max_sq_dist,
                )
    return _find_nearest_in_dense_slices(queries, points, width, k, max_sq_dist)


class _ProjectedVectors:
    """Vectors split into a dense projection and sparse residual entries.

    ``outline`` holds the projection, with one row per selected column and a final row of residual norms.
    """

    def __init__(self, vectors: pa.Array, width: int, top_cols: np.ndarray):
        self.width = width
        self.outline = np.zeros((len(top_cols) + 1, len(vectors)))
        col_to_proj_row = np.full(width, -1)
        residuals = []
        offset = 0
        col_to_proj_row[top_cols] = np.arange(len(top_cols))
        for batch in iter_batch_slices(vectors, width, _MAX_SLICE_ENTRIES):
            rows, columns, values = stored_entries(batch)
            self.outline[proj_rows := col_to_proj_row.take(columns), rows + offset] = (
                values
            )
            residual_idx = np.flatnonzero(proj_rows < 0)
            residuals.append(
                (
                    rows.take(residual_idx) + offset,
                    columns.take(residual_idx),
                    values.take(residual_idx),
                )
            )
            offset += len(batch)
        rows, self.columns, self.values = map(
            np.concatenate, zip(*residuals, strict=True)
        )
        self.outline[-1] = self.lengths = np.sqrt(
            np.bincount(rows, self.values**2, len(vectors))
        )
        self.counts = np.bincount(rows, minlength=len(vectors))
        self.ends, self.is_signed = self.counts.cumsum(), not (self.values >= 0).all()

    def weak_entries(
        self, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the residual entries of the given rows in COO format: index into ``rows``, column and value."""
        counts = self.counts.take(rows)
        row_idx = np.arange(len(rows)).repeat(counts)
        entry_idx = np.arange(len(row_idx)) + (
            self.ends.take(rows) - counts.cumsum()
        ).take(row_idx)
        return row_idx, self.columns.take(entry_idx), self.values.take(entry_idx)


def _residual_lower_bound(
    own: _ProjectedVectors,
    theirs: _ProjectedVectors,
    query: np.ndarray,
    point: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on how much the projections underestimate each pair's squared distance."""
    order = point.argsort()
    dot_products = np.empty(len(point))
    is_group_start = np.diff(point.take(order), prepend=-1) > 0
    group_ids = is_group_start.cumsum() - 1
    starts = np.append(np.flatnonzero(is_group_start), len(point))
    batch_size = max(1, _DISTANCE_BATCH_ENTRIES // theirs.width)
    buffer = np.zeros(max(_DISTANCE_BATCH_ENTRIES, theirs.width))
    for first_group in range(0, len(starts) - 1, batch_size):
        bounds = starts[first_group : first_group + batch_size + 1]
        rows, columns, values = theirs.weak_entries(point.take(order.take(bounds[:-1])))
        buffer[flat_idx := rows * theirs.width + columns] = values
        pairs = order[bounds[0] : bounds[-1]]
        offsets = (group_ids[bounds[0] : bounds[-1]] - first_group) * theirs.width
        pair_idx, columns, values = own.weak_entries(query.take(pairs))
        dot_products[pairs] = np.bincount(
            pair_idx, values * buffer.take(offsets.take(pair_idx) + columns), len(pairs)
        )
        buffer[flat_idx] = 0
    return 2 * (
        (1 - _DOT_PRODUCT_TOLERANCE)
        * own.lengths.take(query)
        * theirs.lengths.take(point)
        - dot_products
    )


def _measure(
    queries: pa.Array,
    points: pa.Array,
    width: int,
    query: np.ndarray,
    point: np.ndarray,
) -> np.ndarray:
    """Compute exact squared distances, fetching vectors in bulk and subtracting them in a small reusable buffer."""
    batch_size = max(1, _DISTANCE_BATCH_ENTRIES // width)
    sq_dists = np.empty(len(query))
    buffer = np.zeros(batch_size * width)
    fetch_size = batch_size * (_MAX_SLICE_ENTRIES // _DISTANCE_BATCH_ENTRIES)
    for pairs in (
        slice(offset, offset + fetch_size)
        for offset in range(0, len(query), fetch_size)
    ):
        batches, results = [], sq_dists[pairs]
        for vectors in (queries.take(query[pairs]), points.take(point[pairs])):
            rows, columns, values = stored_entries(vectors)
            split_idx = rows.searchsorted(
                np.arange(batch_size, len(results), batch_size)
            )
            batches += [
                np.split((rows * width + columns) % len(buffer), split_idx),
                np.split(values, split_idx),
            ]
        for start, query_pos, query_values, point_pos, point_values in zip(
            range(0, len(results), batch_size), *batches, strict=True
        ):
            buffer[query_pos] = query_values
            buffer[point_pos] -= point_values
            results[start : start + batch_size] = squared_row_norms(
                buffer.reshape(batch_size, width)[: len(results) - start]
            )
            buffer[query_pos] = buffer[point_pos] = 0
    return sq_dists


def _find_nearest_in_dense_slices(
    queries: pa.Array, points: pa.Array, width: int, k: int, max_sq_dist: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows = np.full((len(queries), k), len(points))
    distances = np.full((len(queries), k), np.inf)
    point_offset = 0
    for point_batch in iter_batch_slices(points, width):
        matrix = to_dense_matrix(point_batch, width)
        query_offset = 0
        for query_batch in iter_batch_slices(queries, width):
            query_slice = slice(query_offset, query_offset + len(query_batch))
            query_offset = query_offset + len(query_batch)
            indices, sq_dists = nearest(
                to_dense_matrix(query_batch, width),
                matrix,
                k,
                np.minimum(max_sq_dist[query_slice], distances[query_slice, -1]),
            )
            indices = np.hstack(
                [
                    rows[query_slice],
                    np.where(
                        indices < len(point_batch), indices + point_offset, len(points)
                    ),
                ]
            )
            order = np.lexsort(
                (indices, sq_dists := np.hstack([distances[query_slice], sq_dists]))
            )[:, :k]
            rows[query_slice], distances[query_slice] = np.take_along_axis(
                indices, order, 1
            ), np.take_along_axis(sq_dists, order, 1)
        point_offset += len(point_batch)
    return rows, distances
