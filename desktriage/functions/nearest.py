"""Exact k-nearest-neighbour search between two bounded-size matrices. Spark determines which matrices are paired."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np

from desktriage.functions.boxes import KDTreeNode
from desktriage.functions.vectors import squared_row_norms

# Round squared distances to this many decimals before comparing, so that floating-point noise never breaks a tie.
DISTANCE_DECIMALS = 9
# Distances that differ by this much may still be equal after rounding.
TIE_TOLERANCE = 1.01e-9

_TILE_ENTRIES = 2**17
_PAIR_BATCH_SIZE = 2**17
# At or below this dimensionality, points are often too close together for float32 to distinguish.
_LOW_DIMENSION_THRESHOLD = 12
# Projection settings: the column reduction factor, the minimum row and column count, and the maximum fraction of points
# that may pass the filter. One exact distance costs about as much as filtering 40 pairs at full width.
_OUTLINE_RATIO = 10
_LEAST_OUTLINED = 128
_MOST_PASSING = 1 / 64
_NUM_SAMPLE_QUERIES = 32
# The optimal leaf size for equal numbers of queries and points, and the minimum number of pairs worth splitting.
_PART_ROWS, _LEAST_PAIRS = 320, 2**17
# Leaves within this fraction of a query's initial squared radius are searched first, to tighten it for the rest.
_INNER_FRACTION = 0.08

# Maps equal-length arrays of query and point indices to one value per pair.
PairwiseDistanceFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class CandidateFilter(NamedTuple):
    """The output of :func:`compute_projections`, plus a ``measure`` function for exact squared distances.

    ``own`` and ``theirs`` are the query and point projections. When ``measure`` is expensive, ``missed`` provides a
    cheaper lower bound on the residual distance that the projections omit.
    """

    own: np.ndarray
    theirs: np.ndarray
    slack: np.ndarray
    measure: PairwiseDistanceFunction
    missed: PairwiseDistanceFunction | None = None


def nearest(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    max_sq_dist: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and rounded squared distances of up to ``k`` nearest points for each query.

    Results are sorted by distance, then by row index. Points beyond a query's ``max_sq_dist`` may be omitted;
    unfilled slots are padded with the index ``len(points)`` and an infinite distance.
    """
    k = min(k, len(points))
    if not k * len(queries):
        return np.empty((len(queries), k), int), np.empty((len(queries), k))
    with np.errstate(over="ignore", invalid="ignore"):
        return search(
            CandidateFilter(
                *compute_projections(queries, points, k),
                partial(measure_pairs, queries, points),
            ),
            k,
            max_sq_dist,
        )


def search(
    prefilter: CandidateFilter, k: int, max_sq_dist: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Run the search behind :func:`nearest` with the given candidate filter.

    Each query searches its own leaf, then the closest leaves, then all other leaves in range. Matrix products only
    filter the points, with a margin for rounding error; exact distances are computed for those that pass.
    """
    top_k = _TopKState(prefilter, k, max_sq_dist)
    query_coords = np.ascontiguousarray(prefilter.own.T)
    n_queries = len(prefilter.own)
    n_points = len(prefilter.theirs)
    leaf_size = max(
        8 * k,
        _PART_ROWS * math.sqrt(max(1, n_points / n_queries)),
        _LEAST_PAIRS / n_queries,
    )
    tree = KDTreeNode.around(np.ascontiguousarray(prefilter.theirs.T), leaf_size)
    leaf_ids = np.full(n_queries, -1)
    for leaf_rows, query_idx in tree.homes(
        query_coords, np.flatnonzero(np.isinf(top_k.radii)), 2 * k
    ):
        leaf_ids[query_idx] = leaf_rows[0]
        top_k.compare(query_idx, leaf_rows, is_first=True)
    top_k.merge()
    inner_radii = np.where(leaf_ids < 0, -1, _INNER_FRACTION * top_k.radii)
    for leaf_rows, query_idx, dists in tree.within(query_coords, inner_radii):
        top_k.compare(
            query_idx.compress(
                (leaf_ids.take(query_idx) != leaf_rows[0])
                & (dists <= inner_radii.take(query_idx))
            ),
            leaf_rows,
        )
    top_k.merge()
    for leaf_rows, query_idx, dists in tree.within(query_coords, top_k.radii):
        top_k.compare(
            query_idx.compress(
                (leaf_ids.take(query_idx) != leaf_rows[0])
                & ~(dists <= inner_radii.take(query_idx))
            ),
            leaf_rows,
        )
    top_k.merge()
    return top_k.rows, top_k.distances


class _TopKState:
    """Search state: each query's current top k, the squared search ``radii`` and a buffer of pending candidates."""

    def __init__(
        self, prefilter: CandidateFilter, k: int, max_sq_dist: np.ndarray | float
    ):
        self.screen = prefilter
        self.k = k
        shape = (len(prefilter.own), k)
        self.rows = np.full(shape, len(prefilter.theirs))
        self.distances = np.full(shape, np.inf)
        self.left, self.right, self.lengths, self.error = _build_lower_bound_factors(
            prefilter.own, prefilter.theirs
        )
        self.radii = self._widened(np.full(shape[0], max_sq_dist))
        self.pending = []
        self.waiting = 0

    def compare(
        self, query_idx: np.ndarray, leaf_rows: np.ndarray, is_first: bool = False
    ) -> None:
        """Buffer the points of a leaf that pass the filter. A query's first leaf also initializes its radius."""
        for tile, excess in self._excesses(query_idx, leaf_rows, is_first):
            if len(hits := np.flatnonzero(~(excess.min(axis=0) > 0))):
                if 2 * len(hits) < len(tile):
                    tile = tile.take(hits)
                    excess = excess.take(hits, axis=1)
                point, query = np.divmod(
                    candidates := np.flatnonzero(~(excess > 0)), len(tile)
                )
                self.pending.append(
                    (tile.take(query), leaf_rows.take(point), excess.take(candidates))
                )
                self.waiting += len(candidates)
                if self.waiting > _PAIR_BATCH_SIZE:
                    self.merge()

    def merge(self) -> None:
        """Compute exact distances for the pending candidates and merge them into the top k.

        When exact distances are expensive, evaluate each query's k most promising candidates first to prune the rest.
        """
        if self.pending:
            query, point, excess = map(np.concatenate, zip(*self.pending, strict=True))
            self.pending, self.waiting = [], 0
            if self.screen.missed:
                excess = excess + self.screen.missed(query, point)
                in_range = np.flatnonzero(~(excess > 0))
                in_range = in_range.take(
                    np.lexsort((excess.take(in_range), query.take(in_range)))
                )
                query = query.take(in_range)
                point = point.take(in_range)
                lower_bounds = excess.take(in_range) + (
                    1 - self.error
                ) * self.radii.take(query)
                is_promising = (
                    np.arange(len(query)) - query.searchsorted(query) < self.k
                )
                self._keep(query[is_promising], point[is_promising])
                is_remaining = ~(is_promising | (lower_bounds > self.radii.take(query)))
                query = query[is_remaining]
                point = point[is_remaining]
            self._keep(query, point)

    def _keep(self, query: np.ndarray, point: np.ndarray) -> None:
        """Compute exact distances for the given pairs, update the top k and tighten the radii."""
        _merge_top_k(
            self.rows,
            self.distances,
            len(self.right),
            query,
            point,
            self.screen.measure(query, point),
        )
        np.fmin(self.radii, self._widened(self.distances[:, -1]), out=self.radii)

    def _excesses(
        self, query_idx: np.ndarray, leaf_rows: np.ndarray, is_first: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield tiles of query indices, with lower bounds on how far each leaf point lies outside their radii."""
        points = self.right.take(leaf_rows, axis=0)
        tile_size = max(
            _TILE_ENTRIES // len(leaf_rows), 64, min(self.left.shape[1], 256)
        )
        for tile in (
            query_idx[start : start + tile_size]
            for start in range(0, len(query_idx), tile_size)
        ):
            factors = self.left.take(tile, axis=0)
            if is_first and (n_stripes := min(len(leaf_rows), 8 * self.k)) >= self.k:
                excess = points @ factors.T
                minima = (
                    excess[: len(leaf_rows) // n_stripes * n_stripes]
                    .reshape(-1, n_stripes, len(tile))
                    .min(axis=0)
                )
                kth = (
                    np.abs(np.sort(minima.T.copy())[:, self.k - 1], dtype=float)
                    + self.screen.slack[tile]
                )
                self.radii[tile] = np.fmin(
                    kth + 8 * self.error * (kth + self.lengths[tile]) + TIE_TOLERANCE,
                    np.inf,
                )
                excess -= self.radii[tile].astype(excess.dtype)
                yield tile, excess
            else:
                factors[:, -2] -= self.radii.take(tile)
                yield tile, points @ factors.T

    def _widened(self, sq_dists: np.ndarray) -> np.ndarray:
        return sq_dists * (1 + self.error) + TIE_TOLERANCE


def max_projection_width(width: int) -> int:
    """Return the maximum number of columns that a projection keeps out of ``width``."""
    return width if width < _LEAST_OUTLINED else width // _OUTLINE_RATIO


def compute_projections(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return low-dimensional projections of both matrices and each query's maximum squared-distance underestimate.

    The lowest-energy columns, such as ticket term features, are replaced by their combined L2 norm, which can only
    reduce distances. If a sample shows that those columns determine the neighbours, the inputs are returned unchanged.
    """
    unprojected = queries, points, np.zeros(len(queries))
    if min(len(queries), *points.shape) < _LEAST_OUTLINED:
        return unprojected
    top_cols = np.einsum("ij,ij->j", points, points).argsort()[
        -max_projection_width(points.shape[1]) :
    ]
    is_residual = np.isin(np.arange(points.shape[1]), top_cols, invert=True)
    query_proj, point_proj = (
        np.column_stack(
            [
                matrix.take(top_cols, axis=1),
                np.sqrt(
                    np.einsum("ij,ij,j->i", matrix, matrix, is_residual.astype(float))
                ),
            ]
        )
        for matrix in (queries, points)
    )
    # Non-negative residuals are at worst orthogonal; signed residuals may point in opposite directions.
    is_signed = not all(
        matrix.min(axis=0)[is_residual].min() >= 0 for matrix in (queries, points)
    )
    slack = (4 if is_signed else 2) * query_proj[:, -1] * point_proj[:, -1].max()
    return (
        (query_proj, point_proj, slack)
        if is_projection_effective(query_proj, point_proj, slack, k)
        else unprojected
    )


def is_projection_effective(
    query_proj: np.ndarray, point_proj: np.ndarray, slack: np.ndarray, k: int
) -> bool:
    """Return whether the projections prune nearly all points for a sample of the queries."""
    sample = slice(None, None, max(1, len(query_proj) // _NUM_SAMPLE_QUERIES))
    shifted_sq_dists = (
        squared_row_norms(point_proj) - 2 * query_proj[sample] @ point_proj.T
    )
    thresholds = np.partition(shifted_sq_dists, k - 1)[:, k - 1] + slack[sample]
    return np.mean(shifted_sq_dists > thresholds[:, None]) >= 1 - _MOST_PASSING


def _build_lower_bound_factors(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return two matrices whose product lower-bounds squared distances, the squared query norms and relative error."""
    query_sq_norms = squared_row_norms(queries)
    point_sq_norms = squared_row_norms(points)
    dtype = (
        np.float32
        if points.shape[1] > _LOW_DIMENSION_THRESHOLD
        and max(query_sq_norms.max(), point_sq_norms.max()) < 1e30
        else np.float64
    )
    error = 2 * (points.shape[1] + 4) * float(np.finfo(dtype).eps)
    left, right = (
        np.ones((len(matrix), points.shape[1] + 2), dtype)
        for matrix in (queries, points)
    )
    left[:, :-2], left[:, -2] = queries, (1 - error) * query_sq_norms
    left[:, :-2] *= -2
    right[:, :-2], right[:, -1] = points, (1 - error) * point_sq_norms
    return left, right, query_sq_norms, error


def measure_pairs(
    queries: np.ndarray, points: np.ndarray, query: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Return the squared distance between ``queries[query[i]]`` and ``points[point[i]]`` for each ``i``."""
    batch_size = 1 + _TILE_ENTRIES // (4 * points.shape[1] + 4)
    sq_dists = [
        squared_row_norms(
            _rows(queries, query[i : i + batch_size])
            - _rows(points, point[i : i + batch_size])
        )
        for i in range(0, len(query) + 1, batch_size)
    ]
    return np.concatenate(sq_dists)


def _rows(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select rows, avoiding the full copy that ``take`` would make of a column-major matrix."""
    return matrix.T.take(rows, axis=1).T if matrix.flags.f_contiguous else matrix[rows]


def _merge_top_k(
    rows: np.ndarray,
    distances: np.ndarray,
    n_points: int,
    query: np.ndarray,
    point: np.ndarray,
    sq_dists: np.ndarray,
) -> None:
    """Merge (query, point) pairs and their squared distances into the top-k ``rows`` and ``distances`` in place."""
    updated, k = np.flatnonzero(counts := np.bincount(query)), rows.shape[1]
    rounded = np.fmin(sq_dists.round(DISTANCE_DECIMALS), np.inf)
    values, ranks = np.unique(
        np.append(rounded, distances[updated]), return_inverse=True
    )
    # Pack query, distance rank and point into one integer key, which sorts several times faster than three keys.
    keys = (np.append(query, updated.repeat(k)) * len(values) + ranks) * (
        n_points + 1
    ) + np.append(point, rows[updated])
    starts = np.cumsum(counts[updated] + k) - counts[updated] - k
    rank_keys, rows[updated] = np.divmod(
        np.sort(keys)[starts[:, None] + np.arange(k)], n_points + 1
    )
    distances[updated] = values[rank_keys % max(len(values), 1)]
