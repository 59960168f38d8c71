"""Nearest-centroid lookup for descending one level of a cell tree, where rows may belong to any cell."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from desktriage.functions.nearest import DISTANCE_DECIMALS, TIE_TOLERANCE, measure_pairs
from desktriage.functions.vectors import squared_row_norms, to_dense_matrix

# Tolerance relative to the sum of both squared norms, well above the rounding error of a matrix-product distance.
_DOT_PRODUCT_TOLERANCE = 1e-10


class CentroidTable:
    """The ``cell, child, centre`` rows of one tree level. The input must be sorted by cell and child."""

    def __init__(self, level: pa.Table, width: int):
        self.children = level["child"].to_numpy()
        self.points = to_dense_matrix(level["centre"], width)
        self.cells, self.firsts, self.sizes = np.unique(
            level["cell"].to_numpy(), return_index=True, return_counts=True
        )
        self.lengths = squared_row_norms(self.points)
        run_ids = np.append(
            0, (self.points[1:] != self.points[:-1]).any(axis=1).cumsum()
        )
        self.are_alike = run_ids[self.firsts] == run_ids[self.firsts + self.sizes - 1]

    def homes(
        self, queries: np.ndarray, cells: np.ndarray, random_ints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest child in each query's cell and its squared distance.

        If all centroids in a cell are identical, ``random_ints`` selects the child.
        """
        _, children, distances = self.nearest(
            queries, np.arange(len(queries)), cells, 1
        )
        cell_idx = self.cells.searchsorted(cells)
        random_children = self.children[
            self.firsts[cell_idx] + random_ints % self.sizes[cell_idx]
        ]
        return np.where(self.are_alike[cell_idx], random_children, children), distances

    def nearest(
        self, queries: np.ndarray, query_idx: np.ndarray, cells: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return query index, child and rounded squared distance for the ``k`` nearest children in the probed cells.

        Query ``query_idx[i]`` probes ``cells[i]``. The result is sorted by query, distance and child.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            query, row = self._candidates(
                queries, query_idx, self.cells.searchsorted(cells), k
            )
            distances = np.fmin(
                measure_pairs(queries, self.points, query, row).round(
                    DISTANCE_DECIMALS
                ),
                np.inf,
            )
        order = np.lexsort((children := self.children[row], distances, query))
        top_k = order[
            np.arange(len(order)) - query[order].searchsorted(query[order]) < k
        ]
        return [query[top_k], children[top_k], distances[top_k]]

    def _candidates(
        self, queries: np.ndarray, query_idx: np.ndarray, cell_idx: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return the (query, centroid) pairs left after matrix-product pruning. Single-child cells are never pruned."""
        query_sq_norms = squared_row_norms(queries)
        upper_bounds = np.full((len(queries), k), np.inf)
        has_one_child = self.sizes[cell_idx] == 1
        candidates = [
            (
                query_idx[has_one_child],
                self.firsts[cell_idx[has_one_child]],
                np.zeros(has_one_child.sum()),
            )
        ]
        order = np.flatnonzero(~has_one_child)[cell_idx[~has_one_child].argsort()]
        multi_child_cells, starts = np.unique(cell_idx[order], return_index=True)
        for cell, batch in zip(
            multi_child_cells, np.split(query_idx[order], starts)[1:], strict=True
        ):
            rows = slice(self.firsts[cell], self.firsts[cell] + self.sizes[cell])
            norm_sums = query_sq_norms[batch, None] + self.lengths[rows]
            approx = norm_sums - 2 * (queries[batch] @ self.points[rows].T)
            error = _DOT_PRODUCT_TOLERANCE * norm_sums + TIE_TOLERANCE
            upper_bounds[batch] = np.partition(
                np.hstack([upper_bounds[batch], approx + error]), k - 1
            )[:, :k]
            query, row = np.nonzero(
                ~((lower_bounds := approx - error) > upper_bounds[batch, -1:])
            )
            candidates.append(
                (batch[query], rows.start + row, lower_bounds[query, row])
            )
        query, row, lower_bounds = map(np.concatenate, zip(*candidates, strict=True))
        is_candidate = ~(lower_bounds > upper_bounds[query, -1])
        return [query[is_candidate], row[is_candidate]]
