"""A k-d tree that recursively splits a bounded-size block of rows so that queries can prune distant leaves."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SPLIT_SAMPLE_SIZE = 96
# Without a depth limit, heavily skewed values would be split off one at a time.
_MAX_DEPTH = 48
# Relative tolerance, well above the rounding error of a query-to-node distance.
_GAP_TOLERANCE = 1e-12
_UNBOUNDED_RANGE = (-np.inf, np.inf)


@dataclass(frozen=True)
class KDTreeNode:
    """A leaf with ``rows``, or an internal node whose ``halves`` pair each child with its range of ``feature``.

    ``known`` holds the bounds that ancestor nodes impose on the split feature. Matrices have one row per feature.
    """

    size: int
    rows: np.ndarray | None = None
    feature: int = 0
    known: tuple[float, float] = _UNBOUNDED_RANGE
    halves: tuple[tuple[KDTreeNode, tuple[float, float]], ...] = ()

    @classmethod
    def around(cls, points: np.ndarray, leaf_size: float) -> KDTreeNode:
        """Build a tree over ``points``, splitting until each leaf has at most ``leaf_size`` rows or cannot be split."""

        def build_node(
            rows: np.ndarray, bounds: dict[int, tuple[float, float]], depth: int
        ) -> KDTreeNode:
            if len(rows) > leaf_size and len(points) and depth < _MAX_DEPTH:
                feature = _choose_split_feature(
                    points.take(rows[:: 1 + len(rows) // _SPLIT_SAMPLE_SIZE], axis=1)
                )
                values, children = points[feature].take(rows), []
                if (
                    0
                    < np.count_nonzero(above_mean := values > values.sum() / len(rows))
                    < len(rows)
                ):
                    for child_idx in map(np.flatnonzero, (~above_mean, above_mean)):
                        span = (
                            child_values := values.take(child_idx)
                        ).min(), child_values.max()
                        children.append(
                            (
                                build_node(
                                    rows.take(child_idx),
                                    bounds | {feature: span},
                                    depth + 1,
                                ),
                                span,
                            )
                        )
                    return cls(
                        len(rows),
                        None,
                        feature,
                        bounds.get(feature, _UNBOUNDED_RANGE),
                        tuple(children),
                    )
            return cls(len(rows), rows)

        return build_node(np.arange(points.shape[1]), {}, 0)

    def covering(
        self,
        leaf_ids: Iterator[int],
        bounds: dict[int, tuple[float, float]] | None = None,
    ) -> KDTreeNode:
        """Return a copy whose child ranges cover the whole space. Each leaf gets the next ID as its only row."""
        if not self.halves:
            return KDTreeNode(self.size, np.array([next(leaf_ids)]))
        (lower, (_, lower_max)), (upper, (upper_min, _)) = self.halves
        bounds, threshold = bounds or {}, lower_max / 2 + upper_min / 2
        node_span = bounds.get(self.feature, _UNBOUNDED_RANGE)
        splits = (lower, (node_span[0], threshold)), (upper, (threshold, node_span[1]))
        children = tuple(
            (child.covering(leaf_ids, bounds | {self.feature: span}), span)
            for child, span in splits
        )
        return KDTreeNode(self.size, None, self.feature, node_span, children)

    def homes(
        self, queries: np.ndarray, query_idx: np.ndarray, min_rows: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Route the queries in ``query_idx`` to leaves, yielding each leaf's rows and query indices.

        If either child has fewer than ``min_rows`` rows, all queries go to the larger child.
        """
        if not len(query_idx):
            return
        if not self.halves:
            yield self.rows, query_idx
            return
        (lower, (_, lower_max)), (upper, (upper_min, _)) = self.halves
        is_upper = queries[self.feature].take(query_idx) > lower_max / 2 + upper_min / 2
        if min(lower.size, upper.size) < min_rows:
            is_upper[:] = upper.size > lower.size
        yield from lower.homes(queries, query_idx.compress(~is_upper), min_rows)
        yield from upper.homes(queries, query_idx.compress(is_upper), min_rows)

    def within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each leaf's rows, the indices of the queries in range, and their squared distances to its bounds.

        ``radii`` are squared search radii, which the caller may shrink during iteration.
        """
        stack = [(self, np.arange(len(radii)), np.zeros(len(radii)))]
        while stack:
            node, query_idx, dists = stack.pop()
            if not len(in_range := np.flatnonzero(~(dists > radii.take(query_idx)))):
                continue
            query_idx, dists = query_idx.take(in_range), dists.take(in_range)
            if not node.halves:
                yield node.rows, query_idx, dists
                continue
            values = queries[node.feature].take(query_idx)
            prev_dists = (
                0
                if node.known is _UNBOUNDED_RANGE
                else _squared_distances_to_range(values, node.known)
            )
            stack += [
                (
                    child,
                    query_idx,
                    dists + (_squared_distances_to_range(values, span) - prev_dists),
                )
                for child, span in node.halves
            ]


def _squared_distances_to_range(
    values: np.ndarray, span: tuple[float, float]
) -> np.ndarray:
    return np.square(values - np.minimum(np.maximum(values, span[0]), span[1])) * (
        1 - _GAP_TOLERANCE
    )


def _choose_split_feature(sample: np.ndarray) -> int:
    """Return the feature whose mean split best separates the rows. This favours binary features, which leave a gap."""
    centred = sample - sample.mean(axis=1, keepdims=True)
    above_mean = centred > 0
    lower_max = np.where(above_mean, -np.inf, centred).max(axis=1, keepdims=True)
    upper_min = np.where(above_mean, centred, np.inf).min(axis=1, keepdims=True)
    upper_frac = above_mean.mean(axis=1, keepdims=True)
    separation = np.where(
        above_mean,
        (1 - upper_frac) * (centred - lower_max) ** 2,
        upper_frac * (upper_min - centred) ** 2,
    ).sum(axis=1)
    return int(np.fmax(separation, 0).argmax())
