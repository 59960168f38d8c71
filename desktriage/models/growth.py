"""Distributed level-wise training of Gini decision trees, with one Spark pass per level (after Panda et al., 2009).

MLlib caches four bytes per feature per example, zeros included, for every fit, and every task sends a dense histogram
for every node. Here the examples are binned once into compressed blocks. Each task counts only values outside the zero
bin, whose counts are derived from the node totals, and sends sparse histograms. A shuffle groups the histograms by
shard (a range of nodes), where the best splits are selected; only those splits are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desktriage.functions.draws import uniform
from desktriage.functions.vectors import (
    iter_batch_slices,
    squared_row_norms,
    stored_entries,
    to_list_array,
    to_dense_matrix,
)
from desktriage.models.base import Examples
from desktriage.models.levels import FeatureLevels

# Bin indices are stored in one byte.
MAX_BINS = 255

# As in MLlib, the thresholds of common features are quantiles of a sample of roughly this many rows.
_QUANTILE_SAMPLE_ROWS = 10_000
_MAX_BLOCK_ENTRIES = 2**21
# Batch sizes in trees and in (example, tree) pairs. Trees in a batch reuse the examples held in the CPU cache.
_TREES_AT_ONCE, _PAIRS_AT_ONCE = 10, 2**12
# Maximum histogram cells per shard of nodes, and the number of entries a task buffers before merging them.
_SHARD_COUNTS, _PENDING_COUNTS = 2**22, 2**18
# Dense aggregation is faster than sort-based aggregation up to this many histogram cells, in total and per row.
_TABLE_COUNTS, _TABLE_COUNTS_PER_ROW = 2**24, 256
# A histogram entry is packed into one integer, with the cell index in the high bits and the weight in the low bits.
_WEIGHT_BITS = 24
_WEIGHT_MASK = 2**_WEIGHT_BITS - 1
# Gains below this are floating-point noise.
_MIN_GAIN = 1e-14
# Maps 16 random bits to an example's bootstrap weight, which is Poisson-distributed with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(n) for n in range(9)]),
    np.arange(2**16) + 0.5,
)

_BLOCKS_SCHEMA = "part int, number int, classes binary, bins binary"
_COUNTS_SCHEMA = "tree int, shard int, counts binary"
_SPLITS_SCHEMA = (
    "tree int, place int, feature int, bin int, left array<double>, right array<double>"
)


class GrowthConfig(NamedTuple):
    """Tree hyperparameters. Forests use a bootstrap sample per tree and sqrt(n_features) features per node."""

    trees: int
    is_forest: bool
    max_depth: int
    bins: int
    rare_levels: int
    seed: int
    min_leaf_share: float = 0.0


class _LevelContext(NamedTuple):
    """State shared by the tasks of one level. ``routes`` broadcasts :meth:`_TreeBuilder.route` for each tree."""

    growth: GrowthConfig
    depth: int
    classes: int
    bins: int
    zero_bins: np.ndarray
    least_leaf: float
    routes: Broadcast

    @property
    def slots(self) -> int:
        """The number of candidate features per node."""
        return (
            math.ceil(math.sqrt(len(self.zero_bins)))
            if self.growth.is_forest
            else len(self.zero_bins)
        )

    @property
    def node_counts(self) -> int:
        """Histogram cells per node, indexed by slot, 1-based bin and class. Slot 0, bin 0 holds a root's totals."""
        return self.slots * (self.bins + 1) * self.classes

    @property
    def shard_nodes(self) -> int:
        """The number of open nodes per shuffle shard."""
        return max(1, _SHARD_COUNTS // self.node_counts)

    def weights(self, tree_id: int, partition_id: int, n_rows: int) -> np.ndarray:
        """Return a tree's sample weight for each example in a partition. Deterministic across passes."""
        if not self.growth.is_forest:
            return np.ones(n_rows, np.uint8)
        rng = np.random.default_rng(
            [self.growth.seed % 2**64, 1, tree_id, partition_id]
        )
        return _POISSON_LOOKUP.astype(np.uint8).take(
            rng.integers(2**16, size=n_rows, dtype=np.uint16)
        )

    def features(self, tree_id: int, n_nodes: int) -> np.ndarray:
        """Sample distinct candidate features per open node with Floyd's algorithm. Deterministic across tasks."""
        rng = np.random.default_rng([self.growth.seed % 2**64, 0, tree_id, self.depth])
        width = len(self.zero_bins)
        selected = np.empty((self.slots, n_nodes), np.int32)
        for slot, max_feature in enumerate(range(width - self.slots, width)):
            sampled = rng.integers(max_feature + 1, size=n_nodes, dtype=np.int32)
            selected[slot] = np.where(
                (selected[:slot] == sampled).any(axis=0), max_feature, sampled
            )
        return selected.T.astype(int, order="C")


class _TreeBuilder:
    """A partial tree in level order. Each right child follows its left sibling; ``open`` nodes may still be split."""

    def __init__(self, classes: int):
        self.feature, self.bin, self.left = (np.full(1, -1, np.int32) for _ in range(3))
        self.counts = np.zeros((1, classes))
        self.open = np.zeros(1, int)

    def route(self) -> tuple[np.ndarray, ...]:
        """Return the arrays that route an example to its open node, then the open nodes' class totals and ids."""
        return (
            self.feature,
            self.bin.astype(np.uint8),
            self.left,
            self.counts[self.open],
            self.open,
        )

    def split(self, splits: pa.Table) -> None:
        """Apply the selected split to each open node. A feature of -1 marks the node as a leaf."""
        nodes = self.open[splits["place"].to_numpy()]
        feature = splits["feature"].to_numpy()
        sides = [
            splits[side].combine_chunks().flatten().to_numpy()
            for side in ("left", "right")
        ]
        sides = np.stack(
            [side.reshape(-1, self.counts.shape[1]) for side in sides], axis=1
        )
        self.feature[nodes], self.bin[nodes], self.counts[nodes] = (
            feature,
            splits["bin"].to_numpy(),
            sides.sum(axis=1),
        )
        child_counts = sides[feature >= 0].reshape(-1, self.counts.shape[1])
        first_child = len(self.left)
        self.left[nodes[feature >= 0]] = first_child + np.arange(
            0, len(child_counts), 2
        )
        padding = np.full(len(child_counts), -1, np.int32)
        self.feature, self.bin, self.left = (
            np.append(arr, padding) for arr in (self.feature, self.bin, self.left)
        )
        self.counts = np.vstack([self.counts, child_counts])
        self.open = first_child + np.flatnonzero(
            np.count_nonzero(child_counts, axis=1) > 1
        )

    def table(self, tree_id: int, thresholds: np.ndarray) -> pa.Table:
        """Return the nodes as an Arrow table in the model's schema."""
        n_nodes, is_leaf = len(self.left), self.left < 0
        return pa.table(
            {
                "tree": np.full(n_nodes, tree_id, np.int32),
                "node": np.arange(n_nodes, dtype=np.int32),
                "feature": self.feature,
                "left": self.left,
                "right": np.where(is_leaf, -1, self.left + 1),
                "class_counts": to_list_array(
                    self.counts.ravel(), np.full(n_nodes, self.counts.shape[1])
                ),
                "threshold": pa.array(thresholds[self.feature, self.bin], mask=is_leaf),
            }
        )


def grow_level_wise(
    config: GrowthConfig, examples: Examples, n_partitions: int, max_nodes: int
) -> pa.Table:
    """Train trees on all examples and return their nodes. Stops early once the node count exceeds ``max_nodes``."""
    sc = examples.spark.sparkContext
    n_classes = len(examples.classes)
    trees = [_TreeBuilder(n_classes) for _ in range(config.trees)]
    with examples.cached(n_partitions) as df:
        thresholds = _compute_bin_thresholds(
            config, examples, FeatureLevels.of(examples, df, config.rare_levels)
        )
        blocks_df = (
            df.select("class", F.unwrap_udt("features"))
            .mapInArrow(partial(_bin_features, thresholds), _BLOCKS_SCHEMA)
            .persist()
        )
        blocks_df.count()
    level_args = (
        n_classes,
        thresholds.shape[1] + 1,
        (thresholds < 0).sum(axis=1),
        config.min_leaf_share * examples.count,
    )
    try:
        # Even a tree with no splits needs one pass to compute its root's class totals.
        for depth in range(max(1, config.max_depth)):
            if (
                not any(len(tree.open) for tree in trees)
                or sum(len(tree.left) for tree in trees) > max_nodes
            ):
                break
            routes = sc.broadcast([tree.route() for tree in trees])
            splits = _find_best_splits(
                blocks_df,
                _LevelContext(config, depth, *level_args, routes),
                n_partitions,
            )
            routes.destroy()
            offsets = splits["tree"].to_numpy().searchsorted(np.arange(len(trees) + 1))
            for tree, start, stop in zip(trees, offsets, offsets[1:], strict=False):
                tree.split(splits[start:stop])
    finally:
        blocks_df.unpersist()
    return pa.concat_tables(
        tree.table(tree_id, thresholds) for tree_id, tree in enumerate(trees)
    )


def _compute_bin_thresholds(
    config: GrowthConfig, examples: Examples, levels: FeatureLevels
) -> np.ndarray:
    """Return each feature's ascending thresholds, padded with infinity.

    A value's bin index is the number of thresholds below it.
    """
    is_sampled = (
        uniform(config.seed, "thresholds", F.col("id"))
        < _QUANTILE_SAMPLE_ROWS / examples.count
    )
    vectors = (
        examples.rows.where(is_sampled).select(F.unwrap_udt("features")).toArrow()[0]
    )
    common_idx = np.flatnonzero(levels.edges[:, -1] != 0)
    thresholds = [np.unique(edges[~np.isnan(edges)])[:-1] for edges in levels.edges]
    sample = np.vstack(
        [
            to_dense_matrix(chunk, examples.width)[:, common_idx]
            for chunk in iter_batch_slices(vectors, examples.width)
        ]
    )
    for feature, column in zip(common_idx, sample.T, strict=True):
        values, counts = np.unique(column, return_counts=True)
        split_idx = np.arange(len(values) - 1)
        if len(values) > config.bins:
            ranks = len(column) * np.arange(1, config.bins) / config.bins
            split_idx = np.unique(
                np.abs(counts.cumsum()[:-1, None] - ranks).argmin(axis=0)
            )
        thresholds[feature] = values[split_idx] / 2 + values[split_idx + 1] / 2
    max_len = max(1, *map(len, thresholds))
    return np.array(
        [
            np.pad(row, (0, max_len - len(row)), constant_values=np.inf)
            for row in thresholds
        ]
    )


def _bin_features(
    thresholds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    width = len(thresholds)
    zero_bins = (thresholds < 0).sum(axis=1)
    n_bits = thresholds.shape[1].bit_length()
    padded = np.pad(
        thresholds,
        [(0, 0), (0, 2**n_bits - thresholds.shape[1])],
        constant_values=np.inf,
    )
    for block_id, block in enumerate(
        chunk
        for batch in batches
        for chunk in iter_batch_slices(batch, width, _MAX_BLOCK_ENTRIES)
    ):
        rows, features, values = stored_entries(block[1])
        bins = np.zeros(len(values), int)
        bin_matrix = np.tile(zero_bins.astype(np.uint8), (len(block), 1))
        for step in 2 ** np.arange(n_bits)[::-1]:
            bins += step * (
                values > padded.take((features << n_bits) + bins + (step - 1))
            )
        bin_matrix[rows, features] = bins
        yield pa.record_batch(
            {
                "part": np.int32([TaskContext.get().partitionId()]),
                "number": np.int32([block_id]),
                "classes": [block[0].to_numpy().astype(np.int16).tobytes()],
                "bins": [pa.compress(bin_matrix.tobytes(), "lz4", asbytes=True)],
            }
        )


def _find_best_splits(
    blocks_df: DataFrame, level: _LevelContext, n_partitions: int
) -> pa.Table:
    histograms_df = blocks_df.mapInArrow(
        partial(_build_histograms, level), _COUNTS_SCHEMA
    )
    shuffled_df = histograms_df.repartitionById(
        n_partitions, F.col("tree") + F.col("shard")
    ).sortWithinPartitions("tree", "shard")
    splits = shuffled_df.mapInArrow(
        partial(_select_shard_splits, level), _SPLITS_SCHEMA
    ).toArrow()
    return splits.sort_by([("tree", "ascending"), ("place", "ascending")])


def _build_histograms(
    level: _LevelContext, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's delta-encoded partial histograms for each shard of each tree's open nodes."""
    blocks = sorted(
        (block for batch in batches for block in batch.to_pylist()),
        key=lambda block: block["number"],
    )
    if not blocks:
        return
    classes = np.frombuffer(b"".join(block["classes"] for block in blocks), np.int16)
    active_trees = [
        (tree_id, len(route[-1]))
        for tree_id, route in enumerate(level.routes.value)
        if len(route[-1])
    ]
    for tree_batch in (
        dict(active_trees[i : i + _TREES_AT_ONCE])
        for i in range(0, len(active_trees), _TREES_AT_ONCE)
    ):
        weights = np.column_stack(
            [
                level.weights(tree_id, blocks[0]["part"], len(classes))
                for tree_id in tree_batch
            ]
        )
        entries = _iter_histogram_entries(level, list(tree_batch), blocks, weights)
        n_cells = sum(tree_batch.values()) * level.node_counts
        use_dense = n_cells <= min(_TABLE_COUNTS, _TABLE_COUNTS_PER_ROW * len(classes))
        counts = (
            _sum_counts_dense(entries, n_cells)
            if use_dense
            else _sum_counts_sparse(entries)
        )
        node_offset = 0
        for tree_id, n_open in tree_batch.items():
            bounds = (
                node_offset + np.append(np.arange(0, n_open, level.shard_nodes), n_open)
            ) * level.node_counts
            shards = np.split(counts, counts.searchsorted(bounds << _WEIGHT_BITS))[1:-1]
            deltas = [
                np.diff(shard, prepend=bounds[0] << _WEIGHT_BITS).tobytes()
                for shard in shards
            ]
            shard_ids = np.arange(len(shards), dtype=np.int32)
            node_offset = node_offset + n_open
            yield pa.record_batch(
                {
                    "tree": np.full_like(shard_ids, tree_id),
                    "shard": shard_ids,
                    "counts": deltas,
                }
            )


def _iter_sampled_pairs(
    blocks: list[dict], width: int, weights: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a block's bins, classes and weights with each batch of its (example, tree) pairs of non-zero weight.

    Only one block is decompressed at a time, so its bins stay in the CPU cache.
    """
    offset = 0
    for block in blocks:
        classes = np.frombuffer(block["classes"], np.int16)
        bins = np.frombuffer(
            pa.decompress(block["bins"], len(classes) * width, "lz4"), np.uint8
        ).reshape(-1, width)
        sampled_pairs = np.flatnonzero(
            (block_weights := weights[offset : (offset := offset + len(classes))]) > 0
        )
        for start in range(0, len(sampled_pairs), batch_size):
            yield bins, classes, block_weights, sampled_pairs[
                start : start + batch_size
            ]


def _iter_histogram_entries(
    level: _LevelContext,
    tree_ids: list[int],
    blocks: list[dict],
    sample_weights: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield histogram cell indices and weights for each slot of each example's open node, skipping the zero bin."""
    roots, features, transitions, positions = _merge_routes(
        [level.routes.value[tree_id] for tree_id in tree_ids]
    )
    width = len(level.zero_bins)
    n_slots = level.slots
    zero_bins = level.zero_bins.astype(np.uint8)
    if level.growth.is_forest:
        candidates = np.vstack(
            [
                level.features(tree_id, len(level.routes.value[tree_id][-1]))
                for tree_id in tree_ids
            ]
        )
        zero_bins = zero_bins.take(candidates)
    batch_size = min(_PAIRS_AT_ONCE, math.ceil(_MAX_BLOCK_ENTRIES / 4 / n_slots))
    for bins, classes, weights, pairs in _iter_sampled_pairs(
        blocks, width, sample_weights, batch_size
    ):
        rows = pairs // len(tree_ids)
        nodes = roots.take(pairs - rows * len(tree_ids))
        row_offsets = rows * width
        for _ in range(level.depth):
            nodes = (
                _take_unchecked(transitions, nodes)
                + _take_unchecked(bins, row_offsets + _take_unchecked(features, nodes))
            ) >> 8
        open_idx = np.flatnonzero((node_pos := _take_unchecked(positions, nodes)) >= 0)
        pairs = _take_unchecked(pairs, open_idx)
        rows = _take_unchecked(rows, open_idx)
        node_pos = _take_unchecked(node_pos, open_idx)
        base_cells = node_pos * level.node_counts + _take_unchecked(classes, rows)
        pair_weights = _take_unchecked(weights, pairs).astype(np.int32)
        if not level.depth:
            yield base_cells, pair_weights
        if level.growth.is_forest:
            flat_idx = candidates.take(node_pos, axis=0)
            flat_idx += (rows * width)[:, None]
            nonzero_idx = _fast_flatnonzero(
                (slot_bins := _take_unchecked(bins, flat_idx))
                != zero_bins.take(node_pos, axis=0)
            )
        else:
            nonzero_idx = _fast_flatnonzero(
                (slot_bins := bins.take(rows, axis=0)) != zero_bins
            )
        pair_idx = nonzero_idx // n_slots
        base_cells += level.classes - np.arange(len(base_cells)) * level.node_counts
        histogram_rows = nonzero_idx * (level.bins + 1) + _take_unchecked(
            slot_bins, nonzero_idx
        )
        yield _take_unchecked(
            base_cells, pair_idx
        ) + histogram_rows * level.classes, _take_unchecked(pair_weights, pair_idx)


def _fast_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Return the flat indices of true values. Padding to over 10% density triggers NumPy's faster branchless loop."""
    padding = np.ones(mask.size // 9 + 1, bool)
    return np.flatnonzero(np.append(mask, padding))[: -len(padding)]


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in range. NumPy is faster when it need not raise out-of-bounds errors."""
    return values.take(indices, mode="wrap")


def _merge_routes(routes: list[tuple]) -> tuple[np.ndarray, ...]:
    """Concatenate the routing arrays of several trees.

    Returns the root ids and, for every node, its split feature, transition value and position among the open nodes.
    The next node is ``(transition + bin) >> 8``: a bin above the split bin carries over into the right child. A leaf
    transitions to itself.
    """
    features, split_bins, left_children, _, open_nodes = zip(*routes, strict=True)
    sizes = list(map(len, left_children))
    roots = np.cumsum(sizes) - sizes
    left = np.concatenate(left_children)
    positions = np.full(sum(sizes), -1)
    internal_transitions = (
        ((left + roots.repeat(sizes)) << 8) + 255 - np.concatenate(split_bins)
    )
    open_ids = np.concatenate(
        [root + nodes for root, nodes in zip(roots, open_nodes, strict=True)]
    )
    positions[open_ids] = np.arange(len(open_ids))
    transitions = np.where(left < 0, np.arange(len(left)) << 8, internal_transitions)
    return (
        roots,
        np.maximum(np.concatenate(features), 0, dtype=int),
        transitions,
        positions,
    )


def _sum_counts_dense(
    entries: Iterator[tuple[np.ndarray, np.ndarray]], n_cells: int
) -> np.ndarray:
    """Dense equivalent of :func:`_sum_counts_sparse`, for cell indices below ``n_cells``."""
    histogram = np.zeros(n_cells, np.int32)
    for cells, weights in entries:
        np.add.at(histogram, cells, weights)
    cells = np.flatnonzero(histogram > 0)
    return (cells << _WEIGHT_BITS) + histogram.take(cells)


def _sum_counts_sparse(entries: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sum the weights by cell index and return one packed entry per distinct cell, in sorted order."""

    def merge_chunks(chunks: list[np.ndarray]) -> np.ndarray:
        packed = np.sort(np.concatenate(chunks))
        cells = packed >> _WEIGHT_BITS
        run_ends = np.flatnonzero(np.append(cells[1:] != cells[:-1], len(cells) > 0))
        running_totals = (packed & _WEIGHT_MASK).cumsum().take(run_ends)
        return (cells.take(run_ends) << _WEIGHT_BITS) + np.diff(
            running_totals, prepend=0
        )

    buffer, n_buffered = [np.empty(0, int)], 0
    for cells, weights in entries:
        buffer.append((cells << _WEIGHT_BITS) + weights)
        if (n_buffered := n_buffered + len(cells)) > max(
            _PENDING_COUNTS, len(buffer[0])
        ):
            buffer, n_buffered = [merge_chunks(buffer)], 0
    return merge_chunks(buffer)


def _select_shard_splits(
    level: _LevelContext, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each shard's partial histograms from all tasks and yield the best split for each of its open nodes."""
    partial_histograms = (row for batch in batches for row in batch.to_pylist())
    for (tree_id, shard_id), rows in groupby(
        partial_histograms, lambda row: (row["tree"], row["shard"])
    ):
        *_, totals, open_nodes = level.routes.value[tree_id]
        positions = np.arange(
            shard_id * level.shard_nodes,
            min((shard_id + 1) * level.shard_nodes, len(open_nodes)),
        )
        histogram = np.zeros(len(positions) * level.node_counts)
        is_populated = np.zeros(len(histogram) // level.classes, bool)
        for row in rows:
            counts = np.frombuffer(row["counts"], np.int64).cumsum()
            cells = (counts >> _WEIGHT_BITS) - positions[0] * level.node_counts
            histogram[cells] += counts & _WEIGHT_MASK
            is_populated[cells // level.classes] = True
        totals = (
            totals[positions].astype(float)
            if level.depth
            else histogram[None, : level.classes]
        )
        histogram_rows = np.flatnonzero(is_populated[1:]) + 1
        node, slot, one_based_bins = np.unravel_index(
            histogram_rows, (len(positions), level.slots, level.bins + 1)
        )
        feature = (
            level.features(tree_id, len(open_nodes))[positions[node], slot]
            if level.growth.is_forest
            else slot
        )
        counts = histogram.reshape(-1, level.classes).take(histogram_rows, axis=0)
        feature, split_bin, left = _best_gini_splits(
            level, totals, node, feature, one_based_bins - 1, counts
        )
        sides = (
            to_list_array(side.ravel(), np.full(len(positions), level.classes))
            for side in (left, totals - left)
        )
        keys = (
            np.asarray(key, np.int32)
            for key in (np.full(len(positions), tree_id), positions, feature, split_bin)
        )
        yield pa.record_batch(
            [*keys, *sides], ["tree", "place", "feature", "bin", "left", "right"]
        )


def _best_gini_splits(
    level: _LevelContext,
    totals: np.ndarray,
    node: np.ndarray,
    feature: np.ndarray,
    bins: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature, last left bin and left class counts of each node's split with the highest Gini gain.

    The populated bins must be sorted by node, feature and bin. Each gives one candidate split, at its edge nearest
    the zero bin.
    """
    is_group_start = np.diff(node * len(level.zero_bins) + feature, prepend=-1) != 0
    group = is_group_start.cumsum() - 1
    offsets = np.append(np.flatnonzero(is_group_start), len(node))
    prefix_sums = np.vstack([np.zeros(level.classes), counts.cumsum(axis=0)])
    parent = totals.take(node, axis=0)
    is_below_zero = bins < level.zero_bins.take(feature)
    suffix_sums = prefix_sums.take(offsets.take(group + 1), axis=0) - prefix_sums[:-1]
    left = np.where(
        is_below_zero[:, None],
        prefix_sums[1:] - prefix_sums.take(offsets.take(group), axis=0),
        parent - suffix_sums,
    )
    sizes = [side @ np.ones(level.classes) for side in (left, parent - left, parent)]
    purities = [
        squared_row_norms(side) / np.maximum(size, 1)
        for side, size in zip((left, parent - left, parent), sizes)
    ]
    gains = (purities[0] + purities[1] - purities[2]) / sizes[2]
    is_valid = (np.minimum(*sizes[:2]) >= max(1, level.least_leaf)) & (
        level.depth < level.growth.max_depth
    )
    gains = np.where(is_valid, gains, 0)
    max_gains = np.full(len(totals), _MIN_GAIN)
    np.maximum.at(max_gains, node, gains)
    best_idx = np.flatnonzero(gains == max_gains.take(node))
    best_idx = best_idx[np.diff(node[best_idx], prepend=-1) > 0]
    best_splits = (
        np.full(len(totals), -1),
        np.full(len(totals), -1),
        np.zeros(totals.shape),
    )
    for result, candidates in zip(
        best_splits, (feature, bins - ~is_below_zero, left), strict=True
    ):
        result[node[best_idx]] = candidates[best_idx]
    return best_splits
