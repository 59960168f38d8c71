"""Decision trees and random forests stored as a node table, trained with MLlib when its dense caches are small."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.functions.vectors import map_vectors
from desktriage.layout import SEED
from desktriage.models.base import (
    MAX_ROWS_PER_TASK,
    Classifier,
    ClassifierModel,
    Examples,
    Scorer,
)
from desktriage.models.growth import MAX_BINS, GrowthConfig, grow_level_wise
from desktriage.models.levels import FeatureLevels
from desktriage.runtime import run_concurrently, new_scratch_path, compute_num_tasks
from desktriage.sources import files

# Histogram memory budget per pass. With the default, one level of a deep forest takes several passes.
_HISTOGRAM_MEMORY_MB = 512
# Each task shuffles a full histogram per node. Below this many rows, that costs more than the aggregation itself.
_MIN_ROWS_PER_TASK = 16_000
# For every example, each MLlib fit caches four bytes per feature, plus a weight and a node ID per tree. If either
# cache would exceed this many entries, trees are trained on sparse counts instead.
_MAX_DENSE_ENTRIES = 2**25

# A model with more class counts than this in its nodes would take gigabytes on every executor.
MAX_NODE_ENTRIES = 100_000_000

# MLlib adds the partition index to the seed, so sub-forest seeds must be spaced far apart.
_SEED_STRIDE = 1_000_003


class TreeClassifier(Classifier):
    """Decision tree with Gini impurity that predicts the class proportions of the leaf a row reaches.

    Candidate thresholds lie between each feature's ``bins`` or, for a rare feature, between zero and its
    ``rare_levels``.
    """

    def __init__(
        self,
        max_depth: int = 15,
        bins: int = 32,
        seed: int = SEED,
        rare_levels: int = 3,
    ):
        super().__init__()
        self.max_depth = max_depth
        self.bins = bins
        self.seed = seed
        self.rare_levels = rare_levels

    def _learn(self, examples: Examples) -> TreesModel:
        tree = DecisionTreeClassifier(
            maxDepth=self.max_depth,
            maxBins=self.bins,
            maxMemoryInMB=_HISTOGRAM_MEMORY_MB,
            seed=self.seed,
        )
        return _fit_trees(
            [tree],
            GrowthConfig(
                1, False, self.max_depth, self.bins, self.rare_levels, self.seed
            ),
            examples,
        )


class ForestClassifier(Classifier):
    """Random forest with Gini impurity, bootstrap sampling and sqrt(n) candidate features per split.

    Tree size is limited only by depth, unless ``min_leaf_share`` sets a minimum fraction of examples per leaf.
    Training is split into ``groves`` concurrent sub-forests, whose nodes fit in the CPU cache when the full forest's
    would not. See :class:`TreeClassifier` for ``bins`` and ``rare_levels``.
    """

    def __init__(
        self,
        trees: int = 100,
        max_depth: int = 16,
        min_leaf_share: float = 0.0,
        bins: int = 16,
        groves: int = 4,
        seed: int = SEED,
        rare_levels: int = 3,
    ):
        super().__init__()
        self.grove_sizes = [
            len(range(index, trees, groves)) for index in range(min(groves, trees))
        ]
        self.max_depth = max_depth
        self.min_leaf_share = min_leaf_share
        self.bins = bins
        self.seed = seed
        self.rare_levels = rare_levels

    def _learn(self, examples: Examples) -> TreesModel:
        subforests = [
            RandomForestClassifier(
                numTrees=num_trees,
                featureSubsetStrategy="sqrt",
                maxDepth=self.max_depth,
                minWeightFractionPerNode=self.min_leaf_share,
                maxBins=self.bins,
                maxMemoryInMB=_HISTOGRAM_MEMORY_MB,
                cacheNodeIds=True,
                seed=self.seed + index * _SEED_STRIDE,
            )
            for index, num_trees in enumerate(self.grove_sizes)
        ]
        tree_params = (
            self.max_depth,
            self.bins,
            self.rare_levels,
            self.seed,
            self.min_leaf_share,
        )
        return _fit_trees(
            subforests,
            GrowthConfig(sum(self.grove_sizes), True, *tree_params),
            examples,
        )


def _fit_trees(
    estimators: Sequence[DecisionTreeClassifier | RandomForestClassifier],
    config: GrowthConfig,
    examples: Examples,
) -> TreesModel:
    """Fit trees with the MLlib estimators or level-wise from the equivalent ``config``, depending on data size."""
    num_tasks = compute_num_tasks(
        examples.spark, examples.count, _MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
    )
    bins_fit_in_byte = max(config.bins, 2 * config.rare_levels + 1) <= MAX_BINS
    if (
        examples.count * max(examples.width, 2 * config.trees) > _MAX_DENSE_ENTRIES
        and bins_fit_in_byte
    ):
        nodes = grow_level_wise(
            config, examples, num_tasks, MAX_NODE_ENTRIES // len(examples.classes)
        )
        _check_model_size(len(nodes), examples)
    else:
        nodes = _grow_in_mllib(estimators, examples, config.rare_levels, num_tasks)
    return TreesModel(examples.classes, examples.width, nodes)


def _check_model_size(num_nodes: int, examples: Examples) -> None:
    if num_nodes * len(examples.classes) > MAX_NODE_ENTRIES:
        raise ValueError(
            f"The trees have {num_nodes:,} nodes, too many to hold in a model; grow fewer or shallower ones."
        )


def _grow_in_mllib(
    estimators: Sequence[DecisionTreeClassifier | RandomForestClassifier],
    examples: Examples,
    rare_levels: int,
    num_tasks: int,
) -> pa.Table:
    """Fit MLlib estimators concurrently on one cached copy of the examples and collect the nodes of all trees."""
    spark = examples.spark

    def fit_estimator(
        index: int,
        estimator: DecisionTreeClassifier | RandomForestClassifier,
        df: DataFrame,
    ) -> DataFrame:
        # Saving the model is the only public way to get the tree nodes out of MLlib.
        model_path = new_scratch_path(spark, "trees")
        estimator.setLabelCol("class").fit(df).save(model_path)
        model_df = spark.read.parquet(f"{model_path}/data")
        is_forest = isinstance(estimator, RandomForestClassifier)
        nodes_df = (
            model_df.select("treeID", "nodeData.*")
            if is_forest
            else model_df.withColumn("treeID", F.lit(0))
        )
        return nodes_df.select(
            (F.col("treeID") * len(estimators) + index).alias("tree"),
            F.col("id").alias("node"),
            F.col("split.featureIndex").alias("feature"),
            F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            F.col("leftChild").alias("left"),
            F.col("rightChild").alias("right"),
            F.col("impurityStats").alias("class_counts"),
        )

    with examples.cached(num_tasks) as train_df:
        levels = FeatureLevels.of(examples, train_df, rare_levels)
        quantized_df = levels.round_up(train_df).persist()
        try:
            node_dfs = run_concurrently(
                spark,
                [
                    partial(fit_estimator, *args, quantized_df)
                    for args in enumerate(estimators)
                ],
            )
        finally:
            quantized_df.unpersist()
    all_nodes_df = reduce(DataFrame.unionByName, node_dfs)
    _check_model_size(all_nodes_df.count(), examples)
    node_table = all_nodes_df.toArrow()
    thresholds = levels.true_thresholds(
        node_table["feature"].to_numpy(), node_table["threshold"].to_numpy()
    )
    return node_table.drop_columns("threshold").append_column(
        "threshold", pa.array(thresholds, from_pandas=True)
    )


class TreesModel(ClassifierModel):
    """Model that averages, over one or more trees, the class proportions of the leaf a row reaches.

    Rows are scored in batches, alongside the other members of an ensemble. This is several times faster than MLlib's
    own scoring, which repeats a sparse vector lookup at every node.
    """

    def __init__(self, classes: Sequence[str], width: int, nodes: pa.Table):
        super().__init__(classes)
        self.width = width
        self.nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        self._branches: Broadcast | None = None

    def add_probabilities(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        score_batch = partial(_traverse_trees, self._broadcast(df.sparkSession))
        return df.withColumn(
            output_col, map_vectors(score_batch, "features", self.width)
        )

    def scorer(self, spark: SparkSession) -> Scorer:
        broadcast_nodes = self._broadcast(spark)
        return lambda columns, values: _NodeArrays(
            **broadcast_nodes.value
        ).probabilities_on(columns, values)

    def _broadcast(self, spark: SparkSession) -> Broadcast:
        if self._branches is None:
            self._branches = spark.sparkContext.broadcast(
                vars(_NodeArrays.of(self.nodes, self.width))
            )
        return self._branches

    def _save_parts(self, spark: SparkSession, path: str) -> dict[str, Any]:
        files.write_table(spark, f"{path}/nodes.parquet", self.nodes)
        return {"width": self.width}

    @classmethod
    def _load_parts(
        cls, spark: SparkSession, path: str, state: dict[str, Any]
    ) -> TreesModel:
        return cls(
            state["classes"],
            state["width"],
            files.read_table(spark, f"{path}/nodes.parquet"),
        )


def _traverse_trees(branches: Broadcast, points: np.ndarray) -> np.ndarray:
    """Score a batch of points. Only plain arrays are broadcast, as executors cannot unpickle this package's classes."""
    return _NodeArrays(**branches.value).probabilities(points)


@dataclass
class _NodeArrays:
    """Array representation of all tree nodes. Both child pointers of a leaf refer to the leaf itself."""

    roots: np.ndarray
    children: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    shares: np.ndarray
    # For each tree, the leaf that the zero vector reaches and a mask of the features tested along that path.
    default_leaves: np.ndarray
    asked: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table, width: int) -> _NodeArrays:
        node_id, feature, left, right = [
            nodes[name].to_numpy() for name in ("node", "feature", "left", "right")
        ]
        row_idx = np.arange(len(nodes))
        thresholds = nodes["threshold"].to_numpy()
        roots = row_idx[node_id == 0]
        children = np.where(
            left < 0, row_idx, row_idx - node_id + [left, right]
        ).T.ravel()
        counts = (
            nodes["class_counts"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(nodes), -1)
        )
        class_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        current = roots
        feature_mask = np.zeros((len(roots), width), np.float32)
        while (is_internal := left[current] >= 0).any():
            feature_mask[is_internal, feature[current[is_internal]]] = 1
            current = children[2 * current + (thresholds[current] < 0)]
        return cls(
            roots,
            children,
            np.maximum(feature, 0, dtype=int),
            thresholds,
            class_probs,
            current,
            feature_mask,
        )

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row.

        A row traverses only the trees whose default path tests one of its nonzero features. For text-only input,
        few trees do.
        """
        tree_idx, row_idx = np.nonzero(self.asked @ (points != 0).astype(np.float32).T)
        current = self.roots[tree_idx]
        previous = None
        row_offsets = row_idx * points.shape[1]
        while not np.array_equal(current, previous):
            goes_right = points.take(
                self.features.take(current) + row_offsets
            ) > self.thresholds.take(current)
            current, previous = self.children.take(2 * current + goes_right), current
        leaves = np.repeat(self.default_leaves[:, None], len(points), axis=1)
        leaves[tree_idx, row_idx] = current
        # A tree with an empty bootstrap sample has all-zero class proportions, so it does not affect the average.
        totals = self.shares.take(leaves, axis=0).sum(axis=0)
        return totals / totals.sum(axis=1, keepdims=True)

    def probabilities_on(self, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the class probabilities for rows that are zero outside a few ``columns``.

        The rows share one traversal, which branches only at nodes that split on those columns.
        """
        column_positions = np.full(self.asked.shape[1], -1)
        column_values = values.T.copy()
        column_positions[columns] = np.arange(len(columns))
        current = self.roots
        row_mask = np.ones((len(self.roots), len(values)), bool)
        while (is_internal := self.children.take(2 * current) != current).any():
            position = column_positions.take(self.features.take(current))
            threshold = self.thresholds.take(current)
            splits = np.flatnonzero(is_internal & (position >= 0))
            goes_right = row_mask[splits] & (
                column_values[position[splits]] > threshold[splits, None]
            )
            row_mask[splits] ^= goes_right
            any_right = goes_right.any(axis=1)
            current = self.children.take(
                np.append(
                    2 * current + ((threshold < 0) & (position < 0)),
                    2 * current[splits[any_right]] + 1,
                )
            )
            row_mask = np.vstack([row_mask, goes_right[any_right]])
        totals = (self.shares.take(current, axis=0).T @ row_mask).T
        return totals / totals.sum(axis=1, keepdims=True)
