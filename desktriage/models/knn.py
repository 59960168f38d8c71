"""K-nearest neighbors (k-NN) classification."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.functions.ballots import class_index, compute_vote_shares
from desktriage.functions.nearest import nearest
from desktriage.functions.vectors import map_vectors, squared_row_norms, to_dense_matrix
from desktriage.models.base import Classifier, ClassifierModel, Examples, Scorer
from desktriage.operators.neighbors import NeighborIndex
from desktriage.runtime import materialize, run_outside_scratch_scope

# Well above the error from rounding distances and from floating-point summation.
_SAFETY_MARGIN = 1e-6
# Training sets with up to this many matrix entries (16 MB) are sent to each task, like any other model's weights.
_MAX_BROADCAST_ENTRIES = 2**21


class KnnClassifier(Classifier):
    """Each of the ``k`` nearest examples casts one vote, and a class's probability is its share of the votes."""

    skips_folds = True

    def __init__(self, k: int = 5):
        super().__init__()
        if k < 1:
            raise ValueError("k must be at least 1.")
        self.k = k

    def _learn(self, examples: Examples) -> KnnModel:
        return KnnModel(examples, self.k)

    def score_across_folds(self, examples: Examples) -> DataFrame:
        """Compute out-of-fold probabilities with one index and one search, skipping neighbors in the same fold."""
        neighbors_df = NeighborIndex(
            examples.rows, self.k, examples.width, across_folds=True
        ).attach(examples.rows)
        return neighbors_df.select(
            "id",
            compute_vote_shares(examples.classes, F.col("neighbors.label")).alias(
                "probability"
            ),
        )


class KnnModel(ClassifierModel):
    """A k-NN model that stores the training examples and builds its neighbor index lazily."""

    def __init__(self, examples: Examples, k: int):
        super().__init__(examples.classes)
        self.examples, self.k = examples, k
        self._index: NeighborIndex | None = None

    def add_neighbors(self, df: DataFrame) -> DataFrame:
        """Add a ``neighbors`` column based on ``features``; see :meth:`NeighborIndex.attach`."""
        if self._index is None:
            self._index = run_outside_scratch_scope(
                lambda: NeighborIndex(self.examples.rows, self.k, self.examples.width)
            )
        return self._index.attach(df)

    def add_probabilities(
        self, df: DataFrame, output: str = "probability"
    ) -> DataFrame:
        vote_shares = compute_vote_shares(self.classes, F.col("neighbors.label"))
        return self.add_neighbors(df).withColumn(output, vote_shares).drop("neighbors")

    def for_bare_texts(self, text_width: int) -> KnnModel:
        """Return a model pruned to the few examples that can be nearest neighbors of a text-only query.

        For a query q and an example t, |q - t|^2 = |q|^2 + |t|^2 - 2 dot(q, t). TF-IDF blocks are non-negative with
        norm at most 1, so dot(q, t) lies in [0, 1]. An example whose |t|^2 exceeds the k-th smallest by more than 2
        is therefore farther from every text-only query than k other examples.
        """
        squared_norm = F.aggregate(
            F.unwrap_udt("features")["values"], F.lit(0.0), lambda acc, x: acc + x * x
        )
        norms_df = self.examples.rows.withColumn("square", squared_norm)
        kth_squared_norm = max(
            row.square
            for row in norms_df.select("square")
            .orderBy("square")
            .limit(self.k)
            .collect()
        )
        pruned_df = materialize(
            norms_df.where(
                F.col("square") <= kth_squared_norm + 2 + _SAFETY_MARGIN
            ).drop("square"),
            "examples",
        )
        pruned = Examples(
            pruned_df, self.classes, pruned_df.count(), self.examples.width
        )
        return (
            BroadcastKnnModel
            if pruned.count * pruned.width <= _MAX_BROADCAST_ENTRIES
            else KnnModel
        )(pruned, self.k)

    def _save_parts(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        self.examples.rows.write.parquet(f"{folder}/examples.parquet")
        return {"k": self.k, "count": self.examples.count, "width": self.examples.width}

    @classmethod
    def _load_parts(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> KnnModel:
        examples_df = spark.read.parquet(f"{folder}/examples.parquet")
        return cls(
            Examples(examples_df, state["classes"], state["count"], state["width"]),
            state["k"],
        )


def add_joint_probabilities(df: DataFrame, models: Mapping[str, KnnModel]) -> DataFrame:
    """Add one probability column per model, named by its key, using a single neighbor search.

    The models' training examples must be identical except for their labels.
    """
    first, *others = (model.examples for model in models.values())
    examples_df = first.rows.withColumn("label", F.array("label"))
    for other in others:
        labels = other.rows.select("id", F.col("label").alias("_label"))
        examples_df = examples_df.join(labels, "id").withColumn(
            "label", F.array_append("label", F.col("_label"))
        )
        examples_df = examples_df.drop("_label")
    neighbors_df = NeighborIndex(
        examples_df, max(model.k for model in models.values()), first.width
    ).attach(df)
    for model_idx, (output, model) in enumerate(models.items()):
        labels = F.expr(
            f"transform(slice(neighbors, 1, {model.k}), neighbor -> neighbor.label[{model_idx}])"
        )
        neighbors_df = neighbors_df.withColumn(
            output, compute_vote_shares(model.classes, labels)
        )
    return neighbors_df.drop("neighbors")


class BroadcastKnnModel(KnnModel):
    """A k-NN model small enough to send to every task, so query rows are neither materialized nor shuffled."""

    def __init__(self, examples: Examples, k: int):
        super().__init__(examples, k)
        columns = F.unwrap_udt("features"), class_index(self.classes, F.col("label"))
        table = examples.rows.select(*columns, "id").toArrow().sort_by("id")
        self._points = to_dense_matrix(table[0], examples.width)
        self._labels = table[1].to_numpy()

    def add_probabilities(
        self, df: DataFrame, output: str = "probability"
    ) -> DataFrame:
        score_fn = partial(_score_active_columns, self.scorer(df.sparkSession))
        return df.withColumn(
            output, map_vectors(score_fn, "features", self.examples.width)
        )

    def scorer(self, spark: SparkSession) -> Scorer:
        one_hot_labels = np.eye(len(self.classes))[self._labels]
        squared_norms = squared_row_norms(self._points)
        return partial(
            _vote_nearest_neighbors,
            self._points.T.copy(),
            squared_norms,
            one_hot_labels,
            min(self.k, len(one_hot_labels)),
        )


def _score_active_columns(score: Scorer, queries: np.ndarray) -> np.ndarray:
    active_columns = np.flatnonzero(queries.any(axis=0))
    return score(active_columns, queries[:, active_columns])


def _vote_nearest_neighbors(
    columns: np.ndarray,
    lengths: np.ndarray,
    ballots: np.ndarray,
    k: int,
    used: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Return each query's class vote shares, ranking neighbors using dot products over the active columns.

    ``columns``, ``lengths`` and ``ballots`` hold the examples' transposed features, squared norms and one-hot labels.
    Examples that cannot reach the top k anywhere in the range of ``values`` are pruned before the multiplication.
    Queries with a near tie for the k-th neighbor fall back to a full distance computation.
    """
    active_features = columns[used]
    tolerance = _SAFETY_MARGIN * (1 + lengths.max())
    low, high = values.min(axis=0), values.max(axis=0)
    midpoint = lengths - (low + high) @ active_features
    radius = (high - low) @ np.abs(active_features)
    candidates = np.flatnonzero(
        ~(midpoint - radius > np.partition(midpoint + radius, k - 1)[k - 1] + tolerance)
    )
    scores = (-2 * values) @ active_features[:, candidates] + lengths[candidates]
    is_within_cutoff = scores <= np.partition(scores, k - 1)[:, k - 1, None] + tolerance
    query_idx, candidate_idx = np.divmod(
        np.flatnonzero(is_within_cutoff), len(candidates)
    )
    is_resolved = np.bincount(query_idx, minlength=len(values)) == k
    neighbors = np.empty((len(values), k), int)
    neighbors[is_resolved] = candidates[candidate_idx[is_resolved[query_idx]]].reshape(
        -1, k
    )
    if len(unresolved := np.flatnonzero(~is_resolved)):
        fallback_candidates = np.union1d(
            candidates[candidate_idx[~is_resolved[query_idx]]], np.arange(k)
        )
        queries = np.zeros((len(unresolved), len(columns)))
        queries[:, used] = values[unresolved]
        neighbors[unresolved] = fallback_candidates[
            nearest(queries, columns.T[fallback_candidates], k)[0]
        ]
    return ballots[neighbors].sum(axis=1) / k
