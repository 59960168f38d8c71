"""Tests for sparse feature binning and trees trained on the binned features, using synthetic vectors."""

import numpy as np
import pytest

from desktriage.models import TreeClassifier
from desktriage.models.levels import FeatureLevels
from tests.support import make_examples_df

RNG = np.random.default_rng(3)
NUM_POINTS = 3_000
# Features, in order: dense, sparse positive, sparse signed, sparse binary and all-zero.
VALUES = [
    RNG.normal(size=NUM_POINTS),
    RNG.uniform(0.01, 1, NUM_POINTS),
    RNG.normal(size=NUM_POINTS),
    *np.ones((2, NUM_POINTS)),
]
POINTS = np.column_stack(VALUES) * (
    RNG.random((NUM_POINTS, 5)) < [1, 0.05, 0.15, 0.1, 0]
)


def probabilities(model, df) -> np.ndarray:
    return np.stack(
        model.transform(df)
        .select("id", "probability")
        .toPandas()
        .sort_values("id")
        .probability
    )


def test_sparse_feature_bins_are_equal_frequency_per_sign_regardless_of_partitioning(
    spark,
):
    examples_df = make_examples_df(spark, POINTS, "a" * NUM_POINTS)
    edges = FeatureLevels.fit(examples_df, NUM_POINTS, 5, levels=3).edges
    assert np.isnan(edges[[0, 4]]).all()
    assert sorted(edges[3][~np.isnan(edges[3])]) == [0, 1]
    for feature, sign in ((1, 1), (2, 1), (2, -1)):
        values, same_sign_edges = (
            array[np.sign(array) == sign]
            for array in (POINTS[:, feature], edges[feature])
        )
        assert np.bincount(same_sign_edges.searchsorted(values)) / len(
            values
        ) == pytest.approx([1 / 3] * 3, abs=0.03)
    np.testing.assert_array_equal(
        FeatureLevels.fit(examples_df.repartition(5), NUM_POINTS, 5, levels=3).edges,
        edges,
    )


def test_leaf_probabilities_match_class_frequencies_of_unbinned_vectors(spark):
    labels = (POINTS @ [0.2, 3, 2, 1, 0] + RNG.normal(size=NUM_POINTS) > 0.5).astype(
        int
    )
    examples_df = make_examples_df(spark, POINTS, labels)
    model = TreeClassifier(max_depth=5).fit(examples_df)
    assert {1, 2, 3} <= set(model.nodes["feature"].to_pylist())
    leaf_probabilities, leaf_indices = np.unique(
        probabilities(model, examples_df)[:, 1], return_inverse=True
    )
    assert np.bincount(leaf_indices, labels) / np.bincount(
        leaf_indices
    ) == pytest.approx(leaf_probabilities)


def test_tree_can_split_sparse_feature_at_upper_quantile(spark):
    weights = POINTS[:, 1]
    labels = (weights > np.quantile(weights[weights > 0], 2 / 3)).astype(int)
    examples_df = make_examples_df(spark, POINTS, labels)
    predicted = probabilities(
        TreeClassifier(max_depth=1).fit(examples_df), examples_df
    ).argmax(axis=1)
    assert (predicted == labels)[weights > 0].mean() > 0.97
