"""Tests for random forests on low-dimensional synthetic data."""

import numpy as np

from desktriage.models import ForestClassifier
from tests.support import make_examples_df


def test_many_trees_on_few_features_exceed_dense_size_limit(spark, monkeypatch):
    points = np.random.default_rng(0).normal(size=(200, 2))
    monkeypatch.setattr("desktriage.models.trees._MAX_DENSE_ENTRIES", 10 * points.size)
    monkeypatch.delattr("desktriage.models.trees._grow_in_mllib")
    examples_df = make_examples_df(spark, points, points[:, 0] > 0)
    model = ForestClassifier(trees=20, max_depth=2).fit(examples_df)
    assert len(model.nodes["tree"].unique()) == 20
    assert model.transform(examples_df).where("prediction = label").count() > 190
