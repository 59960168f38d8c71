"""Tests for concurrent execution during suite training, using synthetic vectors."""

from threading import Event
from types import SimpleNamespace

import numpy as np

from desktriage.models import KnnClassifier, TreeClassifier
from desktriage.models.voting import add_member_probabilities
from desktriage.operators.neighbors import NeighborIndex
from desktriage.plans import suite
from desktriage.sources.releases import publish
from tests.support import make_examples_df


def test_neighbor_search_runs_concurrently_with_fitting_other_members(
    spark, monkeypatch, tmp_path
):
    search_started = Event()
    original_attach = NeighborIndex.attach

    class WaitingTree(TreeClassifier):
        def _learn(self, examples_df):
            assert search_started.wait(120)
            return super()._learn(examples_df)

    monkeypatch.setattr(
        NeighborIndex,
        "attach",
        lambda *args: search_started.set() or original_attach(*args),
    )
    monkeypatch.setattr(
        suite,
        "standard_members",
        lambda: {"tree": WaitingTree(2), "knn": KnnClassifier()},
    )
    features = np.random.default_rng(0).normal(size=(100, 3))
    df = make_examples_df(
        spark, features, np.where(features.sum(axis=1) > 0, "high", "low").tolist()
    )
    validation_df = df.where("id < 20").selectExpr(
        "nullif(id, 0) AS id", "label", "features"
    )
    training_data = SimpleNamespace(
        train=lambda label: df.where("id >= 20"), validation=lambda label: validation_df
    )
    with publish(spark, str(tmp_path)) as release:
        trained_suite = suite.train_suite(training_data, release, "priority")
    expected_df = add_member_probabilities(
        validation_df, trained_suite.vote.members
    ).drop("features")
    assert (
        trained_suite.validation.orderBy("id").collect()
        == expected_df.orderBy("id").collect()
    )
