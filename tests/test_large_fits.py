"""Tests for the large-dataset code path of linear model fitting, using synthetic examples."""

import numpy as np
import pytest

from desktriage.models import LogisticClassifier
from desktriage.models.linear import margins_of, softmax
from desktriage.models.passes import BlockAggregator
from tests.support import make_examples_df, setting


def test_warm_start_converges_to_same_minimum_in_fewer_full_passes(spark, monkeypatch):
    rng = np.random.default_rng(0)
    original_piece_totals = BlockAggregator.piece_totals
    row_counts = []
    labels = rng.integers(2, size=16_000)
    points = rng.normal(size=(16_000, 4)) + 2 * labels[:, None]
    examples_df = make_examples_df(spark, points, labels)
    monkeypatch.setattr(
        BlockAggregator,
        "piece_totals",
        lambda self, *args: row_counts.append(self.count)
        or original_piece_totals(self, *args),
    )

    def fit_and_count_passes() -> tuple[np.ndarray, int]:
        row_counts.clear()
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "125"):
            return softmax(
                margins_of(LogisticClassifier().fit(examples_df).weights, points)
            ), row_counts.count(16_000)

    expected, cold_start_passes = fit_and_count_passes()
    monkeypatch.setattr("desktriage.models.linear._REHEARSED_EXAMPLES", 16_000)
    actual, warm_start_passes = fit_and_count_passes()
    assert 0 < warm_start_passes < cold_start_passes
    assert actual == pytest.approx(expected, abs=2e-3)
