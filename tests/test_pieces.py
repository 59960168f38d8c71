"""Tests for how synthetic examples are cached for linear model training passes."""

import numpy as np
import pytest

from desktriage.models.base import Examples
from desktriage.models.passes import passes_over
from tests.support import make_examples_df


def test_dense_columns_use_dense_matrix_multiplication(spark):
    points, weights = np.split(np.random.default_rng(0).normal(size=(104, 4)), [100])
    with passes_over(
        Examples.of(make_examples_df(spark, points, "ab" * 50)), tasks=1
    ) as passes:
        sparse_count, sums = passes.piece_totals(
            lambda block, _: [len(block.values), block.weighted_sums(block @ weights)]
        )
    assert sparse_count == 0 and sums == pytest.approx(points.T @ points @ weights)
