"""Multinomial logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from desktriage.models.base import Classifier, ClassifierModel, Examples, Scorer
from desktriage.models.linear import (
    fit_linear,
    log_loss,
    margins_of,
    predict_probabilities,
    softmax,
)
from desktriage.models.passes import passes_over


class LogisticClassifier(Classifier):
    """Minimizes the summed log loss plus half the squared L2 norm of the coefficients, without feature scaling."""

    def __init__(self, max_iterations: int = 1_000, tolerance: float = 1e-3):
        super().__init__()
        self.max_iterations = max_iterations
        self.tolerance = tolerance

    def _learn(self, examples: Examples) -> LogisticModel:
        with passes_over(examples) as aggregator:
            return LogisticModel(
                examples.classes,
                fit_linear(aggregator, log_loss, self.tolerance, self.max_iterations),
            )


class LogisticModel(ClassifierModel):
    """``weights`` has one column per class, and one row per feature followed by the intercepts."""

    def __init__(self, classes: Sequence[str], weights: np.ndarray):
        super().__init__(classes)
        self.weights = weights

    def add_probabilities(
        self, df: DataFrame, output: str = "probability"
    ) -> DataFrame:
        return df.withColumn(
            output,
            predict_probabilities(
                partial(margins_of, self.weights), len(self.weights) - 1
            ),
        )

    def scorer(self, spark: SparkSession) -> Scorer:
        weights = self.weights
        return lambda columns, values: softmax(
            margins_of(weights[np.append(columns, -1)], values)
        )

    def _save_parts(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        return {"weights": self.weights.tolist()}

    @classmethod
    def _load_parts(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> LogisticModel:
        return cls(state["classes"], np.array(state["weights"]))
