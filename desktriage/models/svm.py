"""A support vector classifier with a Gaussian (RBF) kernel that scales linearly with the number of examples."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.functions.draws import random_long
from desktriage.functions.vectors import squared_row_norms, to_dense_matrix
from desktriage.layout import SEED
from desktriage.models.base import Classifier, ClassifierModel, Examples, Scorer
from desktriage.models.linear import (
    fit_linear,
    log_loss,
    margins_of,
    predict_probabilities,
    softmax,
)
from desktriage.models.passes import passes_over

_ALL = slice(None)
_MAX_ITERATIONS = 100
# With at least this many examples, kernel features are cached in single precision. The rounding error is far smaller
# than the landmark approximation error.
_MANY_EXAMPLES = 100_000


@dataclass(frozen=True)
class GaussianFeatures:
    """An explicit feature map whose dot products approximate the kernel exp(-gamma |x - y|^2).

    The kernel equals f(x) f(y) exp(2 gamma dot(x, y)), with f(x) = exp(-gamma |x|^2). The constant and linear terms of
    that exponential are exact, so every word keeps its own feature; with random features, the much larger numeric
    columns would dominate the words. Higher-order terms are projected onto landmarks using the Nystroem method
    (Williams and Seeger, 2001).
    """

    gamma: float
    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def fit(cls, gamma: float, landmarks: np.ndarray) -> GaussianFeatures:
        """Fit the feature map on landmarks sampled from the training examples."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            _higher_order_terms(gamma, landmarks, landmarks)
        )
        is_significant = eigenvalues > 1e-8
        return cls(
            gamma,
            landmarks,
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        scale = np.exp(-self.gamma * squared_row_norms(points))[:, None]
        higher_order = (
            _higher_order_terms(self.gamma, points, self.landmarks) @ self.whitening
        )
        return np.hstack(
            [scale, points * (scale * np.sqrt(2 * self.gamma)), higher_order]
        )

    def margins(self, weights: np.ndarray) -> Callable[..., np.ndarray]:
        """Return a function that computes a linear model's margins without materializing the kernel features.

        For points that are zero outside ``columns``, the function accepts just the values in those columns.
        """
        constant, linear, higher_order, intercepts = np.split(
            weights, [1, 1 + self.landmarks.shape[1], -1]
        )
        linear, higher_order = (
            np.sqrt(2 * self.gamma) * linear,
            self.whitening @ higher_order,
        )

        def compute_margins(
            points: np.ndarray, columns: np.ndarray | slice = _ALL
        ) -> np.ndarray:
            scale = np.exp(-self.gamma * squared_row_norms(points))[:, None]
            higher_order_margins = (
                _higher_order_terms(self.gamma, points, self.landmarks, columns)
                @ higher_order
            )
            return (
                scale * (constant + points @ linear[columns])
                + higher_order_margins
                + intercepts
            )

        return compute_margins


def _higher_order_terms(
    gamma: float,
    points: np.ndarray,
    landmarks: np.ndarray,
    columns: np.ndarray | slice = _ALL,
) -> np.ndarray:
    products = 2 * gamma * (points @ landmarks[:, columns].T)
    log_scale = -gamma * (
        squared_row_norms(points)[:, None] + squared_row_norms(landmarks)
    )
    return np.exp(log_scale + products) - np.exp(log_scale) * (1 + products)


def _squared_hinge_loss(
    cost: float, margins: np.ndarray, truth: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    signs = np.where(truth, 1.0, -1.0)
    slack = np.maximum(0, 1 - signs * margins)
    return cost * (slack**2).sum(), -2 * cost * signs * slack, 2.0 * cost * (slack > 0)


def _compute_moments(points: np.ndarray, _classes: np.ndarray) -> list[np.ndarray]:
    return [np.array([points.sum(), squared_row_norms(points).sum()])]


class KernelSvmClassifier(Classifier):
    """A one-vs-rest SVM with squared hinge loss that fits all classes in the same passes over the data.

    ``gamma`` defaults to 1 / (number of features * variance of all entries). Probabilities are calibrated with a
    multinomial logistic model fitted on the training margins (after Platt, 1999). Each fit stops when a step's
    predicted decrease in mean loss per example is less than ``tolerance``.
    """

    def __init__(
        self,
        cost: float = 1.0,
        gamma: float | None = None,
        landmarks: int = 128,
        seed: int = SEED,
        tolerance: float = 0.003,
    ):
        super().__init__()
        self.cost = cost
        self.gamma = gamma
        self.landmarks = landmarks
        self.seed = seed
        self.tolerance = tolerance

    def _learn(self, examples: Examples) -> KernelSvmModel:
        sample_df = examples.rows.orderBy(
            random_long(self.seed, "landmarks", F.col("id")), "id"
        ).limit(self.landmarks)
        landmarks = to_dense_matrix(
            sample_df.select(F.unwrap_udt("features")).toArrow()[0], examples.width
        )
        tolerance = self.tolerance * examples.count
        with passes_over(examples) as aggregator:
            mean, mean_square = aggregator.totals(_compute_moments)[0] / (
                examples.count * examples.width
            )
            variance = mean_square - mean**2
            gamma = self.gamma or (
                1 / (examples.width * variance) if variance > 0 else 1.0
            )
            kernel = GaussianFeatures.fit(gamma, landmarks)
            hinge_loss = partial(_squared_hinge_loss, self.cost)
            precision = np.float32 if examples.count >= _MANY_EXAMPLES else np.float64
            aggregator.map_features(
                lambda block: kernel(block.dense()),
                kernel(landmarks).shape[1],
                precision,
            )
            weights = fit_linear(
                aggregator, hinge_loss, self.cost * tolerance, _MAX_ITERATIONS
            )
            aggregator.map_features(partial(margins_of, weights), len(examples.classes))
            calibration = fit_linear(aggregator, log_loss, tolerance, _MAX_ITERATIONS)
        return KernelSvmModel(examples.classes, kernel, weights, calibration)


class KernelSvmModel(ClassifierModel):
    """A fitted kernel SVM: the feature map, the one-vs-rest weights and the probability calibration weights."""

    def __init__(
        self,
        classes: Sequence[str],
        kernel: GaussianFeatures,
        weights: np.ndarray,
        calibration: np.ndarray,
    ):
        super().__init__(classes)
        self.kernel = kernel
        self.weights = weights
        self.calibration = calibration

    def add_probabilities(
        self, df: DataFrame, output: str = "probability"
    ) -> DataFrame:
        return df.withColumn(
            output,
            predict_probabilities(
                self._calibrated_margins(), self.kernel.landmarks.shape[1]
            ),
        )

    def scorer(self, spark: SparkSession) -> Scorer:
        compute_margins = self._calibrated_margins()
        return lambda columns, values: softmax(compute_margins(values, columns))

    def _calibrated_margins(self) -> Callable[..., np.ndarray]:
        calibrated_weights = self.weights @ self.calibration[:-1]
        calibrated_weights[-1] += self.calibration[-1]
        return self.kernel.margins(calibrated_weights)

    def _save_parts(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        return {
            "gamma": self.kernel.gamma,
            "landmarks": self.kernel.landmarks.tolist(),
            "whitening": self.kernel.whitening.tolist(),
            "weights": self.weights.tolist(),
            "calibration": self.calibration.tolist(),
        }

    @classmethod
    def _load_parts(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> KernelSvmModel:
        kernel = GaussianFeatures(
            state["gamma"], np.array(state["landmarks"]), np.array(state["whitening"])
        )
        return cls(
            state["classes"],
            kernel,
            np.array(state["weights"]),
            np.array(state["calibration"]),
        )
