"""Fit L2-regularized linear classifiers in about a dozen passes over the training data.

MLlib's linear classifiers rescale their input, which makes the problem ill-conditioned for rare and co-occurring
words under a fixed penalty, so they need hundreds of passes to converge. Here every third pass also aggregates a
per-class Hessian, which serves as the initial approximation for the L-BFGS steps (Nocedal, 1980).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from desktriage.functions.vectors import map_vectors, squared_row_norms
from desktriage.models.passes import BlockAggregator, FeatureBlock

# Maps margins and a mask of the true classes to the summed loss, and its first and second derivative per margin.
Loss = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]]
FeatureMap = Callable[[np.ndarray], np.ndarray]

_HESSIAN_UPDATE_INTERVAL = 3
# Above this dimension, only the Hessian diagonal is kept, so fitting takes more passes.
_MAX_FULL_HESSIAN_DIM = 1_500
# The Hessian is accumulated in single precision. Damping absorbs the rounding error, and terms below the epsilons
# are dropped because their products would be subnormal numbers, on which arithmetic is very slow.
_DAMPING = 1e-5
_CURVATURE_EPSILON = 1e-4
_INPUT_EPSILON = 1e-12
# With at least this many examples, features non-zero in at most this fraction of a batch use sparse pairwise products.
_MANY_EXAMPLES, _RARE_SHARE = 100_000, 1 / 16

# With at least this many examples, warm-start from a coarse fit on a 1-in-_THINNING subsample. The fit still converges
# to the full-data minimum, but skips the large initial steps, and the Hessian changes little along the way.
_REHEARSED_EXAMPLES = 800_000
_THINNING = 16
_REHEARSAL_TOLERANCE = 10.0

# Armijo condition: a step is halved unless it achieves this fraction of its predicted decrease.
_SUFFICIENT_DECREASE = 1e-4
# A step that lowers the objective by more than this fraction changes the curvature, making the L-BFGS history stale.
_LONG_STEP_DECREASE = 0.03
_LBFGS_HISTORY_SIZE = 20


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert rows of margins to probabilities. Overflowing margins are clipped so that every row sums to 1."""
    margins = np.clip(np.nan_to_num(margins), -1e300, 1e300)
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def margins_of(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return one linear score per row and class. The last row of ``weights`` holds the intercepts."""
    return features @ weights[:-1] + weights[-1]


def predict_probabilities(margins: FeatureMap, width: int) -> Column:
    """Return the softmax of a model's margins for the ``features`` column."""
    return map_vectors(lambda features: softmax(margins(features)), "features", width)


def log_loss(
    margins: np.ndarray, truth: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed negative log-likelihood and its first and second derivatives per margin."""
    probabilities = softmax(margins)
    return (
        -np.log(probabilities[truth] + 1e-300).sum(),
        probabilities - truth,
        probabilities * (1 - probabilities),
    )


class _OptimizerState(NamedTuple):
    """The weights, the objective and gradient at those weights, and the most recently computed inverse Hessian."""

    weights: np.ndarray
    objective: float
    gradient: np.ndarray
    inverse: np.ndarray


def fit_linear(
    aggregator: BlockAggregator, loss: Loss, tolerance: float, max_iterations: int
) -> np.ndarray:
    """Return the weights that minimize the summed loss plus half the squared L2 norm of the coefficients.

    Intercepts are not penalized. Fitting stops when a step's predicted decrease is less than ``tolerance``.
    """
    dim = aggregator.width + 1
    penalty_mask = (np.arange(dim) < dim - 1)[:, None]
    hessian_fn = (
        half_curvatures
        if aggregator.count >= _MANY_EXAMPLES and dim <= _MAX_FULL_HESSIAN_DIM
        else _dense_half_hessians
    )
    aggregate = (
        aggregator.piece_totals
        if aggregator.count >= _MANY_EXAMPLES
        else aggregator.totals
    )

    def evaluate(
        weights: np.ndarray, cached_inverse: np.ndarray | None
    ) -> _OptimizerState:
        needs_hessian = cached_inverse is None
        statistics = partial(
            _loss_statistics, loss, weights, hessian_fn if needs_hessian else None
        )
        total_loss, gradient, *inverses = aggregate(
            statistics, _invert_hessians if needs_hessian else None
        )
        objective = total_loss + (penalty_mask * weights**2).sum() / 2
        inverse = np.array(inverses) if needs_hessian else cached_inverse
        return _OptimizerState(
            weights, objective, gradient + penalty_mask * weights, inverse
        )

    initial_weights = np.zeros((dim, aggregator.classes))
    hessian_interval = _HESSIAN_UPDATE_INTERVAL
    if aggregator.count >= _REHEARSED_EXAMPLES:
        with aggregator.thinned(_THINNING) as subsample:
            initial_weights = fit_linear(
                subsample,
                loss,
                max(tolerance / _THINNING, _REHEARSAL_TOLERANCE),
                max_iterations,
            )
        hessian_interval *= 2
    current = evaluate(initial_weights, None)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for iteration in range(1, max_iterations + 1):
        step = _quasi_newton_step(current, history)
        if loss is log_loss:
            # Shifting all classes equally leaves the probabilities unchanged and only adds to the penalty.
            step -= step.mean(axis=1, keepdims=True)
        while True:
            predicted_decrease = -(current.gradient * step).sum()
            if not np.isfinite(predicted_decrease):
                raise ValueError(
                    "The features must be finite numbers of moderate size."
                )
            if predicted_decrease < tolerance:
                return current.weights + step
            candidate = evaluate(
                current.weights + step,
                current.inverse if iteration % hessian_interval else None,
            )
            if (
                current.objective - candidate.objective
                >= _SUFFICIENT_DECREASE * predicted_decrease
            ):
                break
            step /= 2
        history.append((step, candidate.gradient - current.gradient))
        if (
            current.objective - candidate.objective
            > _LONG_STEP_DECREASE * current.objective
        ):
            history.clear()
        current = candidate
    return current.weights


def _loss_statistics(
    loss: Loss,
    weights: np.ndarray,
    curvatures: Callable | None,
    inputs: np.ndarray | FeatureBlock,
    classes: np.ndarray,
) -> list[np.ndarray]:
    """Return a batch's loss, gradient and, if ``curvatures`` is given, per-class Hessian terms.

    The Hessian affects the search direction but not the optimum, so an approximation is sufficient.
    """
    batch_loss, margin_gradients, margin_curvatures = loss(
        margins_of(weights, inputs), classes[:, None] == np.arange(weights.shape[1])
    )
    is_dense = isinstance(inputs, np.ndarray)
    gradient = (
        inputs.T @ margin_gradients
        if is_dense
        else inputs.weighted_sums(margin_gradients)
    )
    statistics = [
        np.array(batch_loss),
        np.vstack([gradient, margin_gradients.sum(axis=0)]),
    ]
    if curvatures:
        design_matrix = np.ones((len(classes), len(weights)), np.float32)
        design_matrix[:, :-1] = inputs if is_dense else inputs.dense(np.float32)
        design_matrix *= (is_stored := np.abs(design_matrix) > _INPUT_EPSILON)
        # While the weights are still zero, all classes have the same Hessian, so compute it only once.
        margin_curvatures = (
            np.where(margin_curvatures > _CURVATURE_EPSILON, margin_curvatures, 0)
            .T[: None if weights.any() else 1]
            .astype(np.float32, "C")
        )
        statistics.extend(curvatures(design_matrix, is_stored, margin_curvatures))
    return statistics


def _dense_half_hessians(
    inputs: np.ndarray, _is_stored: np.ndarray, bends: np.ndarray
) -> Iterator[np.ndarray]:
    """Dense version of :func:`half_curvatures`. Yields the unhalved diagonals if there are too many features."""
    for curvature in bends:
        scaled = inputs[curvature > 0] * np.sqrt(curvature[curvature > 0, None])
        yield (
            scaled.T @ scaled / 2
            if inputs.shape[1] <= _MAX_FULL_HESSIAN_DIM
            else squared_row_norms(scaled.T)
        )


def half_curvatures(
    inputs: np.ndarray, is_stored: np.ndarray, bends: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one matrix H per row of second derivatives in ``bends``, such that H + H.T is the Hessian.

    The Hessian is the sum of the input rows' outer products, weighted by those derivatives. Most features are terms
    that occur in few rows. Among those, only co-occurring pairs are multiplied.
    """
    dim = inputs.shape[1]
    is_rare = is_stored.sum(axis=0, dtype=np.int32) <= _RARE_SHARE * len(inputs)
    rare_positions = np.flatnonzero(is_stored & is_rare)
    frequent_columns = np.flatnonzero(~is_rare)
    (rows, columns), values = np.divmod(rare_positions, dim), inputs.take(
        rare_positions
    )
    row_ends = np.bincount(rows).cumsum().take(rows)
    pair_counts = row_ends - np.arange(len(rows))
    left = np.arange(len(rows)).repeat(pair_counts)
    right = np.arange(len(left)) + (row_ends - pair_counts.cumsum()).take(left)
    hessian_positions = (columns * dim).take(left) + columns.take(right)
    pair_rows = rows.take(left)
    products = values.take(left) * values.take(right)
    column_scales = np.where(is_rare, 1, 0.5).astype(inputs.dtype)
    products[pair_counts.cumsum() - pair_counts] /= 2
    frequent_inputs = inputs.take(frequent_columns, axis=1)
    for curvature in bends:
        half_hessian = np.zeros((dim, dim), inputs.dtype)
        active_rows = slice(None) if np.mean(curvature > 0) > 0.8 else curvature > 0
        half_hessian[frequent_columns] = (
            (frequent_inputs[active_rows] * curvature[active_rows, None]).T
            @ inputs[active_rows]
            * column_scales
        )
        np.add.at(
            half_hessian.ravel(),
            hessian_positions,
            products * curvature.take(pair_rows),
        )
        yield half_hessian


def _invert_hessians(part: int, total: np.ndarray) -> np.ndarray:
    """Invert a Hessian after adding the L2 penalty's identity term. Parts 0 (loss) and 1 (gradient) pass through."""
    if part < 2:
        return total
    if total.ndim == 1:
        return 1 / (total + 1.0)
    total = total + total.T
    return np.linalg.inv(total + np.diag(1 + _DAMPING * total.diagonal().astype(float)))


def _quasi_newton_step(
    state: _OptimizerState, history: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS step with the two-loop recursion, starting from the cached inverse Hessian."""
    corrections = [
        (step, grad_diff, curvature)
        for step, grad_diff in history
        if (curvature := (step * grad_diff).sum()) > 0
    ]
    gradient, alphas = state.gradient, []
    for step, grad_diff, curvature in reversed(corrections):
        alphas.append((step * gradient).sum() / curvature)
        gradient = gradient - alphas[-1] * grad_diff
    is_diagonal = state.inverse.ndim == 2
    direction = (
        state.inverse * gradient.T
        if is_diagonal
        else np.einsum("...ij,...j", state.inverse, gradient.T)
    ).T
    for step, grad_diff, curvature in corrections:
        direction += step * (alphas.pop() - (grad_diff * direction).sum() / curvature)
    return -direction
