"""End-to-end tests for the training, routing, study and dashboard jobs, from raw tables to published outputs."""

import os

import numpy as np
import pytest

from desktriage.layout import ENSEMBLE_STRATEGIES
from desktriage.plans import training
from desktriage.plans.features_sql import TEXT_ONLY_FEATURES
from desktriage.plans.sampling_sql import ASSIGN_FOLDS
from desktriage.plans.suite import STACKED_MEMBERS, load_router
from desktriage.plans.training_sql import KNN_CLASSIFY
from desktriage.sources.releases import find_latest_release
from tests.support import assert_same_rows, run_sql

MEMBERS = ["knn", "decision_tree", "random_forest", "logistic_regression", "svm"]


def validate_and_compute_accuracy(scores_pdf) -> float:
    """Return accuracy from (ticket, candidate) rows, asserting that probabilities sum to 1 and predictions match the argmax."""
    probabilities = scores_pdf.pivot(
        index="ticket_id", columns="candidate", values="probability"
    )
    tickets_pdf = scores_pdf.groupby("ticket_id").first()
    assert probabilities.sum(axis=1).to_numpy() == pytest.approx(1)
    assert scores_pdf.probability.between(0, 1).all()
    if "predicted" in tickets_pdf:
        assert tickets_pdf.predicted.equals(probabilities.idxmax(axis=1))
    return (probabilities.idxmax(axis=1) == tickets_pdf.actual).mean()


def compute_baseline_accuracy(data_dir: str) -> float:
    predictions_pdf = run_sql(KNN_CLASSIFY, data_dir).to_pandas()
    return (predictions_pdf.actual == predictions_pdf.predicted).mean()


@pytest.mark.parametrize(
    "job",
    [
        training.decision_tree_classify,
        training.random_forest_classify,
        training.svm_classify,
    ],
)
def test_individual_classifiers_beat_chance_on_validation_split(outcome):
    assert validate_and_compute_accuracy(outcome.rows.to_pandas()) > 0.4


@pytest.mark.parametrize("job", [training.logistic_regression_classify])
def test_logistic_probabilities_match_l2_regularized_optimum(outcome):
    tickets = sorted(outcome.release.read("vectors").collect())
    points = np.array([[*row.features.toArray(), 1] for row in tickets])
    is_train = np.array([row.split == "train" for row in tickets])
    labels = np.array([row.department for row in tickets])[is_train]
    inputs = points[is_train]
    targets = labels[:, None] == np.unique(labels)

    def softmax(margins):
        exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
        return exp_margins / exp_margins.sum(axis=1, keepdims=True)

    penalty = np.diag([1.0] * (points.shape[1] - 1) + [0])
    preconditioner = np.linalg.inv(inputs.T @ inputs / 2 + penalty)
    weights = np.zeros((points.shape[1], targets.shape[1]))
    lookahead = weights
    for step in range(1_000):
        gradient = (
            inputs.T @ (softmax(inputs @ lookahead) - targets) + penalty @ lookahead
        )
        weights, previous_weights = lookahead - preconditioner @ gradient, weights
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    scores_pdf = outcome.rows.to_pandas()
    assert validate_and_compute_accuracy(scores_pdf) > 0.4
    probabilities = scores_pdf.pivot(
        index="ticket_id", columns="candidate", values="probability"
    ).to_numpy()
    assert probabilities == pytest.approx(
        softmax(points[~is_train] @ weights), abs=0.005
    )


def test_voting_ensembles_aggregate_member_predictions_and_beat_baseline(
    spark, larger_sample_dir, tmp_path
):
    scores_by_model = dict(
        list(
            training.train_voting_suite(spark, larger_sample_dir, str(tmp_path))
            .toPandas()
            .groupby("model")
        )
    )
    hard_voting_pdf = scores_by_model.pop("hard_voting")
    accuracy = {
        model: validate_and_compute_accuracy(scores_pdf)
        for model, scores_pdf in scores_by_model.items()
    }
    probabilities_by_model = {
        model: pdf.pivot(index="ticket_id", columns="candidate", values="probability")
        for model, pdf in scores_by_model.items()
    }
    member_probabilities = [
        probabilities_by_model[member].to_numpy() for member in MEMBERS
    ]
    weights = [accuracy[member] for member in MEMBERS]
    assert probabilities_by_model["soft_voting"].to_numpy() == pytest.approx(
        np.mean(member_probabilities, axis=0)
    )
    assert probabilities_by_model["weighted_voting"].to_numpy() == pytest.approx(
        np.average(member_probabilities, axis=0, weights=weights)
    )

    vote_counts = sum(
        np.eye(6)[probabilities.argmax(axis=1)]
        for probabilities in member_probabilities
    )
    hard_predictions_pdf = hard_voting_pdf.groupby("ticket_id").first()
    assert hard_voting_pdf.probability.isna().all()
    assert (
        hard_predictions_pdf.predicted.tolist()
        == probabilities_by_model["knn"].columns[vote_counts.argmax(axis=1)].tolist()
    )

    accuracy["hard_voting"] = (
        hard_predictions_pdf.predicted == hard_predictions_pdf.actual
    ).mean()
    assert all(
        accuracy[strategy] > max(0.4, accuracy["knn"])
        for strategy in ENSEMBLE_STRATEGIES[1:]
    )
    saved_accuracies = (
        find_latest_release(spark, str(tmp_path))
        .read("department_members")
        .select("model", "accuracy")
        .collect()
    )
    assert dict(saved_accuracies) == pytest.approx(
        {member: accuracy[member] for member in MEMBERS}
    )


@pytest.mark.parametrize("job", [training.out_of_fold_probabilities])
def test_out_of_fold_probabilities_cover_each_train_ticket_and_member(
    data_dir, outcome
):
    scores_pdf = outcome.rows.to_pandas()
    fold_assignments = outcome.rows.group_by(["ticket_id", "actual", "fold"]).aggregate(
        []
    )
    assert_same_rows(
        fold_assignments.rename_columns(["ticket_id", "department", "fold"]),
        run_sql(ASSIGN_FOLDS, data_dir),
    )
    assert set(scores_pdf.model) == set(STACKED_MEMBERS)
    assert all(
        0.25 < validate_and_compute_accuracy(member_pdf) < 0.95
        for _, member_pdf in scores_pdf.groupby("model")
    )
    # This department has only one ticket, so the class is absent from the training folds of the models that score it.
    assert (
        scores_pdf.query(
            "actual == 'Billing ' and candidate == actual"
        ).probability.tolist()
        == [0] * 4
    )


@pytest.mark.parametrize("job", [training.train_stacking_model])
def test_stacking_model_beats_baseline_and_reproduces_scores_after_reload(
    data_dir, outcome
):
    scores_pdf = outcome.rows.to_pandas()
    release = outcome.release
    assert validate_and_compute_accuracy(scores_pdf) > compute_baseline_accuracy(
        data_dir
    )
    validation_df = release.read("vectors").where("split = 'validation'")
    rescored_rows = (
        load_router(release)
        .transform(validation_df)
        .select("ticket_id", "probability")
        .collect()
    )
    expected = scores_pdf.pivot(
        index="ticket_id", columns="candidate", values="probability"
    ).to_numpy()
    assert np.array(
        [row.probability for row in sorted(rescored_rows)]
    ) == pytest.approx(expected, abs=1e-12)
