"""Train, evaluate, save and load the standard suite of five classifiers and their voting ensembles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.functions.ballots import class_at, predict_class
from desktriage.layout import BASELINE_MODEL
from desktriage.models import (
    Classifier,
    ClassifierModel,
    ForestClassifier,
    KernelSvmClassifier,
    KnnClassifier,
    LogisticClassifier,
    SubsetClassifier,
    TreeClassifier,
    VotingClassifier,
    VotingModel,
    load_model,
)
from desktriage.models.voting import (
    add_joint_member_probabilities,
    add_member_probabilities,
)
from desktriage.operators import metrics
from desktriage.plans.stages import TrainingSet
from desktriage.runtime import (
    run_concurrently,
    create_local_df,
    materialize,
    ensure_min_parallelism,
)
from desktriage.sources.releases import Release

STACKED_MEMBERS = ("knn", "decision_tree", "random_forest", "svm")


def standard_members(names: Sequence[str] | None = None) -> dict[str, Classifier]:
    """Return the five standard ensemble members, or only those in ``names``."""
    members = {
        "knn": KnnClassifier(),
        "decision_tree": TreeClassifier(),
        "random_forest": ForestClassifier(),
        "logistic_regression": LogisticClassifier(),
        "svm": KernelSvmClassifier(),
    }
    return {name: members[name] for name in names or members}


def save_router(
    release: Release,
    training: TrainingSet,
    model: ClassifierModel,
    label: str = "department",
) -> None:
    """Save the model for ``label``. For department, also write the ``background`` sample used for explanations."""
    model.save(release.path(f"models/{label}"))
    if label == "department":
        release.write("background", training.corpus.background())


def load_router(release: Release, label: str = "department") -> ClassifierModel:
    """Load the model for ``label`` published by a training job."""
    return load_model(release.spark, release.path(f"models/{label}"))


def select_model(saved_model: ClassifierModel, name: str | None) -> ClassifierModel:
    """Return the named strategy or member of a saved suite, or the saved model itself if ``name`` is None."""
    if name is None:
        return saved_model
    choices = (
        _build_strategy_models(saved_model) | saved_model.members
        if isinstance(saved_model, VotingModel)
        else {}
    )
    if name not in choices:
        raise ValueError(
            f"The saved model has no strategy or member {name!r}; it has {list(choices)}."
        )
    return choices[name]


def _build_strategy_models(
    weighted_ensemble: VotingModel,
) -> dict[str, ClassifierModel]:
    return {
        "baseline": weighted_ensemble.members[BASELINE_MODEL],
        "hard_voting": weighted_ensemble.with_vote("hard"),
        "soft_voting": weighted_ensemble.with_vote("soft"),
        "weighted_voting": weighted_ensemble,
    }


def strategy_predictions(weighted_ensemble: VotingModel) -> dict[str, Column]:
    """Build prediction expressions for the baseline and the three voting strategies from the ``opinions`` column."""
    baseline_probabilities = F.get(
        "opinions", list(weighted_ensemble.members).index(BASELINE_MODEL)
    )
    return {
        name: (
            predict_class(model.classes, baseline_probabilities)
            if name == "baseline"
            else model.prediction()
        )
        for name, model in _build_strategy_models(weighted_ensemble).items()
    }


def explode_class_probabilities(
    scored: DataFrame, classes: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Explode ``id, label, probability, prediction`` to one row per class, using the ticket report column names."""
    exploded = scored.select(
        "id", "label", "prediction", *extra_columns, F.posexplode_outer("probability")
    ).dropna(subset="pos")
    return exploded.select(
        F.col("id").alias("ticket_id"),
        *extra_columns,
        class_at(classes, F.col("pos")).alias("candidate"),
        F.col("label").alias("actual"),
        F.col("col").alias("probability"),
        F.col("prediction").alias("predicted"),
    )


def write_evaluation(
    release: Release,
    scored: DataFrame,
    predictions: Mapping[str, Column],
    classes: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Write confusion matrices and a per-class report for ``predictions`` against ``label``; return the report."""
    wide_df = scored.select(
        F.col("label").alias("actual"),
        *[expr.alias(name) for name, expr in predictions.items()],
    )
    long_df = wide_df.unpivot("actual", list(predictions), "model", "predicted")
    confusion = release.write(
        f"{prefix}_confusion",
        metrics.confusion_matrix(long_df, list(predictions), classes),
    )
    return release.write(f"{prefix}_report", metrics.class_report(confusion))


@dataclass(frozen=True)
class TrainedSuite:
    """An accuracy-weighted ensemble, its members' saved validation probabilities (``opinions``), and its report."""

    vote: VotingModel
    validation: DataFrame
    report: DataFrame

    def weighted_candidates(self) -> DataFrame:
        """Return the weighted ensemble's probability for each validation ticket and class."""
        scored = self.validation.withColumn("probability", self.vote.probability())
        predictions = scored.withColumn(
            "prediction", predict_class(self.vote.classes, F.col("probability"))
        )
        return explode_class_probabilities(predictions, self.vote.classes)


def train_suite(
    training: TrainingSet,
    release: Release,
    label: str = "department",
    positions: Sequence[int] | None = None,
) -> TrainedSuite:
    """Fit each member and score the validation set once, reusing the scores for all voting strategies and metrics.

    If given, ``positions`` restricts the members to those feature indices. Writes the model and the tables
    ``<label>_opinions``, ``<label>_members``, ``<label>_confusion`` and ``<label>_report`` to the release.
    """
    estimators = _build_estimators(positions)
    tickets = ensure_min_parallelism(training.validation(label))

    def score_baseline() -> DataFrame:
        scored = (
            estimators[BASELINE_MODEL]
            .fit(training.train(label))
            .add_probabilities(tickets)
        )
        return materialize(
            scored.select(F.col("id").alias("ticket_id"), "probability"), "opinions"
        )

    def fit_and_score_other_members() -> tuple[VotingModel, DataFrame]:
        model = _fit_suite(training, label, positions)
        other_members = {
            name: member
            for name, member in model.members.items()
            if name != BASELINE_MODEL
        }
        return model, materialize(
            add_member_probabilities(tickets, other_members).drop("features"),
            "opinions",
        )

    # The k-NN search does not depend on the other fits, so it can use the cores they leave idle between passes.
    baseline_scores, (ensemble, other_scores) = run_concurrently(
        release.spark, [score_baseline, fit_and_score_other_members]
    )
    all_probabilities = F.array_insert(
        "opinions", list(estimators).index(BASELINE_MODEL) + 1, F.col("probability")
    )
    joined = other_scores.join(
        baseline_scores, F.col("id").eqNullSafe(F.col("ticket_id"))
    )
    member_scores = joined.select("id", "label", all_probabilities.alias("opinions"))
    return _weight_and_save_suite(training, release, label, ensemble, member_scores)


def train_suites(
    training: TrainingSet, release: Release, labels: Sequence[str]
) -> list[TrainedSuite]:
    """Train a suite per label as in :func:`train_suite`, sharing one nearest-neighbour search across labels."""
    if len(labels) == 1:
        return [train_suite(training, release, *labels)]
    ensembles = run_concurrently(
        release.spark, [partial(_fit_suite, training, label) for label in labels]
    )
    members_by_column = {
        f"{label}_opinions": ensemble.members
        for label, ensemble in zip(labels, ensembles, strict=True)
    }
    tickets = training.vectors.where(F.col("split") == "validation").select(
        "ticket_id", *labels, "features"
    )
    scored = materialize(
        add_joint_member_probabilities(
            ensure_min_parallelism(tickets), members_by_column
        ).drop("features"),
        "opinions",
    )

    def finalize_suite(label: str, ensemble: VotingModel) -> TrainedSuite:
        member_scores = scored.select("ticket_id", label, f"{label}_opinions").toDF(
            "id", "label", "opinions"
        )
        return _weight_and_save_suite(training, release, label, ensemble, member_scores)

    return run_concurrently(
        release.spark,
        [
            partial(finalize_suite, *pair)
            for pair in zip(labels, ensembles, strict=True)
        ],
    )


def _build_estimators(positions: Sequence[int] | None) -> dict[str, Classifier]:
    members = standard_members()
    return (
        members
        if positions is None
        else {
            name: SubsetClassifier(member, positions)
            for name, member in members.items()
        }
    )


def _fit_suite(
    training: TrainingSet, label: str, positions: Sequence[int] | None = None
) -> VotingModel:
    return VotingClassifier(_build_estimators(positions), "soft").fit(
        training.train(label)
    )


def _weight_and_save_suite(
    training: TrainingSet,
    release: Release,
    label: str,
    ensemble: VotingModel,
    member_scores: DataFrame,
) -> TrainedSuite:
    spark = release.spark
    validation = release.write(f"{label}_opinions", member_scores)

    is_correct_exprs = [
        predict_class(ensemble.classes, F.get("opinions", index)) == F.col("label")
        for index in range(len(ensemble.members))
    ]
    accuracies = list(
        validation.select(
            *[F.zeroifnull(F.avg(expr.cast("int"))) for expr in is_correct_exprs]
        ).first()
    )
    weighted_ensemble = ensemble.with_vote(
        "soft", accuracies if any(accuracies) else None
    )

    member_stats = zip(
        weighted_ensemble.members, accuracies, weighted_ensemble.shares, strict=True
    )
    member_stats = create_local_df(
        spark, member_stats, "model string, accuracy double, weight double"
    )
    report, *_ = run_concurrently(
        spark,
        [
            lambda: write_evaluation(
                release,
                validation,
                strategy_predictions(weighted_ensemble),
                weighted_ensemble.classes,
                label,
            ),
            lambda: release.write(f"{label}_members", member_stats),
            lambda: save_router(release, training, weighted_ensemble, label),
        ],
    )
    return TrainedSuite(weighted_ensemble, validation, report)
