"""Hard and soft voting ensembles."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.functions.ballots import predict_class
from desktriage.functions.numbers import comparable
from desktriage.models.base import (
    Classifier,
    ClassifierModel,
    Examples,
    Scorer,
    load_members,
    save_members,
)
from desktriage.models.knn import KnnModel, add_joint_probabilities
from desktriage.models.mllib import MLlibClassifier
from desktriage.runtime import run_concurrently

VOTING_MODES = ("hard", "soft")


def validate_members(estimators: Mapping[str, Estimator]) -> dict[str, Classifier]:
    """Check that there are at least two named estimators, and wrap those that come from MLlib."""
    if len(estimators) < 2:
        raise ValueError("An ensemble needs at least two members.")
    return {
        name: e if isinstance(e, Classifier) else MLlibClassifier(e)
        for name, e in dict(estimators).items()
    }


def fit_members(
    members: Mapping[str, Classifier], examples: Examples
) -> dict[str, ClassifierModel]:
    """Fit all members concurrently on the same examples."""
    models = run_concurrently(
        examples.spark, [partial(member.learn, examples) for member in members.values()]
    )
    return dict(zip(members, models, strict=True))


def add_member_probabilities(
    df: DataFrame, members: Mapping[str, ClassifierModel], output_col: str = "opinions"
) -> DataFrame:
    """Score the ``features`` column and add an array column with one probability array per member."""
    members_by_col = {
        f"_{output_col}_{index}": member
        for index, member in enumerate(members.values())
    }
    return (
        _apply_members(df, members_by_col)
        .withColumn(output_col, F.array(*members_by_col))
        .drop(*members_by_col)
    )


def add_joint_member_probabilities(
    df: DataFrame, ensembles: Mapping[str, Mapping[str, ClassifierModel]]
) -> DataFrame:
    """Add one :func:`add_member_probabilities` column per ensemble, named after its key.

    The ensembles must be trained on different labels of the same examples. A row's nearest neighbours do not depend
    on the label, so all k-NN members share one search.
    """
    ensemble_cols = {
        output_col: {
            f"_{output_col}_{index}": member
            for index, member in enumerate(members.values())
        }
        for output_col, members in ensembles.items()
    }
    pending = {
        column: member
        for members in ensemble_cols.values()
        for column, member in members.items()
    }
    if (
        len(
            knn_cols := [
                column
                for column, member in pending.items()
                if isinstance(member, KnnModel)
            ]
        )
        > 1
    ):
        df = add_joint_probabilities(
            df, {column: pending.pop(column) for column in knn_cols}
        )
    df = _apply_members(df, pending).withColumns(
        {output_col: F.array(*cols) for output_col, cols in ensemble_cols.items()}
    )
    return df.drop(*(column for cols in ensemble_cols.values() for column in cols))


def _apply_members(df: DataFrame, members: Mapping[str, ClassifierModel]) -> DataFrame:
    for column, member in members.items():
        df = member.add_probabilities(df, column)
    return df


def _normalize_weights(
    voting: str, weights: Sequence[float] | None, members: int
) -> list[float]:
    if voting not in VOTING_MODES:
        raise ValueError(f"voting must be 'hard' or 'soft', not {voting!r}.")
    weights = [1.0] * members if weights is None else list(map(float, weights))
    if len(weights) != members:
        raise ValueError(
            f"Expected {members} weights, one per member, but got {len(weights)}."
        )
    if min(weights) < 0 or not 0 < sum(weights) < math.inf:
        raise ValueError("The weights must be finite, not negative and not all zero.")
    return [weight / sum(weights) for weight in weights]


class VotingClassifier(Classifier):
    """Ensemble that counts its members' predictions (``hard`` voting) or averages their probabilities (``soft``)."""

    def __init__(
        self,
        members: Mapping[str, Estimator],
        voting: str = "hard",
        weights: Sequence[float] | None = None,
    ):
        super().__init__()
        self.members = validate_members(members)
        self.voting = voting
        self.shares = _normalize_weights(voting, weights, len(self.members))

    def learn(self, examples: Examples) -> VotingModel:
        """Fit the ensemble. Members handle too few classes themselves, so this always returns a voting model."""
        return self._learn(examples)

    def _learn(self, examples: Examples) -> VotingModel:
        return VotingModel(
            fit_members(self.members, examples), self.voting, self.shares
        )


class VotingModel(ClassifierModel):
    """Fitted voting ensemble.

    Voting is a projection over the member probabilities, so several voting schemes can share one scoring pass.
    """

    def __init__(
        self,
        members: Mapping[str, ClassifierModel],
        voting: str,
        weights: Sequence[float] | None = None,
    ):
        super().__init__(next(iter(members.values())).classes)
        self.members, self.voting = dict(members), voting
        self.weights = None if weights is None else list(weights)
        self.shares = _normalize_weights(voting, weights, len(members))

    @property
    def gives_probabilities(self) -> bool:
        return self.voting == "soft"

    def with_vote(
        self, voting: str, weights: Sequence[float] | None = None
    ) -> VotingModel:
        """Return a model with the same fitted members and the given voting mode and weights."""
        return self._copyValues(VotingModel(self.members, voting, weights))

    def for_bare_texts(self, text_width: int) -> VotingModel:
        members = {
            name: member.for_bare_texts(text_width)
            for name, member in self.members.items()
        }
        return VotingModel(members, self.voting, self.weights)

    def probability(self, member_probs_col: str = "opinions") -> Column:
        """Return the weighted mean of the member probabilities added by :func:`add_member_probabilities`."""
        if not self.gives_probabilities:
            raise AttributeError(
                "A hard vote gives no probabilities; use voting='soft'."
            )
        return self._weighted_means(member_probs_col, "{opinion}[{index}]")

    def prediction(self, member_probs_col: str = "opinions") -> Column:
        """Return the predicted class, breaking ties in favour of the first class."""
        if self.gives_probabilities:
            return predict_class(self.classes, self.probability(member_probs_col))
        vote_shares = self._weighted_means(
            member_probs_col,
            "int(array_position({opinion}, array_max({opinion})) - 1 = {index})",
        )
        return predict_class(self.classes, F.transform(vote_shares, comparable))

    def add_probabilities(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        probability = self.probability(output_col)
        return add_member_probabilities(df, self.members, output_col).withColumn(
            output_col, probability
        )

    def scorer(self, spark: SparkSession) -> Scorer | None:
        scorers = [member.scorer(spark) for member in self.members.values()]
        weights = self.shares

        def average_probabilities(
            columns: np.ndarray, values: np.ndarray
        ) -> np.ndarray:
            weighted_probs = (
                weight * score(columns, values)
                for weight, score in zip(weights, scorers, strict=True)
            )
            return np.fmin(sum(weighted_probs), 1)

        return (
            average_probabilities if self.gives_probabilities and all(scorers) else None
        )

    def member_predictions(self, dataset: DataFrame) -> DataFrame:
        """Return one row per input row and member, with the member's name as ``model`` and its ``prediction``."""
        packed_df = dataset.select(
            F.struct("*").alias("_input"),
            F.col(self.getFeaturesCol()).alias("features"),
        )
        probs_by_member = F.map_from_arrays(F.lit(list(self.members)), "opinions")
        return (
            add_member_probabilities(packed_df, self.members)
            .select("_input", F.explode(probs_by_member).alias("model", "opinion"))
            .select(
                "_input.*",
                "model",
                predict_class(self.classes, F.col("opinion")).alias("prediction"),
            )
        )

    def member_accuracies(self, dataset: DataFrame) -> dict[str, float]:
        """Return each member's accuracy on the labelled rows."""
        is_correct = (
            F.col("prediction") == F.col(self.getLabelCol()).cast("string")
        ).cast("int")
        accuracies = dict(
            self.member_predictions(dataset)
            .groupBy("model")
            .agg(F.avg(is_correct))
            .collect()
        )
        return {name: accuracies.get(name) or 0.0 for name in self.members}

    def _weighted_means(self, member_probs_col: str, score_template: str) -> Column:
        """Return the weighted mean of ``score_template`` across members for each class.

        The expression is built as a SQL string so that its hundreds of terms reach the JVM in one call.
        """
        totals = [
            " + ".join(
                f"{weight!r}D * "
                + score_template.format(
                    opinion=f"`{member_probs_col}`[{member_idx}]", index=class_idx
                )
                for member_idx, weight in enumerate(self.shares)
            )
            for class_idx in range(len(self.classes))
        ]
        return F.expr(
            f"array({', '.join(f'least({total}, 1D)' for total in totals)})"
        ).cast("array<double>")

    def _decide(
        self, df: DataFrame, prediction_col: str, probability_col: str
    ) -> DataFrame:
        if self.gives_probabilities:
            return super()._decide(df, prediction_col, probability_col)
        return add_member_probabilities(df, self.members, prediction_col).withColumn(
            prediction_col, self.prediction(prediction_col)
        )

    def _save_parts(self, spark: SparkSession, path: str) -> dict[str, Any]:
        return {
            "members": save_members(spark, path, self.members),
            "voting": self.voting,
            "weights": self.weights,
        }

    @classmethod
    def _load_parts(
        cls, spark: SparkSession, path: str, state: dict[str, Any]
    ) -> VotingModel:
        return cls(
            load_members(spark, path, state["members"]),
            state["voting"],
            state["weights"],
        )
