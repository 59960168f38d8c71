"""Ensemble voting, agreement and evaluation jobs over the member scores logged for past cases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.functions.ballots import compute_agreement_metrics, count_votes
from desktriage.layout import DEPARTMENTS, ENSEMBLE_STRATEGIES
from desktriage.operators import metrics, votes
from desktriage.sources.tables import read_table

# Per-member weights for weighted hard voting. Unlisted members default to 1.
MEMBER_WEIGHTS = {
    "decision_tree": 0.8,
    "random_forest": 1.5,
    "logistic_regression": 1.2,
}


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return votes.filter_valid_scores(read_table(spark, data_dir, "member_scores"))


def _compute_member_accuracy(
    spark: SparkSession, data_dir: str, scores: DataFrame
) -> DataFrame:
    return votes.member_accuracy(
        votes.with_actual_labels(
            scores, read_table(spark, data_dir, "case_labels"), "left"
        )
    )


def _compute_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _scores(spark, data_dir)
    return votes.weight_by_accuracy(
        scores, _compute_member_accuracy(spark, data_dir, scores)
    )


def member_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each member's predicted label per case from its logged probabilities. Malformed scores are dropped."""
    return _scores(spark, data_dir).select(
        "case_id", "model", "predicted", "confidence"
    )


def member_accuracy_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's accuracy on the labeled cases and its normalized voting weight."""
    accuracy_df = _compute_member_accuracy(spark, data_dir, _scores(spark, data_dir))
    return accuracy_df.withColumn(
        "weight",
        F.try_divide("accuracy", accuracy_df.select(F.sum("accuracy")).scalar()),
    )


def vote_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each case's department by plurality vote of the members."""
    result = votes.hard_vote(votes.weight_by_model_name(_scores(spark, data_dir)))
    return result.select(
        "case_id", "predicted", F.col("votes").cast("int"), "n_members"
    )


def vote_hard_weighted(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = MEMBER_WEIGHTS
) -> DataFrame:
    """Predict each case's department by weighted plurality vote, using the given per-member weights."""
    return votes.hard_vote(
        votes.weight_by_model_name(_scores(spark, data_dir), weights)
    ).drop("votes")


def vote_soft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the department with the highest mean member probability for each case."""
    return votes.soft_vote(votes.weight_by_model_name(_scores(spark, data_dir)))


def vote_soft_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the department with the highest accuracy-weighted mean probability for each case."""
    return votes.soft_vote(_compute_weighted_scores(spark, data_dir))


def rank_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each case's departments by descending probability under weighted soft voting."""
    return votes.rank_classes(vote_soft_weighted(spark, data_dir))


def vote_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the four strategies predicted each department for each case."""
    predictions = votes.predict_by_strategy(_compute_weighted_scores(spark, data_dir))
    return predictions.select(
        "case_id", F.posexplode(count_votes(F.col("labels")))
    ).select(
        "case_id",
        F.col("col.label").alias("department"),
        "col.votes",
        (F.col("pos") + 1).alias("rank"),
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the cases on which the four strategies disagree, and report the majority label."""
    predictions = votes.predict_by_strategy(
        _compute_weighted_scores(spark, data_dir)
    ).withColumn("tally", count_votes(F.col("labels")))
    n_strategies = F.size(F.array_compact("labels"))
    return predictions.select(
        "case_id",
        n_strategies.alias("n_strategies"),
        *compute_agreement_metrics(F.col("tally")),
    )


def _confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = votes.predict_by_strategy(_compute_weighted_scores(spark, data_dir))
    labeled_df = votes.with_actual_labels(
        predictions, read_table(spark, data_dir, "case_labels")
    ).select(
        "actual",
        F.explode(F.map_from_arrays(F.lit(list(ENSEMBLE_STRATEGIES)), "labels")).alias(
            "model", "predicted"
        ),
    )
    return metrics.confusion_matrix(
        labeled_df.dropna(), ENSEMBLE_STRATEGIES, DEPARTMENTS
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's confusion matrix on the labeled cases."""
    return _confusion(spark, data_dir).withColumnRenamed("model", "strategy")


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each strategy's precision, recall and F1 by department, with macro and weighted averages."""
    report = metrics.class_report(_confusion(spark, data_dir)).drop("accuracy")
    return report.withColumnsRenamed({"model": "strategy", "label": "department"})


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strategies on five metrics, flag the best on each, and report the accuracy gain over the baseline."""
    return metrics.leaderboard(
        metrics.class_report(_confusion(spark, data_dir))
    ).withColumnRenamed("model", "strategy")
