"""Ensemble voting over logged scores, which have one row per case and model with a probability for each class.

Each vote is a sum per case, so it is partially aggregated before the shuffle and works in both batch and streaming.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.functions.ballots import (
    class_at,
    class_index,
    array_argmax,
    predict_class,
)
from desktriage.functions.numbers import comparable
from desktriage.layout import BASELINE_MODEL, DEPARTMENTS, ENSEMBLE_STRATEGIES
from desktriage.operators.dedup import drop_duplicate_rows
from desktriage.runtime import broadcast_if_small


def filter_valid_scores(
    scores_df: DataFrame, classes: Sequence[str] = DEPARTMENTS
) -> DataFrame:
    """Keep scores with exactly one probability in [0, 1] per class, and deduplicate them.

    Returns ``p_<class>``, ``predicted`` and ``confidence`` for each case and model.
    """
    is_valid = (F.size("probabilities") == len(classes)) & F.forall(
        "probabilities", lambda p: p.between(0, 1)
    )
    probability_cols = [
        F.get("probabilities", index).alias(f"p_{name}")
        for index, name in enumerate(classes)
    ]
    deduplicated_df = drop_duplicate_rows(
        scores_df.where(is_valid).select("case_id", "model", *probability_cols),
        "case_id",
        "model",
    )
    probabilities = F.array(*[f"p_{name}" for name in classes])
    return deduplicated_df.withColumns(
        {
            "predicted": predict_class(classes, probabilities),
            "confidence": F.array_max(probabilities),
        }
    )


def with_actual_labels(
    df: DataFrame,
    labels_df: DataFrame,
    how: str = "inner",
    classes: Sequence[str] = DEPARTMENTS,
) -> DataFrame:
    """Add ``actual``, the ground-truth department of each case. Labels not in ``classes`` are ignored."""
    valid_labels_df = labels_df.where(F.col("department").isin(*classes))
    return df.join(
        valid_labels_df.select("case_id", F.col("department").alias("actual")),
        "case_id",
        how,
    )


def member_accuracy(labeled_df: DataFrame) -> DataFrame:
    """Return the number of labeled cases, the number of correct predictions and the accuracy per ``model``."""
    n_cases = F.count("actual")
    n_correct = F.count_if(F.col("predicted") == F.col("actual"))
    return labeled_df.groupBy("model").agg(
        n_cases.alias("n_cases"),
        n_correct.alias("n_correct"),
        F.zeroifnull(F.try_divide(n_correct, n_cases)).alias("accuracy"),
    )


def weight_by_accuracy(scores_df: DataFrame, accuracy_df: DataFrame) -> DataFrame:
    """Add ``weight``, the accuracy of each score's model."""
    return scores_df.join(
        broadcast_if_small(
            accuracy_df.select("model", F.col("accuracy").alias("weight"))
        ),
        "model",
    )


def weight_by_model_name(
    scores_df: DataFrame, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Add ``weight`` by looking up each model in ``weights``, defaulting to 1."""
    overrides = [
        F.when(F.col("model") == model, float(weight))
        for model, weight in (weights or {}).items()
    ]
    return scores_df.withColumn("weight", F.coalesce(*overrides, F.lit(1.0)))


def hard_vote(
    weighted_df: DataFrame, classes: Sequence[str] = DEPARTMENTS
) -> DataFrame:
    """Predict each case's class by weighted plurality vote, with that class's ``votes`` and ``vote_share``."""
    return _decide(
        weighted_df, _hard_votes_per_class(classes, F.col("weight")), classes
    ).select(
        "case_id",
        "predicted",
        F.get("amounts", "winner").alias("votes"),
        (F.get("amounts", "winner") / F.col("total")).alias("vote_share"),
        "n_members",
    )


def soft_vote(
    weighted_df: DataFrame, classes: Sequence[str] = DEPARTMENTS
) -> DataFrame:
    """Return each case's weighted mean ``p_<class>``, with the most probable class and its ``confidence``."""
    return _decide(
        weighted_df, _soft_votes_per_class(classes, F.col("weight")), classes
    ).select(
        "case_id",
        "predicted",
        (F.get("amounts", "winner") / F.col("total")).alias("confidence"),
        "n_members",
        *[
            (F.get("amounts", index) / F.col("total")).alias(f"p_{name}")
            for index, name in enumerate(classes)
        ],
    )


def predict_by_strategy(
    weighted_df: DataFrame, classes: Sequence[str] = DEPARTMENTS
) -> DataFrame:
    """Compute ``labels`` per case in a single aggregation: each strategy's predicted class, or null."""
    baseline_index = F.when(
        F.col("model") == BASELINE_MODEL, class_index(classes, F.col("predicted"))
    )
    predictions_df = weighted_df.groupBy("case_id").agg(
        F.max(baseline_index).alias("baseline"),
        _argmax_class(_hard_votes_per_class(classes, F.lit(1.0)), F.count("*")).alias(
            "hard_voting"
        ),
        _argmax_class(_soft_votes_per_class(classes, F.lit(1.0)), F.count("*")).alias(
            "soft_voting"
        ),
        _argmax_class(
            _soft_votes_per_class(classes, F.col("weight")), F.sum("weight")
        ).alias("weighted_voting"),
    )
    return predictions_df.select(
        "case_id",
        F.array(
            *[class_at(classes, F.col(name)) for name in ENSEMBLE_STRATEGIES]
        ).alias("labels"),
    )


def rank_classes(
    votes_df: DataFrame, classes: Sequence[str] = DEPARTMENTS
) -> DataFrame:
    """Explode soft votes into one row per case and ``department``, with its ``probability`` and one-based ``rank``."""
    entries = [
        F.struct(
            (-comparable(p)).alias("lack"),
            F.lit(index).alias("index"),
            p.alias("probability"),
        )
        for index, p in enumerate(F.col(f"p_{name}") for name in classes)
    ]
    return votes_df.select(
        "case_id", F.posexplode(F.sort_array(F.array(*entries)))
    ).select(
        "case_id",
        class_at(classes, F.col("col.index")).alias("department"),
        "col.probability",
        (F.col("pos") + 1).alias("rank"),
    )


def _hard_votes_per_class(classes: Sequence[str], weight: Column) -> list[Column]:
    return [
        F.sum(F.when(F.col("predicted") == name, weight).otherwise(0.0))
        for name in classes
    ]


def _soft_votes_per_class(classes: Sequence[str], weight: Column) -> list[Column]:
    return [F.sum(weight * F.col(f"p_{name}")) for name in classes]


def _argmax_class(class_votes: Sequence[Column], total: Column) -> Column:
    """Return the index of the first class with the highest vote share, or null if ``total`` is 0."""
    return array_argmax(
        F.transform(
            F.array(*class_votes), lambda votes: comparable(F.try_divide(votes, total))
        )
    )


def _decide(
    weighted_df: DataFrame, class_votes: Sequence[Column], classes: Sequence[str]
) -> DataFrame:
    votes_df = weighted_df.groupBy("case_id").agg(
        F.array(*class_votes).alias("amounts"),
        F.sum("weight").alias("total"),
        _argmax_class(class_votes, F.sum("weight")).alias("winner"),
        F.count("*").cast("int").alias("n_members"),
    )
    return votes_df.where(F.col("total") > 0).withColumn(
        "predicted", class_at(classes, F.col("winner"))
    )
