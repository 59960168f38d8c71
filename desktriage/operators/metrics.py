"""Multi-model evaluation metrics. Only the confusion matrix scans predictions; later steps scale with class count."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.functions.numbers import comparable
from desktriage.functions.vectors import literal_array
from desktriage.runtime import create_local_df

CLASS_METRICS = ("precision", "recall", "f1")
LEADERBOARD_METRICS = (
    "accuracy",
    "macro_f1",
    "weighted_f1",
    "macro_precision",
    "macro_recall",
)


def confusion_matrix(
    predictions: DataFrame, models: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Count rows by ``model, actual, predicted`` as ``n``, filling missing combinations with zero."""
    zero_counts = (
        create_local_df(
            predictions.sparkSession,
            [(model, 0) for model in models],
            "model string, n long",
        )
        .withColumn("actual", F.explode(literal_array(classes, "string")))
        .withColumn("predicted", F.explode(literal_array(classes, "string")))
    )
    counts_df = predictions.select(
        "model", "actual", "predicted", F.lit(1).alias("n")
    ).unionByName(zero_counts)
    return counts_df.groupBy("model", "actual", "predicted").agg(F.sum("n").alias("n"))


def class_report(confusion_df: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per ``model`` and ``label``, along with each model's ``accuracy``.

    Rows of ``kind`` 'class' are followed by their 'macro' and support-'weighted' averages. 0/0 evaluates to 0.
    """
    n, zero = F.col("n"), F.lit(0).cast("long")
    true_positives = F.when(F.col("actual") == F.col("predicted"), n).otherwise(zero)
    label_counts = F.array(
        F.struct(
            F.col("actual").alias("label"),
            n.alias("support"),
            zero.alias("given"),
            true_positives.alias("hits"),
        ),
        F.struct(
            F.col("predicted").alias("label"),
            zero.alias("support"),
            n.alias("given"),
            zero.alias("hits"),
        ),
    )
    per_class_df = (
        confusion_df.select("model", F.inline(label_counts))
        .groupBy("model", "label")
        .agg(
            _safe_divide(F.sum("hits"), F.sum("given")).alias("precision"),
            _safe_divide(F.sum("hits"), F.sum("support")).alias("recall"),
            _safe_divide(2 * F.sum("hits"), F.sum("given") + F.sum("support")).alias(
                "f1"
            ),
            F.sum("support").alias("support"),
            F.sum("hits").alias("hits"),
        )
    )

    def build_summary_row(kind: str, average_fn: Callable[[Column], Column]) -> Column:
        metrics = [average_fn(F.col(name)).alias(name) for name in CLASS_METRICS] + [
            F.sum("support").alias("support")
        ]
        return F.struct(
            F.lit(kind).alias("kind"), F.lit("all").alias("label"), *metrics
        )

    report_rows = F.concat(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.lit("class").alias("kind"), "label", *CLASS_METRICS, "support"
                )
            )
        ),
        F.array(
            build_summary_row("macro", F.avg),
            build_summary_row(
                "weighted",
                lambda x: _safe_divide(F.sum(x * F.col("support")), F.sum("support")),
            ),
        ),
    )
    return (
        per_class_df.groupBy("model")
        .agg(
            report_rows.alias("lines"),
            _safe_divide(F.sum("hits"), F.sum("support")).alias("accuracy"),
        )
        .select("model", F.inline("lines"), "accuracy")
    )


def leaderboard(report: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Return five metrics per model, with best-model flags and accuracy gain over the baseline in percentage points."""

    def get_metric(kind: str, metric: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(metric)))

    per_model_df = report.groupBy("model").agg(
        get_metric("macro", "support").alias("n_cases"),
        F.max("accuracy").alias("accuracy"),
        *[get_metric(*name.split("_")).alias(name) for name in LEADERBOARD_METRICS[1:]],
    )
    summary_df = per_model_df.agg(
        F.collect_list(F.struct("*")).alias("models"),
        F.max(F.when(F.col("model") == baseline, F.col("accuracy"))).alias(
            "baseline_accuracy"
        ),
        F.struct(
            *[
                F.max(comparable(F.col(name))).alias(name)
                for name in LEADERBOARD_METRICS
            ]
        ).alias("top"),
    )
    return summary_df.select(F.inline("models"), "baseline_accuracy", "top").select(
        *per_model_df.columns,
        (100 * (F.col("accuracy") - F.col("baseline_accuracy"))).alias("gain_points"),
        *[
            (comparable(F.col(name)) == F.col("top")[name]).alias(f"best_{name}")
            for name in LEADERBOARD_METRICS
        ],
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
