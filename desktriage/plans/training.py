"""Jobs that train classifiers on the ticket store and score the validation set.

If ``target`` is given, a job publishes its encoder and model there for use by the routing and explanation jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.functions.ballots import class_at, predict_class
from desktriage.layout import BASELINE_MODEL, SEED
from desktriage.models import Classifier, StackingClassifier
from desktriage.models.base import Examples
from desktriage.models.stacking import out_of_fold_opinions
from desktriage.operators.approximate import (
    MAX_CELL_ROWS,
    DEFAULT_PROBES,
    ApproximateIndex,
)
from desktriage.operators.neighbors import NeighborIndex
from desktriage.plans.stages import TrainingSet, build_corpus, encode_corpus
from desktriage.plans.suite import (
    STACKED_MEMBERS,
    explode_class_probabilities,
    save_router,
    standard_members,
    train_suite,
    write_evaluation,
)
from desktriage.runtime import run_concurrently, ensure_min_parallelism
from desktriage.sources.releases import Release, publish


def _build_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    with publish(spark, None) as release:
        return encode_corpus(build_corpus(spark, data_dir), release)


def knn_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the exact ``k`` nearest training tickets for each validation ticket."""
    training = _build_training_set(spark, data_dir)
    return _explode_neighbors(
        NeighborIndex(training.train(), k, training.encoder.width).attach(
            training.validation()
        )
    )


def approx_knn_neighbors(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    probes: int = DEFAULT_PROBES,
    cell_rows: int = MAX_CELL_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Find the approximate ``k`` nearest training tickets for each validation ticket by probing its closest cells."""
    training = _build_training_set(spark, data_dir)
    index = ApproximateIndex(
        training.train(), k, training.encoder.width, cell_rows, seed, probes
    )
    return _explode_neighbors(index.attach(training.validation())).drop(
        "neighbor_department"
    )


def _explode_neighbors(neighbors_df: DataFrame) -> DataFrame:
    return (
        neighbors_df.select(
            F.col("id").alias("ticket_id"), F.posexplode_outer("neighbors")
        )
        .select(
            "ticket_id", F.col("pos") + 1, "col.id", "col.label", "col.squared_distance"
        )
        .toDF(
            "ticket_id",
            "rank",
            "neighbor_id",
            "neighbor_department",
            "squared_distance",
        )
    )


def _fit_and_score(
    release: Release, data_dir: str, classifier: Classifier
) -> tuple[DataFrame, list[str]]:
    """Fit a department model and save it along with its validation ``predictions``."""
    training = encode_corpus(build_corpus(release.spark, data_dir), release)
    model = classifier.fit(training.train())
    scored = model.transform(ensure_min_parallelism(training.validation())).drop(
        "features"
    )
    steps = [
        lambda: release.write("predictions", scored),
        lambda: save_router(release, training, model),
    ]
    return run_concurrently(release.spark, steps)[0], model.classes


def _classify_with_member(
    member: str, spark: SparkSession, data_dir: str, target: str | None
) -> DataFrame:
    with publish(spark, target) as release:
        return explode_class_probabilities(
            *_fit_and_score(release, data_dir, standard_members()[member])
        )


def knn_classify(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each validation ticket's department by plurality vote of its five nearest training tickets."""
    predictions = _classify_with_member("knn", spark, data_dir, target).where(
        F.col("candidate") == F.col("predicted")
    )
    return predictions.select(
        "ticket_id", "actual", "predicted", F.col("probability").alias("confidence")
    )


def decision_tree_classify(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a decision tree and return department probabilities for the validation set."""
    return _classify_with_member("decision_tree", spark, data_dir, target)


def random_forest_classify(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a 100-tree random forest and return department probabilities for the validation set."""
    return _classify_with_member("random_forest", spark, data_dir, target)


def logistic_regression_classify(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a multinomial logistic regression and return department probabilities for the validation set."""
    return _classify_with_member("logistic_regression", spark, data_dir, target)


def svm_classify(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train an RBF-kernel SVM and return department probabilities for the validation set."""
    return _classify_with_member("svm", spark, data_dir, target)


def baseline_knn_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train the k-NN baseline (k=5) from the raw tables and return its per-department classification report."""
    with publish(spark, target) as release:
        scored, classes = _fit_and_score(
            release, data_dir, standard_members()[BASELINE_MODEL]
        )
        report = write_evaluation(
            release, scored, {"baseline": F.col("prediction")}, classes, "department"
        )
    return report.drop("model").withColumnRenamed("label", "department")


def train_voting_suite(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train five classifiers and score the validation set with each, plus hard, soft and accuracy-weighted voting."""
    with publish(spark, target) as release:
        suite = train_suite(
            encode_corpus(build_corpus(spark, data_dir), release), release
        )
    ensemble = suite.vote
    probabilities = {
        name: F.get("opinions", index) for index, name in enumerate(ensemble.members)
    } | {
        "hard_voting": F.array_repeat(
            F.lit(None).cast("double"), len(ensemble.classes)
        ),
        "soft_voting": ensemble.with_vote("soft").probability(),
        "weighted_voting": ensemble.probability(),
    }
    model_scores = suite.validation.withColumn(
        "plurality", ensemble.with_vote("hard").prediction()
    ).select(
        "id",
        "label",
        "plurality",
        F.explode(
            F.map_from_arrays(
                F.lit(list(probabilities)), F.array(*probabilities.values())
            )
        ),
    )
    predictions = model_scores.withColumn(
        "prediction",
        F.coalesce(predict_class(ensemble.classes, F.col("value")), "plurality"),
    )
    return explode_class_probabilities(
        predictions.withColumnsRenamed({"key": "model", "value": "probability"}),
        ensemble.classes,
        "model",
    )


def priority_classify(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train the weighted voting ensemble and return priority probabilities for the validation set."""
    with publish(spark, target) as release:
        suite = train_suite(
            encode_corpus(build_corpus(spark, data_dir), release), release, "priority"
        )
    return suite.weighted_candidates()


def out_of_fold_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training ticket's out-of-fold class probabilities from the four stacking base models."""
    examples = Examples.of(_build_training_set(spark, data_dir).train())
    return (
        out_of_fold_opinions(standard_members(STACKED_MEMBERS), examples)
        .select(
            "id", "fold", "label", F.posexplode("opinions").alias("member", "opinion")
        )
        .select(
            "id",
            "fold",
            "label",
            "member",
            F.posexplode("opinion").alias("class", "probability"),
        )
        .select(
            F.col("id").alias("ticket_id"),
            class_at(STACKED_MEMBERS, F.col("member")).alias("model"),
            class_at(examples.classes, F.col("class")).alias("candidate"),
            "fold",
            F.col("label").alias("actual"),
            "probability",
        )
    )


def train_stacking_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a logistic regression meta-learner on four base models and return its validation set probabilities."""
    with publish(spark, target) as release:
        scored, classes = _fit_and_score(
            release, data_dir, StackingClassifier(standard_members(STACKED_MEMBERS))
        )
        write_evaluation(
            release, scored, {"stacking": F.col("prediction")}, classes, "department"
        )
    return explode_class_probabilities(scored, classes)
