"""Base classes shared by all classifiers: training input, output columns and model persistence."""

from __future__ import annotations

import uuid
from abc import abstractmethod
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import partial
from threading import Lock
from typing import Any, ClassVar

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.functions.ballots import class_index, predict_class
from desktriage.functions.vectors import literal_array
from desktriage.runtime import collect_bounded, run_concurrently
from desktriage.sources import files

MAX_CLASSES = 1_000
# Shared by all estimators so that they request the same partitioning on large datasets.
MAX_ROWS_PER_TASK = 200_000

# pyspark.ml reads a saved stage's class from this path, so using it lets these models be saved in a PipelineModel.
_METADATA_PATH = "metadata/part-00000"

# Maps column indices, and the values in those columns of otherwise zero vectors, to each vector's class probabilities.
Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]


class _SharedCopies:
    """Reference-counted cache of a DataFrame by partition count. Each copy is unpersisted after its last reader."""

    def __init__(self) -> None:
        self.lock = Lock()
        self.copies = {}
        self.readers = Counter()

    @contextmanager
    def read(
        self, n_partitions: int, repartition: Callable[[int], DataFrame]
    ) -> Iterator[DataFrame]:
        with self.lock:
            if not self.readers[n_partitions]:
                # Identical plans share a cache entry. The unique tag stops another fit from unpersisting this copy.
                self.copies[n_partitions] = (
                    repartition(n_partitions)
                    .withColumn("_owner", F.lit(uuid.uuid4().hex))
                    .persist()
                )
            self.readers[n_partitions] += 1
        try:
            yield self.copies[n_partitions].drop("_owner")
        finally:
            with self.lock:
                self.readers[n_partitions] -= 1
                if not self.readers[n_partitions]:
                    self.copies.pop(n_partitions).unpersist()


@dataclass(frozen=True)
class Examples:
    """Training rows ``id, label, features``, with the summary statistics that every estimator needs."""

    rows: DataFrame
    classes: list[str]
    count: int
    width: int
    _copies: _SharedCopies = field(
        default_factory=_SharedCopies, init=False, repr=False, compare=False
    )
    _known: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(cls, df: DataFrame) -> Examples:
        """Compute the summary statistics in one pass. Classes are sorted by code point, which also breaks ties."""
        vector = F.unwrap_udt("features")
        stats_df = df.groupBy("label").agg(
            F.count("*"), F.max(F.coalesce(vector["size"], F.size(vector["values"])))
        )
        class_stats = sorted(collect_bounded(stats_df, MAX_CLASSES, "classes"))
        classes, counts, widths = (
            zip(*class_stats, strict=True) if class_stats else ((), (), (0,))
        )
        return cls(df, list(classes), sum(counts), max(widths))

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the training DataFrame."""
        return self.rows.sparkSession

    def cached(self, n_partitions: int) -> AbstractContextManager[DataFrame]:
        """Cache ``class, features`` for repeated passes. Concurrent fits with equal partition counts share a copy."""
        return self._copies.read(n_partitions, self._laid_out)

    def once(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        """Memoize a small statistic under ``key``, so that it is computed once and shared by all estimators."""
        with self._lock:
            if key not in self._known:
                self._known[key] = compute()
            return self._known[key]

    def learning_columns(self) -> list[Column]:
        """Return ``class`` and ``features`` with ML metadata, so that MLlib need not scan the data for their sizes."""
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(self.classes)}}
        label_index = (
            class_index(self.classes, F.col("label"))
            .cast("double")
            .alias("class", metadata=label_metadata)
        )
        return [
            label_index,
            F.col("features").alias(
                "features", metadata={"ml_attr": {"num_attrs": self.width}}
            ),
        ]

    def _laid_out(self, n_partitions: int) -> DataFrame:
        """Repartition and sort by id, so that a fit does not depend on the input row order."""
        return (
            self.rows.repartition(n_partitions, "id")
            .sortWithinPartitions("id")
            .select(*self.learning_columns())
        )


class _Columns(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol):
    idCol = Param(
        Params._dummy(),
        "idCol",
        "unique key of the training rows.",
        TypeConverters.toString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(idCol="id")

    def setParams(self, **columns: str):
        """Set ``idCol``, ``labelCol``, ``featuresCol``, ``predictionCol`` or ``probabilityCol``."""
        return self._set(**columns)


class Classifier(Estimator, _Columns):
    """Base estimator that predicts a string label from a feature vector. Unlabelled rows are ignored."""

    # Whether :meth:`score_across_folds` can hold out a fold without refitting.
    skips_folds = False

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        train_df = dataset.select(
            F.col(self.getOrDefault(self.idCol)).alias("id"),
            F.col(self.getLabelCol()).cast("string").alias("label"),
            F.col(self.getFeaturesCol()).alias("features"),
        )
        return self._copyValues(
            self.learn(Examples.of(train_df.dropna(subset="label")))
        )

    def learn(self, examples: Examples) -> ClassifierModel:
        """Fit on examples with precomputed statistics, which ensembles compute once for all their members."""
        return (
            self._learn(examples)
            if len(examples.classes) > 1
            else ConstantModel(examples.classes)
        )

    def score_across_folds(self, examples: Examples) -> DataFrame:
        """Return out-of-fold ``id, probability`` for examples that have a ``fold`` column."""
        raise NotImplementedError(
            f"{type(self).__name__} has to be fitted anew without each fold."
        )

    @abstractmethod
    def _learn(self, examples: Examples) -> ClassifierModel:
        """Fit on examples with at least two classes."""


class ClassifierModel(Model, _Columns, MLWritable):
    """Base model. ``transform`` adds a ``probability`` array in :attr:`classes` order and the top ``prediction``."""

    kinds: ClassVar[dict[str, type[ClassifierModel]]] = {}

    def __init_subclass__(cls, **kwargs: Any) -> None:
        super().__init_subclass__(**kwargs)
        ClassifierModel.kinds[f"{cls.__module__}.{cls.__name__}"] = cls

    def __init__(self, classes: Sequence[str]):
        super().__init__()
        self.classes = list(classes)

    @property
    def gives_probabilities(self) -> bool:
        """Whether the model supports :meth:`add_probabilities`."""
        return True

    @abstractmethod
    def add_probabilities(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add an array of class probabilities computed from the ``features`` column."""

    def for_bare_texts(self, text_width: int) -> ClassifierModel:
        """Return an equivalent model, optimized if possible for vectors holding only a TF-IDF block of this width."""
        return self

    def scorer(self, spark: SparkSession) -> Scorer | None:
        """Return a scoring function for tasks that build their own vectors, or None if scoring requires Spark."""
        return None

    def _decide(
        self, df: DataFrame, prediction_col: str, probability_col: str
    ) -> DataFrame:
        scored_df = self.add_probabilities(df, probability_col)
        return scored_df.withColumn(
            prediction_col, predict_class(self.classes, F.col(probability_col))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Nest the input columns in a struct so that they cannot collide with the model's intermediate columns.
        nested_df = dataset.select(
            F.struct("*").alias("_input"),
            F.col(self.getFeaturesCol()).alias("features"),
        )
        predictions_df = self._decide(
            nested_df, self.getPredictionCol(), self.getProbabilityCol()
        )
        return predictions_df.select(
            "_input.*", *predictions_df.drop("_input", "features").columns
        )

    @abstractmethod
    def _save_parts(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Write large artifacts under ``folder`` and return the remaining state, which must be JSON-serializable."""

    @classmethod
    @abstractmethod
    def _load_parts(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> ClassifierModel:
        """Rebuild a model from ``folder`` and the state returned by :meth:`_save_parts`, plus ``classes``."""

    def write(self) -> MLWriter:
        """Return the writer used by ``save``."""
        return _ModelWriter(self)

    @classmethod
    def load(cls, path: str) -> ClassifierModel:
        """Load a model written by ``save``."""
        return load_model(SparkSession.active(), path)


class _ModelWriter(MLWriter):
    def __init__(self, model: ClassifierModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model, spark = self.model, self.sparkSession
        metadata = {
            "class": f"{type(model).__module__}.{type(model).__name__}",
            "paramMap": {
                param.name: value for param, value in model.extractParamMap().items()
            },
            "state": {"classes": model.classes, **model._save_parts(spark, path)},
        }
        files.write_json(spark, f"{path}/{_METADATA_PATH}", metadata)


def load_model(spark: SparkSession, folder: str) -> ClassifierModel:
    """Load a saved model of any :class:`ClassifierModel` subclass."""
    metadata = files.read_json(spark, f"{folder}/{_METADATA_PATH}")
    model = ClassifierModel.kinds[metadata["class"]]._load_parts(
        spark, folder, metadata["state"]
    )
    return model.setParams(**metadata["paramMap"])


def save_members(
    spark: SparkSession, folder: str, members: Mapping[str, ClassifierModel]
) -> list[str]:
    """Save the members of an ensemble concurrently and return their names."""
    run_concurrently(
        spark,
        [
            partial(model.save, f"{folder}/members/{i}")
            for i, model in enumerate(members.values())
        ],
    )
    return list(members)


def load_members(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, ClassifierModel]:
    """Load the ensemble members written by :func:`save_members`."""
    models = run_concurrently(
        spark,
        [
            partial(load_model, spark, f"{folder}/members/{i}")
            for i in range(len(names))
        ],
    )
    return dict(zip(names, models, strict=True))


class ConstantModel(ClassifierModel):
    """Fallback model for training data that is empty or has a single class."""

    def add_probabilities(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        return df.withColumn(
            output_col, literal_array([1.0] * len(self.classes), "double")
        )

    def _save_parts(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        return {}

    @classmethod
    def _load_parts(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> ConstantModel:
        return cls(state["classes"])
