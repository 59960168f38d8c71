"""Fitted encoders for text, numeric and categorical features.

Each is fitted with aggregations bounded by the model size and applied as a projection. MLlib's estimators are not
used for fitting because they rank terms, smooth frequencies, compute standard deviations and drop levels differently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.functions.vectors import literal_array
from desktriage.runtime import collect_bounded, create_local_df

MAX_DOCUMENT_SHARE = Fraction(95, 100)
MAX_CATEGORY_LEVELS = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """Alphabetically sorted TF-IDF terms and their counts, fitted on a corpus of ``documents`` lemmatized texts."""

    documents: int
    terms: list[str]
    doc_counts: list[int]
    total_counts: list[int]

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        n_docs: int,
        column: str = "lemma_text",
        max_terms: int = 500,
        min_doc_count: int = 2,
        max_doc_fraction: Fraction = MAX_DOCUMENT_SHARE,
    ) -> Vocabulary:
        """Select the most frequent terms of two or more letters within the document frequency bounds."""
        words = corpus.select(F.sort_array(F.split(column, " ")).alias("words"))
        occurrences = words.select(
            "words", F.posexplode_outer("words").alias("place", "term")
        )
        # The array is sorted, so a term that differs from its predecessor is its first occurrence in the document.
        is_first = ~F.get("words", F.col("place") - 1).eqNullSafe(F.col("term"))
        top_terms = (
            occurrences.where(F.length("term") >= 2)
            .groupBy("term")
            .agg(
                F.count_if(is_first).alias("doc_count"),
                F.count("*").alias("total_count"),
            )
            .where(
                F.col("doc_count").between(
                    min_doc_count, math.floor(max_doc_fraction * n_docs)
                )
            )
            .orderBy(F.desc("total_count"), "term")
            .limit(max_terms)
        )
        rows = sorted(top_terms.collect())
        return cls(
            n_docs,
            [r.term for r in rows],
            [r.doc_count for r in rows],
            [r.total_count for r in rows],
        )

    @property
    def idf(self) -> list[float]:
        """The smoothed inverse document frequency of each term, which is never below 1."""
        return [
            math.log((1 + self.documents) / (1 + count)) + 1
            for count in self.doc_counts
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame with one row per term."""
        rows = zip(
            self.terms,
            range(len(self.terms)),
            self.doc_counts,
            self.total_counts,
            self.idf,
            strict=True,
        )
        return create_local_df(
            spark,
            rows,
            "term string, term_index int, doc_count long, total_count long, idf double",
        )

    def term_at(self, index: Column) -> Column:
        """Look up a term by its vocabulary index."""
        return F.get(literal_array(self.terms, "string"), index)

    def transform(
        self, df: DataFrame, column: str = "lemma_text", width: int = 1
    ) -> DataFrame:
        """Add the sparse vectors ``term_counts`` and ``tfidf``; the latter has unit L2 norm unless it is all zero.

        Vectors with fewer than ``width`` dimensions are right-padded with zeros.
        """
        # Lemmas contain only letters, so the numeric padding terms can never match a token.
        padding = [str(index) for index in range(len(self.terms), width)]
        tf_df = CountVectorizerModel.from_vocabulary(
            self.terms + padding, "_words", "term_counts"
        ).transform(df.withColumn("_words", F.split(column, " ")))
        idf = Vectors.dense(self.idf + [0.0] * len(padding))
        tfidf_df = ElementwiseProduct(
            scalingVec=idf, inputCol="term_counts", outputCol="_weighted"
        ).transform(tf_df)
        return (
            Normalizer(inputCol="_weighted", outputCol="tfidf")
            .transform(tfidf_df)
            .drop("_words", "_weighted")
        )


@dataclass(frozen=True)
class ScalerStats:
    """Mean and population standard deviation per numeric column. An all-null column has no mean and scales to 0."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> ScalerStats:
        """Compute statistics for all columns in one pass, ignoring nulls."""
        values = df.select(
            F.posexplode(F.array(*columns).cast("array<double>")).alias(
                "index", "value"
            )
        )
        stats = values.groupBy("index").agg(
            F.min("value"), F.max("value"), F.avg("value"), F.stddev_pop("value")
        )
        means = dict.fromkeys(columns)
        stddevs = dict.fromkeys(columns, 0.0)
        for index, min_value, max_value, mean, stddev in stats.collect():
            # Merging partial aggregates gives a constant column a tiny but nonzero standard deviation.
            name = columns[index]
            means[name], stddevs[name] = (
                (min_value, 0.0) if min_value == max_value else (mean, stddev)
            )
        return cls(means, stddevs)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        rows = [
            (name, mean, self.deviations[name]) for name, mean in self.means.items()
        ]
        return create_local_df(
            spark, rows, "feature string, mean double, deviation double"
        )

    def scores(self) -> Column:
        """Return an array of per-column z-scores. A standard deviation of 0 is treated as 1, and nulls scale to 0."""
        # One expression per column would make the cleaning stage's generated method too large to compile.
        centered = F.zip_with(
            F.array(*self.means),
            literal_array(self.means.values(), "double"),
            lambda x, m: x - m,
        )
        divisors = literal_array(
            [self.deviations[name] or 1.0 for name in self.means], "double"
        )
        return F.zip_with(
            centered, divisors, lambda x, divisor: F.coalesce(x / divisor, F.lit(0.0))
        )


@dataclass(frozen=True)
class CategoryLevels:
    """The distinct values of categorical columns, in code-point order."""

    values: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_levels: int = MAX_CATEGORY_LEVELS,
    ) -> CategoryLevels:
        """Collect the distinct values of all columns in one pass, ignoring nulls."""
        distinct_df = df.unpivot([], list(columns), "name", "value").dropna().distinct()
        pairs = sorted(
            collect_bounded(
                distinct_df, max_levels, f"distinct values of {', '.join(columns)}"
            )
        )
        return cls(
            {
                column: [value for name, value in pairs if name == column]
                for column in columns
            }
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per column and value, with the value's zero-based ``code``."""
        rows = [
            (name, value, code)
            for name, values in self.values.items()
            for code, value in enumerate(values)
        ]
        return create_local_df(
            spark, rows, "column_name string, value string, code int"
        )

    def only(self, columns: Sequence[str]) -> CategoryLevels:
        """Return the levels for a subset of the columns."""
        return CategoryLevels({name: self.values[name] for name in columns})

    @property
    def indicator_names(self) -> list[str]:
        """The one-hot feature names, with the first level of each column dropped."""
        return [
            f"{name}_{level}"
            for name, levels in self.values.items()
            for level in levels[1:]
        ]

    def indicators(self) -> Column:
        """Return a one-hot array aligned with :attr:`indicator_names`. First and unseen levels encode as all zeros."""
        encoded_cols = [
            F.zip_with(
                literal_array(levels[1:], "string"),
                F.array_repeat(name, len(levels[1:])),
                F.equal_null,
            )
            for name, levels in self.values.items()
        ]
        return F.concat(*encoded_cols).cast("array<double>")


def explode_feature_values(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Explode the ``values`` array into rows of ``feature``, zero-based ``position`` and ``value``."""
    other_cols = df.drop("values").columns
    long_df = df.select(
        *other_cols, F.posexplode_outer("values").alias("position", "value")
    ).dropna(subset="position")
    feature = F.get(literal_array(feature_names, "string"), "position")
    return long_df.select(*other_cols, feature.alias("feature"), "position", "value")
