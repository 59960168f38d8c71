"""The encoder, fitted on the ticket store, that converts tickets or text-only messages into feature vectors."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.functions.ballots import class_at, class_index
from desktriage.functions.vectors import literal_array
from desktriage.layout import NUMERIC_FEATURES
from desktriage.operators.cleaning import clean_fields, process_text
from desktriage.operators.encoders import CategoryLevels, ScalerStats, Vocabulary
from desktriage.operators.lemmas import Lemmatizer
from desktriage.runtime import create_local_df
from desktriage.sources import files


def feature_blocks(
    vocabulary: Vocabulary, categories: CategoryLevels
) -> dict[str, list[str]]:
    """Return the feature names of each block, in vector order."""
    return {
        "text": vocabulary.terms,
        "numeric": list(NUMERIC_FEATURES),
        "one_hot": categories.indicator_names,
    }


def build_feature_catalog(
    spark: SparkSession, blocks: dict[str, list[str]]
) -> DataFrame:
    """Build a catalog with one row per feature vector index."""
    entries = [
        (block, name, len(names)) for block, names in blocks.items() for name in names
    ]
    rows = [(index, *entry, len(entries)) for index, entry in enumerate(entries)]
    return create_local_df(
        spark,
        rows,
        "feature_index int, block string, feature string, block_size int, n_features int",
    )


@dataclass(frozen=True)
class TicketEncoder:
    """Assembles feature vectors from three blocks: TF-IDF weights, scaled numeric features and one-hot indicators.

    The last two blocks form the dense features, which are the candidates for feature selection.
    """

    lemmatizer: Lemmatizer
    vocabulary: Vocabulary
    medians: dict[str, float | None]
    scaling: ScalerStats
    categories: CategoryLevels
    labels: CategoryLevels

    @property
    def dense_names(self) -> list[str]:
        """The names of the dense features, which follow the text block."""
        return [*self.scaling.means, *self.categories.indicator_names]

    @property
    def text_width(self) -> int:
        """The number of features in the text block."""
        return len(self.vocabulary.terms)

    @property
    def width(self) -> int:
        """The total number of features."""
        return self.text_width + len(self.dense_names)

    def dense_values(self) -> Column:
        """Return a cleaned ticket's dense features as an array column."""
        return F.concat(self.scaling.scores(), self.categories.indicators())

    def encode_cleaned(self, tickets_df: DataFrame) -> DataFrame:
        """Add ``features`` to already cleaned tickets."""
        dense_vector = array_to_vector(self.dense_values())
        # Set the vector size in the metadata so VectorAssembler does not run a job to infer it.
        with_dense_df = tickets_df.select(
            "*",
            dense_vector.alias(
                "_dense", metadata={"ml_attr": {"num_attrs": len(self.dense_names)}}
            ),
        )
        input_cols = ["tfidf", "_dense"] if self.text_width else ["_dense"]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(self.vocabulary.transform(with_dense_df))
        return assembled_df.select(
            *tickets_df.columns, self._features(F.col("features"))
        )

    def encode_records(self, records_df: DataFrame) -> DataFrame:
        """Clean raw rows of the joined ticket table with the fitted state, and add ``features``."""
        return self.encode_cleaned(
            clean_fields(process_text(records_df, self.lemmatizer), self.medians)
        )

    def encode_texts(
        self, messages_df: DataFrame, text_col: str = "ticket_text"
    ) -> DataFrame:
        """Add ``features`` to text-only messages: TF-IDF weights, with all other features set to 0."""
        tfidf_df = self.vocabulary.transform(
            self.lemmatizer.transform(messages_df, text_col, "_text"),
            "_text",
            self.width,
        )
        return tfidf_df.select(*messages_df.columns, self._features(F.col("tfidf")))

    def entries(self, encoded_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Explode ``features`` into ``feature_index, value`` rows, keeping zeros only for numeric features."""
        numeric_indices = range(
            self.text_width, self.text_width + len(self.scaling.means)
        )
        vector = F.unwrap_udt("features")
        stored_indices = F.coalesce(
            vector["indices"], literal_array(range(self.width), "int")
        )
        indices = F.array_union(stored_indices, literal_array(numeric_indices, "int"))
        pairs = F.arrays_zip(indices, vector["values"])
        exploded_df = encoded_df.select(
            *keep_cols, F.inline(pairs).alias("feature_index", "value")
        )
        is_numeric = F.col("feature_index").between(
            numeric_indices.start, numeric_indices.stop - 1
        )
        return exploded_df.withColumn("value", F.zeroifnull("value")).where(
            is_numeric | (F.col("value") != 0)
        )

    def label_code(self, label_col: str) -> Column:
        """Encode the values of ``label_col`` as zero-based codes."""
        return class_index(self.labels.values[label_col], F.col(label_col))

    def label_of(self, label_col: str, code: Column) -> Column:
        """Decode ``code`` to the original value of ``label_col``."""
        return class_at(self.labels.values[label_col], code)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state to a new directory."""
        replacements = self.lemmatizer.replacements
        if isinstance(replacements, DataFrame):
            replacements.write.parquet(f"{path}/replacements.parquet")
            replacements = None
        state = {
            "replacements": replacements,
            "vocabulary": asdict(self.vocabulary),
            "medians": self.medians,
            "scaling": asdict(self.scaling),
            "categories": self.categories.values,
            "labels": self.labels.values,
        }
        files.write_json(spark, f"{path}/encoder.json", state)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TicketEncoder:
        """Load an encoder written by :meth:`save`."""
        state = files.read_json(spark, f"{path}/encoder.json")
        replacements = state["replacements"]
        return cls(
            Lemmatizer(
                spark.read.parquet(f"{path}/replacements.parquet")
                if replacements is None
                else replacements
            ),
            Vocabulary(**state["vocabulary"]),
            state["medians"],
            ScalerStats(**state["scaling"]),
            CategoryLevels(state["categories"]),
            CategoryLevels(state["labels"]),
        )

    def _features(self, vector: Column) -> Column:
        return vector.alias("features", metadata={"ml_attr": {"num_attrs": self.width}})
