"""Shared preprocessing stages that transform the raw ticket store into model input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.functions.text import fill_missing_text
from desktriage.layout import (
    CATEGORICAL_COLUMNS,
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_FEATURES,
    SEED,
    TEXT_STATISTIC_COLUMNS,
)
from desktriage.operators.cleaning import (
    LengthBounds,
    clean_fields,
    fit_medians,
    process_text,
    standardize_categories,
)
from desktriage.operators.dedup import keep_first
from desktriage.operators.encoders import CategoryLevels, ScalerStats, Vocabulary
from desktriage.operators.intake import (
    accepted_records,
    flatten_records,
    rejected_records,
)
from desktriage.operators.lemmas import Lemmatizer
from desktriage.operators.ranking import add_row_numbers
from desktriage.operators.splits import (
    sample_exactly,
    slice_from_fraction,
    stratified_split,
)
from desktriage.operators.ticket_encoder import TicketEncoder
from desktriage.operators.wide import with_first_side_rows
from desktriage.runtime import run_concurrently, materialize
from desktriage.sources.releases import Release
from desktriage.sources.schemas import METADATA_FIELDS, METRIC_FIELDS
from desktriage.sources.tables import has_table, read_table, read_tables

DENSE_INPUTS = (
    *LABEL_COLUMNS,
    *TEXT_STATISTIC_COLUMNS,
    *MEASURE_COLUMNS,
    *CATEGORICAL_COLUMNS,
)
ENCODER_INPUTS = (*DENSE_INPUTS, "lemma_text")

WORD_LISTS = ("stop_words", "noun_lexicon")

BACKGROUND_SIZE = 20
TAIL_START = Fraction(4, 5)
TAIL_SIZE = 10

_EMPTY_VOCABULARY = Vocabulary(0, [], [], [])


def read_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the intake feed, deduplicating redelivered records by ``record_id``."""
    return read_table(spark, data_dir, "ticket_intake").dropDuplicates(["record_id"])


def read_numbered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read accepted records and assign a 1-based ``id``. Only keys are sorted; full records are shuffled once."""
    accepted = accepted_records(
        read_table(spark, data_dir, "ticket_intake")
    ).dropDuplicates(["record_id"])
    positions = add_row_numbers(accepted.select("record_id"), ["record_id"])
    ids = positions.select("record_id", (F.col("position") + 1).alias("id"))
    return materialize(flatten_records(accepted).join(ids, "record_id"), "records")


def read_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rejected intake records with their ``reason``, deduplicated by ``record_id``."""
    return rejected_records(
        read_table(spark, data_dir, "ticket_intake")
    ).dropDuplicates(["record_id"])


def encode_intake(
    spark: SparkSession, data_dir: str, encoder: TicketEncoder
) -> DataFrame:
    """Encode intake records with a non-null ticket as ``record_id, ticket_id, features``."""
    records = flatten_records(read_intake(spark, data_dir).where(F.isnotnull("ticket")))
    return encoder.encode_records(records).select("record_id", "ticket_id", "features")


def read_lemmatizer(spark: SparkSession, data_dir: str) -> Lemmatizer:
    """Build a lemmatizer from the word lists in ``data_dir``, using defaults for any that are missing."""

    def read_if_exists(name: str) -> DataFrame | None:
        return (
            read_table(spark, data_dir, name)
            if has_table(spark, data_dir, name)
            else None
        )

    return Lemmatizer.with_defaults(
        spark,
        *run_concurrently(
            spark, [partial(read_if_exists, name) for name in WORD_LISTS]
        ),
    )


@dataclass(frozen=True)
class Corpus:
    """Materialized tickets (first ``source`` row per ticket) with processed text, and their word count bounds."""

    source: DataFrame
    lemmatizer: Lemmatizer
    tickets: DataFrame
    bounds: LengthBounds

    @property
    def kept(self) -> DataFrame:
        """Tickets within the word count bounds. Measures and categories are not yet cleaned."""
        return self.tickets.where(self.bounds.admits(F.col("word_count")))

    def fit_vocabulary(self) -> Vocabulary:
        """Fit the TF-IDF vocabulary on the length-filtered tickets."""
        return Vocabulary.fit(self.kept, self.bounds.remaining)

    def background(self, size: int = BACKGROUND_SIZE, seed: int = SEED) -> DataFrame:
        """Randomly sample length-filtered tickets with non-null text as ``position, ticket_id, ticket_text``."""
        tickets_with_text = self.kept.where(~F.col("text_missing")).select(
            "ticket_id", "id"
        )
        return self._messages_of(
            sample_exactly(tickets_with_text, size, seed=seed), size
        )

    def tail(self, size: int = TAIL_SIZE) -> DataFrame:
        """Return the first ``size`` rows from the last 20% of the length-filtered tickets, in insertion order.

        The output columns are ``position, ticket_id, ticket_text``.
        """
        return self._messages_of(
            slice_from_fraction(self.kept.select("id"), "id", TAIL_START, size), size
        )

    def _messages_of(self, selected: DataFrame, size: int) -> DataFrame:
        """Look up the source text for a small set of rows. Filtering on ``id`` lets the scan skip unrelated files."""
        positions = selected.select("id", "position").limit(size).toArrow()
        matched = self.source.where(F.col("id").isin(positions["id"].to_pylist()))
        joined = matched.join(self.source.sparkSession.createDataFrame(positions), "id")
        return joined.select(
            "position",
            "ticket_id",
            fill_missing_text(F.col("ticket_text")).alias("ticket_text"),
        )


def build_corpus(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ENCODER_INPUTS,
    release: Release | None = None,
    lemmatizer: Lemmatizer | None = None,
) -> Corpus:
    """Deduplicate tickets, process each text once, and write to ``release`` (or the shared directory if omitted).

    Only ``columns`` and the key and filter columns are written. Side tables are read only when needed.
    """
    side_table_fields = {
        "customer_metrics": METRIC_FIELDS,
        "ticket_metadata": METADATA_FIELDS,
    }
    tables = [
        "tickets",
        *(
            name
            for name, fields in side_table_fields.items()
            if set(fields) & set(columns)
        ),
    ]
    steps = [
        lambda: read_tables(spark, data_dir, tables),
        lambda: lemmatizer or read_lemmatizer(spark, data_dir),
    ]
    (source, *side_tables), lemmatizer = run_concurrently(spark, steps)
    tickets = process_text(
        with_first_side_rows(keep_first(source), *side_tables), lemmatizer
    )
    projected = tickets.select(
        *dict.fromkeys(["ticket_id", "id", "text_missing", "word_count", *columns])
    )
    materialized = (
        release.write("corpus", projected)
        if release
        else materialize(projected, "corpus")
    )
    return Corpus(source, lemmatizer, materialized, LengthBounds.fit(materialized))


def fit_encoder(corpus: Corpus, tickets: DataFrame | None = None) -> TicketEncoder:
    """Fit all encoders on the length-filtered corpus, or on the subset given by ``tickets``.

    The vocabulary is empty if there is no ``lemma_text`` column.
    """
    num_documents = corpus.bounds.remaining if tickets is None else tickets.count()
    tickets = corpus.kept if tickets is None else tickets

    def fit_numeric_stats() -> tuple[dict, ScalerStats]:
        medians = fit_medians(tickets)
        return medians, ScalerStats.fit(
            clean_fields(tickets, medians), NUMERIC_FEATURES
        )

    (medians, scaler_stats), vocabulary, levels = run_concurrently(
        tickets.sparkSession,
        [
            fit_numeric_stats,
            lambda: (
                Vocabulary.fit(tickets, num_documents)
                if "lemma_text" in tickets.columns
                else _EMPTY_VOCABULARY
            ),
            lambda: CategoryLevels.fit(
                standardize_categories(tickets), CATEGORICAL_COLUMNS + LABEL_COLUMNS
            ),
        ],
    )
    return TicketEncoder(
        corpus.lemmatizer,
        vocabulary,
        medians,
        scaler_stats,
        levels.only(CATEGORICAL_COLUMNS),
        levels.only(LABEL_COLUMNS),
    )


def load_encoder(release: Release) -> TicketEncoder:
    """Load the encoder published by a training job."""
    return TicketEncoder.load(release.spark, release.path("encoder"))


@dataclass(frozen=True)
class TrainingSet:
    """The materialized feature vector, labels and split of each prepared ticket, with the fitted encoder."""

    corpus: Corpus
    encoder: TicketEncoder
    vectors: DataFrame

    def train(self, label: str = "department") -> DataFrame:
        """Return the training split as ``id, label, features``."""
        return self._examples("train", label)

    def validation(self, label: str = "department") -> DataFrame:
        """Return the validation split as ``id, label, features``."""
        return self._examples("validation", label)

    def _examples(self, split: str, label: str) -> DataFrame:
        return self.vectors.where(F.col("split") == split).select(
            F.col("ticket_id").alias("id"), F.col(label).alias("label"), "features"
        )


def encode_corpus(corpus: Corpus, release: Release, fit_on: str = "all") -> TrainingSet:
    """Fit the encoders, split the tickets 80/20, and write the feature vectors and fitted state to a release.

    Encoders are fitted on all prepared tickets by default; ``fit_on="train"`` excludes the validation split.
    """
    if fit_on == "all":
        steps = [lambda: fit_encoder(corpus), lambda: stratified_split(corpus.kept)]
        encoder, tickets = run_concurrently(release.spark, steps)
    elif fit_on == "train":
        tickets = stratified_split(corpus.kept)
        encoder = fit_encoder(corpus, tickets.where(F.col("split") == "train"))
    else:
        raise ValueError(f"fit_on must be 'all' or 'train', not {fit_on!r}.")

    label_codes = [
        encoder.label_code(label).alias(f"{label}_code") for label in LABEL_COLUMNS
    ]
    encoded = encoder.encode_cleaned(clean_fields(tickets, encoder.medians))
    vectors = release.write(
        "vectors",
        encoded.select("ticket_id", *LABEL_COLUMNS, *label_codes, "features", "split"),
        "split",
    )
    encoder.save(release.spark, release.path("encoder"))
    return TrainingSet(corpus, encoder, vectors)
