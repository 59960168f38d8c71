"""Feature engineering jobs for prepared tickets, new records and text-only messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.functions.vectors import sparse_entries
from desktriage.layout import (
    CATEGORICAL_COLUMNS,
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_FEATURES,
    TEXT_STATISTIC_COLUMNS,
)
from desktriage.operators.cleaning import (
    derive_ratios,
    impute_and_clip,
    fit_medians,
    standardize_categories,
)
from desktriage.operators.encoders import (
    CategoryLevels,
    ScalerStats,
    explode_feature_values,
)
from desktriage.operators.intake import deduplicate_requests
from desktriage.operators.ticket_encoder import build_feature_catalog, feature_blocks
from desktriage.plans.stages import (
    build_corpus,
    encode_corpus,
    encode_intake,
    fit_encoder,
    load_encoder,
)
from desktriage.runtime import run_concurrently
from desktriage.sources.releases import resolve_release, publish
from desktriage.sources.tables import read_table


def tfidf_vocabulary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit a vocabulary of up to 500 terms with their inverse document frequencies. Publishes ``vocabulary``."""
    vocabulary = build_corpus(spark, data_dir, ["lemma_text"]).fit_vocabulary()
    with publish(spark, target) as release:
        return release.write("vocabulary", vocabulary.table(spark))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each prepared message as a unit-norm TF-IDF vector, returning one row per term in the message."""
    corpus = build_corpus(spark, data_dir, ["lemma_text"])
    vocabulary = corpus.fit_vocabulary()
    entries = F.arrays_zip(
        *[sparse_entries(F.col(name)).alias(name) for name in ("term_counts", "tfidf")]
    )
    return (
        vocabulary.transform(corpus.kept)
        .select("ticket_id", F.inline(entries))
        .select(
            "ticket_id",
            vocabulary.term_at(F.col("tfidf.index")).alias("term"),
            F.col("term_counts.value").cast("int").alias("term_count"),
            F.col("tfidf.value").alias("weight"),
        )
    )


def standard_scale(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Standardize each prepared ticket's 24 numeric features. Publishes means and standard deviations as ``scaling``."""
    tickets_df = build_corpus(
        spark, data_dir, MEASURE_COLUMNS + TEXT_STATISTIC_COLUMNS
    ).kept
    cleaned_df = derive_ratios(impute_and_clip(tickets_df, fit_medians(tickets_df)))
    scaler_stats = ScalerStats.fit(cleaned_df, NUMERIC_FEATURES)
    with publish(spark, target) as release:
        release.write("scaling", scaler_stats.table(spark))
    scaled_df = cleaned_df.select("ticket_id", scaler_stats.scores().alias("values"))
    return explode_feature_values(scaled_df, NUMERIC_FEATURES).drop("position")


def one_hot_encode(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """One-hot encode the four categorical columns, dropping the first level of each. Publishes ``levels``."""
    tickets_df = standardize_categories(
        build_corpus(spark, data_dir, CATEGORICAL_COLUMNS).kept
    )
    levels = CategoryLevels.fit(tickets_df, CATEGORICAL_COLUMNS)
    with publish(spark, target) as release:
        release.write("levels", levels.table(spark))
    indicators_df = tickets_df.select("ticket_id", levels.indicators().alias("values"))
    return explode_feature_values(indicators_df, levels.indicator_names).drop(
        "position"
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zero-based label code that models use for each department and priority in the prepared tickets."""
    return CategoryLevels.fit(
        build_corpus(spark, data_dir, LABEL_COLUMNS).kept, LABEL_COLUMNS
    ).table(spark)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature name at each vector index, with the sizes of the text, numeric and one-hot blocks."""
    corpus = build_corpus(spark, data_dir, ("lemma_text", *CATEGORICAL_COLUMNS))
    fit_steps = [
        corpus.fit_vocabulary,
        lambda: CategoryLevels.fit(
            standardize_categories(corpus.kept), CATEGORICAL_COLUMNS
        ),
    ]
    return build_feature_catalog(
        spark, feature_blocks(*run_concurrently(spark, fit_steps))
    )


def build_training_set(
    spark: SparkSession, data_dir: str, target: str | None = None, fit_on: str = "all"
) -> DataFrame:
    """Build feature values, label codes and an 80/20 split from the raw ticket store.

    Publishes ``vectors``, partitioned into train and validation, and the fitted ``encoder``.
    """
    with publish(spark, target) as release:
        training_set = encode_corpus(build_corpus(spark, data_dir), release, fit_on)
    passthrough_cols = ["split", *[f"{label}_code" for label in LABEL_COLUMNS]]
    entries_df = training_set.encoder.entries(
        training_set.vectors, "ticket_id", *passthrough_cols
    )
    return entries_df.select("ticket_id", "feature_index", "value", *passthrough_cols)


def text_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode live messages with the store's vocabulary. Returns only their term weights; all other features are 0."""
    corpus = build_corpus(spark, data_dir, ["lemma_text"])
    vocabulary = corpus.fit_vocabulary()
    requests_df = corpus.lemmatizer.transform(
        deduplicate_requests(read_table(spark, data_dir, "live_texts"))
    )
    return (
        vocabulary.transform(requests_df)
        .select(
            "request_id",
            F.inline(sparse_entries(F.col("tfidf"))).alias("feature_index", "value"),
        )
        .select(
            "request_id",
            "feature_index",
            vocabulary.term_at(F.col("feature_index")).alias("term"),
            "value",
        )
    )


def featurize_new_tickets(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Encode intake records with the encoder saved in ``models``, or fit one on the store if ``models`` is None."""
    if models is None:
        with publish(spark, None) as release:
            fit_encoder(build_corpus(spark, data_dir)).save(
                spark, release.path("encoder")
            )
        models = release.folder
    encoder = load_encoder(resolve_release(spark, models))
    return encoder.entries(encode_intake(spark, data_dir, encoder), "record_id")
