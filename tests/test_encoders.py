"""Tests for TF-IDF, scaling and one-hot encoding, individually and as part of the saved ticket encoder."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from desktriage.operators.encoders import CategoryLevels, ScalerStats, Vocabulary
from desktriage.plans.features import build_training_set
from desktriage.plans.stages import load_encoder
from desktriage.runtime import create_local_df
from desktriage.sources.releases import find_latest_release


def make_lemma_df(spark, *texts):
    return create_local_df(spark, enumerate(texts), "id int, lemma_text string")


def test_vocabulary_filters_terms_by_document_frequency(spark):
    corpus_df = make_lemma_df(spark, "aa bb zz x", "aa aa cc zz x", "bb zz")
    vocabulary = Vocabulary.fit(corpus_df, 3)
    assert (vocabulary.terms, vocabulary.doc_counts, vocabulary.total_counts) == (
        ["aa", "bb"],
        [2, 2],
        [3, 2],
    )
    assert vocabulary.idf == pytest.approx([1.287682] * 2)
    vectors = [
        row.tfidf.toArray()
        for row in vocabulary.transform(corpus_df, width=3).orderBy("id").collect()
    ]
    assert np.array(vectors) == pytest.approx(
        np.array([[0.5**0.5, 0.5**0.5, 0], [1, 0, 0], [0, 1, 0]])
    )


def test_vocabulary_keeps_most_frequent_terms_and_breaks_ties_alphabetically(spark):
    corpus_df = make_lemma_df(spark, "dd dd cc bb", "dd cc bb", "")
    assert Vocabulary.fit(corpus_df, 3, max_terms=2).terms == ["bb", "dd"]


def test_scaler_uses_population_standard_deviation(spark):
    train_df = create_local_df(
        spark,
        [(x, 0.1, None) for x in (1, 2, 3, 10, None)],
        "a long, same double, none double",
    )
    scaler = ScalerStats.fit(train_df, train_df.columns)
    assert scaler.deviations == {"a": pytest.approx(3.535534), "same": 0, "none": 0}
    test_df = create_local_df(
        spark, [(10, 0.1, None), (None, 2.1, 5.0)], "a long, same double, none double"
    )
    assert [row[0] for row in test_df.select(scaler.scores()).collect()] == [
        [pytest.approx(1.697056), 0, 0],
        [0, 2, 0],
    ]


def test_one_hot_encoding_drops_first_level_and_ignores_unseen_levels(spark):
    train_df = create_local_df(
        spark,
        [("email", "x"), ("chat", "x"), ("unknown", "x")],
        "channel string, single string",
    )
    levels = CategoryLevels.fit(train_df, train_df.columns)
    assert levels.indicator_names == ["channel_email", "channel_unknown"]
    test_df = create_local_df(
        spark,
        [("email", "x"), ("chat", "y"), ("fax", None)],
        "channel string, single string",
    )
    assert [row[0] for row in test_df.select(levels.indicators()).collect()] == [
        [1, 0],
        [0, 0],
        [0, 0],
    ]
    with pytest.raises(ValueError, match="more than 2 distinct values"):
        CategoryLevels.fit(train_df, train_df.columns, max_levels=2)


def test_encoders_can_be_fitted_on_train_split_only(spark, data_dir, tmp_path):
    features_df = build_training_set(spark, data_dir, str(tmp_path), fit_on="train")
    encoder = load_encoder(find_latest_release(spark, str(tmp_path)))
    first_numeric_feature_df = features_df.where(
        F.col("feature_index") == encoder.text_width
    )
    means = dict(first_numeric_feature_df.groupBy("split").avg("value").collect())
    assert means["train"] == pytest.approx(0, abs=1e-12)
    assert abs(means["validation"]) > 1e-6
