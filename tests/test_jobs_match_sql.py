"""Check that each job expressible in SQL matches its reference query on sample tables that include edge-case rows."""

import pytest

from desktriage.plans import (
    features,
    features_sql,
    sampling,
    sampling_sql,
    training,
    training_sql,
    votes,
    votes_sql,
)
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = {
    features.tfidf_vocabulary: features_sql.TFIDF_VOCABULARY,
    features.tfidf_vectors: features_sql.TFIDF_VECTORS,
    features.standard_scale: features_sql.STANDARD_SCALE,
    features.one_hot_encode: features_sql.ONE_HOT_ENCODE,
    features.label_codes: features_sql.LABEL_CODES,
    features.feature_catalog: features_sql.FEATURE_CATALOG,
    features.build_training_set: features_sql.BUILD_TRAINING_SET,
    features.text_only_features: features_sql.TEXT_ONLY_FEATURES,
    features.featurize_new_tickets: features_sql.FEATURIZE_NEW_TICKETS,
    sampling.split_stratified: sampling_sql.SPLIT_STRATIFIED,
    sampling.split_holdout: sampling_sql.SPLIT_HOLDOUT,
    sampling.assign_folds: sampling_sql.ASSIGN_FOLDS,
    sampling.sample_background_texts: sampling_sql.SAMPLE_BACKGROUND_TEXTS,
    sampling.tail_slice: sampling_sql.TAIL_SLICE,
    training.knn_neighbors: training_sql.KNN_NEIGHBORS,
    training.knn_classify: training_sql.KNN_CLASSIFY,
    training.baseline_knn_report: training_sql.BASELINE_KNN_REPORT,
    votes.member_predictions: votes_sql.MEMBER_PREDICTIONS,
    votes.member_accuracy_weights: votes_sql.MEMBER_ACCURACY_WEIGHTS,
    votes.vote_hard: votes_sql.VOTE_HARD,
    votes.vote_hard_weighted: votes_sql.VOTE_HARD_WEIGHTED,
    votes.vote_soft: votes_sql.VOTE_SOFT,
    votes.vote_soft_weighted: votes_sql.VOTE_SOFT_WEIGHTED,
    votes.rank_class_probabilities: votes_sql.RANK_CLASS_PROBABILITIES,
    votes.vote_breakdown: votes_sql.VOTE_BREAKDOWN,
    votes.model_agreement: votes_sql.MODEL_AGREEMENT,
    votes.confusion_matrices: votes_sql.CONFUSION_MATRICES,
    votes.per_class_report: votes_sql.PER_CLASS_REPORT,
    votes.model_leaderboard: votes_sql.MODEL_LEADERBOARD,
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(data_dir, job, outcome):
    expected = run_sql(JOBS_WITH_SQL[job], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(outcome.rows, expected)
    assert not any(
        node in outcome.plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        pytest.param(
            features.tfidf_vocabulary,
            "vocabulary",
            features_sql.TFIDF_VOCABULARY,
            id="vocabulary",
        ),
        pytest.param(
            training.knn_classify,
            "background",
            sampling_sql.SAMPLE_BACKGROUND_TEXTS,
            id="background",
        ),
    ],
)
def test_auxiliary_table_matches_reference_sql(data_dir, outcome, table, sql):
    assert_same_rows(outcome.release.read(table), run_sql(sql, data_dir))
