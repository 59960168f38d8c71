"""Tests for classifiers and ensembles on synthetic clusters."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.ml.feature import Normalizer

from desktriage.models import (
    ForestClassifier,
    KernelSvmClassifier,
    KnnClassifier,
    LogisticClassifier,
    TreeClassifier,
    VotingClassifier,
    VotingModel,
)
from desktriage.models.base import Examples
from desktriage.models.knn import BroadcastKnnModel
from desktriage.models.linear import half_curvatures, softmax
from desktriage.models.logistic import LogisticModel
from desktriage.models.passes import passes_over
from desktriage.models.svm import GaussianFeatures
from desktriage.models.voting import (
    add_joint_member_probabilities,
    add_member_probabilities,
)
from tests.support import make_examples_df, get_physical_plan

RNG = np.random.default_rng(7)
CLASSES = RNG.integers(6, size=500)
POINTS = RNG.normal(size=(6, 20))[CLASSES] * (np.arange(20) < 12) + RNG.normal(
    size=(500, 20)
)


@pytest.fixture(scope="module")
def train(spark):
    return make_examples_df(spark, POINTS[:400], CLASSES[:400])


@pytest.fixture(scope="module")
def held_out(spark):
    return make_examples_df(spark, POINTS[400:], CLASSES[400:])


@pytest.fixture(scope="module")
def vote(train):
    members = {
        "knn": KnnClassifier(3),
        "tree": TreeClassifier(),
        "bayes": NaiveBayes(modelType="gaussian"),
    }
    return VotingClassifier(members, "soft").fit(train)


def score_to_pandas(model, df):
    return (
        model.transform(df)
        .drop("features")
        .toPandas()
        .sort_values("id", ignore_index=True)
    )


def make_constant_model(*probabilities: float) -> LogisticModel:
    """Build a model that predicts the same probabilities for every row."""
    weights = np.vstack([np.zeros((20, len(probabilities))), np.log(probabilities)])
    return LogisticModel(["a", "b", "c"][: len(probabilities)], weights)


def test_cached_examples_are_shared_until_last_context_exits(train):
    def is_cached(df) -> bool:
        return "InMemoryRelation" in get_physical_plan(df.select("class"))

    examples = Examples.of(train)
    with examples.cached(2) as first_df:
        with examples.cached(2) as second_df, Examples.of(train).cached(
            2
        ) as unrelated_df:
            assert first_df.sameSemantics(second_df) and not first_df.sameSemantics(
                unrelated_df
            )
        assert is_cached(first_df)
    assert not is_cached(first_df)


def test_logistic_regression_converges_to_same_minimum_on_wide_input(spark, train):
    padded_df = make_examples_df(
        spark, np.pad(POINTS[:400], [(0, 0), (0, 1_600)]), CLASSES[:400]
    )
    narrow, wide = [LogisticClassifier().fit(df).weights for df in (train, padded_df)]
    expected, actual = [
        softmax(POINTS[400:] @ weights[:20] + weights[-1]) for weights in (narrow, wide)
    ]
    assert actual == pytest.approx(expected, abs=0.01)


def test_totals_are_tree_aggregated_with_many_tasks(train):
    with passes_over(Examples.of(train), tasks=20) as passes:
        sums = passes.totals(
            lambda points, classes: [points.sum(axis=0), classes.sum()],
            lambda part, total: -total,
        )
    assert (-sums[0], -sums[1]) == (
        pytest.approx(POINTS[:400].sum(axis=0)),
        CLASSES[:400].sum(),
    )


def test_passes_read_binary_blocks_instead_of_individual_rows(train):
    with passes_over(Examples.of(train), tasks=2) as passes:
        assert passes.pieces.count() == 2
        assert passes.totals(lambda points, classes: [points.sum(axis=0)])[
            0
        ] == pytest.approx(POINTS[:400].sum(axis=0))


def test_sparse_hessian_matches_dense_product():
    rng = np.random.default_rng(5)
    inputs = rng.normal(size=(500, 40)) * (
        rng.random((500, 40)) < rng.choice([0, 0.03, 1], 40)
    )
    curvatures = rng.random((3, 500)) * (rng.random((3, 500)) < [[1], [0.3], [0]])
    for curvature, half_hessian in zip(
        curvatures, half_curvatures(inputs, inputs != 0, curvatures), strict=True
    ):
        assert half_hessian + half_hessian.T == pytest.approx(
            inputs.T * curvature @ inputs
        )


def test_kernel_features_approximate_gaussian_kernel():
    points = POINTS[:150]
    gamma = 1 / (20 * POINTS.var())
    features = GaussianFeatures.fit(gamma, points[:100])(points)
    errors = np.abs(
        features @ features.T
        - np.exp(-gamma * ((points[:, None] - points) ** 2).sum(axis=2))
    )
    assert errors[:100].max() < 1e-6
    assert errors[100:, 100:].mean() < 0.02


def test_svm_learns_circular_decision_boundary(spark):
    points = np.random.default_rng(1).normal(size=(600, 2))
    is_outside = np.linalg.norm(points, axis=1) > 1.2
    model = KernelSvmClassifier().fit(
        make_examples_df(spark, points[:400], is_outside[:400])
    )
    result = score_to_pandas(
        model, make_examples_df(spark, points[400:], is_outside[400:])
    )
    assert (result.prediction == result.label).mean() > 0.9


def test_svm_scores_are_independent_of_batch_size(spark, train):
    model = KernelSvmClassifier().fit(train)
    single_df, batch_df = [
        make_examples_df(spark, POINTS[:count], CLASSES[:count]) for count in (1, 500)
    ]
    assert list(score_to_pandas(model, single_df).probability[0]) == list(
        score_to_pandas(model, batch_df).probability[0]
    )


@pytest.mark.parametrize(
    "classifier", [TreeClassifier(), ForestClassifier(trees=12)], ids=["tree", "forest"]
)
def test_trees_separate_classes_by_sparse_feature_value(spark, classifier):
    points = np.zeros((600, 2))
    points[:20, 1] = np.append(np.linspace(0.1, 0.2, 10), np.linspace(0.8, 0.9, 10))
    model = classifier.fit(
        make_examples_df(
            spark, points, ["faint"] * 10 + ["strong"] * 10 + ["absent"] * 580
        )
    )
    test_df = make_examples_df(spark, np.array([[0, 0.15], [0, 0.85], [0, 0.0]]), "???")
    assert score_to_pandas(model, test_df).prediction.tolist() == [
        "faint",
        "strong",
        "absent",
    ]


@pytest.fixture
def many_examples(monkeypatch):
    """Treat every training set as too large for MLlib's dense representation."""
    monkeypatch.setattr("desktriage.models.trees._MAX_DENSE_ENTRIES", 0)
    monkeypatch.delattr("desktriage.models.trees._grow_in_mllib")


def test_tree_on_large_input_minimizes_impurity_at_every_node(spark, many_examples):
    rng = np.random.default_rng(3)
    points = rng.integers(-3, 4, (900, 5)) * (rng.random((900, 5)) < 0.7) + [
        0,
        0,
        0,
        0.5,
        9,
    ]
    labels = (points[:, :4].sum(axis=1) + rng.normal(size=900)).clip(
        -1, 1
    ).round().astype(int) + 1
    nodes = (
        TreeClassifier(max_depth=4)
        .fit(make_examples_df(spark, points, labels))
        .nodes.to_pylist()
    )

    def score_split(mask: np.ndarray, feature: int, threshold: float) -> float:
        sides = [
            labels[mask & ((points[:, feature] > threshold) == is_right)]
            for is_right in (False, True)
        ]
        return sum((np.bincount(side) ** 2).sum() / max(len(side), 1) for side in sides)

    def check_subtree(node: dict, mask: np.ndarray, depth: int) -> None:
        assert node["class_counts"] == np.bincount(labels[mask], minlength=3).tolist()
        best_score = max(
            score_split(mask, feature, value)
            for feature in range(5)
            for value in set(points[:, feature])
        )
        if node["left"] < 0:
            assert depth == 4 or best_score == pytest.approx(
                score_split(mask, 0, np.inf)
            )
            return
        assert depth < 4 and score_split(
            mask, node["feature"], node["threshold"]
        ) == pytest.approx(best_score)
        check_subtree(
            nodes[node["left"]],
            mask & (points[:, node["feature"]] <= node["threshold"]),
            depth + 1,
        )
        check_subtree(
            nodes[node["right"]],
            mask & (points[:, node["feature"]] > node["threshold"]),
            depth + 1,
        )

    check_subtree(nodes[0], np.ones(900, bool), 0)


def test_forest_on_large_input_bootstraps_and_is_independent_of_row_order(
    train, many_examples
):
    first, second = (
        ForestClassifier(trees=30, max_depth=3).fit(df).nodes
        for df in (train, train.repartition(3))
    )
    assert first.equals(second)
    roots = first.to_pandas().query("node == 0")
    sample_sizes = roots.class_counts.map(sum)
    assert len(roots) == 30 and roots.feature.nunique() > 3
    assert (
        sample_sizes.mean() == pytest.approx(400, abs=15)
        and sample_sizes.nunique() > 10
    )


def test_tree_exceeding_size_limit_raises(train, monkeypatch):
    monkeypatch.setattr("desktriage.models.trees.MAX_NODE_ENTRIES", 20)
    with pytest.raises(ValueError, match="too many to hold"):
        TreeClassifier(max_depth=3).fit(train)


def test_forest_is_independent_of_row_order(train, held_out):
    forest = ForestClassifier(trees=6, max_depth=4)
    first, second = [
        score_to_pandas(forest.fit(df), held_out)
        for df in (train, train.repartition(3))
    ]
    assert np.stack(first.probability).tolist() == np.stack(second.probability).tolist()


def test_single_class_model_always_predicts_that_class(spark, held_out):
    model = ForestClassifier().fit(make_examples_df(spark, POINTS[:3], "aaa"))
    assert model.transform(held_out).select(
        "probability", "prediction"
    ).distinct().collect() == [([1.0], "a")]


def test_saved_pipeline_supports_custom_column_names(train, held_out, tmp_path):
    column_mapping = {"id": "key", "label": "desk"}
    classifier = KnnClassifier().setParams(
        idCol="key", labelCol="desk", featuresCol="unit", predictionCol="guess"
    )
    pipeline = Pipeline(
        stages=[Normalizer(inputCol="features", outputCol="unit"), classifier]
    )
    pipeline.fit(train.withColumnsRenamed(column_mapping)).save(
        str(tmp_path / "stages")
    )
    result_df = PipelineModel.load(str(tmp_path / "stages")).transform(
        held_out.withColumnsRenamed(column_mapping)
    )
    assert result_df.columns == [
        "key",
        "desk",
        "features",
        "unit",
        "probability",
        "guess",
    ]
    assert result_df.where("guess = desk").count() > 60


@pytest.mark.parametrize("voting", ["hard", "soft"])
def test_ensemble_accuracy_is_comparable_to_its_members(vote, held_out, voting):
    accuracies = vote.member_accuracies(held_out)
    assert list(accuracies) == ["knn", "tree", "bayes"]
    result = score_to_pandas(vote.with_vote(voting), held_out)
    assert (
        (result.prediction == result.label).mean()
        >= min(accuracies.values()) - 0.05
        > 0.4
    )
    assert ("probability" in result) == (voting == "soft")


@pytest.mark.parametrize("voting", ["hard", "soft"])
def test_only_unequal_voting_weights_change_predictions(vote, held_out, voting):
    def predict(model):
        return score_to_pandas(model, held_out).prediction.tolist()

    assert predict(vote.with_vote(voting, [2, 2, 2])) == predict(vote.with_vote(voting))
    assert predict(vote.with_vote(voting, [0.001, 1_000, 0.001])) == predict(
        vote.members["tree"]
    )


def test_voting_ties_resolve_to_first_class(held_out):
    hard = VotingModel(
        {
            "x": make_constant_model(0.1, 0.2, 0.7),
            "y": make_constant_model(0.1, 0.5, 0.4),
        },
        "hard",
    )
    soft = VotingModel(
        {"x": make_constant_model(0.25, 0.75), "y": make_constant_model(0.75, 0.25)},
        "soft",
    )
    assert [model.transform(held_out).first().prediction for model in (hard, soft)] == [
        "b",
        "a",
    ]


def test_add_probabilities_raises_for_hard_voting(vote, held_out):
    with pytest.raises(AttributeError, match="hard vote"):
        vote.with_vote("hard").add_probabilities(held_out)


@pytest.mark.parametrize(
    ("members", "options", "complaint"),
    [
        (2, {"voting": "loud"}, "'hard' or 'soft'"),
        (1, {}, "at least two"),
        (2, {"weights": [1, 2, 3]}, "one per member"),
        (2, {"weights": [0, 0]}, "not all zero"),
        (2, {"weights": [2, -1]}, "not negative"),
    ],
)
def test_invalid_ensemble_config_is_rejected(members, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        VotingClassifier(
            {f"member {n}": KnnClassifier() for n in range(members)}, **options
        )


def test_members_must_be_probabilistic_and_are_not_mutated(train):
    with pytest.raises(ValueError, match="gives probabilities"):
        VotingClassifier({"knn": KnnClassifier(), "margins only": LinearSVC()})
    bayes = NaiveBayes(modelType="gaussian")
    original_params = bayes.extractParamMap()
    VotingClassifier({"knn": KnnClassifier(), "bayes": bayes}).fit(train)
    assert bayes.extractParamMap() == original_params


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_mapped_features_are_computed_once_for_all_passes(spark, train, precision):
    mapped_count = spark.sparkContext.accumulator(0)
    expected = np.hstack([POINTS[:400], np.maximum(POINTS[:400] - 2, 0)])

    def expand_features(block):
        mapped_count.add(len(points := block.dense()))
        return np.hstack([points, np.maximum(points - 2, 0)])

    weights = np.random.default_rng(0).normal(size=(40, 3))
    with passes_over(Examples.of(train), tasks=2) as passes:
        passes.map_features(expand_features, 40, precision)
        dense_totals = passes.totals(
            lambda points, classes: [points.T @ (points @ weights)]
        )
        sparse_totals = passes.piece_totals(
            lambda block, classes: [block.weighted_sums(block @ weights)]
        )
    assert mapped_count.value == 400
    assert dense_totals[0] == pytest.approx(expected.T @ expected @ weights, abs=1e-2)
    assert sparse_totals[0] == pytest.approx(dense_totals[0], abs=1e-8)


@pytest.mark.parametrize("learner", [LogisticClassifier, KernelSvmClassifier])
def test_sparse_fit_matches_dense_fit(train, monkeypatch, learner):
    expected = learner().fit(train).weights
    monkeypatch.setattr("desktriage.models.linear._MANY_EXAMPLES", 0)
    monkeypatch.setattr("desktriage.models.svm._MANY_EXAMPLES", 0)
    assert learner().fit(train).weights == pytest.approx(expected, abs=1e-3)


def test_in_task_ensemble_scorer_matches_transform_on_sparse_vectors(spark, train):
    classifiers = {
        "forest": ForestClassifier(4, 6, groves=1),
        "svm": KernelSvmClassifier(tolerance=0.1),
    }
    members = {
        "knn": BroadcastKnnModel(Examples.of(train), 5),
        **VotingClassifier(classifiers).fit(train).members,
    }
    ensemble = VotingModel(members, "soft", [1, 2, 3])
    columns = np.array([0, 3, 4, 9, 17])
    points = (
        POINTS[400:] * np.isin(np.arange(20), columns) * (np.abs(POINTS[400:]) > 0.5)
    )
    expected = np.stack(
        score_to_pandas(
            ensemble, make_examples_df(spark, points, CLASSES[400:])
        ).probability
    )
    assert ensemble.scorer(spark)(columns, points[:, columns]) == pytest.approx(
        expected, abs=1e-12
    )
    assert (
        VotingModel(members | {"knn": KnnClassifier().fit(train)}, "soft").scorer(spark)
        is None
    )


def test_ensembles_for_different_labels_share_one_neighbor_search(
    spark, train, held_out
):
    relabeled_df = make_examples_df(
        spark, POINTS[:400], (POINTS[:400, 0] > 0).astype(int)
    )
    ensembles = {
        "cluster": {
            "knn": KnnClassifier(5).fit(train),
            "fixed": make_constant_model(0.2, 0.8),
        },
        "side": {
            "fixed": make_constant_model(0.6, 0.4),
            "knn": KnnClassifier(3).fit(relabeled_df),
        },
    }
    joint_df = add_joint_member_probabilities(held_out, ensembles)
    assert joint_df.columns == [*held_out.columns, *ensembles]
    assert get_physical_plan(joint_df).count("FlatMapCoGroupsInArrow") == 1
    for output_col, members in ensembles.items():
        expected_df = add_member_probabilities(held_out, members, output_col)
        assert sorted(joint_df.select("id", output_col).collect()) == sorted(
            expected_df.select("id", output_col).collect()
        )
