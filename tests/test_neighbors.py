"""Tests comparing neighbor search with brute force within a task, across a cell's blocks, and across a cell tree."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from desktriage.functions import sparse_nearest
from desktriage.functions.boxes import KDTreeNode
from desktriage.functions.nearest import nearest, compute_projections
from desktriage.functions.sparse_nearest import find_nearest_vectors
from desktriage.functions.vectors import to_sparse_vectors
from desktriage.models import KnnClassifier
from desktriage.operators.approximate import ApproximateIndex
from desktriage.operators.cells import CellTree, root_cell
from desktriage.operators.neighbors import NeighborIndex
from desktriage.plans.training import approx_knn_neighbors, knn_neighbors
from desktriage.runtime import materialize, scratch_scope
from tests.support import make_examples_df, brute_force_knn, get_physical_plan


def make_edge_case_points(
    rng: np.random.Generator, count: int, width: int
) -> np.ndarray:
    """Generate mixed continuous/discrete points with outliers, near-duplicates and about a third exact duplicates."""
    points = rng.normal(size=(count, width))
    points[:, ::2] = points[:, ::2].round()
    points[rng.random(count) < 0.02] *= 1_000
    points[rng.random(count) < 1 / 3] = 0.25
    is_near_duplicate = rng.random(count) < 0.05
    points[is_near_duplicate] = 0.25 + 1e-4 * rng.normal(
        size=(is_near_duplicate.sum(), width)
    )
    return points


def prepend_term_weights(
    rng: np.random.Generator, dense: np.ndarray, min_weight: float = 0.0
) -> np.ndarray:
    """Prepend 150 sparse term weights to each row, drawn from ``min_weight`` to 1 and L2-normalized unless all zero."""
    weights = rng.uniform(min_weight, 1, (len(dense), 150)) * (
        rng.random((len(dense), 150)) < 0.01
    )
    return np.hstack(
        [
            weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9),
            dense,
        ]
    )


def assign_root_cell(queries_df):
    return materialize(
        queries_df.select(
            F.col("id").alias("_row"), "features", root_cell().alias("cell")
        ),
        "queries",
    )


def collect_neighbor_ids(neighbors_df) -> list[list[int]]:
    return [
        [neighbor.id for neighbor in row.neighbors]
        for row in sorted(neighbors_df.collect())
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 4, 60, 9_000]),
    st.integers(1, 20),
    st.sampled_from([1, 3, 5, 70]),
)
def test_block_search_matches_brute_force(seed, count, width, k):
    rng = np.random.default_rng(seed)
    points = make_edge_case_points(rng, count, width)
    queries = make_edge_case_points(rng, 40, width)
    indices, distances = nearest(queries, points, k)
    expected_indices, expected_distances = brute_force_knn(points, queries, k)
    assert indices.tolist() == expected_indices.tolist()
    assert distances == pytest.approx(expected_distances, abs=2e-9, rel=1e-14)


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([0, 0.3, 2, 50]),
    st.sampled_from([0, -1]),
    st.sampled_from([1, 5]),
)
def test_high_dimensional_search_matches_brute_force_at_any_feature_scale(
    seed, scale, min_weight, k
):
    rng = np.random.default_rng(seed)
    points, queries = (
        prepend_term_weights(rng, scale * rng.normal(size=(count, 6)), min_weight)
        for count in (2_000, 130)
    )
    points[:40] = queries[:20].repeat(2, axis=0)
    indices, distances = nearest(queries, points, k)
    expected_indices, expected_distances = brute_force_knn(points, queries, k)
    assert indices.tolist() == expected_indices.tolist()
    assert distances == pytest.approx(expected_distances, abs=2e-9, rel=1e-14)


@pytest.mark.parametrize("lowest", [0, -1], ids=["weights", "signed values"])
def test_projections_give_lower_and_upper_distance_bounds(lowest):
    rng = np.random.default_rng(1)
    points, queries = (
        prepend_term_weights(rng, 3 * rng.normal(size=(count, 6)), lowest)
        for count in (1_000, 130)
    )
    query_proj, point_proj, slack = compute_projections(queries, points, 5)
    assert query_proj.shape[1] == 16
    errors = np.array(
        [
            ((points - a) ** 2).sum(1) - ((point_proj - b) ** 2).sum(1)
            for a, b in zip(queries, query_proj)
        ]
    )
    assert errors.min() > -1e-9 and (errors < slack[:, None] + 1e-9).all()


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([0, 2, 50]),
    st.sampled_from([0, -1]),
    st.sampled_from([1, 5]),
)
def test_sparse_search_matches_brute_force_within_radius(seed, scale, min_weight, k):
    rng = np.random.default_rng(seed)
    points, queries = (
        prepend_term_weights(rng, scale * rng.normal(size=(count, 6)), min_weight)
        for count in (2_000, 200)
    )
    points[:40] = queries[:20].repeat(2, axis=0)
    expected_indices, expected_distances = brute_force_knn(points, queries, k)
    squared_radii = np.where(
        rng.random(200) < 0.5, np.inf, expected_distances[:, k // 2]
    )
    vectors = (
        to_sparse_vectors(matrix, np.arange(156), 156) for matrix in (queries, points)
    )
    indices, distances = find_nearest_vectors(*vectors, 156, k, squared_radii)
    in_radius = expected_distances <= squared_radii[:, None]
    assert indices[in_radius].tolist() == expected_indices[in_radius].tolist()
    assert distances[in_radius] == pytest.approx(
        expected_distances[in_radius], abs=2e-9, rel=1e-14
    )


def test_kd_tree_prunes_distant_nodes():
    points, queries = np.split(
        np.random.default_rng(0).random((3, 20_050)), [20_000], axis=1
    )
    visited = np.zeros((50, 20_000), bool)
    for point_indices, query_indices, _ in KDTreeNode.around(points, 100).within(
        queries, np.full(50, 0.01)
    ):
        visited[np.ix_(query_indices, point_indices)] = True
    assert (
        visited[
            np.square(queries[:, :, None] - points[:, None]).sum(axis=0) <= 0.01
        ].all()
        and visited.mean() < 0.1
    )


def test_projection_is_skipped_when_only_terms_distinguish_rows():
    rng = np.random.default_rng(2)
    points, queries = (
        prepend_term_weights(rng, 100.0 * rng.integers(2, size=(count, 1)))
        for count in (1_000, 130)
    )
    assert compute_projections(queries, points, 5)[1] is points


@pytest.mark.parametrize("value", [1e30, -1e300, np.inf])
def test_overflow_in_one_query_does_not_affect_others(value):
    rng = np.random.default_rng(3)
    points, queries = (
        prepend_term_weights(rng, 3 * rng.normal(size=(count, 6)))
        for count in (1_000, 130)
    )
    expected = brute_force_knn(points, queries, 2)[0]
    queries[1, np.square(points).sum(axis=0).argmin()], expected[1] = value, [0, 1]
    assert nearest(queries, points, 2)[0].tolist() == expected.tolist()


@pytest.mark.parametrize(
    "width",
    [1, 2, 20],
    ids=["tied at nine decimals", "distinct", "beyond single precision"],
)
def test_search_distinguishes_tightly_clustered_points(width):
    rng = np.random.default_rng(0)
    points = 3 + 0.01 * rng.random((20_000, width))
    queries = 3 + 0.01 * rng.random((100, width))
    assert (
        nearest(queries, points, 3)[0].tolist()
        == brute_force_knn(points, queries, 3)[0].tolist()
    )


def test_queries_overflowing_float32_still_return_neighbors():
    points = np.random.default_rng(0).normal(size=(5_000, 3))
    indices, _ = nearest(
        np.array([[1e30, 0, 0], [0, -1e300, 0], [np.inf, 0, 0]]), points, 2
    )
    assert indices.tolist() == [[0, 1]] * 3


@pytest.mark.parametrize(
    ("cell_rows", "levels"), [(5_000, 0), (100, 2)], ids=["one cell", "deep tree"]
)
def test_knn_join_matches_brute_force(spark, monkeypatch, cell_rows, levels):
    monkeypatch.setattr("desktriage.operators.cells._MAX_CHILDREN", 12)
    rng = np.random.default_rng(5)
    points = make_edge_case_points(rng, 2_000, 4)
    queries = make_edge_case_points(rng, 1_200, 4)
    queries[:2, 0] = 1e300, -np.inf
    index = NeighborIndex(
        make_examples_df(spark, points, range(len(points))), 5, 4, cell_rows
    )
    joined_df = index.attach(make_examples_df(spark, queries, "q" * len(queries)))
    assert len(index.tree.levels) >= levels
    assert not any(
        node in get_physical_plan(joined_df) for node in ("Cartesian", "NestedLoop")
    )
    actual = [
        [(neighbor.id, neighbor.label) for neighbor in row.neighbors]
        for row in sorted(joined_df.collect())
    ]
    with np.errstate(over="ignore"):
        assert actual == [
            [(i, str(i)) for i in indices]
            for indices in brute_force_knn(points, queries, 5)[0]
        ]


def test_knn_join_prunes_distant_cells(spark):
    rng = np.random.default_rng(6)
    index = NeighborIndex(
        make_examples_df(spark, rng.random((20_000, 3)), "x" * 20_000),
        5,
        3,
        cell_rows=500,
    )
    initial_matches_df = index.search_at_home(
        assign_root_cell(make_examples_df(spark, rng.random((300, 3)), "q" * 300))
    )
    assert index.tree.levels[-1].count() > 100
    assert index.cells_in_reach(initial_matches_df).count() < 4 * 300


def test_cross_fold_search_excludes_own_fold_for_sparse_queries(spark):
    points = np.hstack(
        [make_edge_case_points(np.random.default_rng(8), 600, 4), np.zeros((600, 60))]
    )
    dense_df = make_examples_df(spark, points, "x" * 600).withColumnRenamed(
        "features", "dense"
    )
    sparse_df = (
        VectorAssembler(inputCols=["dense"], outputCol="features")
        .transform(dense_df)
        .drop("dense")
    )
    folds_df = sparse_df.withColumn("fold", F.col("id") % 3)
    for row in (
        NeighborIndex(folds_df, 5, 64, cell_rows=100, across_folds=True)
        .attach(folds_df)
        .collect()
    ):
        other_fold_ids = np.flatnonzero(np.arange(600) % 3 != row.fold)
        expected = other_fold_ids[
            brute_force_knn(points[other_fold_ids], points[[row.id]], 5)[0][0]
        ]
        assert [neighbor.id for neighbor in row.neighbors] == expected.tolist()


def test_near_duplicate_vectors_are_partitioned_within_cell_size_limit(spark):
    points = 1 + 1e-9 * np.random.default_rng(9).random((3_000, 2))
    tree = CellTree(make_examples_df(spark, points, "x" * 3_000), 2, 200, seed=1)
    assert tree.points.groupBy("cell").count().agg(
        F.max("count") <= 200, F.sum("count")
    ).first() == (True, 3_000)


def test_hot_cell_is_split_into_blocks_across_tasks(spark):
    df = make_examples_df(spark, np.zeros((4_000, 1)), "x" * 4_000)
    schema = (
        spark.range(0).selectExpr("id AS visitors", "id AS points").schema.toNullable()
    )
    block_sizes_df = CellTree(df, 1, 5_000, seed=1).meet(
        assign_root_cell(df),
        lambda queries, points: queries.from_pydict(
            {"visitors": [len(queries)], "points": [len(points)]}
        ),
        schema,
    )
    query_counts, point_counts, task_ids = np.array(
        block_sizes_df.withColumn("task", F.spark_partition_id()).collect()
    ).T
    assert query_counts @ point_counts == 4_000**2
    assert len(set(task_ids)) >= min(4, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("count", [1_000, 16_000])
def test_approximate_search_bounds_candidates_and_is_independent_of_partitioning(
    spark, count
):
    rng = np.random.default_rng(3)
    points = make_edge_case_points(rng, count, 4)
    queries = make_edge_case_points(rng, 100, 4)
    examples_df = make_examples_df(spark, points, "x" * count)
    queries_df = make_examples_df(spark, queries, "q" * 100)
    index = ApproximateIndex(examples_df, 5, 4, cell_rows=200, probes=5)
    candidates_df = index.probed_cells(assign_root_cell(queries_df)).join(
        index.tree.points.select("cell"), "cell"
    )
    assert (
        candidates_df.groupBy("_row").count().agg(F.max("count")).first()[0] <= 5 * 200
    )

    results = sorted(index.attach(queries_df).collect())
    distances = np.array(
        [[neighbor.squared_distance for neighbor in row.neighbors] for row in results]
    )
    assert (
        distances <= brute_force_knn(points, queries, 5)[1][:, -1:] + 2e-9
    ).mean() >= 0.9
    if count == 1_000:
        repartitioned_index = ApproximateIndex(
            examples_df.repartition(5), 5, 4, cell_rows=200, probes=5
        )
        assert sorted(repartitioned_index.attach(queries_df).collect()) == results


def test_cells_smaller_than_k_and_fewer_examples_than_k(spark):
    examples_df = make_examples_df(spark, np.array([[0.0], [5.0], [1.0]]), "abc")
    index = NeighborIndex(examples_df, 5, 1, cell_rows=1)
    assert collect_neighbor_ids(index.attach(examples_df)) == [
        [0, 2, 1],
        [1, 2, 0],
        [2, 0, 1],
    ]
    assert collect_neighbor_ids(
        NeighborIndex(examples_df.limit(0), 5, 1).attach(examples_df)
    ) == [[], [], []]


def test_model_reuses_index_across_batches(spark):
    examples_df = make_examples_df(spark, np.array([[0.0], [5.0]]), "ab")
    model = KnnClassifier(1).fit(examples_df)
    for batch_df, expected in ((examples_df.limit(0), []), (examples_df, ["a", "b"])):
        with scratch_scope(spark):
            assert [
                row.prediction for row in sorted(model.transform(batch_df).collect())
            ] == expected


def test_text_only_model_prunes_examples_without_changing_neighbors(spark):
    rng = np.random.default_rng(2)
    term_weights = rng.random((900, 6)) * (rng.random((900, 6)) < 0.4)
    term_weights /= np.maximum(
        np.linalg.norm(term_weights, axis=1, keepdims=True), 1e-12
    )
    points = np.hstack([term_weights[:800], rng.normal(size=(800, 8))])
    queries_df = make_examples_df(
        spark, np.hstack([term_weights[800:], np.zeros((100, 8))]), "q" * 100
    )
    model = KnnClassifier().fit(
        make_examples_df(spark, points, rng.integers(3, size=800))
    )
    pruned_model = model.for_bare_texts(6)
    assert pruned_model.examples.count < 200
    assert sorted(pruned_model.add_neighbors(queries_df).collect()) == sorted(
        model.add_neighbors(queries_df).collect()
    )


def test_text_only_model_gives_same_probabilities_without_shuffle(spark):
    rng = np.random.default_rng(4)
    points = prepend_term_weights(rng, rng.integers(-2, 3, (800, 3)))
    queries_df = make_examples_df(
        spark, prepend_term_weights(rng, np.zeros((300, 3))), "q" * 300
    )
    model = KnnClassifier().fit(
        make_examples_df(spark, points, rng.integers(3, size=800))
    )
    scored_df = model.for_bare_texts(150).add_probabilities(queries_df)
    assert "Exchange" not in get_physical_plan(scored_df)
    assert sorted(scored_df.collect()) == sorted(
        model.add_probabilities(queries_df).collect()
    )


@pytest.fixture(scope="module")
def exact(spark, larger_sample_dir):
    return knn_neighbors(spark, larger_sample_dir).toPandas()


@pytest.mark.parametrize(
    ("options", "share"),
    [({}, 0.9), ({"cell_rows": 256}, 0.85)],
    ids=["default", "tiny cells"],
)
def test_approximate_search_meets_recall_threshold(
    spark, larger_sample_dir, exact, options, share
):
    approximate = approx_knn_neighbors(spark, larger_sample_dir, **options).toPandas()
    max_distances = exact.groupby("ticket_id").squared_distance.max()
    assert approximate.groupby(
        "ticket_id"
    ).neighbor_id.nunique().to_dict() == dict.fromkeys(max_distances.index, 5)
    assert (
        approximate.squared_distance <= approximate.ticket_id.map(max_distances) + 2e-9
    ).mean() >= share
    matched = approximate.merge(exact, on=["ticket_id", "neighbor_id"])
    assert matched.squared_distance_x.tolist() == pytest.approx(
        matched.squared_distance_y.tolist()
    )


def test_high_fanout_queries_are_shuffled_in_batches(spark, monkeypatch):
    monkeypatch.setattr(
        "desktriage.operators.cells._MAX_BLOCK_ROWS",
        1_000 // spark.sparkContext.defaultParallelism,
    )
    points, queries = np.split(
        np.random.default_rng(11).normal(size=(1_000, 20)), [800]
    )
    index = NeighborIndex(
        make_examples_df(spark, points, "x" * 800), 5, 20, cell_rows=200
    )
    neighbors_df = index.attach(make_examples_df(spark, queries, "q" * 200))
    assert (
        len(
            {
                path.rsplit("/", 1)[0]
                for path in neighbors_df.inputFiles()
                if "/wave-" in path
            }
        )
        > 1
    )
    assert (
        collect_neighbor_ids(neighbors_df)
        == brute_force_knn(points, queries, 5)[0].tolist()
    )


def test_sparse_search_computes_exact_distances_for_few_candidates(monkeypatch):
    rng = np.random.default_rng(10)
    original_measure = sparse_nearest._measure
    pair_counts = []
    points, queries = (
        prepend_term_weights(rng, 2 * rng.normal(size=(count, 6)))
        for count in (20_000, 300)
    )
    monkeypatch.setattr(
        sparse_nearest,
        "_measure",
        lambda *args: pair_counts.append(len(args[-1])) or original_measure(*args),
    )
    vectors = (
        to_sparse_vectors(matrix, np.arange(156), 156) for matrix in (queries, points)
    )
    indices, _ = find_nearest_vectors(*vectors, 156, 5, np.full(300, np.inf))
    assert indices.tolist() == brute_force_knn(points, queries, 5)[0].tolist()
    assert 5 * 300 <= sum(pair_counts) < 8 * 300


def test_rows_are_compared_with_first_level_centroids_without_shuffle(spark):
    df = make_examples_df(spark, np.random.default_rng(12).random((600, 2)), "x" * 600)
    tree = CellTree(df, 2, 400, seed=1)
    schema = spark.range(0).selectExpr("id AS pairs").schema.toNullable()
    pair_counts_df = tree.meet(
        assign_root_cell(df),
        lambda queries, centroids: queries.from_pydict(
            {"pairs": [len(queries) * len(centroids)]}
        ),
        schema,
        tree.levels[0],
    )
    assert "Exchange" not in get_physical_plan(pair_counts_df)
    assert (
        sum(row.pairs for row in pair_counts_df.collect())
        == 600 * tree.levels[0].count()
    )
