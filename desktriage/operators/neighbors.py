"""Exact k-nearest-neighbor join that prunes candidate pairs without generating them (based on Lu et al., 2012).

Examples are partitioned into the cells of a :class:`CellTree`. Each query first searches its own (home) cell, giving an
upper bound on its k-th neighbor distance. It is then joined down the tree level by level, pruning cells whose bounding
ball or box is beyond that bound, and searches the remaining cells. Each task compares a block of a cell's points with
a block of the queries routed to it and returns at most k neighbors per query; a window function merges the results.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from desktriage.functions.nearest import TIE_TOLERANCE
from desktriage.functions.sparse_nearest import find_nearest_vectors
from desktriage.functions.vectors import stored_entries, to_list_array, to_dense_matrix
from desktriage.layout import SEED
from desktriage.operators.cells import CellTree, root_cell
from desktriage.runtime import materialize

# Prefer large cells: a query is shuffled to every candidate cell, while a task skips a cell's distant regions for free.
MAX_CELL_ROWS = 400_000

# Distance bounds are differences of long sums, whose rounding error relative to their terms is well below this value.
_SUM_TOLERANCE = 1e-10


class NeighborIndex:
    """A k-NN index over ``id, label, features`` examples, with at most ``cell_rows`` per cell. Ids must be unique.

    With ``across_folds``, examples and queries need a ``fold`` column, and examples in a query's own fold are excluded.
    """

    def __init__(
        self,
        examples: DataFrame,
        k: int,
        width: int,
        cell_rows: int = MAX_CELL_ROWS,
        seed: int = SEED,
        across_folds: bool = False,
    ):
        self.k = k
        self.width = width
        self._compared = ["features", *["fold"] * across_folds]
        self.tree = self._plant(
            examples.select("id", "label", *self._compared), cell_rows, seed
        )

    def attach(self, queries: DataFrame) -> DataFrame:
        """Add ``neighbors``: the k examples nearest to ``features``, as sorted ``(squared_distance, id, label)``.

        Distances are rounded to 9 decimals and ties are broken by lowest id. The queries are materialized eagerly.
        """
        helper_cols = {"_row": F.monotonically_increasing_id(), "_cell": root_cell()}
        indexed_df = materialize(queries.withColumns(helper_cols), "queries")
        neighbors_df = self._neighbors(
            indexed_df.select("_row", *self._compared, F.col("_cell").alias("cell"))
        )
        neighbors = F.coalesce("neighbors", F.array()).alias("neighbors")
        return indexed_df.join(neighbors_df, "_row", "left").select(
            *queries.columns, neighbors
        )

    def search_at_home(self, queries: DataFrame) -> DataFrame:
        """Add the ``home`` cell and ``neighbors`` in it to materialized root-level ``_row, features, cell`` queries."""
        assigned_df = self.tree.locate(queries.withColumn("root", F.col("cell")))
        results = assigned_df.join(
            merge_top_k(self._search(assigned_df, self.k), self.k), "_row", "left"
        )
        return materialize(
            results.withColumnRenamed("cell", "home").withColumnRenamed("root", "cell"),
            "at-home",
        )

    def cells_in_reach(self, home_results: DataFrame) -> DataFrame:
        """Pair each query with every other ``cell`` that may have a point within ``reach``, its squared radius."""
        max_sq_dist = F.coalesce(
            F.get("neighbors.squared_distance", self.k - 1), F.lit(np.inf)
        )
        queries = home_results.select(
            "_row", *self._compared, "home", max_sq_dist.alias("reach"), "cell"
        )
        schema = queries.withColumn("cell", F.array("cell")).schema.toNullable()
        for level in self.tree.levels:
            candidates = self.tree.meet(
                queries, partial(_find_candidate_children, self.width), schema, level
            )
            queries = materialize(candidates, "reached").withColumn(
                "cell", F.explode("cell")
            )
        return queries.select("_row", *self._compared, "cell", "reach")

    def _plant(self, points: DataFrame, cell_rows: int, seed: int) -> CellTree:
        return CellTree(
            _limit_duplicate_vectors(points, self.k), self.width, cell_rows, seed
        )

    def _neighbors(self, queries: DataFrame) -> DataFrame:
        if not self.tree.levels:
            return merge_top_k(self._search(queries, self.k), self.k)
        home_results = self.search_at_home(queries)
        other_cell_results = self._search(
            self.cells_in_reach(home_results), self.k, in_waves=True
        )
        return merge_top_k(
            home_results.select("_row", "neighbors").union(other_cell_results), self.k
        )

    def _search(
        self,
        queries: DataFrame,
        k: int,
        centers: DataFrame | None = None,
        in_waves: bool = False,
    ) -> DataFrame:
        """Find each ``_row``'s ``neighbors`` in every block of its cell, or among the cell's ``centers`` if given."""
        schema = neighbors_schema(self.tree.points if centers is None else centers)
        return self.tree.meet(
            queries,
            partial(_search_block, k, self.width),
            schema,
            centers,
            2 * k,
            in_waves,
        )


def neighbors_schema(points: DataFrame) -> StructType:
    """Return the ``_row, neighbors`` output schema for a search over ``cell, id, label`` rows."""
    neighbors = F.array(F.struct(F.lit(0.0).alias("squared_distance"), "id", "label"))
    return points.select(
        F.col("cell").alias("_row"), neighbors.alias("neighbors")
    ).schema.toNullable()


def vector_digest() -> list[Column]:
    """Return two 64-bit hashes that together fingerprint the ``features`` vector."""
    return [F.xxhash64(F.lit(salt), F.unwrap_udt("features")) for salt in range(2)]


def merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge the partial ``neighbors`` lists of each ``_row``, keeping the k nearest."""
    rank = F.row_number().over(
        Window.partitionBy("_row").orderBy("neighbor.squared_distance", "neighbor.id")
    )
    ranked_df = candidates.select(
        "_row", F.explode("neighbors").alias("neighbor")
    ).withColumn("rank", rank)
    sorted_neighbors = F.array_sort(F.collect_list("neighbor"))
    return (
        ranked_df.where(F.col("rank") <= k)
        .groupBy("_row")
        .agg(sorted_neighbors.alias("neighbors"))
    )


def _limit_duplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Keep a vector's first k duplicates, as no others can be neighbors. Spark also applies this limit pre-shuffle."""
    window = Window.partitionBy(
        *vector_digest(), *points.drop("id", "label", "features").columns
    ).orderBy("id")
    return (
        points.withColumn("copy", F.row_number().over(window))
        .where(F.col("copy") <= k)
        .drop("copy")
    )


def _find_candidate_children(
    width: int, queries: pa.Table, children: pa.Table
) -> pa.Table:
    """Set each query's ``cell`` to the list of non-``home`` children whose bounding ball and box are within ``reach``.

    Distances are computed from the origin first, so a sparse query only needs corrections for its stored entries.
    """
    rows, cols, values = stored_entries(queries["features"])
    cols = cols.astype(int)
    max_sq_dist = queries["reach"].to_numpy() + TIE_TOLERANCE
    ids = children["child"].to_numpy()
    bounds = (
        to_dense_matrix(children[name], width) for name in ("centre", "low", "high")
    )
    is_candidate = ids[:, None] != queries["home"].to_numpy()

    def lower_bound(origin_sq_dist: float, terms: np.ndarray) -> np.ndarray:
        return (
            origin_sq_dist * (1 - _SUM_TOLERANCE)
            + np.bincount(rows, terms, len(queries))
        ) * (1 - _SUM_TOLERANCE)

    with np.errstate(over="ignore", invalid="ignore"):
        for mask, radius, center, low, high in zip(
            is_candidate, children["radius"].to_numpy(), *bounds, strict=True
        ):
            origin_sq_diffs = np.square(np.clip(0, low, high))
            query_sq_diffs = np.square(
                values - values.clip(low.take(cols), high.take(cols))
            )
            box_sq_dist = lower_bound(
                origin_sq_diffs.sum(), query_sq_diffs - origin_sq_diffs.take(cols)
            )
            center_sq_dist = lower_bound(
                center @ center, values * (values - 2 * center.take(cols))
            )
            mask &= ~(
                (box_sq_dist > max_sq_dist)
                | (center_sq_dist > np.square(np.sqrt(max_sq_dist) + radius))
            )
    candidate_cells = to_list_array(
        ids.take(is_candidate.T.nonzero()[1]), is_candidate.sum(axis=0)
    )
    return queries.drop_columns("cell").append_column("cell", candidate_cells)


def _search_block(k: int, width: int, queries: pa.Table, points: pa.Table) -> pa.Table:
    """Find each query's k nearest points, excluding its own ``fold`` and points beyond its ``reach``, if present."""
    id_order = pc.sort_indices(points["id"]).to_numpy().astype(int)
    max_sq_dist = _column_or_default(queries, "reach", np.inf)
    indices = np.full((len(queries), k), -1)
    distances = np.full((len(queries), k), np.inf)
    query_folds = _column_or_default(queries, "fold", -1)
    point_folds = _column_or_default(points, "fold", 0)
    for fold in np.unique(query_folds):
        query_idx, point_idx = (
            np.flatnonzero(query_folds == fold),
            id_order[point_folds[id_order] != fold],
        )
        vectors = [
            t["features"].take(idx).combine_chunks()
            for t, idx in ((queries, query_idx), (points, point_idx))
        ]
        nearest, sq_dists = find_nearest_vectors(
            *vectors, width, k, max_sq_dist[query_idx]
        )
        indices[query_idx, : len(point_idx)], distances[query_idx, : len(point_idx)] = (
            np.append(point_idx, -1)[nearest],
            sq_dists,
        )
    is_match = (indices >= 0) & (distances <= max_sq_dist[:, None])
    neighbor_cols = [
        points[name].combine_chunks().take(indices[is_match])
        for name in ("id", "label")
    ]
    neighbors = pa.StructArray.from_arrays(
        [distances[is_match], *neighbor_cols], ["squared_distance", "id", "label"]
    )
    results = pa.table(
        {
            "_row": queries["_row"],
            "neighbors": to_list_array(neighbors, is_match.sum(axis=1)),
        }
    )
    return results.filter(is_match.any(axis=1))


def _column_or_default(table: pa.Table, name: str, default: float) -> np.ndarray:
    return (
        table[name].to_numpy()
        if name in table.column_names
        else np.full(len(table), default)
    )
