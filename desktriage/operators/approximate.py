"""Approximate nearest neighbour search with a bounded cost per query.

The examples are indexed in the same tree as for exact search, but with small cells. At each level, a query probes only
the few cells with the nearest centroids rather than every cell that might contain a neighbour. Those cells are close
together, so a query is shuffled once per coarse cell (district) that contains any of them, not once per probed cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from desktriage.functions.sparse_nearest import find_nearest_vectors
from desktriage.functions.vectors import (
    iter_batch_slices,
    to_list_array,
    to_dense_matrix,
)
from desktriage.layout import SEED
from desktriage.operators.cells import CellTree, compute_cell_load, count_stored_entries
from desktriage.operators.neighbors import (
    NeighborIndex,
    merge_top_k,
    neighbors_schema,
    vector_digest,
)
from desktriage.runtime import broadcast_if_small, materialize

MAX_CELL_ROWS = 2_048
DEFAULT_PROBES = 12

_COARSE_CELL_ROWS = 400_000


class ApproximateIndex(NeighborIndex):
    """Nearest neighbour index that searches ``max(probes, k)`` cells per query.

    The examples are scanned several times rather than copied, so they should come from a materialized table.
    """

    def __init__(
        self,
        examples: DataFrame,
        k: int,
        width: int,
        cell_rows: int = MAX_CELL_ROWS,
        seed: int = SEED,
        probes: int = DEFAULT_PROBES,
    ):
        super().__init__(examples, k, width, cell_rows, seed)
        self.probes = max(probes, k)

    def probed_cells(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and cell to search.

        ``queries`` must be materialized, have the columns ``_row, features, cell`` and be assigned to the root cell.
        """
        probes_df = queries.withColumn("cell", F.array("cell"))
        for level, load_centroids in zip(
            self.tree.levels, self.tree.carried, strict=True
        ):
            if load_centroids:
                probe_children = partial(
                    _nearest_children, self.width, self.probes, load_centroids
                )
                next_probes_df = probes_df.mapInArrow(
                    probe_children, probes_df.schema.toNullable()
                )
            else:
                centroids = level.select("cell", "child", F.lit(""), "centre").toDF(
                    "cell", "id", "label", "features"
                )
                candidates_df = self._search(
                    probes_df.withColumn("cell", F.explode("cell")),
                    self.probes,
                    centroids,
                )
                nearest_df = queries.join(
                    merge_top_k(candidates_df, self.probes), "_row"
                )
                next_probes_df = nearest_df.select(
                    "_row", "features", F.col("neighbors.id").alias("cell")
                )
            probes_df = materialize(next_probes_df, "probes")
        return probes_df.withColumn("cell", F.explode("cell"))

    def _plant(self, points: DataFrame, cell_rows: int, seed: int) -> CellTree:
        """Build the cell tree, keeping only the first k copies of each vector by ID.

        Later copies can never be among the k nearest neighbours. Duplicates are identified by digest alone.
        """
        hashed_df = points.withColumn("_digest", F.struct(*vector_digest()))
        ranked_df = hashed_df.withColumn(
            "copy", F.rank().over(Window.partitionBy("_digest").orderBy("id"))
        )
        excess_df = materialize(
            ranked_df.where(F.col("copy") > self.k).select("id", "_digest"),
            "spare-copies",
        )
        pruned_df = hashed_df.join(
            broadcast_if_small(excess_df), excess_df.columns, "left_anti"
        ).select(points.columns)
        return CellTree(
            pruned_df, self.width, cell_rows, seed, has_bounds=False, is_stored=True
        )

    def _neighbors(self, queries: DataFrame) -> DataFrame:
        if not self.tree.levels:
            return super()._neighbors(queries)
        coarse_tree, leaf_mapping = self.tree.in_districts(_COARSE_CELL_ROWS)
        leaf_probes = (
            self.probed_cells(queries)
            .select("_row", F.col("cell").alias("leaf"))
            .join(leaf_mapping, "leaf")
        )
        coarse_probes = (
            leaf_probes.repartition("_row")
            .groupBy("_row", "cell")
            .agg(F.collect_list("leaf").alias("leaves"))
        )
        routed_queries = queries.drop("cell").join(coarse_probes, "_row")
        search_fn = partial(_search_leaves, self.k, self.width)
        query_sizes = queries.select("_row", count_stored_entries().alias("stored"))
        cell_load = compute_cell_load(
            query_sizes.join(coarse_probes, "_row"), F.col("stored")
        )
        schema = neighbors_schema(coarse_tree.points)
        return merge_top_k(
            coarse_tree.meet(
                routed_queries, search_fn, schema, None, 2 * self.k, crowds=cell_load
            ),
            self.k,
        )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of each list element."""
    return (
        np.arange(len(lists)).repeat(lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


def _nearest_children(
    width: int, probes: int, carried: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each query's ``cell`` list with the child cells whose centroids are nearest."""
    centroids = carried()
    for queries in (
        chunk for batch in batches for chunk in iter_batch_slices(batch, width)
    ):
        query_idx, children, _ = centroids.nearest(
            to_dense_matrix(queries["features"], width),
            *_flatten_lists(queries["cell"]),
            probes,
        )
        cells = to_list_array(children, np.bincount(query_idx, minlength=len(queries)))
        yield pa.record_batch(
            {name: queries[name] for name in queries.column_names} | {"cell": cells}
        )


def _group_rows_by_key(keys: np.ndarray, row_idx: np.ndarray) -> dict[int, np.ndarray]:
    order = keys.argsort(kind="stable")
    unique_keys, offsets = np.unique(keys[order], return_index=True)
    return dict(
        zip(unique_keys.tolist(), np.split(row_idx[order], offsets)[1:], strict=True)
    )


def _search_leaves(k: int, width: int, queries: pa.Table, points: pa.Table) -> pa.Table:
    """Find each query's k nearest neighbours among the points whose ``leaf`` is in its ``leaves`` list."""
    points = points.sort_by("id")
    query_vectors = queries["features"].combine_chunks()
    point_vectors = points["features"].combine_chunks()
    points_by_leaf = _group_rows_by_key(
        points["leaf"].to_numpy(), np.arange(len(points))
    )
    query_rows, leaves = _flatten_lists(queries["leaves"].combine_chunks())
    neighbor_idx = np.full((len(queries), k), len(points))
    distances = np.full((len(queries), k), np.inf)
    for leaf, query_idx in _group_rows_by_key(leaves, query_rows).items():
        if (point_idx := points_by_leaf.get(leaf)) is not None:
            candidates, sq_dists = find_nearest_vectors(
                query_vectors.take(query_idx),
                point_vectors.take(point_idx),
                width,
                k,
                distances[query_idx, -1],
            )
            candidates = np.hstack(
                [neighbor_idx[query_idx], np.append(point_idx, len(points))[candidates]]
            )
            order = np.lexsort(
                (candidates, sq_dists := np.hstack([distances[query_idx], sq_dists]))
            )[:, :k]
            neighbor_idx[query_idx], distances[query_idx] = (
                np.take_along_axis(arr, order, 1) for arr in (candidates, sq_dists)
            )
    is_valid = neighbor_idx < len(points)
    neighbor_cols = [
        points[name].combine_chunks().take(neighbor_idx[is_valid])
        for name in ("id", "label")
    ]
    neighbors = pa.StructArray.from_arrays(
        [distances[is_valid], *neighbor_cols], ["squared_distance", "id", "label"]
    )
    result = pa.table(
        {
            "_row": queries["_row"],
            "neighbors": to_list_array(neighbors, is_valid.sum(axis=1)),
        }
    )
    return result.filter(is_valid.any(axis=1))
