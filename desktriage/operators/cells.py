"""Spatial partitioning of vectors into cells of bounded size, and the join that routes rows to a cell.

Cells form a tree. Level by level, Spark splits each oversized cell around the k-means centroids of a sample of its
points. Levels are stored as tables, like the vectors themselves. A level's centroids are broadcast if they fit in a
task's memory, and are otherwise equi-joined to the rows on the cell. The tree can therefore be of any size, and is
identical on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from copy import copy
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from desktriage.functions.centres import CentroidTable
from desktriage.functions.draws import uniform
from desktriage.functions.nearest import TIE_TOLERANCE, nearest, max_projection_width
from desktriage.functions.vectors import (
    MAX_DENSE_ENTRIES,
    iter_batch_slices,
    to_dense_matrix,
    to_sparse_vectors,
)
from desktriage.runtime import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    run_concurrently,
    create_local_df,
    materialize,
)

# A block holds at most 160 MB of numeric data, counting a row's ID and label as 16 entries. Each side of a block join
# is shuffled once per block of the other side, so blocks are as large as task memory allows.
_BLOCK_ENTRIES, _ROW_OVERHEAD = 20_000_000, 16
_MIN_BLOCK_ROWS, _MAX_BLOCK_ROWS = 1_000, 400_000

# Overlap the waves of a join to keep the cores busy while a wave's last tasks finish.
_CONCURRENT_WAVES = 2

# Broadcast a level's centroids if they need no more memory than one block pair of a join.
_MAX_BROADCAST_BLOCKS = 2

# Matrices of this size stay in the CPU cache. Larger ones would be mapped and zeroed on every allocation.
_CPU_CACHE_ENTRIES = 2**18

_MAX_CHILDREN = 256
_SAMPLE_PER_CHILD = 64
_KMEANS_ITERATIONS = 8
# A cell that is still oversized at this depth is split evenly by hash instead of being clustered.
_MAX_CLUSTERED_LEVELS = 10


def rows_per_block(width: int) -> int:
    """Return the maximum number of vectors of this width that a task may hold on each side of a block join."""
    return max(1, min(_MAX_BLOCK_ROWS, _BLOCK_ENTRIES // (width + _ROW_OVERHEAD)))


def root_cell() -> Column:
    """Return the ID of the root cell, which contains all points."""
    return F.lit(0).cast("long")


def explode_range(count: Column) -> Column:
    """Generate one row per integer in ``[0, count)``. ``count`` must be positive."""
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def count_stored_entries() -> Column:
    """Return the number of entries stored in the ``features`` vector."""
    return F.size(F.unwrap_udt("features")["values"])


def compute_cell_load(queries: DataFrame, stored_entries: Column) -> DataFrame:
    """Compute the query count and the mean of ``stored_entries`` for each ``cell``."""
    aggs = (
        F.count("*").alias("_crowd"),
        F.lit(1).alias("_parts"),
        F.avg(stored_entries).alias("_stored"),
    )
    return queries.groupBy("cell").agg(*aggs)


class CellTree:
    """Hierarchical k-means tree that partitions vectors into cells of at most ``cell_rows`` rows.

    :attr:`points` holds the input rows (``id, features, ...``) with their assigned ``cell``.

    Each table in :attr:`levels` has one row per ``child`` of a ``cell``, with its ``size`` and ``centre``. With
    ``has_bounds``, it also has the ``radius`` of the child's bounding sphere and the ``low`` and ``high`` corners of
    its bounding box. The root is not listed.
    For each level, :attr:`carried` holds a function that loads the broadcast :class:`CentroidTable` in a task, or None
    if there are too many centroids to broadcast.

    The points are scanned several times, so they are materialized first unless ``is_stored`` says they already are.
    """

    def __init__(
        self,
        points: DataFrame,
        width: int,
        cell_rows: int,
        seed: int,
        has_bounds: bool = True,
        is_stored: bool = False,
    ):
        self.width = width
        self.cell_rows = cell_rows
        self.has_bounds = has_bounds
        self.levels = []
        self.carried = []
        self._cores = points.sparkSession.sparkContext.defaultParallelism
        root_df = points.withColumn("cell", root_cell())
        self.points = root_df if is_stored else materialize(root_df, "cells")
        self.count, self._stored = self.points.agg(
            F.count("*"), F.zeroifnull(F.avg(count_stored_entries()))
        ).first()
        largest_cell_size = self.count
        self._sizes = create_local_df(
            points.sparkSession, [(0, self.count)], "cell long, size long"
        )
        if is_stored and largest_cell_size <= cell_rows:
            self.points = materialize(root_df, "cells")
        while largest_cell_size > cell_rows:
            self._add_level(materialize(self._centres(seed), "centres"))
            largest_cell_size = self._sizes.agg(F.max("size")).first()[0]

    def locate(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a leaf cell by following the nearest centroid at each level.

        ``rows`` must be materialized, with a key as the first column, a ``features`` column and the root ``cell``.
        """
        for level, load_centroids in zip(self.levels, self.carried, strict=True):
            rows = materialize(
                self._step_down(rows, level, load_centroids).drop("_distance"),
                "located",
            )
        return rows

    def in_districts(self, coarse_cell_rows: int) -> tuple[CellTree, DataFrame]:
        """Return a coarse tree for use with :meth:`meet`, and a table mapping each ``leaf`` to its coarse ``cell``.

        A leaf's coarse cell (district) is the largest non-root cell that contains it and has at most
        ``coarse_cell_rows`` rows. The points keep their original cell in the ``leaf`` column.
        """
        mapping_df = (
            self.levels[0]
            .select("child", "child", "size")
            .toDF("cell", "district", "rows")
        )
        for level in self.levels[1:]:
            within_limit = F.col("rows") <= coarse_cell_rows
            mapping_df = mapping_df.join(level, "cell").select(
                F.col("child").alias("cell"),
                F.when(within_limit, F.col("district"))
                .otherwise(F.col("child"))
                .alias("district"),
                F.when(within_limit, F.col("rows"))
                .otherwise(F.col("size"))
                .alias("rows"),
            )
        leaf_mapping = materialize(mapping_df.toDF("leaf", "cell", "size"), "districts")
        coarse_tree = copy(self)
        coarse_tree._sizes, leaf_mapping = leaf_mapping.drop(
            "leaf"
        ).distinct(), broadcast_if_small(leaf_mapping.drop("size"))
        assigned_df = self.points.withColumnRenamed("cell", "leaf").join(
            leaf_mapping.toDF("leaf", "district"), "leaf"
        )
        coarse_tree.points = assigned_df.withColumnRenamed("district", "cell").select(
            *self.points.columns, "leaf"
        )
        coarse_tree.cell_rows, coarse_tree.levels, coarse_tree.carried = (
            math.ceil(self.count / coarse_tree._sizes.count()),
            [],
            [],
        )
        return coarse_tree, leaf_mapping

    def meet(
        self,
        queries: DataFrame,
        work: Callable,
        schema: StructType,
        few: DataFrame | None = None,
        result_entries: int = 0,
        in_waves: bool = False,
        crowds: DataFrame | None = None,
    ) -> DataFrame:
        """Block-join queries to points on ``cell``, applying ``work`` to each pair of query and point blocks.

        Both sides are hashed into blocks by their first column, so a skewed cell is spread across many tasks.
        If ``few`` is given, it replaces the points and should have only a few rows per cell. If all queries then
        target the same cell, as at the root, its rows are joined map-side and the queries are not shuffled.
        Blocks are sized from the vectors' stored entries and ``result_entries``, the number of output values per query.
        If the queries are expensive to compute, pass their :func:`compute_cell_load` result as ``crowds``.

        When queries probe most cells, row replication grows quadratically with table size. ``in_waves`` shuffles only
        about as many query rows at a time as there are points, and materializes each wave's result so that its
        shuffle files can be cleaned up.
        """
        extra_entries = max_projection_width(self.width) + result_entries
        rows_per_part = (
            self._block_rows(4 * self.count, self._stored + extra_entries)
            if few is None
            else None
        )
        candidates = self.points if few is None else few
        crowds = (
            compute_cell_load(queries, count_stored_entries())
            if crowds is None
            else crowds
        )
        if rows_per_part:
            crowds = crowds.join(self._sizes, "cell").withColumn(
                "_parts", F.ceil(F.col("size") / rows_per_part)
            )
        cost = (F.col("_crowd") * (F.col("size") if rows_per_part else 1)).alias(
            "_cost"
        )
        crowds = broadcast_if_small(
            crowds.select("cell", "_crowd", "_parts", "_stored", cost).where(
                "_parts > 0"
            )
        )
        totals = crowds.agg(
            F.expr("sum(_crowd * _parts)"), F.sum("_parts"), F.max("_stored")
        ).first()
        num_query_rows, num_parts, stored_entries = (total or 0 for total in totals)
        if few is not None and num_parts == 1:
            lookup_table = few.join(crowds.select("cell"), "cell").toArrow()
            return queries.mapInArrow(
                partial(_apply_map_side, work, lookup_table), schema
            )
        rows_per_shard = self._block_rows(
            num_query_rows, stored_entries + extra_entries
        )
        num_candidates = num_parts * min(self.cell_rows, rows_per_part or _MAX_CHILDREN)
        candidates_per_task = self._block_rows(
            num_candidates, self._stored + extra_entries
        )
        num_tasks = max(
            1,
            math.ceil(num_query_rows / rows_per_shard),
            math.ceil(num_candidates / candidates_per_task),
        )
        num_shards = F.ceil(F.col("_crowd") / rows_per_shard)
        # With very many cells, hashing balances the load well enough.
        can_collect = num_parts <= MAX_BROADCAST_ROWS
        crowds = (
            _order_block_pairs_by_cost(crowds, rows_per_shard)
            if can_collect
            else crowds.withColumn("_first", F.hash("cell"))
        )
        num_waves = min(
            math.ceil(_CONCURRENT_WAVES * num_query_rows / max(self.count, 1)),
            num_tasks // self._cores,
        )
        num_waves = max(num_waves, 1) if in_waves else 1

        def group_by_block_pair(
            df: DataFrame, shard: Column, part: Column, wave: int
        ) -> GroupedData:
            salted_df = df.join(crowds, "cell").select(
                "*", shard.alias("_shard"), part.alias("_part")
            )
            pair_id = F.col("_shard") * F.col("_parts") + F.col("_part")
            task_id = F.pmod(F.col("_first") + pair_id, num_tasks)
            wave_df = (
                salted_df.where(task_id % num_waves == wave)
                if num_waves > 1
                else salted_df
            )
            keyed_df = wave_df.select(
                *df.columns,
                pair_id.alias("_pair"),
                (task_id / num_waves).cast("int").alias("_task"),
            )
            return keyed_df.repartitionById(
                math.ceil(num_tasks / num_waves), "_task"
            ).groupBy("_task", "cell", "_pair")

        def join_wave(wave: int) -> DataFrame:
            left = group_by_block_pair(
                queries,
                F.pmod(F.xxhash64(queries.columns[0]), num_shards),
                explode_range(F.col("_parts")),
                wave,
            )
            right = group_by_block_pair(
                candidates,
                explode_range(num_shards),
                F.pmod(F.xxhash64(candidates.columns[0]), "_parts"),
                wave,
            )
            cogrouped = left.cogroup(right)
            result_df = cogrouped.applyInArrow(
                lambda left_block, right_block: work(
                    left_block.drop(["_pair", "_task"]), right_block
                ),
                schema,
            )
            return materialize(result_df, "wave") if in_waves else result_df

        jobs = [partial(join_wave, wave) for wave in range(num_waves)]
        return reduce(
            DataFrame.union,
            run_concurrently(queries.sparkSession, jobs, _CONCURRENT_WAVES),
        )

    def _block_rows(self, rows: int, entries_per_row: float) -> int:
        """Return a block size that spreads ``rows`` across the cores, subject to the minimum size and memory limit."""
        return min(
            rows_per_block(math.ceil(entries_per_row)),
            max(_MIN_BLOCK_ROWS, math.ceil(rows / self._cores)),
        )

    def _add_level(self, centroids: DataFrame) -> None:
        """Add a level and assign the points to its cells.

        Points in a cell that is not split only get a new cell ID and are not materialized again.
        """
        spark = centroids.sparkSession
        load_centroids = None
        if centroids.count() <= _MAX_BROADCAST_BLOCKS * rows_per_block(self.width):
            table = centroids.select(
                "cell", "child", F.unwrap_udt("centre").alias("centre")
            ).toArrow()
            table = table.sort_by([("cell", "ascending"), ("child", "ascending")])
            load_centroids = partial(
                _collect_centroids, spark.sparkContext.broadcast(table), self.width
            )
        split_df, unsplit_df = self.points, None
        if self.levels:
            oversized_cells = broadcast_if_small(
                self._sizes.where(F.col("size") > self.cell_rows).select("cell")
            )
            subsets = (
                self.points.join(oversized_cells, "cell", how)
                for how in ("left_semi", "left_anti")
            )
            split_df, unsplit_df = (df.select(self.points.columns) for df in subsets)
        assigned_df = materialize(
            self._step_down(split_df, centroids, load_centroids), "cells"
        )
        points = assigned_df.drop("_distance")
        if unsplit_df is not None:
            assigned_df = assigned_df.unionByName(
                self._step_down(unsplit_df, centroids, load_centroids)
            )
            points = points.unionByName(
                unsplit_df.withColumn("cell", _child_cell_id(F.lit(0)))
            )
        bound_aggs = [
            F.sqrt(F.max("_distance") + TIE_TOLERANCE).alias("radius"),
            Summarizer.min(F.col("features")).alias("low"),
            Summarizer.max(F.col("features")).alias("high"),
        ]
        source_df, bound_aggs = (
            (assigned_df, bound_aggs) if self.has_bounds else (points, [])
        )
        cell_stats = source_df.groupBy(F.col("cell").alias("child")).agg(
            F.count("*").alias("size"), *bound_aggs
        )
        self.levels.append(
            level := materialize(centroids.join(cell_stats, "child"), "level")
        )
        self.carried.append(
            load_centroids
            and partial(load_centroids, level.select("child").toArrow()[0].to_numpy())
        )
        self.points, self._sizes = points, level.select(
            F.col("child").alias("cell"), "size"
        )

    def _centres(self, seed: int) -> DataFrame:
        """Compute each cell's child centroids, targeting a third of the size limit so that few children exceed it."""
        num_children = F.least(
            F.ceil(3 * F.col("size") / self.cell_rows), F.lit(_MAX_CHILDREN)
        )
        split_plan = self._sizes.withColumn(
            "children",
            F.when(F.col("size") > self.cell_rows, num_children).otherwise(1),
        )
        random_value = uniform(seed, f"cells {len(self.levels)}", F.col("id")).alias(
            "draw"
        )
        population = self.points.select("cell", "id", "features", random_value).join(
            broadcast_if_small(split_plan), "cell"
        )
        sample = population.where(
            F.col("draw") < _SAMPLE_PER_CHILD * F.col("children") / F.col("size")
        )
        schema = sample.select(
            "cell",
            F.lit(0).cast("long").alias("number"),
            F.col("features").alias("centre"),
        ).schema
        fit_kmeans = partial(
            _k_means, self.width, len(self.levels) < _MAX_CLUSTERED_LEVELS
        )
        centroids = sample.groupBy("cell").applyInArrow(
            lambda rows: fit_kmeans(rows), schema
        )
        return centroids.select(
            "cell", _child_cell_id(F.col("number")).alias("child"), "centre"
        )

    def _step_down(
        self,
        rows: DataFrame,
        centroids: DataFrame,
        carried: Callable[[], CentroidTable] | None,
    ) -> DataFrame:
        """Assign each row to the child cell with the nearest centroid and add the squared distance as ``_distance``."""
        hashed_df = rows.withColumn("_draw", F.xxhash64("cell", rows.columns[0]))
        schema = StructType([*rows.schema]).add("_distance", "double")
        if carried:
            return hashed_df.mapInArrow(
                partial(_assign_to_broadcast_children, self.width, carried), schema
            )
        return self.meet(
            hashed_df,
            partial(_assign_to_children, self.width),
            schema,
            centroids.select("cell", "child", "centre"),
        )


def _order_block_pairs_by_cost(crowds: DataFrame, rows_per_shard: int) -> DataFrame:
    """Number the block pairs by descending cost and add the index of each cell's first pair as ``_first``.

    Assigning pairs round-robin in this order balances the load across tasks and starts the longest tasks first.
    ``crowds`` is collected to the driver, so it must be small.
    """
    load_table = crowds.toArrow().sort_by("cell")
    num_queries, num_parts, cost = (
        load_table[name].to_numpy() for name in ("_crowd", "_parts", "_cost")
    )
    num_pairs = -(-num_queries // rows_per_shard) * num_parts
    order = np.argsort(-cost / num_pairs, kind="stable")
    schedule = load_table.take(order).append_column(
        "_first", pa.array(num_pairs[order].cumsum() - num_pairs[order])
    )
    return F.broadcast(crowds.sparkSession.createDataFrame(schedule))


def _child_cell_id(child_idx: Column) -> Column:
    return F.xxhash64("cell", child_idx.cast("long"))


def _collect_centroids(
    level: Broadcast, width: int, children: np.ndarray | None = None
) -> CentroidTable:
    """Load a level's broadcast centroids, optionally filtered to the given ``children``."""
    table = level.value
    return CentroidTable(
        (
            table
            if children is None
            else table.filter(np.isin(table["child"].to_numpy(), children))
        ),
        width,
    )


def _cache_sized_slices(rows: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Slice a batch so that each cell's rows form a matrix that fits in the CPU cache."""
    return iter_batch_slices(
        rows,
        width,
        min(MAX_DENSE_ENTRIES, _CPU_CACHE_ENTRIES * len(rows["cell"].unique())),
    )


def _assign_to_broadcast_children(
    width: int, carried: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centroids = carried()
    for rows in (
        chunk for batch in batches for chunk in _cache_sized_slices(batch, width)
    ):
        points = to_dense_matrix(rows["features"], width)
        cells, distances = centroids.homes(
            points, rows["cell"].to_numpy(), rows["_draw"].to_numpy()
        )
        passthrough_cols = {
            name: rows[name] for name in rows.column_names if name != "_draw"
        }
        yield pa.record_batch(
            passthrough_cols | {"cell": cells, "_distance": distances}
        )


def _apply_map_side(
    work: Callable, few: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from work(pa.table(batch), few).to_batches()


def _k_means(width: int, may_cluster: bool, sample: pa.Table) -> pa.Table:
    """Compute one cell's child centroids. If the sample forms a single cluster, all children get the same centroid."""
    points = to_dense_matrix(
        sample.sort_by([("draw", "ascending"), ("id", "ascending")])["features"], width
    )
    num_children = sample["children"][0].as_py()
    centroids = (
        points[:: math.ceil(len(points) / num_children)] if may_cluster else points[:1]
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = nearest(points, centroids, 1)[0][:, 0]
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    centroids = centroids.repeat(num_children if len(centroids) == 1 else 1, axis=0)
    vectors = to_sparse_vectors(centroids, np.arange(width), width).cast(
        sample["features"].type
    )
    cells = pa.repeat(sample["cell"][0], len(centroids))
    return pa.table(
        {"cell": cells, "number": np.arange(len(centroids)), "centre": vectors}
    )


def _assign_to_children(width: int, rows: pa.Table, children: pa.Table) -> pa.Table:
    children = children.sort_by("child")
    centroids = to_dense_matrix(children["centre"], width)
    matches = [
        nearest(to_dense_matrix(chunk, width), centroids, 1)
        for chunk in iter_batch_slices(rows["features"], width)
    ]
    assignments, distances = (
        np.concatenate(arrays)[:, 0]
        for arrays in zip(nearest(centroids[:0], centroids, 1), *matches)
    )
    if (centroids == centroids[0]).all():
        assignments = rows["_draw"].to_numpy() % len(centroids)
    passthrough_cols = {
        name: rows[name] for name in rows.column_names if name != "_draw"
    }
    return pa.table(
        passthrough_cols
        | {"cell": children["child"].take(assignments), "_distance": distances}
    )
