"""Tests for load balancing of block pairs across tasks in a nearest-neighbour join, using synthetic vectors."""

import numpy as np
from pyspark.sql import functions as F

from desktriage.operators.cells import CellTree
from desktriage.runtime import materialize
from tests.support import make_examples_df


def test_distributes_cells_evenly_across_tasks_in_descending_cost_order(spark):
    tree = CellTree(
        make_examples_df(
            spark, np.random.default_rng(0).random((8_000, 2)), "x" * 8_000
        ),
        2,
        1_000,
        seed=1,
    )
    schema = spark.range(0).selectExpr("id AS pairs").schema.toNullable()
    queries_df = materialize(tree.points, "visitors")
    joined_df = tree.meet(
        queries_df,
        lambda points, queries: points.from_pydict(
            {"pairs": [len(points) * len(queries)]}
        ),
        schema,
    )
    pair_counts, task_ids = np.array(
        joined_df.withColumn("task", F.spark_partition_id()).collect()
    ).T
    assert len(pair_counts) > 16 and np.ptp(np.bincount(task_ids)) <= 1
    task_loads = np.bincount(task_ids, pair_counts)
    assert (np.diff(task_loads) <= 0).all() and np.ptp(task_loads) <= pair_counts.max()
