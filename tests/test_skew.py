"""Tests for deduplication, joins, ranking and splits on data skewed toward one key or label."""

from collections import Counter
from fractions import Fraction
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from desktriage.operators import splits
from desktriage.operators.dedup import keep_first
from desktriage.operators.joins import find_hot_keys, salted_left_join
from desktriage.operators.ranking import add_row_numbers
from desktriage.runtime import create_local_df
from tests.support import assert_same_rows, get_physical_plan


def make_skewed_table(spark, value_col: str, hot_key: str, num_rows: int = 30_000):
    """Build a table where a third of the rows have ``hot_key`` and the other tables' hot keys each appear twice."""
    key = (
        F.when(F.col("id") % 3 == 0, hot_key)
        .when(
            F.col("id") < 9,
            F.get(F.lit(["a", "b", "c"]), (F.col("id") / 3).cast("int")),
        )
        .when(F.col("id") > 11, (F.col("id") * len(value_col)).cast("string"))
    )
    return spark.range(num_rows).select(
        "id", key.alias("key"), F.col("id").alias(value_col)
    )


@pytest.fixture
def shuffle_joins_only(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_deduplication_keeps_entire_first_row(spark):
    rows = [(3, "k", "later", 1.0), (2, "k", None, 2.0), (1, "K", "other", None)]
    deduplicated_df = keep_first(
        create_local_df(spark, rows, "id long, ticket_id string, text string, x double")
    )
    assert sorted(deduplicated_df.collect()) == [
        (1, "K", "other", None),
        (2, "k", None, 2.0),
    ]
    assert "partial_min_by" in get_physical_plan(deduplicated_df)


def test_salted_join_matches_plain_join_and_spreads_hot_keys_across_partitions(
    spark, shuffle_joins_only
):
    left_df = make_skewed_table(spark, "x", "a")
    first_df = make_skewed_table(spark, "yy", "b")
    second_df = make_skewed_table(spark, "zzzz", "c")
    hot_keys_df = find_hot_keys(
        [left_df, first_df, second_df], "key", rows_per_salt=4_000
    )
    assert dict(hot_keys_df.collect()) == {
        "a": [11, 1, 1],
        "b": [1, 11, 1],
        "c": [1, 1, 11],
    }
    joined_df = salted_left_join(
        left_df, [first_df, second_df], "key", rows_per_salt=4_000
    )
    assert_same_rows(
        joined_df,
        left_df.join(first_df.drop("id"), "key", "left").join(
            second_df.drop("id"), "key", "left"
        ),
    )
    task_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key")
        .agg(F.count_distinct("task"))
    )
    assert all(
        count > 1
        for _, count in task_counts_df.where(F.col("key").isin("a", "b", "c")).collect()
    )


def test_key_skewed_only_by_join_fanout_is_salted(spark, shuffle_joins_only):
    left_df, *right_dfs = [
        spark.range(300).selectExpr("id", "'k' AS key", f"id AS {name}")
        for name in "xyz"
    ]
    by_partition = salted_left_join(left_df, right_dfs, "key").groupBy(
        F.spark_partition_id()
    )
    _, counts, checksums = zip(
        *by_partition.agg(F.count("*"), F.sum(F.expr("x * y + z"))).collect(),
        strict=True,
    )
    assert (sum(counts), sum(checksums)) == (
        300**3,
        300 * sum(range(300)) ** 2 + 300**2 * sum(range(300)),
    )
    assert max(counts) < 300**3 / 5


def test_salted_join_handles_many_hot_keys_without_duplicating_unmatched_rows(
    spark, shuffle_joins_only
):
    def make_table(value_col: str, num_keys: int, rows_per_key: int):
        return spark.range(num_keys * rows_per_key).selectExpr(
            "id", f"id % {num_keys} AS key", f"id AS {value_col}"
        )

    left_df = make_table("x", 1_500, 5)
    first_df = make_table("y", 1_200, 3)
    second_df = make_table("z", 1_400, 4)
    assert (
        find_hot_keys([left_df, first_df, second_df], "key", rows_per_salt=4)
        .where("array_max(_parts) > 1")
        .count()
        == 1_500
    )
    expected_df = left_df.join(first_df.drop("id"), "key", "left").join(
        second_df.drop("id"), "key", "left"
    )
    assert_same_rows(
        salted_left_join(left_df, [first_df, second_df], "key", rows_per_salt=4),
        expected_df,
    )


def test_row_numbers_are_exact_within_skewed_group(spark, shuffle_joins_only):
    df = make_skewed_table(spark, "x", "a", 6_000).withColumn(
        "group", F.when(F.col("id") % 5 > 0, "hot")
    )
    numbered = add_row_numbers(df, ["key", "id"], ["group"]).collect()
    for group in ("hot", None):
        group_rows = sorted(
            (row for row in numbered if row.group == group),
            key=lambda row: (row.key or "", row.id),
        )
        assert [(row.position, row.total) for row in group_rows] == [
            (i, len(group_rows)) for i in range(len(group_rows))
        ]
    assert len(numbered) == 6_000


def test_splits_have_exact_sizes_regardless_of_row_order(spark):
    sizes = {"hot": 2_001, "one": 1, "two": 2, "three": 3, "eight": 8}
    rows = [
        (f"{label}-{n}", label) for label, size in sizes.items() for n in range(size)
    ]
    df = create_local_df(spark, rows, "ticket_id string, department string")
    split_df = splits.stratified_split(df)
    assert Counter(
        row.department for row in split_df.collect() if row.split == "validation"
    ) == Counter(hot=400, three=1, eight=2)
    assert_same_rows(splits.stratified_split(df.repartition(5)), split_df)

    holdout_ids = {
        row.ticket_id
        for row in splits.holdout_split(df).collect()
        if row.split == "test"
    }
    hash_ordered_ids = sorted(
        (key for key, _ in rows),
        key=lambda key: md5(f"42|holdout|{key}".encode()).hexdigest(),
    )
    assert holdout_ids == set(hash_ordered_ids[:605])

    fold_sizes = Counter(
        row.fold
        for row in splits.assign_stratified_folds(df).collect()
        if row.department == "hot"
    )
    assert fold_sizes == {0: 401, 1: 400, 2: 400, 3: 400, 4: 400}


def test_sample_and_slice_handle_fewer_rows_than_requested(spark):
    df = create_local_df(
        spark, [(n * n, f"T{n}") for n in range(7)], "id long, ticket_id string"
    )
    assert sorted(
        row.position for row in splits.sample_exactly(df, 20).collect()
    ) == list(range(1, 8))
    assert sorted(
        splits.slice_from_fraction(df, "id", Fraction(4, 5), 10).collect()
    ) == [(25, "T5", 5), (36, "T6", 6)]
