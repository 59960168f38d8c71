"""Salted left joins for skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.runtime import MAX_BROADCAST_ROWS, materialize

ROWS_PER_SALT = 50_000
_SALT, _PARTS = "_salt", "_parts"


def find_hot_keys(
    dfs: Sequence[DataFrame], join_key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return keys whose join output exceeds ``rows_per_salt`` rows, with each table's bucket count in ``_parts``.

    A key's join cardinality is the product of its row counts in the tables. All buckets share one size: the largest at
    which joining one bucket from each table stays within the limit. A table with fewer rows than that is not split.
    """
    union_df = reduce(
        DataFrame.union,
        [df.select(join_key, F.lit(i).alias("_table")) for i, df in enumerate(dfs)],
    )
    counts = [
        F.greatest(F.count_if(F.col("_table") == i), F.lit(1)).cast("double")
        for i in range(len(dfs))
    ]
    counts_df = (
        union_df.dropna(subset=join_key)
        .groupBy(join_key)
        .agg(F.array(*counts).alias("_counts"))
    )
    sorted_counts = [F.sort_array("_counts")[i] for i in range(len(dfs))]
    bucket_sizes = [
        F.pow(rows_per_salt / _product(sorted_counts[:i]), 1 / (len(dfs) - i))
        for i in range(len(dfs))
    ]
    n_buckets = F.transform(
        "_counts", lambda count: F.ceil(count / F.array_max(F.array(*bucket_sizes)))
    )
    return counts_df.where(_product(sorted_counts) > rows_per_salt).select(
        join_key, n_buckets.alias(_PARTS)
    )


def salted_left_join(
    left: DataFrame,
    sides: Sequence[DataFrame],
    join_key: str,
    row_id: str = "id",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``left`` to each side table on ``join_key``, returning every combination of matching rows.

    A hot key gets one salt per combination of table buckets (Afrati and Ullman, 2010). Each row is hashed to a bucket
    by its ``row_id`` and replicated to all salts of that bucket. Only the ``row_id`` of ``left`` is kept.
    """
    hot_keys = materialize(
        find_hot_keys([left, *sides], join_key, rows_per_salt), "hot-keys"
    )
    if not (n_hot_keys := hot_keys.count()):
        return reduce(
            lambda acc, side_df: acc.join(side_df.drop(row_id), join_key, "left"),
            sides,
            left,
        )
    if n_hot_keys <= MAX_BROADCAST_ROWS:
        hot_keys = F.broadcast(hot_keys)
    n_buckets = [F.coalesce(F.get(_PARTS, i), F.lit(1)) for i in range(len(sides) + 1)]

    def add_salt(df: DataFrame, index: int) -> DataFrame:
        bucket = F.pmod(F.xxhash64(row_id), n_buckets[index])
        stride = _product(n_buckets[:index])
        replica_ids = F.sequence(
            F.lit(0).cast("long"), stride * _product(n_buckets[index + 1 :]) - 1
        )
        salts = F.transform(
            replica_ids,
            lambda r: r % stride
            + bucket * stride
            + (r - r % stride) * n_buckets[index],
        )
        return df.join(hot_keys, join_key, "left").withColumn(_SALT, F.explode(salts))

    joined_df = add_salt(left, 0)
    for index, side_df in enumerate(sides, start=1):
        salted_df = (
            add_salt(side_df, index)
            .drop(row_id, _PARTS)
            .withColumn("_matched", F.lit(True))
        )
        # Drop replicas that join to an empty bucket: their key has matches under other salts.
        joined_df = joined_df.join(salted_df, [join_key, _SALT], "left").where(
            F.col("_matched") | (n_buckets[index] == 1)
        )
        joined_df = joined_df.drop("_matched")
    return joined_df.drop(_SALT, _PARTS)


def _product(factors: Sequence[Column]) -> Column:
    return math.prod(factors, start=F.lit(1))
