"""Exact row numbering without shuffling a whole table or group into a single partition.

Rows are split into order-preserving buckets. A cumulative sum over the small table of bucket sizes gives each
bucket its offset, and a window function numbers the rows within each bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from desktriage.functions.draws import shuffle_digest
from desktriage.runtime import broadcast_if_small, materialize

# Maps a group's size to the first and last positions to return, inclusive.
PositionRange = Callable[[Column], tuple[Column, Column]]

# A three-digit hex prefix of the digest splits each group evenly into 4,096 buckets.
_DIGEST_DIGITS = 3


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    span: PositionRange | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the group size as ``total``.

    ``order_by`` must define a total order. If ``span`` is given, only rows in that range are numbered and returned.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Each query plan resamples the range boundaries, so materialize to keep the partition assignment stable.
    return _number_rows_by_bucket(
        materialize(partitioned_df, "ranges"),
        F.col("_range"),
        order_by,
        group_cols,
        span,
    ).drop("_range")


def add_shuffled_row_numbers(
    df: DataFrame,
    key_col: str,
    seed: int,
    purpose: str,
    group_cols: Sequence[str] = (),
    span: PositionRange | None = None,
) -> DataFrame:
    """Like :func:`add_row_numbers`, but ordered by a seeded hash of ``key_col``, which must be unique."""
    hashed_df = df.withColumn("_digest", shuffle_digest(seed, purpose, F.col(key_col)))
    bucket = F.substring("_digest", 1, _DIGEST_DIGITS)
    return _number_rows_by_bucket(
        hashed_df, bucket, ["_digest", key_col], group_cols, span
    ).drop("_digest")


def _number_rows_by_bucket(
    df: DataFrame,
    bucket: Column,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str],
    span: PositionRange | None,
) -> DataFrame:
    bucketed_df = df.withColumn("_bucket", F.struct(*group_cols, bucket.alias("_part")))
    sizes_df = bucketed_df.groupBy("_bucket").agg(F.count("*").alias("_size"))
    group_window = Window.partitionBy(*[F.col("_bucket")[name] for name in group_cols])
    offsets_df = sizes_df.withColumns(
        {
            "_offset": F.sum("_size").over(group_window.orderBy("_bucket"))
            - F.col("_size"),
            "total": F.sum("_size").over(group_window),
        }
    )
    if span:
        first, last = span(F.col("total"))
        overlaps_span = (F.col("_offset") <= last) & (
            F.col("_offset") + F.col("_size") > first
        )
        offsets_df = broadcast_if_small(offsets_df.where(overlaps_span))

    position = (
        F.col("_offset")
        + F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by))
        - 1
    )
    numbered_df = bucketed_df.join(offsets_df, "_bucket").select(
        *df.columns, position.alias("position"), "total"
    )
    return (
        numbered_df.where(F.col("position").between(*span(F.col("total"))))
        if span
        else numbered_df
    )
