"""Reproducible splits, folds and samples of exact size. Results depend only on the seed and the keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.functions.draws import shuffle_digest
from desktriage.functions.numbers import floor_divide
from desktriage.layout import SEED
from desktriage.operators.ranking import add_row_numbers, add_shuffled_row_numbers
from desktriage.runtime import broadcast_if_small

VALIDATION_SHARE = Fraction(1, 5)
TEST_SHARE = Fraction(3, 10)


def stratified_split(
    df: DataFrame,
    key_col: str = "ticket_id",
    label_col: str = "department",
    fraction: Fraction = VALIDATION_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'validation' for ``fraction`` of each label's rows, rounded to the nearest row, else 'train'."""

    def validation_size(total: Column) -> Column:
        return floor_divide(
            total * 2 * fraction.numerator + fraction.denominator,
            2 * fraction.denominator,
        )

    return _assign_holdout(
        df, key_col, [label_col], validation_size, seed, "split", "validation"
    )


def holdout_split(
    df: DataFrame,
    key_col: str = "ticket_id",
    fraction: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add an unstratified ``split``: 'test' for ``fraction`` of all rows, rounded up, else 'train'."""

    def holdout_size(total: Column) -> Column:
        return floor_divide(
            total * fraction.numerator + fraction.denominator - 1, fraction.denominator
        )

    return _assign_holdout(df, key_col, [], holdout_size, seed, "holdout", "test")


def assign_stratified_folds(
    df: DataFrame,
    key_col: str = "ticket_id",
    label_col: str = "department",
    folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based ``fold``, assigned round-robin over each label's randomly ordered rows."""
    numbered_df = add_shuffled_row_numbers(df, key_col, seed, "fold", [label_col])
    return numbered_df.select(
        *df.columns, (F.col("position") % folds).cast("int").alias("fold")
    )


def sample_exactly(
    df: DataFrame, size: int, key_col: str = "ticket_id", seed: int = SEED
) -> DataFrame:
    """Return a random sample of ``size`` rows, or all rows if there are fewer, with a one-based ``position``."""
    sampled_df = (
        df.withColumn("_digest", shuffle_digest(seed, "sample", F.col(key_col)))
        .orderBy("_digest", key_col)
        .limit(size)
    )
    entry = F.struct("_digest", key_col, F.struct(*df.columns).alias("row"))
    numbered_df = sampled_df.agg(
        F.array_sort(F.collect_list(entry)).alias("entries")
    ).select(F.posexplode("entries"))
    return numbered_df.select((F.col("pos") + 1).alias("position"), "col.row.*")


def slice_from_fraction(
    df: DataFrame, order_col: str, start_fraction: Fraction, size: int
) -> DataFrame:
    """Return ``size`` consecutive rows with their ``position``, starting at ``start_fraction`` of the row count.

    Rows are ordered by ``order_col``, which must be unique.
    """

    def position_range(total: Column) -> tuple[Column, Column]:
        first = floor_divide(
            total * start_fraction.numerator, start_fraction.denominator
        )
        return first, first + size - 1

    return add_row_numbers(df, [order_col], span=position_range).drop("total")


def _assign_holdout(
    df: DataFrame,
    key_col: str,
    group_cols: Sequence[str],
    size_fn: Callable[[Column], Column],
    seed: int,
    purpose: str,
    holdout_name: str,
) -> DataFrame:
    """Add ``split`` by comparing each row with its group's last holdout key, which avoids shuffling the full rows."""
    sort_key = F.struct(
        shuffle_digest(seed, purpose, F.col(key_col)).alias("digest"),
        F.col(key_col).alias("key"),
    )
    boundary_df = add_shuffled_row_numbers(
        df.select(key_col, *group_cols),
        key_col,
        seed,
        purpose,
        group_cols,
        lambda n: (size_fn(n) - 1, size_fn(n) - 1),
    )
    if group_cols:
        cutoffs_df = broadcast_if_small(
            boundary_df.select(
                F.struct(*group_cols).alias("_group"), sort_key.alias("_cut")
            )
        )
        with_cutoff_df = df.join(
            cutoffs_df, F.struct(*group_cols) == F.col("_group"), "left"
        )
    else:
        with_cutoff_df = df.withColumn("_cut", boundary_df.select(sort_key).scalar())
    return with_cutoff_df.select(
        *df.columns,
        F.when(sort_key <= F.col("_cut"), holdout_name)
        .otherwise("train")
        .alias("split"),
    )
