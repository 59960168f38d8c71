"""Exact and approximate quantiles that scale to large columns.

Spark's exact ``percentile`` collects every distinct value of a column in one task. :func:`exact_quantiles` instead
builds a histogram with a bounded number of bins, then refines only the bin that contains the target rank.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.functions.numbers import finite_or_null
from desktriage.functions.vectors import literal_array

# The first pass uses log-scale bins and later passes split a bin evenly, so five passes distinguish any two doubles.
_BINS_PER_DOUBLING = 64
_BINS_PER_RANGE = 4_096


def _interpolate(lower: float, upper: float, position: Fraction) -> float:
    """Linearly interpolate between two adjacent values using exact arithmetic."""
    return float(Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (position % 1))


def histogram_quantile(histogram: Mapping[int, int], probability: Fraction) -> float:
    """Return the exact, linearly interpolated quantile of a value-to-count histogram."""
    values = sorted(histogram)
    cum_counts = list(accumulate(histogram[value] for value in values))
    position = probability * (cum_counts[-1] - 1)
    lower, upper = [
        values[bisect_right(cum_counts, rank)]
        for rank in (math.floor(position), math.ceil(position))
    ]
    return _interpolate(lower, upper, position)


class _Bin(NamedTuple):
    low: float
    high: float
    size: int


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probability: Fraction
) -> dict[str, float | None]:
    """Return the exact, linearly interpolated quantile of each column's finite values, or None if it has none.

    Each pass processes the columns together. Small integers take one pass and monetary amounts usually take two.
    """
    quantiles: dict[str, float | None] = dict.fromkeys(columns)
    histograms = _count_bins(df, columns, _log_scale_bin())
    while histograms:
        unresolved = {}
        for name, bins in histograms.items():
            cum_counts = list(accumulate(bin_.size for bin_ in bins))
            position = probability * (cum_counts[-1] - 1)
            lower_idx, upper_idx = [
                bisect_right(cum_counts, rank)
                for rank in (math.floor(position), math.ceil(position))
            ]
            if lower_idx < upper_idx or bins[lower_idx].low == bins[lower_idx].high:
                quantiles[name] = _interpolate(
                    bins[lower_idx].high, bins[upper_idx].low, position
                )
            else:
                unresolved[name] = bins.pop(lower_idx)
        sub_bins = (
            _count_bins(df, list(unresolved), _sub_bin_index(unresolved.values()))
            if unresolved
            else {}
        )
        histograms = {
            name: sorted(histograms[name] + bins) for name, bins in sub_bins.items()
        }
    return quantiles


def _log_scale_bin() -> Column:
    """Return a log-scale bin index, non-decreasing in ``value``. All nonzero doubles exceed 2 ** -1100 in magnitude."""
    value = finite_or_null(F.col("value"))
    return F.signum(value) * F.zeroifnull(
        F.rint((F.log2(F.abs(value)) + 1_100) * _BINS_PER_DOUBLING)
    )


def _sub_bin_index(parent_bins: Iterable[_Bin]) -> Column:
    """Return a value's sub-bin index within its column's parent bin, or null if it falls outside that bin."""
    low, high, _ = [
        F.get(literal_array(field, "double"), "index")
        for field in zip(*parent_bins, strict=True)
    ]
    return F.when(
        F.col("value").between(low, high),
        F.rint((F.col("value") - low) / (high - low) * _BINS_PER_RANGE),
    )


def _count_bins(
    df: DataFrame, columns: Sequence[str], bin_expr: Column
) -> dict[str, list[_Bin]]:
    """Return each column's sorted histogram. ``bin_expr`` can reference the column's ``index`` and the ``value``."""
    bin_stats_df = (
        df.select(
            F.posexplode(F.array(*columns).cast("array<double>")).alias(
                "index", "value"
            )
        )
        .groupBy("index", bin_expr.alias("number"))
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    histograms = defaultdict(list)
    for index, _, *stats in sorted(
        row for row in bin_stats_df.collect() if row.number is not None
    ):
        histograms[columns[index]].append(_Bin(*stats))
    return histograms


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles in one pass, with a relative rank error of at most ``1 / accuracy``.

    The output columns are ``measure, percentile, n, value``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        F.struct(
            F.count(name).alias("n"),
            F.percentile_approx(name, probabilities, accuracy).alias("values"),
        ).alias(name)
        for name in columns
    ]
    return (
        df.select([finite_or_null(F.col(name)).alias(name) for name in columns])
        .agg(*sketches)
        .unpivot([], list(columns), "measure", "sketch")
        .select(
            "measure",
            "sketch",
            F.posexplode(F.lit(list(percentiles))).alias("index", "percentile"),
        )
        .select(
            "measure",
            "percentile",
            "sketch.n",
            F.get("sketch.values", "index").alias("value"),
        )
    )
