"""Tests for parsing, quantiles and numeric column cleaning."""

import datetime
from fractions import Fraction
from math import ceil, floor, inf, nan

import numpy as np
import pytest

from desktriage.functions import numbers
from desktriage.operators.cleaning import (
    LengthBounds,
    derive_ratios,
    impute_and_clip,
    fit_medians,
    imputation_report,
)
from desktriage.operators.quantiles import (
    approximate_percentiles,
    exact_quantiles,
    histogram_quantile,
)
from desktriage.runtime import create_local_df
from tests.support import evaluate_expression


def reference_quantile(values: np.ndarray, probability: Fraction) -> float:
    sorted_values = np.sort(values[np.isfinite(values)])
    position = probability * (len(sorted_values) - 1)
    lower = Fraction(sorted_values[floor(position)])
    upper = Fraction(sorted_values[ceil(position)])
    return float(lower * (1 - position % 1) + upper * (position % 1))


def test_parse_number_accepts_only_plain_decimals(spark):
    valid = {"+07": 7.0, ".5": 0.5, "3.": 3.0, " 1E2 ": 100.0, "-2e-1": -0.2}
    invalid = [
        "12d",
        "1,204.50",
        "0x1F",
        "NaN",
        "inf",
        "1e999",
        "",
        ".",
        "1e",
        "\t4",
        "4\n",
        "\u0663",
        None,
    ]
    parsed = evaluate_expression(spark, numbers.parse_number, [*valid, *invalid])
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_whole_number_returns_null_for_fractional_or_out_of_range_values(spark):
    values = [3.0, 2.5, 2.0**63, -(2.0**63), -1e19, None]
    assert evaluate_expression(spark, numbers.whole_number, values, "double") == [
        3,
        None,
        None,
        -(2**63),
        None,
        None,
    ]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-29",
        "2024-02-29T10",
        " 2024-02-29",
        "0000-01-01",
        None,
    ]
    assert (
        evaluate_expression(spark, numbers.parse_date, dates)
        == [datetime.date(2024, 2, 29)] + [None] * 6
    )


@pytest.mark.parametrize(
    "share", [Fraction(0), Fraction(1, 100), Fraction(1, 2), Fraction(1)]
)
def test_exact_quantiles_match_reference_over_multiple_refinement_passes(spark, share):
    rng = np.random.default_rng(3)
    columns = {
        "spread": rng.lognormal(size=20_000),
        "crowded": 1e9 + rng.random(20_000) * 1e-3,
        "hot": np.where(rng.random(20_000) < 1 / 3, 0.5, rng.random(20_000)),
        "signed": rng.normal(size=20_000)
        * 10.0 ** rng.integers(-320, 300, 20_000)
        * (rng.random(20_000) < 0.999),
        "halves": np.repeat([-1.0, 4.0], 10_000),
        "gappy": np.where(
            rng.random(20_000) < 0.9995,
            rng.choice([nan, inf, -inf], 20_000),
            rng.random(20_000),
        ),
    }
    df = create_local_df(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} double" for name in columns),
    )
    expected = {
        name: reference_quantile(values, share) for name, values in columns.items()
    }
    assert exact_quantiles(df, list(columns), share) == expected


def test_length_bounds_interpolate_exactly(spark):
    lengths_df = create_local_df(spark, [(1,), (2,), (3,), (10,)], "word_count int")
    assert LengthBounds.fit(lengths_df) == LengthBounds(
        1.03, 9.79, too_short=1, remaining=2, too_long=1
    )
    # In floating point, 0.01 * 700 is slightly above 7, which would shift the bound away from the value at index 7.
    assert histogram_quantile({1: 8, 50: 693}, Fraction(1, 100)) == 1


def test_imputes_median_and_leaves_all_null_column_null(spark):
    df = create_local_df(
        spark,
        [(x, None) for x in (1.0, 2.0, 3.0, 10.0, None, nan, inf)],
        "a double, b double",
    )
    medians = fit_medians(df, ["a", "b"])
    assert imputation_report(df, medians).collect() == [("a", 2.5, 3), ("b", None, 0)]
    cleaned = (
        impute_and_clip(df, medians, {"a": (2, 5), "b": (0, 1)}).orderBy("a").collect()
    )
    assert cleaned == [(value, None) for value in (2, 2, 2.5, 2.5, 2.5, 3, 5)]


def test_ratios_use_clipped_values_and_handle_division_by_zero(spark):
    columns = "total_spent total_orders returns_count account_age_days previous_tickets days_since_last_order".split()
    values = [(999_999, 9, 2, 60, 6, 0), (5, -1, 2, 0, 1, -1)]
    df = create_local_df(spark, values, ", ".join(f"{name} long" for name in columns))
    ratios_df = derive_ratios(impute_and_clip(df, dict.fromkeys(columns, 0.0))).drop(
        *columns
    )
    assert ratios_df.collect() == [(5_000, 0.2, 2, 1), (None, None, 1, None)]


def test_percentiles_are_null_when_all_values_are_missing(spark):
    df = create_local_df(spark, [(nan,), (None,)], "a double")
    assert approximate_percentiles(df, ["a"], [1, 50]).collect() == [
        ("a", 1, 0, None),
        ("a", 50, 0, None),
    ]
