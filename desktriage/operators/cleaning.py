"""Cleaning transformations applied after deduplication and before feature engineering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.functions.numbers import clip, finite_or_null
from desktriage.functions.text import (
    fill_missing_text,
    normalize_category,
    compute_text_statistics,
)
from desktriage.layout import CATEGORICAL_COLUMNS, MEASURE_COLUMNS, VALID_RANGES
from desktriage.operators.lemmas import Lemmatizer
from desktriage.operators.quantiles import exact_quantiles, histogram_quantile

OUTLIER_SHARE = Fraction(1, 100)


def process_text(tickets: DataFrame, lemmatizer: Lemmatizer) -> DataFrame:
    """Fill missing ``ticket_text`` and add ``text_missing``, ``lemma_text`` and the four text statistics."""
    text = F.col("ticket_text")
    filled_df = tickets.withColumns(
        {"text_missing": text.isNull(), "ticket_text": fill_missing_text(text)}
    )
    return lemmatizer.transform(filled_df).withColumns(
        compute_text_statistics(text, F.col("lemma_text"))
    )


@dataclass(frozen=True)
class LengthBounds:
    """Word count thresholds for outlier detection, with the message counts below, within and above them."""

    low: float
    high: float
    too_short: int
    remaining: int
    too_long: int

    @classmethod
    def fit(
        cls,
        tickets: DataFrame,
        column: str = "word_count",
        fraction: Fraction = OUTLIER_SHARE,
    ) -> LengthBounds:
        """Compute the exact quantiles that trim ``fraction`` from each tail.

        The length histogram is safe to collect at any table size: it has at most one entry per word of the
        longest message.
        """
        histogram = dict(tickets.groupBy(column).count().collect())
        if not histogram:
            return cls(0.0, 0.0, 0, 0, 0)
        low = histogram_quantile(histogram, fraction)
        high = histogram_quantile(histogram, 1 - fraction)
        too_short = sum(count for length, count in histogram.items() if length < low)
        too_long = sum(count for length, count in histogram.items() if length > high)
        return cls(
            low,
            high,
            too_short,
            sum(histogram.values()) - too_short - too_long,
            too_long,
        )

    @property
    def total(self) -> int:
        """The number of messages that the bounds were fitted on."""
        return self.too_short + self.remaining + self.too_long

    def admits(self, length: Column) -> Column:
        """Return whether ``length`` is within the bounds, inclusive."""
        return length.between(self.low, self.high)


def fit_medians(
    tickets: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> dict[str, float | None]:
    """Compute the exact median of each measure's finite values, or None if it has none."""
    return exact_quantiles(tickets, measures, Fraction(1, 2))


def impute_and_clip(
    tickets: DataFrame,
    medians: Mapping[str, float | None],
    ranges: Mapping[str, tuple[float, float]] = VALID_RANGES,
) -> DataFrame:
    """Impute null, NaN and infinite measures with their median, then clip outliers to the valid range."""
    imputed = {
        name: F.coalesce(finite_or_null(F.col(name)), F.lit(median))
        for name, median in medians.items()
    }
    clipped = {
        name: clip(F.col(name), *bounds)
        for name, bounds in ranges.items()
        if name in medians
    }
    return tickets.withColumns(imputed).withColumns(clipped)


def derive_ratios(tickets: DataFrame) -> DataFrame:
    """Add the four customer ratio features. Division by zero yields null."""
    smoothed_orders = F.col("total_orders") + 1
    return tickets.withColumns(
        {
            "spend_per_order": F.try_divide("total_spent", smoothed_orders),
            "return_rate": F.try_divide("returns_count", smoothed_orders),
            "ticket_rate": F.try_divide(
                "previous_tickets", F.col("account_age_days") / 30 + 1
            ),
            "order_recency_score": F.try_divide(
                F.lit(1.0), F.col("days_since_last_order") + 1
            ),
        }
    )


def standardize_categories(
    tickets: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Normalize categorical values to their canonical form."""
    return tickets.withColumns(
        {name: normalize_category(F.col(name)) for name in columns}
    )


def clean_fields(tickets: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Clean all measure and categorical columns. Training and scoring must apply these steps in the same order."""
    return standardize_categories(derive_ratios(impute_and_clip(tickets, medians)))


def imputation_report(
    tickets: DataFrame, medians: Mapping[str, float | None]
) -> DataFrame:
    """Report the ``median`` and imputed value count (``n_filled``) per ``measure``. Expects uncleaned tickets."""
    entries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.lit(median).cast("double").alias("median"),
            F.count_if(
                finite_or_null(F.col(name)).isNull() & F.lit(median is not None)
            ).alias("n_filled"),
        )
        for name, median in medians.items()
    ]
    return tickets.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
