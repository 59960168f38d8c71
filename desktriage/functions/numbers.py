"""Column expressions that parse and sanitize numbers and dates. None of them raise on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in casts are more lenient than these patterns: they accept '12d', 'NaN' and '2026-1-5'.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+ *+\z"
)
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def finite_or_null(value: Column) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    return F.when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value)


def parse_number(text: Column) -> Column:
    """Parse the text as a finite decimal number, returning null if it is invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def whole_number(value: Column) -> Column:
    """Cast a double to bigint, returning null if it is fractional or out of range."""
    return F.when((value == F.rint(value)) & (value < 2.0**63), value.try_cast("long"))


def parse_date(text: Column) -> Column:
    """Parse the text as a strict YYYY-MM-DD date, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Apply integer division to a non-negative bigint. The result is exact even beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def comparable(share: Column) -> Column:
    """Quantize a fraction to integer units of 1e-9, so that summation order does not affect comparisons.

    The small offset makes exact midpoints round consistently, regardless of floating-point noise.
    """
    return F.rint(share * 1e9 + 1e-4)
