"""Exact arithmetic on counts and monetary amounts.

Support, confidence and lift are ratios of basket counts. Comparing them as doubles would let rounding errors affect
which rules pass a threshold and how ties are ordered, so these helpers work directly on the counts.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER_TYPE = "decimal(38,0)"

# Sixty decimal places are enough to distinguish any two fractions with denominators below 10**28.
_DIGIT_GROUP_BASE = 10**10
_NUM_DIGIT_GROUPS = 6


def as_fraction(value: float | Fraction) -> Fraction:
    """Convert a threshold to a fraction via its string form, so 0.1 is exactly 1/10 rather than the nearest double."""
    return Fraction(str(value)).limit_denominator(10**12)


def as_wide_integer(column: str) -> Column:
    """Cast a count to a wide decimal so that multiplying counts does not overflow."""
    return F.col(column).cast(WIDE_INTEGER_TYPE)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round towards negative infinity. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def ratio_at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check ``numerator / denominator >= threshold`` by cross-multiplying."""
    min_ratio = as_fraction(threshold)
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def fraction_to_count(
    total: Column, fraction: float, round_down: bool = False
) -> Column:
    """Return ``total * fraction`` as an integer, rounded up unless ``round_down`` is set."""
    ratio = as_fraction(fraction)
    offset = 0 if round_down else ratio.denominator - 1
    return F.call_function(
        "div",
        total.cast(WIDE_INTEGER_TYPE) * ratio.numerator + offset,
        F.lit(ratio.denominator),
    )


def fraction_sort_key(numerator: str, *denominators: str) -> Column:
    """Build an exact sort key for one count column divided by the product of others.

    The key is an array holding the fraction's decimal expansion, computed by long division.
    """
    divisor = " * ".join(
        f"CAST({name} AS {WIDE_INTEGER_TYPE})" for name in denominators
    )
    remainder = f"CAST({numerator} AS {WIDE_INTEGER_TYPE})"
    digit_groups = []
    for _ in range(_NUM_DIGIT_GROUPS):
        digit_groups.append(f"({remainder} * {_DIGIT_GROUP_BASE}) DIV ({divisor})")
        remainder = f"({remainder} * {_DIGIT_GROUP_BASE}) % ({divisor})"
    return F.expr(f"array({', '.join(digit_groups)})")


def format_two_decimals(numerator: Column, denominator: Column) -> Column:
    """Format a non-negative fraction with two decimal places, rounding half up."""
    hundredths = F.call_function("div", numerator * 200 + denominator, denominator * 2)
    return (hundredths.cast("decimal(20,0)") / 100).cast("decimal(22,2)").cast("string")


def to_cents(price_col: str) -> Column:
    """Convert a price to integer cents, or null if it is missing or not finite."""
    return F.round(F.col(price_col) * 100).try_cast("bigint")


def is_finite(column: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(column) < float("inf")
