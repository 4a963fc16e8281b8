"""Numeric expressions: lenient decimal parsing and percentage changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written out in full: optional sign, digits with an optional
# point (or a leading point), optional exponent. No blanks, no 'NaN'.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def finite_or_null(value: Column) -> Column:
    """``value`` when it is a finite double, else null."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def decimal_or_null(text: Column) -> Column:
    """Parse text holding a finite decimal number; anything else gives null.

    JSON numbers decoded into a string field arrive as their literal text, so
    this accepts both numbers and numeric strings of a JSON document.
    """
    return finite_or_null(F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def pct_change_last_first(last: Column, base: Column) -> Column:
    """``((last - base) / base) * 100``; null for a missing or zero base."""
    return F.try_divide(last - base, F.when(base != 0, base)) * F.lit(100.0)


def pct_change_scaled_first(last: Column, base: Column) -> Column:
    """``100 * (last - base) / base``; null for a missing or zero base."""
    return F.try_divide(F.lit(100.0) * (last - base), F.when(base != 0, base))
