"""Numeric rounding, length limits and the currency flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude a NUMERIC(12,2) column holds.
MAX_MONEY = "9999999999.99"


def round_half_away(col: Column, scale: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the magnitude)."""
    return F.round(col, scale)


def money_overflows(rounded: Column) -> Column:
    """True when a rounded amount does not fit NUMERIC(12,2)."""
    return F.abs(rounded) > F.lit(MAX_MONEY).cast("decimal(13,2)")


def fit_varchar(col: Column, limit: int) -> tuple[Column, Column]:
    """Apply a VARCHAR(n) limit: excess made only of spaces is cut; anything else is an error.

    Returns (value, too_long) where too_long flags a value that cannot be stored.
    """
    too_long = (F.length(col) > limit) & (F.rtrim(F.substring(col, limit + 1, 1 << 30)) != "")
    value = F.when(F.length(col) > limit, F.substring(col, 1, limit)).otherwise(col)
    return value, F.coalesce(too_long, F.lit(False))


def currency_flag(currency: Column) -> Column:
    """0 when the currency is null or exactly 'USD', else 1 (case and spaces matter)."""
    return F.when(currency.isNull() | (currency == "USD"), F.lit(0)).otherwise(F.lit(1)).cast("smallint")
