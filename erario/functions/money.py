"""Monetary amounts in reais, kept as decimals so that sums and threshold checks are exact in any row order."""

from decimal import Decimal
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    trim,
    try_divide,
    try_mod,
    when,
)

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"


def parse_json_amount(value: Column) -> Column:
    """Parse an amount from a variant holding a number or a string such as ``12.50``; return null otherwise."""
    text = value.cast("string")
    return when(
        text.rlike(_DECIMAL_PATTERN) | (schema_of_variant(value) == "DOUBLE"),
        text.try_cast(AMOUNT_TYPE),
    )


@cache
def brazilian_amount(column: str) -> Column:
    """The amount written as ``1.250.000,50``; null if it is unreadable or too large."""
    text = trim(replace(replace(column, lit(".")), lit(","), lit(".")))
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(AMOUNT_TYPE))


def total(amount: Column | str) -> Column:
    """Sum amounts or subtotals; return null if the group has no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def null_to_zero(subtotal: Column | str) -> Column:
    """Replace a null total with 0."""
    return coalesce(subtotal, lit(0)).cast(TOTAL_TYPE)


def exceeds_share(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check whether ``numerator / denominator`` is strictly above ``threshold``; return null for a zero denominator."""
    return when(denominator > 0, numerator).when(denominator < 0, -numerator) > F.abs(
        denominator
    ) * lit(Decimal(str(threshold)))


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Round ``dividend / divisor`` to two decimals, half away from zero; return null for a zero divisor.

    Decimal division already rounds, so rounding its result again can be off by a cent.
    Subtracting the remainder first makes the division exact.
    """
    modulus = F.abs(divisor) * 2
    scaled = F.abs(dividend) * 200 + F.abs(divisor)
    magnitude = try_divide(scaled - try_mod(scaled, modulus), modulus * 100)
    return (
        when((dividend < 0) == (divisor < 0), magnitude)
        .otherwise(-magnitude)
        .cast("decimal(34,2)")
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded to two decimals."""
    return rounded_quotient(numerator * 100, denominator).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null for a zero denominator."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def money_text(amount: Column | str) -> Column:
    """Format an amount as ``1,234.50``."""
    return format_number(amount, 2)


def percent_text(percentage: Column) -> Column:
    """Format a percentage with one decimal place, or two if needed: ``126.0``, ``41.25``."""
    return regexp_replace(percentage.cast("decimal(38,2)").cast("string"), r"0\z", "")
