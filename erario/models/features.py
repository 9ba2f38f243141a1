"""Expense features shared by several models."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, log2, rtrim, when


def amount_band(amount: Column | str) -> Column:
    """Return the log2 bucket of an amount, or null if it is not positive."""
    return floor(log2(amount))


def category() -> Column:
    """Return the expense category without the trailing period that the source sometimes adds."""
    label = col("tipo_despesa")
    return when(label.endswith("."), rtrim(label, lit("."))).otherwise(label)
