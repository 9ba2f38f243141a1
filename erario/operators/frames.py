"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune downstream plans."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return df.replace("", None)


def filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    """Return the rows whose columns equal the given values, ignoring filters set to ``None``."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(col(name) == lit(value))
    return df
