"""Match dates to the periods that cover them, using a sweep line instead of a range join."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, desc, explode, lit, when

from erario.operators.joins import join_on
from erario.workspace import checkpoint

_MAX_DATE = "9999-12-31"


def filter_within_periods(
    df: DataFrame,
    periods: DataFrame,
    key: str,
    date_col: str,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Return the rows whose ``date_col`` falls in at least one period with the same ``key``, without duplicating rows.

    ``periods`` run from ``first_day`` to ``last_day`` inclusive; a null ``last_day`` is open-ended.
    Each entry in ``count_conditions`` adds a column counting the covering periods that meet its
    condition, and ``covered_since`` is the earliest start date among all covering periods.

    A range join would pair every row with every period of the same key. Instead, both sides are first
    aggregated to one row per key and date, so window partitions are bounded by the number of dates.
    """
    periods = periods.withColumn(
        "last_day", coalesce("last_day", lit(_MAX_DATE).cast("date"))
    ).filter(col(key).isNotNull() & (col("first_day") <= col("last_day")))
    df = checkpoint(
        join_on(
            df.filter(col(date_col).isNotNull()),
            periods.select(key).distinct(),
            key,
            "left_semi",
        )
    )

    count_conditions = {"_covering": lit(True), **count_conditions}
    is_start = col("_opens")
    boundary_events = periods.withColumn("_opens", explode(lit([True, False]))).select(
        key,
        when(is_start, col("first_day"))
        .otherwise(date_add("last_day", 1))
        .alias(date_col),
        when(~is_start, col("first_day")).alias("_closed_start"),
        *(
            when(condition, when(is_start, 1).otherwise(-1)).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    daily_deltas = (
        boundary_events.unionByName(df.select(key, date_col), allowMissingColumns=True)
        .groupBy(key, date_col)
        .agg(
            F.min("_closed_start").alias("_closed_start"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
    )

    # On a covered date, the earliest start among periods that have not yet ended belongs to a covering period.
    running_window = Window.partitionBy(key).orderBy(date_col)
    lookahead_window = (
        Window.partitionBy(key)
        .orderBy(desc(date_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage = daily_deltas.select(
        key,
        date_col,
        *(
            coalesce(F.sum(name).over(running_window), lit(0)).alias(name)
            for name in count_conditions
        ),
        F.min("_closed_start").over(lookahead_window).alias("covered_since"),
    )
    return join_on(
        df, coverage.filter(col("_covering") > 0).drop("_covering"), [key, date_col]
    )
