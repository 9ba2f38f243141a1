"""Sigma clipping: iteratively remove outliers far above the mean until none remain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    expr,
    get,
    greatest,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from erario.operators.frames import union_all
from erario.operators.joins import join_on
from erario.workspace import checkpoint, spool

BAND_SIZE = 100_000

_EXACT_INTEGER_TYPE = "decimal(38,0)"
_FLOOR_CANDIDATES = 128


def clip(
    df: DataFrame,
    key: str,
    amount_col: str,
    num_stddevs: float,
    band_size: int = BAND_SIZE,
) -> DataFrame:
    """Sigma-clip the amounts for each ``key`` and return summary statistics.

    The result has the number of clipping iterations (``cuts``), the ``kept`` and ``removed`` counts,
    and the mean, standard deviation and upper limit of the retained amounts.

    The input is scanned once to build a histogram of distinct amounts. Each pass over the histogram
    sums the remaining amounts and collects a band of roughly the ``band_size`` largest. Iterations
    whose limit falls within that band need no further pass. Sums use exact integer cents, so the
    result is independent of row order and band boundaries.
    """
    cents = (col(amount_col) * 100).cast("bigint").alias("cents")
    histogram = checkpoint(df.dropna(subset=amount_col).groupBy(key, cents).count())
    pending = histogram.withColumns({"limit": lit(float("inf")), "cuts": lit(0)})
    converged = []
    while True:
        banded = join_on(pending, _band_floors(pending, key, band_size), key)
        pass_result = spool(_clip_within_band(banded, key, num_stddevs))
        converged.append(pass_result.filter("settled"))
        limits = pass_result.filter("NOT settled").select(key, "limit", "cuts")
        if limits.isEmpty():
            break
        pending = join_on(histogram, limits, key)

    mean, stddev = (
        stat / 100 for stat in _mean_and_stddev(struct("n", "sum", "squares"))
    )
    return union_all(converged).select(
        key,
        "cuts",
        col("n").alias("kept"),
        (col("all") - col("n")).alias("removed"),
        mean.alias("mean"),
        stddev.alias("deviation"),
        (mean + num_stddevs * stddev).alias("limit"),
    )


def _band_floors(histogram: DataFrame, key: str, band_size: int) -> DataFrame:
    """Return a lower bound (``floor``) per ``key`` with at most about ``band_size`` remaining amounts above it.

    The bound is the lowest qualifying quantile of the distinct amounts. If there are too many amounts
    for any quantile to qualify, it falls back to ``band_size`` cents below the maximum.
    """
    probabilities = [index / _FLOOR_CANDIDATES for index in range(_FLOOR_CANDIDATES)]
    quantiles = expr(f"percentile_approx(cents, array{tuple(probabilities)})")
    quantile_index = greatest(
        ceil(_FLOOR_CANDIDATES * (1 - band_size / F.count("*"))), lit(0)
    ).cast("int")
    lower_bound = least(get(quantiles, quantile_index), F.max("cents") - band_size)
    return (
        histogram.filter("cents <= limit").groupBy(key).agg(lower_bound.alias("floor"))
    )


def _clip_within_band(histogram: DataFrame, key: str, num_stddevs: float) -> DataFrame:
    cents, count = col("cents"), col("count")
    within_limit = cents <= col("limit")
    below_band = cents <= col("floor")
    weight = when(within_limit, count).cast(_EXACT_INTEGER_TYPE)
    initial_state = struct(
        F.sum(when(within_limit, count)).alias("n"),
        F.sum(weight * cents).alias("sum"),
        F.sum(weight * cents * cents).alias("squares"),
        "limit",
        "cuts",
        lit(False).alias("settled"),
    )
    band = sort_array(
        collect_list(when(within_limit & ~below_band, struct(cents, count))), asc=False
    )
    # The largest amount below the band is tested but not removed: if it is an outlier, the next pass handles it.
    sentinel = struct(
        F.max(when(below_band, cents)).alias("cents"),
        lit(0).cast("bigint").alias("count"),
    )

    def update_state(state: Column, bucket: Column) -> Column:
        mean, stddev = _mean_and_stddev(state)
        new_limit = mean + num_stddevs * stddev
        bucket_sum = bucket["count"].cast(_EXACT_INTEGER_TYPE) * bucket["cents"]
        without_bucket = (
            state.withField("n", state["n"] - bucket["count"])
            .withField("sum", state["sum"] - bucket_sum)
            .withField("squares", state["squares"] - bucket_sum * bucket["cents"])
        )
        next_iteration = without_bucket.withField("limit", new_limit).withField(
            "cuts", state["cuts"] + 1
        )
        return (
            when(state["settled"], state)
            .when(bucket["cents"] > state["limit"], without_bucket)
            .when(bucket["cents"] > new_limit, next_iteration)
            .otherwise(state.withField("settled", lit(True)))
        )

    aggregated = histogram.groupBy(key, "limit", "cuts").agg(
        F.sum(count).alias("all"),
        initial_state.alias("start"),
        array_append(band, sentinel).alias("tops"),
    )
    return aggregated.select(
        key, "all", aggregate("tops", "start", update_state).alias("end")
    ).select(key, "all", "end.*")


def _mean_and_stddev(sums: Column) -> tuple[Column, Column]:
    """Compute the mean and sample standard deviation from exact sums.

    The sum of squares is first centred on the integer part of the mean to avoid catastrophic cancellation.
    """
    n, total = sums["n"], sums["sum"]
    quotient = call_function("div", total, n)
    remainder = total % n
    squared_deviations = (sums["squares"] - quotient * (total + remainder)).cast(
        "double"
    ) - F.pow(remainder, 2) / n
    return quotient + remainder.cast("double") / n, sqrt(
        try_divide(squared_deviations, n - 1)
    )
