"""Aggregate statistics for the outlier detection rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, stddev_samp, struct, try_divide, when

STDDEV_THRESHOLD = 3


def outlier_limit(amount: Column | str, n_stddevs: float = STDDEV_THRESHOLD) -> Column:
    """Aggregate amounts into a struct of mean (``media``), stddev (``desvio_padrao``) and threshold (``limite``).

    The threshold is ``n_stddevs`` standard deviations above the mean. The struct is null unless the
    amounts vary. That check uses the exact amounts, because the floating-point standard deviation
    of equal values can be slightly above zero.
    """
    mean = try_divide(F.sum(amount).cast("double"), count(amount))
    stddev = stddev_samp(amount)
    threshold = mean + n_stddevs * stddev
    return when(
        F.min(amount) < F.max(amount),
        struct(
            mean.alias("media"),
            stddev.alias("desvio_padrao"),
            threshold.alias("limite"),
        ),
    )
