"""Hash-based helpers for distributing rows evenly across tasks and taking samples of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from erario.workspace import checkpoint

_OVERSAMPLE_ROWS = 100


def with_sampling_key(
    df: DataFrame, content_hash: Column, weight: Column, limit: int
) -> tuple[DataFrame, int]:
    """Return ``df`` with a sampling key ``lot`` that is stable across passes and task retries, and the total ``weight``.

    The key is the row's content hash. If the duplicates of any row exceed ``limit`` in total weight, they
    would skew one partition, so the key is derived from a unique row id and checkpointed instead.
    """
    weights_by_hash = df.groupBy(content_hash).agg(
        F.sum(weight).alias("all"), F.max(weight).alias("one")
    )
    total_weight, max_duplicate_weight = weights_by_hash.agg(
        F.sum("all"), F.max(col("all") - col("one"))
    ).first()
    if total_weight and max_duplicate_weight > limit:
        return (
            checkpoint(df.withColumn("lot", xxhash64(monotonically_increasing_id()))),
            total_weight,
        )
    return df.withColumn("lot", content_hash), total_weight or 0


def bounded_sample(
    df: DataFrame, sampling_key: Column, size: int, population: int
) -> DataFrame:
    """Sample up to ``size`` of about ``population`` rows, in ascending order of the 64-bit hash ``sampling_key``.

    A plain limit fetches ``size`` rows from every partition. Pre-filtering on the hash leaves only
    about twice ``size`` rows across all partitions.
    """
    fraction = (2 * size + _OVERSAMPLE_ROWS) / max(population, 1)
    if fraction < 1:
        df = df.filter(sampling_key < int((fraction - 0.5) * 2**64))
    return df.orderBy(sampling_key).limit(size)
