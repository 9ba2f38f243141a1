"""Per-group ranking for deduplication and top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, lag, lit

from erario.operators.frames import union_all
from erario.operators.joins import join_on
from erario.workspace import spool

SMALL_ROW_THRESHOLD = 250_000


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``output_col``.

    Spark applies the limit on both sides of the shuffle (``WindowGroupLimit``, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``). Each input partition therefore shuffles at
    most ``k`` rows per group, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ("seq",)
) -> DataFrame:
    """Deduplicate on ``keys``, including null keys, keeping the first row by ``order_by`` (default: arrival order)."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def keep_first_range_partitioned(
    df: DataFrame, keys: Sequence[str], partition_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`keep_first`, but range-partitioned by ``partition_cols`` and ``seq``, nulls last.

    Deduplicating and then sorting would shuffle full rows twice. Instead, deduplication runs on just the
    key and range columns and yields a marker for each retained row. The range shuffle co-locates each
    marker with its row, so full rows are shuffled only once.
    """
    range_cols = [*partition_cols, "seq"]
    id_cols = list(dict.fromkeys(["seq", *partition_cols, *keys]))
    markers = (
        keep_first(df.select(*id_cols), keys)
        .sortWithinPartitions("seq")
        .withColumn("_mark", lit(True))
    )
    partitioned = union_all([df, markers]).repartitionByRange(
        *map(asc_nulls_last, range_cols)
    )
    follows_marker = lag("_mark").over(
        Window.partitionBy(*id_cols).orderBy(asc_nulls_last("_mark"))
    )
    return partitioned.withColumn("_mark", follows_marker).filter("_mark").drop("_mark")


def filter_first_occurrences(
    candidates: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = SMALL_ROW_THRESHOLD,
) -> DataFrame:
    """Return the ``candidates`` (a filtered subset of ``df``) that are the first occurrence of their ``keys`` in ``df``.

    Spark cannot push a filter below :func:`keep_first`, since a filtered-out row may be the first
    occurrence. Here the filter is pushed down to the scan, and only the keys and ``seq`` of the other
    rows are read. With at most ``max_broadcast_rows`` candidates, their keys are broadcast so that
    rows with other keys are dropped before the shuffle.
    """
    candidates = spool(candidates)
    occurrences = df.select(*keys, "seq")
    if candidates.count() <= max_broadcast_rows:
        occurrences = join_on(
            occurrences, broadcast(candidates.select(*keys)), keys, "left_semi"
        )
    combined = union_all(
        [
            candidates.withColumn("_rival", lit(False)),
            occurrences.withColumn("_rival", lit(True)),
        ]
    )
    return (
        keep_first(combined, keys, ["seq", "_rival"])
        .filter(~col("_rival"))
        .drop("_rival")
    )
