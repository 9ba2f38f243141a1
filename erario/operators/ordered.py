"""Skew-tolerant row numbering and running aggregates over ordered rows.

A window sends each group to a single task, and an unpartitioned window sends all rows to one. This
module instead range-partitions such rows by both the keys and the sort order, which splits a hot group
into slices. Each slice is processed independently, then adjusted by an aggregate of the preceding slices.

The sliced rows are checkpointed because range bounds are sampled, so recomputed slices could differ.
The sort order must have no ties for results to be deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    str_to_map,
    when,
)

from erario.operators.joins import join_on
from erario.workspace import checkpoint, spool

# Added by :func:`sort_with_row_id`: the slice ID in the upper bits, the position within the slice in the lower 33.
ROW_ID_COLUMN = "_row"

_POSITION_BITS = 33
# A group of up to this many rows is never worth slicing, regardless of its share of the table.
_MIN_HOT_KEY_ROWS = 1_000


def sort_with_row_id(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort ``rows`` and add :data:`ROW_ID_COLUMN`. Once they are materialized, :class:`RowNumbering` needs no sort."""
    return rows.orderBy(*order_by).withColumn(
        ROW_ID_COLUMN, monotonically_increasing_id()
    )


def sort_partitions_with_row_id(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Like :func:`sort_with_row_id`, but without a shuffle, for ``rows`` already range-partitioned by ``order_by``."""
    return rows.sortWithinPartitions(*order_by).withColumn(
        ROW_ID_COLUMN, monotonically_increasing_id()
    )


def _slice() -> Column:
    return shiftright(ROW_ID_COLUMN, _POSITION_BITS).cast("int")


def _checkpoint_with_slice_id(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    return checkpoint(sort_with_row_id(rows, order_by)).withColumn("_slice", _slice())


class RowNumbering:
    """Assigns row numbers to the materialized output of :func:`sort_with_row_id`, collecting only one count per slice."""

    def __init__(self, rows: DataFrame):
        self._sizes = dict(sorted(rows.groupBy(_slice()).count().collect()))

    def apply(self, rows: DataFrame, output_col: str, start: int = 1) -> DataFrame:
        """Replace the row IDs of ``rows`` with consecutive row numbers beginning at ``start``."""
        slice_starts = zip(self._sizes, accumulate(self._sizes.values(), initial=start))
        encoded_offsets = (
            ",".join(
                f"{slice_id}:{slice_start - (slice_id << _POSITION_BITS)}"
                for slice_id, slice_start in slice_starts
            )
            or None
        )
        entries = explode(
            str_to_map(lit(encoded_offsets)).cast("map<int, bigint>")
        ).alias("_index", "_shift")
        slice_offsets = rows.sparkSession.range(1, numPartitions=1).select(entries)
        joined = rows.join(broadcast(slice_offsets), _slice() == col("_index"))
        return joined.withColumn(output_col, col(ROW_ID_COLUMN) + col("_shift")).drop(
            "_index", "_shift", ROW_ID_COLUMN
        )

    def join_in_order(
        self, rows: DataFrame, other: DataFrame, output_col: str, start: int = 1
    ) -> DataFrame:
        """Number ``rows``, join them to ``other`` by row ID, and restore the sort order.

        Both sides are repartitioned by slice ID, so the join and the sort share one shuffle.
        """

        def number_and_repartition(df: DataFrame) -> DataFrame:
            df = self.apply(df.withColumn("_slice", _slice()), output_col, start)
            return df.repartitionById(max(self._sizes, default=0) + 1, "_slice")

        joined = number_and_repartition(rows).join(
            number_and_repartition(other).hint("merge"), [output_col, "_slice"]
        )
        return joined.drop("_slice").sortWithinPartitions(output_col)


def numbered(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Sort ``rows`` and add consecutive row numbers beginning at ``start``."""
    rows = checkpoint(sort_with_row_id(rows, order_by))
    return RowNumbering(rows).apply(rows, output_col, start)


def add_group_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group of ``keys``."""
    return (
        OrderedGroups.of(rows, keys, order_by)
        .with_running_total(output_col, lit(1))
        .rows
    )


def sort_with_group_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Like :func:`add_group_row_number`, but sorted by ``keys`` and row number.

    Unless a group is hot, the numbering and the sort share one shuffle.
    """
    groups = OrderedGroups.of(rows, keys, order_by)
    if groups.hot is None:
        groups = replace(groups, ordinary=groups.ordinary.repartitionByRange(*keys))
    return groups.with_running_total(output_col, lit(1)).rows.orderBy(*keys, output_col)


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the ``keys`` of groups larger than an average shuffle partition, or ``None`` if there are none.

    There are fewer hot keys than partitions, so they are always safe to broadcast.
    """
    group_sizes = rows.groupBy(*keys).agg(count("*").alias("_size"))
    total_rows, max_size = (
        group_sizes.agg(F.sum("_size"), F.max("_size")).fillna(0).first()
    )
    threshold = max(
        _MIN_HOT_KEY_ROWS,
        total_rows / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        broadcast(spool(group_sizes.filter(col("_size") > threshold).select(*keys)))
        if max_size > threshold
        else None
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of ordered rows, with chainable methods for adding running aggregates.

    The ``ordinary`` groups use a standard window. Only the ``hot`` (skewed) groups, if any, are sliced.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        rows = checkpoint(rows)
        hot_keys = _find_hot_keys(rows, keys)
        if hot_keys is None:
            return cls(keys, order_by, rows)
        hot = _checkpoint_with_slice_id(
            join_on(rows, hot_keys, keys, "left_semi"), [*keys, *order_by]
        )
        return cls(keys, order_by, join_on(rows, hot_keys, keys, "left_anti"), hot)

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop("_slice", "_row"))
        )

    def with_running_total(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of ``value``, including the current row. ``value`` must not be null."""
        summed = self._with_window(output_col, F.sum(value), Window.currentRow)
        return summed._with_carry(
            output_col,
            F.sum(value),
            F.sum,
            col(output_col) + coalesce("_carry", lit(0)),
        )

    def with_previous(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` preceding each row."""
        last_non_null = partial(last, ignorenulls=True)
        filled = self._with_window(output_col, last_non_null(value), -1)
        slice_agg = max_by(value, when(value.isNotNull(), col("_row")))
        return filled._with_carry(
            output_col, slice_agg, last_non_null, coalesce(output_col, "_carry")
        )

    def _with_window(
        self, output_col: str, aggregate: Column, frame_end: int
    ) -> OrderedGroups:
        """Add ``aggregate`` over a frame from the start of each ordinary group or slice to row offset ``frame_end``."""

        def apply_window(rows: DataFrame, *partition_cols: str) -> DataFrame:
            running_window = (
                Window.partitionBy(*partition_cols)
                .orderBy(*self.order)
                .rowsBetween(Window.unboundedPreceding, frame_end)
            )
            return rows.withColumn(output_col, aggregate.over(running_window))

        hot = None if self.hot is None else apply_window(self.hot, *self.keys, "_slice")
        return replace(self, ordinary=apply_window(self.ordinary, *self.keys), hot=hot)

    def _with_carry(
        self,
        output_col: str,
        slice_agg: Column,
        combine: Callable[[str], Column],
        result: Column,
    ) -> OrderedGroups:
        """Set ``output_col`` to ``result`` in hot groups, carrying values over from preceding slices.

        ``result`` can reference ``_carry``, which is ``combine`` applied to the ``slice_agg`` of those slices.
        Only the first group in a slice can have started in an earlier one, so there is at most one
        carry per partition, which bounds the broadcast size.
        """
        if self.hot is None:
            return self
        partition_cols = [*self.keys, "_slice"]
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carries = (
            self.hot.groupBy(*partition_cols)
            .agg(slice_agg.alias("_summary"))
            .select(
                *partition_cols,
                combine("_summary").over(preceding_slices).alias("_carry"),
            )
            .filter(col("_carry").isNotNull())
        )
        joined = join_on(self.hot, broadcast(carries), partition_cols, "left")
        return replace(self, hot=joined.withColumn(output_col, result).drop("_carry"))
