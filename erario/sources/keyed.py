"""Incremental merges into Parquet tables that write only changed rows, for corrections and streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import gt, lt, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    width_bucket,
    xxhash64,
)
from pyspark.sql.types import NumericType

from erario.operators.joins import join_on
from erario.operators.ordered import ROW_ID_COLUMN
from erario.operators.ranking import keep_first
from erario.sources import files
from erario.sources.lake import Table, TableWrite
from erario.workspace import spool

BUCKET_BYTES = 128 << 20
# Sequentially assigned codes are bucketed together in contiguous ranges of this size.
CODE_STRIDE = 4096

_MAX_KEY_RANGES = 32
_BUCKET_PREFIX = "bucket_of_"


def make_scope_filter(scope: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins stored rows with ``scope`` on all of the scope's columns.

    The values of the scope's first column are summarised as a bounded number of range predicates.
    These are pushed down to the Parquet scan, so that it skips historical data outside the scope.
    """
    return _make_scope_filter(spool(scope.distinct()))


def _make_scope_filter(scope: DataFrame) -> Callable[[DataFrame], DataFrame]:
    first_key = col(scope.columns[0])
    bucket = first_key.isNull()
    if isinstance(scope.schema[0].dataType, NumericType):
        low, high = scope.agg(F.min(first_key), F.max(first_key)).first()
        if low != high:
            bucket = width_bucket(first_key, lit(low), lit(high), _MAX_KEY_RANGES)
    ranges = (
        scope.groupBy(bucket, first_key.isNull())
        .agg(F.min(first_key).alias("low"), F.max(first_key).alias("high"))
        .collect()
    )
    predicates = [
        (
            first_key.isNull()
            if bounds.low is None
            else first_key.between(bounds.low, bounds.high)
        )
        for bounds in ranges
    ]
    in_ranges = reduce(or_, predicates, lit(False))
    return lambda rows: join_on(
        rows.filter(in_ranges), scope, scope.columns, "left_semi"
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with primary key ``keys``, stored as a base snapshot plus a changelog.

    An update appends retracted rows with ``sign`` -1 and inserted rows with ``sign`` 1, and returns
    these changes for downstream tables. If its ``label`` is already committed, for example after a
    restart, it returns the stored changes without writing.

    Once a table outgrows ``bucket_bytes``, it is hash-partitioned into buckets of about that size on
    its first key, integer-divided by ``stride`` if above 1. An update then reads only the buckets for
    its keys, and compaction after ``max_updates`` updates rewrites only the affected buckets.

    For wide tables, ``withdrawn_columns`` lists the non-key columns that consumers need from a retracted
    row. :meth:`keep_first` and :meth:`keep_last` then prune the others when reading stored rows.
    """

    table: Table
    keys: Sequence[str]
    max_updates: int = 64
    withdrawn_columns: Sequence[str] | None = None
    stride: int = 1
    bucket_bytes: int = BUCKET_BYTES

    def current(self, scope: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``scope``, whose columns are a prefix of the keys."""
        return self._present(None if scope is None else spool(scope.distinct()))

    def groups_of(self, changes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        """Return the current rows of every group affected by the latest update's ``changes``."""
        is_initial_load = len(self.table.writes()) == 1
        return self.current(None if is_initial_load else changes.select(*group_keys))

    def keep_first(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        label: str | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, keeping the row with the lowest ``order_by`` values seen so far for each key."""
        return self._upsert(rows, order_by, asc, lt, label)

    def keep_last(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        label: str | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, keeping the row with the highest ``order_by`` values seen so far for each key."""
        return self._upsert(rows, order_by, desc, gt, label)

    def add(self, rows: DataFrame, label: str) -> DataFrame:
        """Add the non-key columns of ``rows`` to the running totals for each key."""
        sum_exprs = [
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in rows.dtypes
            if name not in self.keys
        ]

        def compute_changes() -> DataFrame:
            existing_df = spool(self.current(rows.select(*self.keys)))
            return _compute_changelog(
                existing_df,
                rows.unionByName(existing_df).groupBy(*self.keys).agg(*sum_exprs),
            )

        return self._update(
            rows.groupBy(*self.keys).agg(*sum_exprs), compute_changes, label
        )

    def replace(
        self, rows: DataFrame, scope: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Replace all stored rows that match ``scope`` with ``rows``."""
        return self._update(
            rows, lambda: _compute_changelog(self.current(scope), rows), label
        )

    def compact(self) -> None:
        """Merge any pending updates into the base snapshot, so that readers need not apply them."""
        if (changelog := self._log()) is None:
            return
        if num_buckets := self._bucket_count():
            self._store_in_buckets(
                self._applied(self._base(changelog), changelog),
                num_buckets,
                touched_by=changelog,
            )
        else:
            self.table.replace(
                self.current().orderBy(*self.keys), self._rewrite_label()
            )

    def _present(self, scope: DataFrame | None) -> DataFrame:
        apply_scope = (
            (lambda rows: rows) if scope is None else _make_scope_filter(scope)
        )
        base_df = apply_scope(self._base(scope))
        changelog = self._log()
        return (
            base_df
            if changelog is None
            else self._applied(base_df, apply_scope(changelog))
        )

    def _updates(self) -> list[TableWrite]:
        return [write for write in self.table.writes()[1:] if write.kind == "add"]

    def _log(self) -> DataFrame | None:
        updates = self._updates()
        return self.table.read(updates) if updates else None

    def _base(self, scope: DataFrame | None) -> DataFrame:
        """Read the base snapshot. For a bucketed table, prune the buckets outside ``scope``."""
        if not (folders := self.table.partitions()):
            return self.table.read(self.table.writes()[:1]).drop(ROW_ID_COLUMN)
        if scope is not None:
            num_buckets = len(folders)
            bucket_ids = [
                bucket_id
                for (bucket_id,) in scope.select(self._bucket(num_buckets))
                .distinct()
                .collect()
            ] or [0]
            folders = {
                bucket_id: folders[f"{_BUCKET_PREFIX}{num_buckets}={bucket_id}"]
                for bucket_id in bucket_ids
            }
        return (
            self.table.spark.read.parquet(*map(files.escape_glob, folders.values()))
            .filter("present")
            .drop("present")
        )

    def _applied(self, base_df: DataFrame, changelog: DataFrame) -> DataFrame:
        retracted_keys = spool(changelog.filter(col("sign") < 0).select(*self.keys))
        inserted_df = keep_first(
            changelog, self.keys, [desc("update"), desc("sign")]
        ).filter(col("sign") > 0)
        return join_on(base_df, retracted_keys, self.keys, "left_anti").unionByName(
            inserted_df.drop("sign", "update")
        )

    def _bucket_count(self) -> int:
        return len(self.table.partitions())

    def _bucket(self, num_buckets: int) -> Column:
        bucket_key = (
            expr(f"{self.keys[0]} div {self.stride}")
            if self.stride > 1
            else col(self.keys[0])
        )
        return pmod(xxhash64(bucket_key), lit(num_buckets))

    def _store_in_buckets(
        self, rows: DataFrame, num_buckets: int, touched_by: DataFrame | None = None
    ) -> None:
        """Write each bucket with a sentinel row (null ``present``), so that an emptied one still replaces its old rows."""
        bucket_column = f"{_BUCKET_PREFIX}{num_buckets}"
        is_full_rewrite = touched_by is None
        bucket_ids = (
            self.table.spark.range(num_buckets)
            if is_full_rewrite
            else touched_by.select(self._bucket(num_buckets)).distinct()
        )
        rows = rows.withColumns(
            {"present": lit(True), bucket_column: self._bucket(num_buckets)}
        )
        rows = rows.unionByName(
            bucket_ids.toDF(bucket_column), allowMissingColumns=True
        ).hint("rebalance", bucket_column)
        rows = rows.sortWithinPartitions(bucket_column, *self.keys)
        self.table.replace_partitions(
            rows, bucket_column, self._rewrite_label(), is_full_rewrite
        )

    def _rewrite_label(self) -> str:
        """Derive a rewrite's label from the last write it includes, so that the table's writer stays identifiable."""
        return f"{self.table.writes()[-1].label.removesuffix('.rewritten')}.rewritten"

    def _make_room(self) -> None:
        """Rebucket or compact if due. Waiting for buckets to double caps total rebucketing cost at two full rewrites."""
        folders = list(self.table.partitions().values()) or self.table.folders()[:1]
        typical_bucket_bytes = min(
            files.size(self.table.spark, folder) for folder in folders[:3]
        )
        if typical_bucket_bytes > 2 * self.bucket_bytes:
            self._store_in_buckets(
                self.current(), len(folders) * typical_bucket_bytes // self.bucket_bytes
            )
        elif len(self._updates()) >= self.max_updates:
            self.compact()

    def _upsert(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        sort_direction: Callable[[Column | str], Column],
        should_replace: Callable[[Column, Column], Column],
        label: str | None,
    ) -> DataFrame:
        """Deduplicate ``rows`` by key, insert new keys, and update existing ones where ``should_replace`` is true."""
        deduplicated_df = keep_first(rows, self.keys, [*map(sort_direction, order_by)])
        sort_key = struct(*order_by)
        retracted_columns = (
            rows.columns
            if self.withdrawn_columns is None
            else [*self.keys, *self.withdrawn_columns]
        )

        def build_change(columns: Sequence[str], sign: int) -> Column:
            fields = (
                name if name in columns else lit(None).cast(dtype).alias(name)
                for name, dtype in rows.dtypes
            )
            return struct(*fields, lit(sign).alias("sign"))

        def compute_changes() -> DataFrame:
            incoming_df = spool(deduplicated_df)
            matched_df = self._present(incoming_df.select(*self.keys))
            existing_df = spool(
                matched_df.select(
                    *self.keys,
                    sort_key.alias("_rank"),
                    build_change(retracted_columns, -1).alias("_stored"),
                )
            )
            return (
                join_on(incoming_df, existing_df, self.keys, "left")
                .filter(isnull("_stored") | should_replace(sort_key, col("_rank")))
                .select(inline(array("_stored", build_change(rows.columns, 1))))
                .filter(isnotnull("sign"))
            )

        return self._update(deduplicated_df, compute_changes, label)

    def _update(
        self,
        initial_rows: DataFrame,
        compute_changes: Callable[[], DataFrame],
        label: str | None,
    ) -> DataFrame:
        """Create the table from ``initial_rows``, or append the result of ``compute_changes`` if the table exists."""
        writes = self.table.writes()
        for write in writes:
            if write.label == label:
                return self._changes(write)
        if not writes:
            return _with_sign(
                self.table.replace(
                    initial_rows.sortWithinPartitions(*self.keys), label
                ),
                1,
            )
        self._make_room()
        changelog = compute_changes().withColumn("update", lit(writes[-1].number))
        return self.table.append(
            changelog.sortWithinPartitions(*self.keys), label
        ).drop("update")

    def _changes(self, write: TableWrite) -> DataFrame:
        rows = self.table.read([write])
        return _with_sign(rows, 1) if write.kind == "full" else rows.drop("update")


def _with_sign(rows: DataFrame, sign: int) -> DataFrame:
    return rows.withColumn("sign", lit(sign))


def _compute_changelog(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the diff from ``before`` to ``after``, with ``sign`` 1 for inserted rows and -1 for retracted rows."""
    return (
        _with_sign(after, 1)
        .unionByName(_with_sign(before, -1))
        .groupBy(*before.columns)
        .agg(F.sum("sign").cast("int").alias("sign"))
        .filter(col("sign") != 0)
    )
