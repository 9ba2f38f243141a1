"""Helpers for running vectorized code in Spark tasks, slicing the input to bound Python worker memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.llm import arrays
from erario.sources import files
from erario.workspace import create_scratch_folder

SLICE_BYTES = 1 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_sessions: WeakSet = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it only needs to be installed on the driver."""
    with _ship_lock:
        package = Path(__file__).parents[1]
        if spark.sparkContext in _shipped_sessions or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{create_scratch_folder(spark, lasting=True)}/{package.name}-{uuid4().hex}.zip"
        files.write_new_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_sessions.add(spark.sparkContext)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


class OutputSchema:
    """A task's output schema, as both a Spark ``type`` and an Arrow ``schema``."""

    def __init__(self, spark: SparkSession, columns: str | StructType):
        ship_library(spark)
        self.type = StructType.fromDDL(columns) if isinstance(columns, str) else columns
        self.schema = to_arrow_schema(self.type)

    def batch(self, columns: Columns) -> pa.RecordBatch:
        """Build a record batch with ``columns`` cast and ordered to match the schema. Missing columns are null."""
        nulls = pa.nulls(len(next(iter(columns.values()))))

        def cast_column(field: pa.Field) -> pa.Array:
            values = arrays.whole(columns.get(field.name, nulls))
            return (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )

        return pa.RecordBatch.from_arrays(
            [cast_column(field) for field in self.schema], schema=self.schema
        )

    def table(self, columns: Columns) -> pa.Table:
        return pa.Table.from_batches([self.batch(columns)])


def cuts(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose ``sizes``, excluding each slice's last element, sum to less than ``limit``."""
    starts, lengths = arrays.runs(arrays.lengths_to_offsets(sizes)[:-1] // limit)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def iter_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a text or list column into slices of about ``limit`` bytes or elements, keeping each value intact."""
    sizes = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return (
        column[row_slice]
        for row_slice in cuts(sizes.fill_null(0).to_numpy() + 1, limit)
    )


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def with_computed_columns(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Columns],
    columns: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``columns`` that ``func`` computes from slices of ``source``. Only ``source`` is sent to Python."""
    output = OutputSchema(df.sparkSession, columns)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, limit):
                yield output.batch(func(chunk)).to_struct_array()

    # Mark the UDF nondeterministic so that pushing down a filter on one output cannot duplicate the computation.
    compute_udf = arrow_udf(compute_columns, output.type).asNondeterministic()
    temp_col = f"computed_{uuid4().hex}"
    output_cols = {name: col(temp_col)[name] for name in output.type.names}
    return (
        df.withColumn(temp_col, compute_udf(source))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def map_slices(
    df: DataFrame,
    source: Column,
    func: Callable[[Iterator[pa.Array]], Iterable[Columns]],
    columns: str | StructType,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to an iterator over the slices of ``source`` in each partition."""
    output = OutputSchema(df.sparkSession, columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            output.batch,
            func(
                chunk
                for batch in batches
                for chunk in iter_slices(batch.column(0), limit)
            ),
        )

    return df.select(source.alias("source")).mapInArrow(process_partition, output.type)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Columns],
    columns: str | StructType,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that each group fits in memory."""
    output = OutputSchema(df.sparkSession, columns)
    return df.groupBy(key).applyInArrow(
        lambda group: output.table(func(group)), output.type
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, limit: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of complete groups, flushing once ``limit`` bytes are buffered."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(chunk.nbytes for chunk in buffer) >= limit:
            table = pa.Table.from_batches(buffer)
            last_group_start = arrays.runs(table[key].to_numpy())[0][-1]
            if last_group_start:
                yield table[:last_group_start]
                buffer = table[last_group_start:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)
