"""Partition documents into blocks of a few megabytes for jobs that make several passes over a corpus.

A row's block is derived from its sampling key (``lot``) and its position from its content, so both are
deterministic across passes and task retries. Together they form the row's *address*, which is unique
even when ids are null or duplicated. Intermediate results are routed to their block, and passes in the
same plan reuse one shuffle of the texts. The input is scanned more than once, so it should be a stored table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from erario.llm import arrays
from erario.llm.sampling import with_sampling_key
from erario.llm.tasks import Columns, OutputSchema, map_groups
from erario.llm.texts import Texts

BLOCK_BYTES = 4 << 20
ROW_BITS = 32
# Substituted for null ids so that they sort last.
MAX_ID = np.iinfo(np.int64).max

_ROW_BYTES = 64


@dataclass(frozen=True)
class Block:
    """A task's view of one block, with its ``rows`` in deterministic order."""

    number: int
    rows: pa.Table

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        order = pc.sort_indices(rows, [("doc_id", "ascending"), ("text", "ascending")])
        return cls(rows["block"][0].as_py(), rows.take(order))

    @cached_property
    def texts(self) -> Texts:
        return Texts.of(self.rows["text"])

    @cached_property
    def doc_ids(self) -> np.ndarray:
        return arrays.whole(self.rows["doc_id"]).fill_null(MAX_ID).to_numpy()

    @cached_property
    def addresses(self) -> np.ndarray:
        return (self.number << ROW_BITS) + np.arange(len(self.rows))


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned into ``count`` blocks.

    ``rows`` has the columns ``block``, ``doc_id`` and ``text``. ``whole_rows`` adds the ``others`` struct.
    """

    rows: DataFrame
    whole_rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
        other_columns = (
            f"`{name.replace('`', '``')}`" for name in docs.drop("text").columns
        )
        df = docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            col("text").cast("string").cast("binary").alias("text"),
            struct(*other_columns).alias("others"),
        )
        row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
        df, total_bytes = with_sampling_key(
            df, xxhash64("doc_id", "text"), row_bytes, block_bytes
        )
        n_blocks = total_bytes // block_bytes + 1
        partitioned = df.select(
            pmod("lot", lit(n_blocks)).alias("block"), "doc_id", "text", "others"
        )
        return cls(partitioned.drop("others"), partitioned, n_blocks)

    def map(
        self, func: Callable[[Block], Columns], schema: str | StructType
    ) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        return map_groups(self.rows, "block", lambda rows: func(Block.of(rows)), schema)

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup with ``side_input`` on ``block`` and apply ``func`` to each block and its matching rows."""
        output = OutputSchema(self.rows.sparkSession, schema)
        cogrouped = _group_by_block(self.rows).cogroup(_group_by_block(side_input))
        return cogrouped.applyInArrow(
            lambda rows, side_rows: output.table(func(Block.of(rows), side_rows)),
            output.type,
        )

    def rewrite(
        self,
        docs: DataFrame,
        side_input: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
    ) -> DataFrame:
        """Transform ``docs``, the source of these blocks, by applying ``func`` to each block.

        ``func`` receives all non-text columns in the ``others`` struct, and returns that struct and the new ``text``.
        """
        df = self.whole_rows
        rewritten = replace(self, rows=df).map_with(
            side_input, func, df.select("others", "text").schema
        )
        other_columns = df.schema["others"].dataType.names
        text = col("text").cast("string")
        columns = {
            name: col("others")[name] if name in other_columns else text
            for name in docs.columns
        }
        return rewritten.select(
            *(column.alias(name) for name, column in columns.items())
        )


def _group_by_block(df: DataFrame) -> GroupedData:
    """Group by ``block``, re-aliasing columns so Spark does not treat two passes as an ambiguous self-join."""
    return df.toDF(*df.columns).groupBy("block")
