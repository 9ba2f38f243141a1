"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al. 2024).

A document is split into pieces only if it exceeds the context window. Full-length pieces are already
complete sequences; the remainders are assigned, longest first, to the open window with the tightest
fit. Pieces are hash-partitioned into shards that are packed independently. With tens of thousands of
pieces per shard nearly all find a good fit, so the padding is close to that of a single global packing.
"""

from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from erario.llm import arrays
from erario.llm.tasks import Columns, OutputSchema, iter_slices, with_computed_columns
from erario.llm.tokens import text_encoder
from erario.llm.wordwise import SLICE_BYTES

WINDOW = 1024
PIECES_PER_SHARD = 32_768

_SEQUENCE_BITS = 32
_BYTES_PER_TOKEN = 3


class OpenWindows:
    """Partially filled windows, indexed by remaining capacity in a segment tree.

    Each leaf represents a capacity, and a node is set if its subtree contains an open window. A
    best-fit lookup takes one traversal up and one down, regardless of how many windows are open.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._tree = bytearray(2 * self._leaves)
        self._by_capacity: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting window, opening one if needed, and return the window id and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self._window}"
            )
        capacity = self._tightest(length)
        if capacity is None:
            window_id, capacity = self._opened, self._window
            self._opened += 1
        else:
            window_id = self._by_capacity[capacity].pop()
            self._update(capacity)
        if capacity > length:
            self._by_capacity[capacity - length].append(window_id)
            self._update(capacity - length)
        return window_id, self._window - capacity

    def _tightest(self, length: int) -> int | None:
        node = self._leaves + length
        while not self._tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._tree[2 * node])
        return node - self._leaves

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        any_open = bool(self._by_capacity[capacity])
        while node and self._tree[node] != any_open:
            self._tree[node] = any_open
            any_open = any_open or self._tree[node ^ 1]
            node >>= 1


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | Path,
    window: int = WINDOW,
    eos_id: int = 0,
    id_type: str = "<u4",
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the tokens into full windows plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, which is serialized with the
    NumPy dtype ``id_type``. A null or empty text yields one piece containing only ``eos_id``. Invalid
    UTF-8 is decoded as replacement characters. Null and duplicate ``doc_id`` values pass through unchanged.
    """
    spark = docs.sparkSession
    tokenizer_definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    output = OutputSchema(
        spark, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )

    def build_pieces(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        ids, offsets = text_encoder(tokenizer_definition.value).encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        if ids.max() > np.iinfo(id_type).max:
            raise ValueError(f"the id {ids.max()} does not fit the type {id_type}")
        piece_counts = -(-doc_lengths // window)
        doc_indices = np.arange(len(doc_lengths)).repeat(piece_counts)
        starts = (
            arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
        )
        lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
        return {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": arrays.to_binaries(
                ids.astype(id_type), arrays.lengths_to_offsets(lengths)
            ),
        }

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_slices(batch["text"], SLICE_BYTES):
                yield output.batch(
                    build_pieces(
                        batch["doc_id"][row_offset : row_offset + len(texts)], texts
                    )
                )
                row_offset += len(texts)

    text = make_valid_utf8(col("text").cast("string")).alias("text")
    return docs.select(col("doc_id").cast("long"), text).mapInArrow(
        tokenize_partition, output.type
    )


def pack_best_fit(pieces: DataFrame, shards: int, window: int = WINDOW) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, based on its ``doc_id``, ``start`` and ``length``.

    Spark sorts each shard, so a task only keeps the ids of its open windows in memory. Ties in length
    are broken by ``doc_id`` and ``start``, so the result does not depend on the input partitioning.
    Sequence ids are unique but not consecutive.
    """
    pieces = pieces.drop("sequence_id", "offset")
    shard = pmod(xxhash64("doc_id", "start", "length"), lit(shards)).cast("int")
    output_template = pieces.withColumns(
        dict.fromkeys(("sequence_id", "offset"), lit(None).cast("long"))
    )
    output = OutputSchema(pieces.sparkSession, output_template.schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, open_windows = None, None
        for batch in batches:
            columns = {
                field.name: batch["piece"].field(field.name)
                for field in batch["piece"].type
            }
            sequence_ids, offsets = [], []
            for shard_id, length in zip(
                batch["shard"].to_pylist(), columns["length"].to_pylist()
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    open_windows = OpenWindows(window)
                window_id, offset = open_windows.place(length)
                sequence_ids.append(shard_id << _SEQUENCE_BITS | window_id)
                offsets.append(offset)
            yield output.batch(
                columns | {"sequence_id": sequence_ids, "offset": offsets}
            )

    sharded_pieces = pieces.select(
        shard.alias("shard"), struct("*").alias("piece")
    ).repartitionById(shards, "shard")
    sorted_pieces = sharded_pieces.sortWithinPartitions(
        "shard", desc("piece.length"), "piece.doc_id", "piece.start", "piece"
    )
    return sorted_pieces.mapInArrow(pack_partition, output.type)


def estimate_shard_count(
    docs: DataFrame, window: int = WINDOW, pieces_per_shard: int = PIECES_PER_SHARD
) -> int:
    """Estimate the shard count for :func:`pack_best_fit`.

    Assumes one remainder per document and estimates the number of full windows from the text size.
    """
    num_docs, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return (
        num_docs + (total_bytes or 0) // (window * _BYTES_PER_TOKEN)
    ) // pieces_per_shard + 1


def build_sequences(
    packed_pieces: DataFrame,
    window: int = WINDOW,
    pad_id: int = 0,
    id_type: str = "<u4",
) -> DataFrame:
    """Concatenate packed pieces into ``input_ids``, with ``n_tokens`` and their ``doc_ids``, ``starts`` and ``lengths``.

    Sequences are padded to the window size unless their length is a power of two, since those are
    batched with other sequences of the same length.
    """

    def pad_sequences(column: pa.Array) -> Columns:
        ids, offsets = arrays.from_binaries(column, id_type)
        lengths = np.diff(offsets)
        padded_offsets = arrays.lengths_to_offsets(
            np.where(lengths & (lengths - 1), window, lengths)
        )
        padded_ids = np.full(padded_offsets[-1], pad_id, np.int32)
        padded_ids[arrays.concat_ranges(padded_offsets[:-1], lengths)] = ids
        return {
            "n_tokens": lengths,
            "input_ids": arrays.to_lists(padded_ids, padded_offsets),
        }

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    grouped = (
        packed_pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    sequences = grouped.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.start").alias("starts"),
        col("pieces.length").alias("lengths"),
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )
    return with_computed_columns(
        sequences, col("ids"), pad_sequences, "n_tokens long, input_ids array<int>"
    ).drop("ids")


def pack(
    docs: DataFrame,
    tokenizer_path: str | Path,
    window: int = WINDOW,
    eos_id: int = 0,
    id_type: str = "<u4",
) -> DataFrame:
    """Tokenize ``docs`` and pack them into training sequences padded with ``eos_id``.

    Every token appears exactly once. See :func:`build_sequences` for the output columns.
    """
    pieces = tokenize_and_chunk(docs, tokenizer_path, window, eos_id, id_type)
    return build_sequences(
        pack_best_fit(pieces, estimate_shard_count(docs, window), window),
        window,
        eos_id,
        id_type,
    )
