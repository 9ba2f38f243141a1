"""Exact substring deduplication across documents using suffix arrays (Lee et al. 2022).

A whole corpus is too large to suffix-sort on one machine, and most suffixes are not duplicated.
Candidate duplicate windows are therefore first grouped into small partitions called *lanes*:

1. Every window has an *anchor*, a substring that is the same for identical windows.
2. A corpus-wide count finds anchors that occur in multiple documents. Their windows are extracted as
   *excerpts* and routed by the anchor's canonical chunk, so a copied passage is shuffled in long pieces.
3. A suffix array is built for each lane, making identical windows adjacent. All but those with the
   smallest ``doc_id`` are reported to their blocks as duplicates.

A hot anchor is salted across as many lanes as needed, and a second pass compares each lane's earliest
occurrences. Hashes are only used for routing: windows are compared byte for byte, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erario.llm import arrays, census, lanes
from erario.llm.anchors import find_anchors
from erario.llm.blocks import BLOCK_BYTES, Block, Blocks
from erario.llm.tasks import Columns, OutputSchema, brief_shuffles, map_groups
from erario.llm.texts import Spans
from erario.workspace import materialize_with_cleanup, spool

WINDOW = 50

# Size of an anchor's canonical chunk. Larger chunks overlap less, but produce lanes with more suffix groups.
_MAX_UNSPLIT_BYTES = 512
_EXCERPT_BYTES = 2048
_EXCERPT_SCHEMA = (
    "lane long, is_split boolean, content binary, doc_id long, block long, start long"
)


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes every substring of ``window`` bytes that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input and never span documents. Repeats within a document
    or between rows with equal ids are kept, and null ids sort last. Texts that are null or shorter
    than a window are unchanged. ``block_bytes`` and ``lane_holders`` (the target maximum number of
    occurrences of an anchor per lane) affect only partitioning, not the result.
    """

    window: int = WINDOW
    block_bytes: int = BLOCK_BYTES
    lane_holders: int = 256

    def __post_init__(self) -> None:
        if not 16 <= self.window <= 4096:
            raise ValueError("the window must be 16 to 4096 bytes long")

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` byte spans and ``kept`` bytes."""
        blocks = Blocks.of(docs, self.block_bytes)
        schema = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
        return blocks.map_with(self._repeats(blocks), _build_report, schema)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans from the ``text`` of ``docs`` and drop rows that become empty as a result.

        If any byte of a multi-byte character is removed, the whole character is dropped.
        """
        blocks = Blocks.of(docs, self.block_bytes)
        return blocks.rewrite(docs, self._repeats(blocks), _remove_duplicate_spans)

    def _repeats(self, blocks: Blocks) -> DataFrame:
        """Return the ``starts`` and ``ends`` of the spans covering all duplicates in each ``block``."""
        spark = blocks.rows.sparkSession
        n_buckets = blocks.count

        def find_occurrences(block: Block) -> census.Occurrences:
            anchors = find_anchors(block.texts, self.window)
            return census.Occurrences(
                anchors.hashes, anchors.owners, anchors.first // _MAX_UNSPLIT_BYTES
            )

        shared = census.find_shared_keys(blocks, find_occurrences)
        excerpts = blocks.map_with(
            shared,
            lambda block, keys: self._excerpts(block, keys, n_buckets),
            _EXCERPT_SCHEMA,
        )
        with brief_shuffles(spark):
            return materialize_with_cleanup(
                spark, lambda: self._search(excerpts, n_buckets)
            )

    def _excerpts(self, block: Block, shared_keys: pa.Table, n_buckets: int) -> Columns:
        """Extract runs of windows whose anchors are shared and have the same canonical chunk and lane count."""
        anchors = find_anchors(block.texts, self.window)
        shared, counts, chunks = census.look_up(shared_keys, n_buckets, anchors.hashes)
        text_ids = anchors.owners[shared]
        first = anchors.first[shared]
        last = anchors.last[shared]
        salt_bits = np.ceil(np.log2(np.maximum(counts / self.lane_holders, 1))).astype(
            np.uint64
        )
        is_start = (
            arrays.change_mask(chunks)
            | arrays.change_mask(salt_bits)
            | arrays.change_mask(first // _EXCERPT_BYTES)
        )
        is_start[1:] |= first[1:] != last[:-1] + 1
        run_starts, sizes = arrays.find_runs(is_start)
        starts = first[run_starts]
        salt_bits = salt_bits[run_starts]
        lengths = last[run_starts + sizes - 1] + self.window - starts
        salts = arrays.mix64((block.addresses[0] + starts).astype(np.uint64)) % (
            1 << salt_bits
        )
        view = memoryview(block.texts.data)
        return {
            "lane": arrays.mix64(
                arrays.mix64(chunks[run_starts].astype(np.uint64))
                + (1 << salt_bits)
                + salts
            ).view(np.int64),
            "is_split": salt_bits > 0,
            "content": [
                view[start:end].tobytes()
                for start, end in zip(starts.tolist(), (starts + lengths).tolist())
            ],
            "doc_id": block.doc_ids[text_ids[run_starts]],
            "block": np.full(len(run_starts), block.number),
            "start": starts,
        }

    def _search(self, excerpts: DataFrame, n_buckets: int) -> DataFrame:
        output = OutputSchema(excerpts.sparkSession, lanes.FINDINGS_SCHEMA)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(output.batch, lanes.search(batches, self.window, n_buckets))

        # Split lanes are the large ones, so keep them adjacent to vectorize their many sort steps together.
        sorted_excerpts = excerpts.repartition("lane").sortWithinPartitions(
            "is_split", "lane", "content", "doc_id"
        )
        matches = spool(sorted_excerpts.mapInArrow(search_partition, output.type))
        candidates = matches.filter("bucket IS NOT NULL")
        pending = matches.filter("blocks IS NOT NULL").drop("windows")
        results = map_groups(
            candidates,
            "bucket",
            partial(lanes.run_off, window=self.window),
            lanes.RESULTS_SCHEMA,
        )
        combined = pending.unionByName(results, allowMissingColumns=True)
        cross_lane_spans = map_groups(
            combined,
            "ballot",
            partial(lanes.settle, window=self.window),
            lanes.SPANS_SCHEMA,
        )
        return (
            matches.filter("block IS NOT NULL")
            .select(*cross_lane_spans.columns)
            .union(cross_lane_spans)
        )


def _removed_spans(block: Block, repeats: pa.Table) -> Spans:
    starts, ends = (arrays.from_lists(repeats[name])[0] for name in ("starts", "ends"))
    return block.texts.spans(*arrays.merge_intervals(starts, ends))


def _build_report(block: Block, repeats: pa.Table) -> Columns:
    texts = block.texts
    removed = _removed_spans(block, repeats)
    is_boundary = np.zeros(len(texts.data), bool)
    is_boundary[removed.starts] = is_boundary[removed.ends] = True
    keep_mask = ~np.logical_xor.accumulate(is_boundary)
    keep_mask[texts.offsets[1:] - 1] = False
    text_starts = texts.offsets[removed.owners]
    kept_lengths = texts.lengths - removed.total(removed.lengths)
    spans = pa.StructArray.from_arrays(
        [removed.starts - text_starts, removed.ends - text_starts], ["start", "end"]
    )
    return {
        "doc_id": block.rows["doc_id"],
        "n_bytes": texts.lengths,
        "removed": arrays.to_lists(spans, removed.offsets),
        "kept": arrays.to_binaries(
            texts.data[keep_mask], arrays.lengths_to_offsets(kept_lengths)
        ),
    }


def _remove_duplicate_spans(block: Block, repeats: pa.Table) -> Columns:
    texts = block.texts
    removed = _removed_spans(block, repeats)
    output_texts = block.rows["text"].to_pylist()
    view = memoryview(texts.data)
    keep_mask = removed.counts == 0
    for row in removed.counts.nonzero()[0]:
        spans = slice(removed.offsets[row], removed.offsets[row + 1])
        gaps = zip(
            [texts.offsets[row], *removed.ends[spans]],
            [*removed.starts[spans], texts.offsets[row + 1] - 1],
        )
        output_texts[row] = "".join(
            str(view[start:end], "utf-8", "ignore") for start, end in gaps
        ).encode()
        keep_mask[row] = bool(output_texts[row])
    text = pa.array(output_texts, pa.binary()).view(pa.string())
    return {
        "others": block.rows["others"].filter(keep_mask),
        "text": text.filter(keep_mask),
    }
