"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count every shingle in the corpus and apply prefix filtering: two similar sets must share one of
   their rarest shingles (Chaudhuri et al. 2006). A document joins one *candidate group* for each
   ``home`` (first-occurrence location) among those shingles. A document whose rarest shingles are
   all unique to it has no match, however much boilerplate it shares.
2. Collapse identical sets into a single *node*.
3. Within each candidate group, find each node's matches with an inverted index and DivideSkip.

A large group is split into partitions, and its most typical node is replicated to all of them, which
connects a cluster of near-duplicates in linear time. Only nodes outside the group's largest component
then probe other partitions, and only those that pass the size filter. A node's ``reach`` in a group is
the number of its shared shingles, ordered rarest first, from the first one with that home onward. It
is an upper bound on the overlap with any match first found in that group (positional filtering, Xiao
et al. 2008). No edge that could merge two components is missed.

Shingles are compared by 64-bit hashes, and sets by 128-bit digests of those hashes.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from erario.llm import arrays, census
from erario.llm.blocks import BLOCK_BYTES, MAX_ID, ROW_BITS, Block, Blocks
from erario.llm.divide_skip import divide_skip
from erario.llm.tasks import (
    SLICE_BYTES,
    Columns,
    OutputSchema,
    brief_shuffles,
    rebatch_by_key,
)
from erario.llm.texts import Texts
from erario.operators.graph import connected_components
from erario.operators.joins import join_on
from erario.operators.ranking import SMALL_ROW_THRESHOLD
from erario.workspace import materialize_with_cleanup, spool

_PROFILE_SCHEMA = """address long, doc_id long, n_shingles long, digest binary, homes array<long>, reaches array<long>,
    shared binary, n_shared long, typicality double"""
# Minimum node weight in shingles, which bounds the number of nodes per partition.
_MIN_WEIGHT = 2048
# Set sizes within one size bucket (``shelf``) differ by less than this factor.
_SIZE_BUCKET_RATIO = 1.02


def shingle_sets(texts: Texts, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, with the offset of each set."""
    texts = texts.lowered()
    words = texts.words
    counts = np.maximum(words.counts - shingle_size + 1, 0)
    short_rows = ((counts == 0) & (words.counts > 0)).nonzero()[0]
    short_hashes = [
        xxhash.xxh3_64_intdigest(
            texts.word_hashes[words.offsets[row] : words.offsets[row + 1]]
        )
        for row in short_rows
    ]
    hashes = np.insert(
        texts.ngrams(shingle_size)[0],
        arrays.lengths_to_offsets(counts)[short_rows],
        np.array(short_hashes, np.uint64),
    )
    counts[short_rows] = 1
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct = arrays.change_mask(hashes)
    distinct[offsets[:-1][counts > 0]] = True
    return hashes[distinct], arrays.lengths_to_offsets(
        arrays.segment_sums(distinct, offsets)
    )


class _SearchPartition:
    """The nodes of one search partition. Probe nodes (``asks``) are matched to earlier indexed nodes (``answers``)."""

    def __init__(self, assignments: list[dict], percent: int):
        self._seats, self._percent = assignments, percent
        self._sizes, self._reaches, self._groups = (
            np.array([assignment[name] for assignment in assignments])
            for name in ("n_shingles", "reach", "label")
        )
        self._answers = np.array([assignment["answers"] for assignment in assignments])
        self._index: dict[int, list[int]] = defaultdict(list)

    def links(self, spanning: bool) -> Iterator[tuple[int, int, float]]:
        """Yield matching label pairs with their similarity. If ``spanning``, yield only edges that merge components."""
        for position, assignment in enumerate(self._seats):
            shingles = np.frombuffer(assignment["shared"], np.int64).tolist()
            if assignment["asks"] and position:
                yield from self._partners(position, shingles, spanning)
            if assignment["answers"] and position < len(self._seats) - 1:
                for shingle in shingles:
                    self._index[shingle].append(position)

    def _partners(
        self, probe: int, shingles: list[int], spanning: bool
    ) -> Iterator[tuple[int, int, float]]:
        size_sums = self._sizes[:probe] + self._sizes[probe]
        labels = self._groups
        min_overlaps = -(-size_sums * self._percent // (100 + self._percent))
        eligible = self._answers[:probe] & (
            np.minimum(self._reaches[:probe], self._reaches[probe]) >= min_overlaps
        )
        candidates = (
            (eligible & (labels[:probe] != labels[probe])).nonzero()[0].tolist()
        )
        if not candidates:
            return

        def next_candidate(start: int) -> int | None:
            return (
                candidates[bisect_left(candidates, start)]
                if candidates and start <= candidates[-1]
                else None
            )

        posting_lists = list(filter(None, map(self._index.get, shingles)))
        for other, overlap in divide_skip(
            posting_lists, int(min_overlaps[candidates].min()), next_candidate
        ):
            if overlap >= min_overlaps[other]:
                yield self._seats[other]["label"], self._seats[probe][
                    "label"
                ], overlap / (size_sums[other] - overlap)
                if spanning:
                    labels[labels == labels[other]] = labels[probe]
                    candidates[:] = (
                        (eligible & (labels[:probe] != labels[probe]))
                        .nonzero()[0]
                        .tolist()
                    )


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``words`` words produces a single shingle. Texts that are null or have no words match nothing.
    Each row is compared by its own text, even when ids are duplicated. Null ids sort last.
    ``block_bytes`` and ``part_weight`` (the target number of shingles per index) only affect performance.
    """

    words: int = 5
    percent: int = 80
    block_bytes: int = BLOCK_BYTES
    part_weight: int = 128 * _MIN_WEIGHT

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 1 to 100 percent"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_shingles``, with the smallest id and size of its connected component."""
        columns = ("doc_id", "n_shingles", "component_id", "component_size")
        return self._run(
            Blocks.of(docs, self.block_bytes),
            lambda profiles: self._grouped(profiles).select(*columns),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per connected component of ``docs``, choosing the smallest ``doc_id``."""

        def find_duplicates(profiles: DataFrame) -> DataFrame:
            duplicates = self._grouped(profiles).filter("address != first_address")
            return duplicates.select(
                shiftright("address", ROW_BITS).alias("block"), "address"
            )

        blocks = Blocks.of(docs, self.block_bytes)
        return blocks.rewrite(
            docs, self._run(blocks, find_duplicates), _drop_duplicate_rows
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return matches as ``doc_id``, ``other_id`` and ``similarity``, without listing every pair of exact duplicates.

        Among rows with identical sets, the one with the smallest id is the representative and is paired
        with each of the others. All matches between representatives are returned.
        """

        def find_pairs(profiles: DataFrame) -> DataFrame:
            nodes = _build_nodes(profiles)
            members = self._members(nodes).withColumn("label", col("node"))
            assignments = _initial_assignments(members.filter("parts = 1")).unionByName(
                self._second_seats(
                    members.filter("parts > 1"), members.filter("parts > 1")
                )
            )
            edges = self._search(assignments, profiles, spanning=False)
            for side in ("src", "dst"):
                edges = join_on(
                    edges,
                    nodes.select(
                        col("node").alias(side), col("first").alias(f"{side}_row")
                    ),
                    side,
                )
            endpoints = [
                func("src_row", "dst_row").alias(name)
                for func, name in ((least, "a"), (greatest, "b"))
            ]
            near_duplicates = (
                edges.select(*endpoints, "similarity")
                .distinct()
                .select("a.doc_id", "b.doc_id", "similarity")
            )
            exact_duplicates = join_on(
                profiles.filter("digest IS NOT NULL"),
                nodes.select("digest", "node", "first"),
                "digest",
            )
            exact_duplicates = exact_duplicates.filter("address != node").select(
                "first.doc_id", "doc_id", lit(1.0)
            )
            return near_duplicates.union(exact_duplicates).toDF(
                "doc_id", "other_id", "similarity"
            )

        return self._run(Blocks.of(docs, self.block_bytes), find_pairs)

    def _run(
        self, blocks: Blocks, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Find shared shingles, profile every row, and retain only the result of ``transform`` on the profiles."""
        spark = blocks.rows.sparkSession
        n_buckets = blocks.count

        def extract_occurrences(block: Block) -> census.Occurrences:
            hashes, offsets = shingle_sets(block.texts, self.words)
            row_ids = arrays.offsets_to_segment_ids(offsets)
            return census.Occurrences(hashes, row_ids, spots=row_ids)

        shared_keys = census.find_shared_keys(blocks, extract_occurrences)
        profiles = blocks.map_with(
            shared_keys,
            lambda block, keys: self._profile(block, keys, n_buckets),
            _PROFILE_SCHEMA,
        )
        with brief_shuffles(spark):
            return materialize_with_cleanup(spark, lambda: transform(spool(profiles)))

    def _profile(self, block: Block, shared_keys: pa.Table, n_buckets: int) -> Columns:
        """Compute each row's set size, plus the digest, homes and shared shingles of rows that may have matches."""
        hashes, offsets = shingle_sets(block.texts, self.words)
        shared_indices, counts, homes = census.look_up(shared_keys, n_buckets, hashes)
        sizes = np.diff(offsets)
        bounds = shared_indices.searchsorted(offsets)
        # Prefix filter: with shingles ordered rarest first, a match must share one before the last (minimum overlap - 1).
        prefix_lengths = (
            np.diff(bounds) - np.maximum(-(-sizes * self.percent // 100), 1) + 1
        )
        details = {
            name: [None] * len(sizes)
            for name in ("digest", "homes", "reaches", "shared", "typicality")
        }
        for row in (prefix_lengths > 0).nonzero()[0]:
            row_slice = slice(bounds[row], bounds[row + 1])
            prefix = counts[row_slice].argsort(kind="stable")[: prefix_lengths[row]]
            details["digest"][row] = xxhash.xxh3_128_digest(
                hashes[offsets[row] : offsets[row + 1]]
            )
            details["homes"][row], first_positions = np.unique(
                homes[row_slice][prefix], return_index=True
            )
            details["reaches"][row] = row_slice.stop - row_slice.start - first_positions
            details["shared"][row] = hashes[shared_indices[row_slice]].tobytes()
            details["typicality"][row] = np.log(counts[row_slice]).sum() / sizes[row]
        id_columns = {"address": block.addresses, "doc_id": block.rows["doc_id"]}
        return id_columns | {"n_shingles": sizes, "n_shared": np.diff(bounds)} | details

    def _grouped(self, profiles: DataFrame) -> DataFrame:
        """Return every row with the id, size and ``first_address`` of its connected component."""
        nodes = _build_nodes(profiles)
        members = self._members(nodes)
        assignments = _initial_assignments(members.withColumn("label", col("node")))
        components = connected_components(
            self._search(assignments, profiles, spanning=True)
        )
        nodes = spool(
            _relabel_nodes(
                nodes.selectExpr("digest", "node", "first", "copies", "node AS label"),
                components,
            )
        )

        split_groups = members.filter("parts > 1")
        if not split_groups.isEmpty():
            split_groups = spool(
                join_on(split_groups, nodes.select("node", "label"), "node")
            )
            weights = split_groups.groupBy("home", "label").agg(
                F.sum("weight").alias("weight")
            )
            largest = weights.groupBy("home").agg(
                F.max(struct("weight", "label"))["label"].alias("label")
            )
            remaining_nodes = spool(
                join_on(split_groups, largest, ["home", "label"], "left_anti")
            )
            if not remaining_nodes.isEmpty():
                edges = self._search(
                    self._second_seats(remaining_nodes, split_groups),
                    profiles,
                    spanning=True,
                )
                nodes = _relabel_nodes(nodes, connected_components(edges))

        component_stats = nodes.groupBy("label").agg(
            F.min("first").alias("first"), F.sum("copies").alias("size")
        )
        nodes = join_on(nodes.select("digest", "label"), component_stats, "label")
        rows = profiles.select("address", "doc_id", "n_shingles", "digest")
        candidates = join_on(rows.filter("digest IS NOT NULL"), nodes, "digest").drop(
            "label"
        )
        singletons = rows.filter("digest IS NULL").withColumns(
            {"first": _precedence_key(), "size": lit(1)}
        )
        return candidates.unionByName(singletons).selectExpr(
            "address",
            "doc_id",
            "n_shingles",
            "first.doc_id AS component_id",
            "size AS component_size",
            "first.address AS first_address",
        )

    def _members(self, nodes: DataFrame) -> DataFrame:
        """Return the members of each multi-node candidate group, with its partition count and most typical node."""
        homes = inline(arrays_zip("homes", "reaches")).alias("home", "reach")
        members = nodes.select("node", "n_shingles", "weight", "typicality", homes)
        group_stats = members.groupBy("home").agg(
            count("*").alias("nodes"),
            self._parts().alias("parts"),
            F.max(struct("typicality", "weight", "node"))["node"].alias("typical"),
        )
        return spool(
            join_on(
                members.drop("typicality"),
                group_stats.filter("nodes > 1").drop("nodes"),
                "home",
            )
        )

    def _parts(self) -> Column:
        return least(ceil(F.sum("weight") / self.part_weight), ceil(count("*") / 2))

    def _second_seats(self, probe_side: DataFrame, index_side: DataFrame) -> DataFrame:
        """Co-locate each ``probe_side`` node with every ``index_side`` node in its candidate group that it could match.

        Indexed nodes are bucketed by size (``shelf``) and hash-partitioned (``part``). Each bucket's probes
        are split into batches (``turn``), and every batch is paired with every partition.
        """
        bucket_keys = ["home", "shelf"]
        index_side = index_side.drop("parts").withColumn(
            "shelf", floor(log(_SIZE_BUCKET_RATIO, "n_shingles"))
        )
        size_buckets = index_side.groupBy(*bucket_keys).agg(
            self._parts().alias("parts"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("widest"),
        )
        max_overlap = least("reach", "widest")
        min_size_sum = col("n_shingles") + col("smallest")
        probes = join_on(probe_side.drop("parts"), size_buckets, "home")
        probes = spool(
            probes.filter(
                max_overlap * (100 + self.percent) >= min_size_sum * self.percent
            )
        )
        batch_counts = probes.groupBy(*bucket_keys, "parts").agg(
            self._parts().alias("turns")
        )
        probe_side = join_on(probes, batch_counts.drop("parts"), bucket_keys)
        probe_side = probe_side.withColumns(
            {"part": _explode_partitions("parts"), "turn": _hash_partition("turns")}
        )
        index_side = join_on(index_side, batch_counts, bucket_keys).withColumns(
            {"part": _hash_partition("parts"), "turn": _explode_partitions("turns")}
        )
        return _seats(probe_side, asks=True, answers=False).unionByName(
            _seats(index_side, asks=False, answers=True)
        )

    def _search(
        self, assignments: DataFrame, profiles: DataFrame, spanning: bool
    ) -> DataFrame:
        """Return ``src``-``dst`` edges between the labels of matching nodes in each search partition (``cell``)."""
        output = OutputSchema(
            assignments.sparkSession, "src long, dst long, similarity double"
        )

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in rebatch_by_key(batches, "cell", SLICE_BYTES):
                cells = (
                    table.slice(*run).to_pylist()
                    for run in zip(*arrays.runs(table["cell"].to_numpy()))
                )
                if edges := [
                    edge
                    for cell in cells
                    for edge in _SearchPartition(cell, self.percent).links(spanning)
                ]:
                    yield output.batch(dict(zip(output.type.names, zip(*edges))))

        # Range partitioning balances assignments across tasks; hashing could cause skew by co-locating large cells.
        partitioned = _join_shingle_sets(assignments, profiles).repartitionByRange(
            "cell"
        )
        return partitioned.sortWithinPartitions("cell", "asks", "node").mapInArrow(
            find_edges, output.type
        )


def _precedence_key() -> Column:
    return struct(coalesce("doc_id", lit(MAX_ID)).alias("order"), "address", "doc_id")


def _build_nodes(profiles: DataFrame) -> DataFrame:
    """Build one ``node`` per distinct set that may have matches, identified by the address of its ``first`` row."""
    by_digest = profiles.filter("digest IS NOT NULL").groupBy("digest")
    nodes = by_digest.agg(
        F.min(_precedence_key()).alias("first"),
        count("*").alias("copies"),
        greatest(F.max("n_shared"), lit(_MIN_WEIGHT)).alias("weight"),
        *(
            first(name).alias(name)
            for name in ("n_shingles", "typicality", "homes", "reaches")
        ),
    )
    return spool(nodes.withColumn("node", col("first.address")))


def _hash_partition(count_column: str) -> Column:
    return pmod(xxhash64("node"), count_column)


def _explode_partitions(count_column: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_column) - 1))


def _seats(members: DataFrame, asks: Column | bool, answers: bool) -> DataFrame:
    cell = xxhash64("home", "shelf", "part", "turn").alias("cell")
    role_flags = lit(asks).alias("asks"), lit(answers).alias("answers")
    return members.select(cell, "node", "label", "n_shingles", "reach", *role_flags)


def _join_shingle_sets(assignments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each node's ``shared`` shingles onto its assignments.

    The sets are much larger than the assignments, so a small assignment table is broadcast and only
    the sets it references are shuffled.
    """
    assignments = spool(assignments)
    sets = profiles.filter("shared IS NOT NULL").selectExpr("address AS node", "shared")
    return join_on(
        (
            broadcast(assignments)
            if assignments.count() <= SMALL_ROW_THRESHOLD
            else assignments
        ),
        sets,
        "node",
    )


def _initial_assignments(members: DataFrame) -> DataFrame:
    """Assign each node to one partition per candidate group.

    The group's most typical node is replicated to all of its partitions, where it sorts first.
    """
    is_typical = col("node") == col("typical")
    partition_ids = when(
        is_typical, sequence(lit(0).cast("long"), col("parts") - 1)
    ).otherwise(array(_hash_partition("parts")))
    assigned = members.withColumns(
        {"shelf": lit(-1), "part": explode(partition_ids), "turn": lit(-1)}
    )
    return _seats(assigned, asks=~is_typical, answers=True)


def _relabel_nodes(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_on(
        nodes, components.withColumnRenamed("node", "label"), "label", "left"
    )
    return joined.withColumn("label", coalesce("leader", "label")).drop("leader")


def _drop_duplicate_rows(block: Block, surplus: pa.Table) -> Columns:
    deduplicated = block.rows.filter(
        ~np.isin(block.addresses, surplus["address"].to_numpy())
    )
    return {"others": deduplicated["others"], "text": deduplicated["text"]}
