"""Test that exact duplicate rows, including the ID, are distributed across tasks like any other rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from erario.llm.blocks import Blocks
from erario.llm.jaccard import JaccardJoin
from erario.llm.neighbours import NeighbourSearch
from erario.llm.suffix_dedup import SubstringDeduplicator
from tests.llm.corpus import collect_sorted_by_id, prose, rows

BLOCK_BYTES = 30_000


@pytest.fixture
def docs(spark):
    records = [(doc_id, prose(doc_id)) for doc_id in range(100)]
    return rows(
        spark, records + [(7, prose(7))] * 200 + [(None, prose(8))] * 200
    ).withColumn("lot", lit("mine"))


def test_duplicate_rows_do_not_skew_block_sizes(docs):
    block_sizes = (
        Blocks.of(docs, BLOCK_BYTES)
        .rows.groupBy("block")
        .agg(F.sum(octet_length("text")).alias("bytes"))
    )
    assert block_sizes.agg(F.max("bytes")).first()[0] < 2 * BLOCK_BYTES


def test_jaccard_deduplication_keeps_one_row_per_duplicate_group(docs):
    deduplicated = JaccardJoin(block_bytes=BLOCK_BYTES).deduplicate(docs)
    assert collect_sorted_by_id(deduplicated) == [
        (doc_id, prose(doc_id), "mine") for doc_id in range(100)
    ]


def test_substring_deduplication_preserves_duplicate_rows_across_blocks(docs):
    deduplicated = SubstringDeduplicator(block_bytes=BLOCK_BYTES).apply(docs)
    assert collect_sorted_by_id(deduplicated) == collect_sorted_by_id(
        docs.filter("doc_id IS NOT NULL")
    )


def test_neighbour_search_finds_duplicate_vectors_across_shards(spark):
    points = [(vec_id, [1.0, float(vec_id)]) for vec_id in range(100)] + [
        (3, [1.0, 3.0])
    ] * 200
    vectors = spark.createDataFrame(points, "vec_id long, embedding array<double>")
    results = NeighbourSearch(k=4, shard_rows=50).nearest(
        vectors, vectors.filter("vec_id = 0")
    )
    assert [row.vec_id for row in results.orderBy("rank").collect()] == [1, 2, 3, 3]
