"""Approximate nearest neighbour search by Euclidean distance over rows of ``vec_id`` and ``embedding``.

Vectors are hash-partitioned into shards with their own hash tables, so skew from duplicate vectors
cannot overload a task and buckets need no size cap. Every query block is searched against every shard.
Candidates from all tables are ranked by exact distance, and the per-shard top results are merged.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from erario.llm import arrays
from erario.llm.sampling import bounded_sample, with_sampling_key
from erario.llm.stable_hashing import HashFamily, HashTables, euclidean_distances
from erario.llm.tasks import Columns, OutputSchema
from erario.operators.ranking import top_k_per_group
from erario.workspace import spool

_NEIGHBOUR_SCHEMA = "query long, query_id long, vec_id long, score double"


@dataclass(frozen=True)
class NeighbourSearch:
    """Search for the ``k`` nearest neighbours using locality-sensitive hashing.

    The bucket width is tuned for the target ``recall`` on up to ``tuning_queries`` sampled vectors.

    Rows are ignored if their id is null, or their vector is null, empty, all zeros, or contains a null
    or non-finite value. Only vectors of the same dimension are compared. A query never matches its own
    id, and query rows are deduplicated. Each task holds ``shard_rows`` vectors and ``block_rows`` queries.
    """

    k: int = 10
    recall: float = 0.97
    tuning_queries: int = 100
    shard_rows: int = 16_384
    block_rows: int = 8192
    family: HashFamily = HashFamily()

    def nearest(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return each query's neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the exact distance, and ties are broken by the smaller id. Queries with fewer
        than ``k`` candidates in their buckets fall back to a brute-force search.
        """
        vectors, num_vectors = with_sampling_key(
            _filter_valid_vectors(vectors), _content_hash(), lit(1), self.shard_rows
        )
        queries = _with_query_index(
            _filter_valid_vectors(queries).distinct().withColumn("lot", _content_hash())
        )
        num_shards = num_vectors // self.shard_rows + 1
        results = spool(
            self._search(
                vectors,
                num_shards,
                queries,
                self._tuned(vectors, num_vectors, num_shards),
            )
        )
        complete_queries = results.filter(col("rank") == self.k).select("query")
        incomplete_queries = spool(queries.join(complete_queries, "query", "left_anti"))
        if not incomplete_queries.isEmpty():
            results = results.join(complete_queries, "query", "left_semi").unionByName(
                self._search(vectors, num_shards, incomplete_queries, None)
            )
        return results.select("query_id", "rank", "vec_id", "score")

    def _tuned(
        self, vectors: DataFrame, num_vectors: int, num_shards: int
    ) -> HashFamily:
        """Tune the hash family on the exact neighbours of a sample of vectors.

        Neighbour distances shrink as the dataset grows, so the ground truth is computed against all
        vectors. At most ``k`` vector pairs per tuning query are broadcast and collected.
        """
        sample = _with_query_index(
            bounded_sample(vectors, col("lot"), self.tuning_queries, num_vectors)
        )
        ground_truth = self._search(vectors, num_shards, sample, None)
        ground_truth = ground_truth.join(
            sample.selectExpr("query", "embedding AS asked"), "query"
        )
        pairs = vectors.join(broadcast(ground_truth), "vec_id").filter(
            size("embedding") == size("asked")
        )
        pairs = (
            pairs.groupBy("query", "vec_id", "asked")
            .agg(F.min("embedding").alias("embedding"))
            .toArrow()
        )
        if not len(pairs):
            return self.family
        pairs, neighbours = _filter_by_dimension(
            pairs, pc.mode(pc.list_value_length(pairs["embedding"]))[0]["mode"].as_py()
        )
        query_vectors = arrays.from_lists(pairs["asked"])[0].reshape(neighbours.shape)
        return self.family.tuned(query_vectors, neighbours, self.recall)

    def _search(
        self,
        vectors: DataFrame,
        num_shards: int,
        queries: DataFrame,
        family: HashFamily | None,
    ) -> DataFrame:
        num_blocks = queries.count() // self.block_rows + 1
        output = OutputSchema(vectors.sparkSession, _NEIGHBOUR_SCHEMA)

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            dimensions = np.intersect1d(
                *(
                    pc.list_value_length(table["embedding"])
                    for table in (shard, query_block)
                )
            )
            results = (
                self._answers(
                    *_filter_by_dimension(shard, dim),
                    *_filter_by_dimension(query_block, dim),
                    family,
                )
                for dim in dimensions
            )
            return pa.Table.from_batches(map(output.batch, results), output.schema)

        grouped_vectors = vectors.withColumns(
            {
                "shard": _hash_partition(num_shards),
                "block": _explode_partitions(num_blocks),
            }
        ).groupBy("shard", "block")
        grouped_queries = queries.withColumns(
            {
                "shard": _explode_partitions(num_shards),
                "block": _hash_partition(num_blocks),
            }
        ).groupBy("shard", "block")
        candidates = grouped_vectors.cogroup(grouped_queries).applyInArrow(
            search_shard, output.type
        )
        return top_k_per_group(
            candidates, ["query"], ["score", "vec_id"], self.k, "rank"
        )

    def _answers(
        self,
        shard: pa.Table,
        shard_vectors: np.ndarray,
        query_block: pa.Table,
        query_vectors: np.ndarray,
        family: HashFamily | None,
    ) -> Columns:
        """Return each query's top ``k`` candidates in one shard, searching by brute force if ``family`` is None."""
        ids = shard["vec_id"].to_numpy()
        neighbour_ids = []
        scores = []
        candidates_per_query = (
            HashTables(family, shard_vectors).candidates(query_vectors)
            if family
            else repeat(np.arange(len(ids)))
        )
        for query_id, query_vector, candidates in zip(
            query_block["vec_id"].to_pylist(), query_vectors, candidates_per_query
        ):
            candidates = candidates[ids[candidates] != query_id]
            distances = euclidean_distances(shard_vectors[candidates], query_vector)
            top_k = _smallest_k_indices(distances, ids[candidates], self.k)
            neighbour_ids.append(ids[candidates[top_k]])
            scores.append(distances[top_k])
        query_indices = np.arange(len(query_block)).repeat(
            [len(query_scores) for query_scores in scores]
        )
        return {
            "query": query_block["query"].take(query_indices),
            "query_id": query_block["vec_id"].take(query_indices),
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(scores),
        }


def _smallest_k_indices(values: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest values, ordered by value with ties broken by the smaller id."""
    threshold = np.partition(values, k - 1)[k - 1] if len(values) > k else np.inf
    candidates = (values <= threshold).nonzero()[0]
    return candidates[np.lexsort([ids[candidates], values[candidates]])[:k]]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )


def _with_query_index(queries: DataFrame) -> DataFrame:
    return spool(queries.withColumn("query", monotonically_increasing_id()))


def _filter_by_dimension(
    table: pa.Table, dimension: int
) -> tuple[pa.Table, np.ndarray]:
    table = table.filter(pc.equal(pc.list_value_length(table["embedding"]), dimension))
    return table, arrays.from_lists(table["embedding"])[0].reshape(-1, dimension)


def _content_hash() -> Column:
    return xxhash64("vec_id", "embedding")


def _hash_partition(num_partitions: int) -> Column:
    return pmod("lot", lit(num_partitions)).cast("int")


def _explode_partitions(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
