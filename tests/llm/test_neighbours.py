from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from erario.llm import queries
from erario.llm.neighbours import NeighbourSearch
from erario.llm.stable_hashing import HashFamily, HashTables

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    results: list, points: dict[int, np.ndarray], query_ids: list[int]
) -> float:
    """Validate the ranks and scores of the results, then return recall@10 against an exact search."""
    hits = 0
    for query_id in query_ids:
        distances = {
            vec_id: np.linalg.norm(point - points[query_id])
            for vec_id, point in points.items()
            if vec_id != query_id
        }
        ranked = sorted(
            (row.rank, row.score, row.vec_id)
            for row in results
            if row.query_id == query_id
        )
        assert [rank for rank, _, _ in ranked] == list(
            range(1, 11)
        ) and ranked == sorted(ranked, key=lambda row: row[1:])
        assert [score for _, score, _ in ranked] == pytest.approx(
            [distances[vec_id] for _, _, vec_id in ranked], abs=1e-12
        )
        hits += len(
            {vec_id for _, _, vec_id in ranked}
            & set(
                sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:10]
            )
        )
    assert len(results) == 10 * len(query_ids)
    return hits / len(results)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return 1000 * (
        rng.normal(size=(60, 32))[rng.integers(60, size=count)]
        + 0.2 * rng.normal(size=(count, 32))
    )


def test_probes_are_ordered_by_distance_to_bucket_boundaries():
    family = HashFamily(tables=3, projections=5, probes=40)
    query = np.random.default_rng(1).normal(size=(1, 8))
    (keys,), (fractions,), steps = family._locate(query)
    scored_probes = [
        (
            np.select(
                [deltas < 0, deltas > 0],
                [fractions[table] ** 2, (1 - fractions[table]) ** 2],
            ).sum(),
            key,
        )
        for table, deltas in product(
            range(3), map(np.array, product((-1, 0, 1), repeat=5))
        )
        for key in keys[[table]] + deltas @ steps[table]
    ]
    probes = family.probe_order(query)[0].tolist()
    assert sorted(probes[:3]) == sorted(keys) and probes[3:] == [
        key for _, key in sorted(scored_probes)[3:40]
    ]


def test_tuned_tables_return_few_candidates_for_clustered_vectors():
    points = make_clustered_vectors(6000)
    nearest = np.array(
        [
            np.linalg.norm(points - point, axis=1).argsort()[1:11]
            for point in points[:100]
        ]
    )
    tables = HashTables(
        HashFamily().tuned(
            points[:100].repeat(10, axis=0), points[nearest.ravel()], 0.97
        ),
        points,
    )
    assert np.mean(
        [len(candidates) for candidates in tables.candidates(points[-50:])]
    ) < 0.02 * len(points)


def test_recall_across_shards_with_one_third_duplicate_vectors(spark):
    points = dict(enumerate(make_clustered_vectors(3000)))
    points |= dict.fromkeys(range(1, 3000, 3), points[1])
    vectors = spark.createDataFrame(
        [(vec_id, point.tolist()) for vec_id, point in points.items()], VECTOR_SCHEMA
    )
    search = NeighbourSearch(shard_rows=700, block_rows=25)
    results = search.nearest(vectors, vectors.filter("vec_id % 50 = 0")).collect()
    assert compute_recall(results, points, list(range(0, 3000, 50))) >= 0.95


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_recall_on_sample_data(spark, sample_tables, scale):
    embedding_rows = spark.read.parquet(
        str(sample_tables / scale / "embeddings.parquet")
    ).collect()
    points = {row.vec_id: np.array(row.embedding) for row in embedding_rows}
    results = queries.nearest_neighbours(spark, str(sample_tables / scale)).collect()
    assert (
        compute_recall(
            results, points, [vec_id for vec_id in points if vec_id % 100 == 0]
        )
        >= 0.9
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (5, [1e9, 0.0]),
        (6, [1.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    vectors = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [1.0, 0.1])],
        VECTOR_SCHEMA,
    )
    vectors = vectors.withColumns(
        {"score": lit("old"), "shard": lit(None).cast("int"), "query": lit(1)}
    )
    results = NeighbourSearch().nearest(
        vectors, vectors.filter("vec_id = 0 OR vec_id > 5")
    )
    assert (
        results.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert sorted(map(tuple, results.collect())) == [
        (0, 1, 3, 2.0),
        (0, 2, 4, 2.0),
        (0, 3, 5, 1e9 - 1),
    ]
    assert NeighbourSearch().nearest(vectors.limit(0), vectors).collect() == []
    assert NeighbourSearch().nearest(vectors, vectors.limit(0)).collect() == []
