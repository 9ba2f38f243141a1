import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from erario.llm import queries
from erario.llm.divide_skip import divide_skip, merge_skip
from erario.llm.jaccard import JaccardJoin
from erario.queries import statements
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    prose,
    rows,
)
from tests.support import assert_tables_equal, get_physical_plan

SMALL_PARTITION_JOIN = JaccardJoin(block_bytes=30_000, part_weight=10_000)


@pytest.mark.parametrize("search", [divide_skip, merge_skip])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 15), min_size=1), max_size=14),
    st.integers(1, 8),
    st.sets(st.integers(0, 15)),
)
def test_search_returns_eligible_ids_meeting_count_threshold(
    search, id_sets, threshold, excluded_ids
):
    counts = Counter(doc_id for doc_ids in id_sets for doc_id in doc_ids - excluded_ids)
    matches = search(
        [*map(sorted, id_sets)],
        threshold,
        lambda start: min({*range(start, 16)} - excluded_ids, default=None),
    )
    assert list(matches) == sorted(
        (doc_id, count) for doc_id, count in counts.items() if count >= threshold
    )


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def meets_jaccard_threshold(
    a: frozenset, b: frozenset, threshold_pct: int = 80
) -> bool:
    return bool(a) and 100 * len(a & b) >= threshold_pct * (
        len(a) + len(b) - len(a & b)
    )


def brute_force_clusters(
    texts: list, shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    clusters = [{doc_id} for doc_id in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        if clusters[a] is not clusters[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold_pct
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return [
        (doc_id, len(shingle_sets[doc_id]), min(cluster), len(cluster))
        for doc_id, cluster in enumerate(clusters)
    ]


def make_numbered_words(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@pytest.fixture(scope="module")
def texts() -> list:
    """Return edge cases, duplicates, a cluster near the threshold, two overlapping clusters and a long chain."""
    base = prose(1, 150)
    variant = replace_random_words(prose(1, 150), 4, 0)
    long_text = prose(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "É b",
        "é b",
        long_text,
        replace_random_words(long_text, 100, 1),
    ]
    texts += [replace_random_words(base, seed % 6, seed) for seed in range(1, 60)]
    texts += [replace_random_words(variant, 1, seed) for seed in range(60, 80)]
    texts += [f"{prose(seed, seed % 30)} {prose(3, 80)}" for seed in range(100, 150)]
    texts += [make_numbered_words(start, start + 100) for start in range(0, 300, 10)]
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join", [JaccardJoin(), SMALL_PARTITION_JOIN], ids=["whole", "split"]
)
def test_components_match_brute_force(spark, texts, join):
    assert [
        tuple(row)
        for row in collect_sorted_by_id(join.components(documents(spark, texts)))
    ] == brute_force_clusters(texts)


@pytest.mark.parametrize(
    ("size", "percent", "vocabulary"), [(1, 75, 22), (2, 60, 6), (3, 100, 2)]
)
def test_custom_settings_match_brute_force_when_all_shingles_are_frequent(
    spark, size, percent, vocabulary
):
    rng = random.Random(size)
    texts = [
        " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(16)))
        for _ in range(700)
    ]
    join = JaccardJoin(size, percent, block_bytes=10_000, part_weight=40_000)
    assert collect_sorted_by_id(
        join.components(documents(spark, texts))
    ) == brute_force_clusters(texts, size, percent)


def test_pairs_include_exact_duplicates_and_all_similar_distinct_sets(spark, texts):
    shingle_sets = [shingles(text) for text in texts]
    first_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed([*enumerate(shingle_sets)])
        if shingle_set
    }
    expected = [
        (first_ids[shingle_set], doc_id, 1.0)
        for doc_id, shingle_set in enumerate(shingle_sets)
        if shingle_set and first_ids[shingle_set] != doc_id
    ]
    for a, b in combinations(sorted(first_ids.values()), 2):
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b]):
            expected.append(
                (
                    a,
                    b,
                    len(shingle_sets[a] & shingle_sets[b])
                    / len(shingle_sets[a] | shingle_sets[b]),
                )
            )
    assert sorted(
        map(tuple, SMALL_PARTITION_JOIN.pairs(documents(spark, texts)).collect())
    ) == sorted(expected)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 84),
        make_numbered_words(0, 104, "v"),
        make_numbered_words(0, 83, "v"),
    ]
    assert [
        row.component_id
        for row in collect_sorted_by_id(
            JaccardJoin().components(documents(spark, texts))
        )
    ] == [0, 0, 2, 3]


def test_large_near_duplicate_cluster_requires_linear_work(spark, monkeypatch):
    assignment_counts = []
    original_search = JaccardJoin._search

    def count_assignments(join, assignments, *args, **kwargs):
        assignment_counts.append(assignments.count())
        return original_search(join, assignments, *args, **kwargs)

    monkeypatch.setattr(JaccardJoin, "_search", count_assignments)
    near_duplicates = [
        replace_random_words(prose(1, 200), 1, seed) for seed in range(1000)
    ]
    words = prose(1, 200).split()
    below_threshold = [
        " ".join(
            f"own{seed}" if index % 33 == 5 + seed % 20 else word
            for index, word in enumerate(words)
        )
        for seed in range(1000)
    ]
    sizes = [
        row.component_size
        for row in collect_sorted_by_id(
            JaccardJoin().components(
                documents(spark, near_duplicates + below_threshold)
            )
        )
    ]
    assert sizes == [1000] * 1000 + [1] * 1000
    assert sum(assignment_counts) < 3.5 * len(sizes)


@pytest.mark.usefixtures("as_if_large")
def test_search_with_few_assignments_shuffles_shingle_sets_once(spark, monkeypatch):
    plans, original_search = [], JaccardJoin._search

    def capture_plan(join, *args, **kwargs):
        edges = original_search(join, *args, **kwargs)
        plans.append(get_physical_plan(edges))
        return edges

    monkeypatch.setattr(JaccardJoin, "_search", capture_plan)
    texts = [prose(1), replace_random_words(prose(1), 1, 1), prose(2), prose(2)]
    assert collect_sorted_by_id(
        JaccardJoin().components(documents(spark, texts))
    ) == brute_force_clusters(texts)
    assert [re.findall(r"Exchange (\w+)partitioning", plan) for plan in plans] == [
        ["range"]
    ]


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    pairs = [
        (5, prose(1)),
        (5, prose(1)),
        (None, prose(1)),
        (7, replace_random_words(prose(1), 1, 1)),
        (5, prose(2)),
    ]
    pairs += [(None, prose(3)), (8, None), (9, "")]
    docs = rows(spark, pairs).withColumns(
        {"address": lit("mine"), "block": lit(None).cast("date")}
    )
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(map(tuple, deduplicated.collect())) == Counter(
        (*pair, "mine", None) for pair in [pairs[0], *pairs[4:]]
    )


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_components_match_reference_sql_on_sample_data(spark, sample_tables):
    folder = sample_tables / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(folder / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(
            statements.load_sql("jaccard_components")
        ).to_arrow_table()
    assert_tables_equal(queries.jaccard_components(spark, str(folder)), expected)
