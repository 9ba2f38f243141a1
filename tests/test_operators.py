"""Test the generic operators against brute-force results, using groups that span multiple partitions."""

import statistics
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lit, row_number, spark_partition_id

from erario.operators import similarity
from erario.operators.clipping import BAND_SIZE, clip
from erario.operators.intervals import filter_within_periods
from erario.operators.joins import join_containing, join_on
from erario.operators.ordered import OrderedGroups, numbered, add_group_row_number
from erario.operators.ranking import (
    SMALL_ROW_THRESHOLD,
    filter_first_occurrences,
    keep_first,
    top_k_per_group,
)
from erario.operators.similarity import (
    compute_num_bands,
    compute_minhash_signatures,
    find_similar_sets,
)
from tests.support import assert_tables_equal, get_physical_plan, get_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 unsorted rows, half of which have a null key."""
    return spark.range(3000, numPartitions=5).selectExpr(
        "id * 7919 % 3001 AS seq",
        "if(id % 2 = 0, NULL, id % 50) AS key",
        "if(id % 900 < 2, id, NULL) AS rare",
    )


def test_window_group_limit_is_applied_before_shuffle(lopsided):
    deduplicated = keep_first(lopsided, ["key"]).select("key", "seq")
    assert_tables_equal(
        deduplicated, lopsided.groupBy("key").agg(F.min("seq").alias("seq"))
    )
    for df in (deduplicated, top_k_per_group(lopsided, ["key"], ["seq"], 20, "place")):
        assert any(
            "WindowGroupLimit" in line and "Partial" in line
            for line in get_physical_plan(df).splitlines()
        )


@pytest.mark.parametrize("few", [SMALL_ROW_THRESHOLD, 10])
def test_filter_first_occurrences_matches_filtering_after_deduplication(lopsided, few):
    df = lopsided.union(lopsided)
    predicate = col("seq") % 3 == 0
    result = filter_first_occurrences(df.filter(predicate), df, ["key"], few)
    assert_tables_equal(result, keep_first(df, ["key"]).filter(predicate))
    assert ("Broadcast" in get_physical_plan(result)) == (few == SMALL_ROW_THRESHOLD)


def test_row_numbering_is_contiguous_and_stays_distributed(lopsided):
    result = numbered(lopsided, [desc("seq")], "number", start=11)
    assert [number for _, number in get_sorted_rows(result, "seq", "number")] == list(
        range(3010, 10, -1)
    )
    assert result.rdd.getNumPartitions() == 8
    assert numbered(lopsided.limit(0), ["seq"], "number").isEmpty()


def test_running_columns_match_native_window_functions(lopsided):
    groups = OrderedGroups.of(lopsided, ["key"], ["seq"])
    result = groups.with_running_total("so_far", col("seq")).with_previous(
        "before", col("rare")
    )
    window = Window.partitionBy("key").orderBy("seq")
    previous = last("rare", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_tables_equal(
        result.rows,
        lopsided.withColumns({"so_far": F.sum("seq").over(window), "before": previous}),
    )


def test_only_skewed_groups_are_split(lopsided):
    assert get_sorted_rows(
        OrderedGroups.of(lopsided, ["key"], ["seq"]).hot.select("key").distinct()
    ) == [(None,)]
    unskewed = add_group_row_number(
        lopsided.dropna(subset="key"), ["key"], ["seq"], "place"
    )
    assert get_physical_plan(unskewed).count("Exchange") == 1


def test_skewed_group_is_numbered_across_multiple_partitions(lopsided):
    result = add_group_row_number(lopsided, ["key"], ["seq"], "place")
    expected_row_number = (
        row_number().over(Window.partitionBy("key").orderBy("seq")).cast("bigint")
    )
    assert_tables_equal(result, lopsided.withColumn("place", expected_row_number))
    partition_counts = Counter(
        get_sorted_rows(result.withColumn("task", spark_partition_id()), "key", "task")
    )
    assert (
        len([partition_id for key, partition_id in partition_counts if key is None]) > 1
    )


def test_join_on_is_null_safe_and_splits_skewed_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts = spark.range(40_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS load", "if(id % 2 = 0, NULL, id % 500) AS key"
    )
    key_counts = facts.groupBy("key").count()
    joined = (
        join_on(facts, key_counts, "key")
        .groupBy("key")
        .agg(F.count("*") == F.max("count"), F.max("load"))
    )
    assert [row[1] for row in joined.collect()] == [True] * 251
    assert "skew=true" in get_physical_plan(joined)


def test_join_containing_finds_all_literal_substring_matches(spark):
    rng = Random(0)

    def make_strings(count: int, max_length: int) -> list:
        return [
            None,
            *(
                "".join(rng.choices("aAbÉé%😀", k=rng.randint(0, max_length)))
                for _ in range(count)
            ),
        ]

    texts = make_strings(80, 30)
    substrings = make_strings(150, 6)
    result = join_containing(
        spark.createDataFrame(enumerate(texts), "text_id int, text string"),
        "text",
        spark.createDataFrame(enumerate(substrings), "piece_id int, piece string"),
        "piece",
    )
    assert get_sorted_rows(result, "text_id", "piece_id") == [
        (text_id, substring_id)
        for text_id, text in enumerate(texts)
        for substring_id, substring in enumerate(substrings)
        if text and substring and substring.lower() in text.lower()
    ]


def test_join_containing_does_not_truncate_long_text(spark):
    text = "".join(Random(0).choices("abcdé", k=60_000))
    substrings = [
        *(text[start : start + 40] for start in range(200, 300)),
        text[500:1500],
        text[-40:],
        text[-40:] + "a",
    ]
    result = join_containing(
        spark.createDataFrame(
            [(1, text), (2, text[:-1] + "x")], "text_id int, text string"
        ),
        "text",
        spark.createDataFrame(enumerate(substrings), "piece_id int, piece string"),
        "piece",
    )
    assert get_sorted_rows(
        result.groupBy("text_id").agg(F.count("*"), F.max("piece_id"))
    ) == [(1, 102, 101), (2, 101, 100)]


def test_filter_within_periods_handles_overlapping_open_ended_and_reversed_periods(
    spark,
):
    rng = Random(0)
    days = [None, *(date(2024, 1, 1) + timedelta(offset) for offset in range(25))]
    keys = [None, "a", "a", "b", "c"]
    events = [
        (event_id, rng.choice([*keys, "d"]), rng.choice(days))
        for event_id in range(300)
    ]
    periods = [
        (rng.choice(keys), rng.choice(days), rng.choice([*days, None, date.max]))
        for _ in range(30)
    ]

    result = filter_within_periods(
        spark.createDataFrame(events, "number int, key string, day date"),
        spark.createDataFrame(periods, "key string, first_day date, last_day date"),
        "key",
        "day",
        {"periods": lit(True)},
    )

    expected = []
    for event_id, key, day in events:
        key_periods = [
            (start, end or date.max)
            for period_key, start, end in periods
            if key and period_key == key and start
        ]
        if start_dates := [
            start for start, end in key_periods if day and start <= day <= end
        ]:
            expected.append((event_id, len(start_dates), min(start_dates)))
    assert get_sorted_rows(result, "number", "periods", "covered_since") == expected


@pytest.mark.parametrize("band_size", [BAND_SIZE, 25])
def test_sigma_clipping_matches_reference_loop_regardless_of_band_size(
    spark, band_size
):
    rng = Random(0)
    groups = {
        "heavy": [Decimal(round(rng.lognormvariate(8, 1.2))) / 100 for _ in range(400)],
        "equal": [Decimal("0.10")] * 30,
        "single": [Decimal(-5)],
        None: [Decimal(1)] * 20 + [Decimal(1000)],
    }
    rows = [
        (key, amount) for key, amounts in groups.items() for amount in [*amounts, None]
    ]
    df = spark.createDataFrame(rows, "key string, amount decimal(18,2)")
    clipped = {
        row.key: row for row in clip(df, "key", "amount", 3, band_size).collect()
    }

    assert clipped.keys() == groups.keys()
    for key, amounts in groups.items():
        inliers, iterations = amounts, 0
        while len(inliers) > 1 and max(inliers) > (
            limit := statistics.mean(inliers) + 3 * statistics.stdev(inliers)
        ):
            inliers, iterations = [
                amount for amount in inliers if amount <= limit
            ], iterations + 1
        row = clipped[key]
        assert (row.cuts, row.kept, row.removed) == (
            iterations,
            len(inliers),
            len(amounts) - len(inliers),
        )
        assert row.mean == pytest.approx(float(statistics.mean(inliers)))
        assert row.deviation == (
            pytest.approx(float(statistics.stdev(inliers)))
            if len(inliers) > 1
            else None
        )


@pytest.mark.parametrize(("least", "sure"), [(0.3, 0.5), (0.5, 0.6), (1, 1)])
def test_find_similar_sets_has_exact_scores_and_high_recall(spark, least, sure):
    rng = Random(0)
    sets = [{0, *rng.sample(range(12), rng.randint(0, 9))} for _ in range(80)]
    sets += [sets[0], {0, 100, 101}, {0, 100, 102}]
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]
    result = get_sorted_rows(
        find_similar_sets(
            spark.createDataFrame(members * 2, "owner int, item int"),
            least,
            sure,
            min_size=3,
        )
    )

    exact_pairs = {
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 3
        and len(left & right) / len(left | right) >= least
    }
    high_similarity_pairs = {pair for pair in exact_pairs if pair[-1] >= sure}
    assert len(result) == len(exact_pairs.intersection(result))
    assert (
        len(high_similarity_pairs.intersection(result))
        >= 0.9 * len(high_similarity_pairs)
        > 0
    )


def test_recall_is_high_at_exactly_the_target_similarity(spark):
    members = [
        (owner, owner // 2 * 20 + owner % 2 * 4 + offset)
        for owner in range(1000)
        for offset in range(16)
    ]
    members = spark.createDataFrame(members, "owner int, item int")
    result = get_sorted_rows(find_similar_sets(members, 0.5, 0.6), "jaccard")
    assert set(result) == {(0.6,)} and len(result) >= 0.95 * 500


def test_one_signature_per_band_regardless_of_set_size_and_item_frequency(spark):
    members = spark.range(6000).selectExpr(
        "id % 3 AS owner", "2000 AS size", "id div 3 AS item"
    )
    assert compute_minhash_signatures(members, compute_num_bands(0.6)).count() == 3 * 49


def test_sets_sharing_only_frequent_items_are_pruned_before_exact_comparison(
    spark, monkeypatch
):
    candidate_counts = []

    def spy_join_on(left, right, keys, *args):
        if keys == "owner_a":
            candidate_counts.append(left.count())
        return join_on(left, right, keys, *args)

    monkeypatch.setattr(similarity, "join_on", spy_join_on)
    sets = [[*range(5), *range(5 * i, 5 * i + 5)] for i in (1, *range(1, 500))]
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]
    assert get_sorted_rows(
        find_similar_sets(
            spark.createDataFrame(members, "owner int, item int"), 0.5, 0.6
        )
    ) == [(0, 1, 10, 1.0)]
    assert 0 < sum(candidate_counts) < 2 * len(sets)
