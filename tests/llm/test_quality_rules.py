import base64
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from erario.llm import quality_rules, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    prose,
    rows,
    split_words,
)
from tests.support import get_physical_plan


def compute_expected_counts(text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_noise_text(n_words: int) -> str:
    """Generate words of base64-encoded random bytes."""
    rng = random.Random(n_words)
    return " ".join(
        base64.b64encode(rng.randbytes(18)).decode() for _ in range(n_words)
    )


def listing(n_words: int) -> str:
    """Generate highly compressible text in which every word is unique."""
    return " ".join(f"catalogue-item-number-{number:06d}" for number in range(n_words))


def test_counts_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d #<>|é",
        "a b",
        "c a b",
        prose(1),
        prose(2) * 2,
        prose(3, 300_000),
    ]
    results = collect_sorted_by_id(
        quality_rules.judge(documents(spark, texts)).drop("text")
    )
    assert [row[1:6] for row in results] == [
        compute_expected_counts(text) for text in texts
    ]


def test_each_rule_reports_its_rejection_reason(spark):
    expected = {
        None: "short",
        "": "short",
        prose(1, 49): "short",
        prose(1, 50): None,
        prose(2, 50_000): None,
        "buy it now " * 40: "repeated_words",
        listing(200): "repetitive",
        make_noise_text(200): "incompressible",
        f"{prose(3, 1200)} {listing(170)}": "repetitive_chunks",
        f"{prose(4, 1200)} {make_noise_text(240)}": "incompressible_chunks",
        f"{prose(5, 3000)} {make_noise_text(60)}": None,
    }
    results = collect_sorted_by_id(quality_rules.judge(documents(spark, expected)))
    assert [row.rejection for row in results] == list(expected.values())
    assert [row.kept for row in results] == [
        reason is None for reason in expected.values()
    ]
    assert [row.base_failed for row in results] == [
        reason in ("short", "repeated_words") for reason in expected.values()
    ]
    assert results[0].compression_ratio == 1


def test_allows_repeated_word_fraction_up_to_one_half(spark):
    passage = [f"p{n}" for n in range(15)]
    unique_words = [f"w{n}" for n in range(30)]
    texts = [
        " ".join(passage + unique_words + passage),
        " ".join(passage + unique_words[1:] + passage),
    ]
    assert [
        row.base_failed
        for row in collect_sorted_by_id(quality_rules.judge(documents(spark, texts)))
    ] == [False, True]


def test_compression_thresholds_depend_on_text_length():
    rules = quality_rules.QualityRules()
    assert rules.band(1024) == (0.33, 0.74)
    assert rules.band(2048) == pytest.approx((0.30, 0.71))
    assert rules.band(0) == rules.band(64)


def test_calibrated_rules_reject_repetitive_outliers(spark):
    clean = [prose(seed, 400 + seed) for seed in range(600)]
    repetitive = [prose(seed, 380 + seed).replace(" ", " ##### ") for seed in range(20)]
    docs = documents(spark, [*clean, *repetitive, None, ""]).withColumns(
        {"ratio": lit("x"), "length": lit(0)}
    )
    assert quality_rules.filter_by_quality(docs).count() == 620
    results = collect_sorted_by_id(
        quality_rules.judge(docs, quality_rules.QualityRules().calibrated(docs))
    )
    assert [row.rejection for row in results] == [None] * 600 + ["repetitive"] * 20 + [
        "short"
    ] * 2


def test_near_duplicate_outliers_do_not_skew_calibration(spark):
    clean = [prose(seed, 400 + seed) for seed in range(600)]
    outlier = f"{prose(1, 450)} {make_noise_text(60)}"
    docs = documents(
        spark, clean + [replace_random_words(outlier, 1, seed) for seed in range(600)]
    )
    rules = quality_rules.QualityRules().calibrated(docs)
    assert (
        quality_rules.filter_by_quality(docs.filter("doc_id < 600"), rules).count()
        == 600
    )


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS, [prose(1)] * 100], ids=["empty", "odd", "copies"]
)
def test_calibration_keeps_default_thresholds_on_degenerate_corpus(spark, texts):
    rules = quality_rules.QualityRules()
    calibrated = rules.calibrated(documents(spark, texts))
    for length in (0, 100, len(prose(1).encode()), 3000, 10**7):
        assert calibrated.band(length) == pytest.approx(rules.band(length))


def test_filter_preserves_duplicates_null_ids_and_conflicting_columns(spark):
    docs = rows(spark, [(1, prose(1)), (1, prose(1)), (None, prose(2)), (3, None)])
    docs = docs.withColumns(
        {"kept": lit("mine"), "row": lit(7), "n_words": lit(None).cast("int")}
    )
    filtered = quality_rules.filter_by_quality(docs)
    assert collect_sorted_by_id(filtered) == collect_sorted_by_id(
        docs.filter("text IS NOT NULL")
    )
    assert get_physical_plan(filtered).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered)
    assert [row.kept for row in collect_sorted_by_id(quality_rules.judge(docs))] == [
        True,
        True,
        False,
        True,
    ]


def test_empty_input_produces_no_rows(spark):
    assert quality_rules.judge(documents(spark, [])).collect() == []


def test_compression_rules_keep_high_quality_sample_documents(spark, sample_tables):
    high_quality = spark.read.parquet(
        str(sample_tables / "sf0.01/labels.parquet")
    ).filter("quality = 1")
    results = queries.quality_verdicts(spark, str(sample_tables / "sf0.01")).join(
        high_quality, "doc_id"
    )
    assert {row.kept for row in results.filter("NOT base_failed").collect()} == {True}


def test_compression_rules_reject_low_quality_sample_documents_missed_by_base_rules(
    spark, sample_tables
):
    low_quality = spark.read.parquet(
        str(sample_tables / "sf0.01/labels.parquet")
    ).filter("quality = 0")
    results = queries.quality_verdicts(spark, str(sample_tables / "sf0.01")).join(
        low_quality, "doc_id"
    )
    kept_flags = [row.kept for row in results.filter("NOT base_failed").collect()]
    assert kept_flags.count(False) > len(kept_flags) / 3
