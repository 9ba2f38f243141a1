import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from erario.llm import arrays, queries, suffix_dedup
from erario.llm.suffix_array import sort_suffixes
from erario.llm.suffix_dedup import SubstringDeduplicator
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    prose,
    rows,
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("\x00abc", max_size=40), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    )
)
def test_sort_suffixes_matches_naive_sort(segments):
    joined = ["|" + "|".join(texts) + "|" for texts in segments]
    data = np.frombuffer("".join(joined).encode(), np.uint8)
    offsets = arrays.lengths_to_offsets([*map(len, joined)])
    symbols = [
        -pos - 1 if byte == ord("|") else int(byte) for pos, byte in enumerate(data)
    ]
    segment_ids = arrays.offsets_to_segment_ids(offsets)
    expected = sorted(
        range(len(data)), key=lambda pos: (segment_ids[pos], symbols[pos:])
    )
    assert (
        sort_suffixes(data, (data == ord("|")).nonzero()[0], offsets).tolist()
        == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**62)))
def test_radix_argsort_matches_stable_sort(values):
    order = arrays.radix_argsort(np.array(values, np.int64), max(values, default=0) + 1)
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)


def brute_force_dedup(pairs: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, byte length, removed spans and kept bytes, using a dictionary of all windows."""
    docs = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in pairs
    ]
    first_seen = {}
    for sort_key, _, data in sorted(docs, key=lambda doc: doc[0]):
        for start in range(len(data) - window + 1):
            first_seen.setdefault(data[start : start + window], sort_key)
    results = []
    for sort_key, doc_id, data in docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_seen[data[start : start + window]] < sort_key:
                removal_mask[start : start + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", removal_mask)],
                kept_bytes,
            )
        )
    return sorted(results, key=repr)


def assert_matches_brute_force(
    spark, pairs: list[tuple], deduplicator: SubstringDeduplicator
) -> None:
    actual = deduplicator.spans(rows(spark, pairs)).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in actual
    ]
    assert sorted(actual, key=repr) == brute_force_dedup(pairs, deduplicator.window)


@pytest.mark.parametrize(
    "remover",
    [
        SubstringDeduplicator(),
        SubstringDeduplicator(17, block_bytes=20_000, lane_holders=2),
    ],
    ids=repr,
)
def test_handles_edge_cases_duplicates_and_shared_passage(spark, remover):
    passage = prose(1, 60)
    long_text = prose(2, 20_000)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 50, 1),
        "é" * 40,
        "è" + "é" * 30 + "ê",
    ]
    texts += [
        f"{prose(seed, seed % 9)}{passage[seed % 30 :]}{prose(-seed, 5)}"
        for seed in range(10, 400)
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(20)]
    rng.shuffle(texts)
    pairs = [
        *enumerate(texts),
        (900, prose(3)),
        (900, prose(3)),
        (None, prose(3)),
        (None, prose(4)),
        (None, prose(4)),
    ]
    assert_matches_brute_force(spark, [*pairs, (-(2**63), passage[:70])], remover)


@pytest.mark.parametrize(("window", "lane_holders"), [(16, 1), (23, 8), (64, 256)])
def test_custom_window_sizes_on_small_alphabet(spark, window, lane_holders):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("a\0é", [20, 3, 1], k=rng.randrange(400)))
        for _ in range(300)
    ]
    pairs = [(rng.randrange(200), text) for text in texts]
    assert_matches_brute_force(
        spark,
        pairs,
        SubstringDeduplicator(window, block_bytes=10_000, lane_holders=lane_holders),
    )


def test_bucketed_entries_stay_bounded_for_repetitive_texts(spark, monkeypatch):
    entry_counts = []
    original_spool = suffix_dedup.spool

    def counting_spool(df):
        spooled_df = original_spool(df)
        entry_counts.append(
            spooled_df.filter("bucket IS NOT NULL")
            .agg(F.sum(F.size("kinds")))
            .first()[0]
        )
        return spooled_df

    monkeypatch.setattr(suffix_dedup, "spool", counting_spool)
    assert_matches_brute_force(
        spark,
        [(doc_id, f"{doc_id} " + "ha " * (1000 + doc_id)) for doc_id in range(200)],
        SubstringDeduplicator(),
    )
    assert 0 < sum(entry_counts) < 1000


def test_removes_50_byte_duplicates_and_keeps_shorter_ones(spark):
    text = "".join(f"{number:03d}," for number in range(60))
    texts = [
        text,
        f"<{text[:49]}>",
        f"<{text[100:150]}>",
        text[200:225],
        text[225:],
        "own " * 50,
    ]
    removed = [
        row.removed
        for row in collect_sorted_by_id(
            SubstringDeduplicator().spans(documents(spark, texts))
        )
    ]
    assert removed == [[], [], [(1, 51)], [], [], []]


def test_apply_returns_valid_utf8_and_preserves_other_columns(spark):
    passage = prose(1, 30)
    docs_df = documents(
        spark, [f"á{passage}é", f"Keep š{passage}è this", f"á{passage}é", None, ""]
    )
    docs_df = docs_df.withColumns(
        {"block": lit("mine"), "others": array(lit(1)), "a.b": lit(None).cast("int")}
    )
    cleaned_df = SubstringDeduplicator().apply(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = {0: f"á{passage}é", 1: "Keep  this", 3: None, 4: ""}
    assert collect_sorted_by_id(cleaned_df) == [
        (doc_id, text, "mine", [1], None) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize("texts", [[], [None], ["short"]])
def test_handles_input_without_a_full_window(spark, texts):
    assert_matches_brute_force(spark, [*enumerate(texts)], SubstringDeduplicator())


def test_repeated_passages_matches_brute_force_on_sample(spark, sample_tables):
    data_dir = sample_tables / "sf0.001"
    pairs = (
        spark.read.parquet(str(data_dir / "documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(pairs, 50)
    ]
    assert sorted(
        map(tuple, queries.repeated_passages(spark, str(data_dir)).collect())
    ) == sorted(expected)
