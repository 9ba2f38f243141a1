import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from erario.llm import arrays, packing, queries, tokens
from erario.llm.wordwise import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, rows


@pytest.fixture(scope="module")
def path():
    return tokens.resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return tokens.TextEncoder(path.read_text(encoding="utf-8"))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*" \n\t  \x85\x1fas'1.é語", "  ", " the", "<|endoftext|>"])
        )
    )
)
def test_wordwise_encoding_matches_reference_tokenizer(encoder, ids_of, fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    encoded = arrays.to_lists(*encoder.encode(pa.array(texts, pa.string())))
    assert encoded.to_pylist() == [ids_of(text) for text in texts]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = tokens.resolve_tokenizer_path("word_bpe_49k.json")
    texts = [prose(1), "", "Mixed  CASE"]
    encoded = tokens.TextEncoder(path.read_text(encoding="utf-8")).encode(
        pa.array(texts)
    )
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert arrays.to_lists(*encoded).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_full_cache_evicts_rare_words_without_changing_output():
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words.to_pylist())
        return arrays.from_binaries(words)

    cache = WordCache(encode_as_bytes, capacity=1)
    data = np.frombuffer(b" a bb a", np.uint8)
    for _ in range(2):
        assert (
            cache.encode(data, np.array([0, 7]), data == 32)[0].tolist()
            == data.tolist()
        )
    assert cache_misses == [" a", " bb", " bb"]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 20).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_place_selects_best_fit_window(case):
    size, lengths = case
    windows = packing.OpenWindows(size)
    fill_levels = defaultdict(int)
    for length in lengths:
        expected_offset = max(
            (used for used in fill_levels.values() if used + length <= size), default=0
        )
        window_id, offset = windows.place(length)
        assert offset == fill_levels[window_id] == expected_offset
        fill_levels[window_id] += length


def test_packs_longest_chunks_first_and_breaks_ties_by_id(spark):
    chunks = spark.createDataFrame(
        list(enumerate([2, 5, 4, 7, 1, 3, 8, 5])), "doc_id long, length long"
    )
    chunks = chunks.withColumns(
        {"start": lit(0), "offset": lit("old"), "shard": lit("mine")}
    )
    packed = (
        packing.pack_best_fit(chunks, shards=1, window=10)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert [(row.sequence_id, row.doc_id) for row in packed] == [
        (0, 6),
        (0, 0),
        (1, 3),
        (1, 5),
        (2, 1),
        (2, 7),
        (3, 2),
        (3, 4),
    ]
    assert {row.shard for row in packed} == {"mine"}


def test_sequences_contain_every_token_exactly_once(spark, path, ids_of):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)]),
        (50, prose(2)),
        (50, prose(2)),
        (None, prose(3)),
    ]
    docs = rows(spark, records).withColumns({"start": lit("x"), "ids": lit(1)})
    actual = []
    for row in packing.pack(docs, path, window=64, id_type="<u2").collect():
        assert row.n_tokens == sum(row.lengths) and not any(
            row.input_ids[row.n_tokens :]
        )
        assert len(row.input_ids) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 64
        )
        chunks = np.split(row.input_ids, np.cumsum(row.lengths))
        actual += [
            (doc_id, start, chunk.tolist())
            for doc_id, start, chunk in zip(row.doc_ids, row.starts, chunks)
        ]
    tokenized = [(doc_id, [*ids_of(text), 0]) for doc_id, text in records]
    expected = [
        (doc_id, start, ids[start : start + 64])
        for doc_id, ids in tokenized
        for start in range(0, len(ids), 64)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_packing_is_independent_of_partitioning(spark, path):
    docs = documents(spark, [prose(seed, 5 + seed % 40) for seed in range(300)])
    first, second = (
        packing.pack_best_fit(
            packing.tokenize_and_chunk(docs.repartition(n), path, 128), 3, 128
        )
        for n in (1, 5)
    )
    assert sorted(first.collect()) == sorted(second.collect())


def test_empty_input_produces_no_sequences(spark, path):
    assert packing.pack(documents(spark, []), path).collect() == []


def test_packs_sample_data_with_little_padding(spark, sample_tables, ids_of):
    sf_dir = sample_tables / "sf0.01"
    docs = spark.read.parquet(str(sf_dir / "documents.parquet")).collect()
    ids_by_doc = {row.doc_id: [*ids_of(row.text), 0] for row in docs}
    fill_levels = defaultdict(int)
    for row in queries.packed_pieces(spark, str(sf_dir)).orderBy("offset").collect():
        chunk = ids_by_doc[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.length}I", *chunk))
        assert (row.doc_tokens, row.offset) == (
            len(ids_by_doc[row.doc_id]),
            fill_levels[row.sequence_id],
        )
        fill_levels[row.sequence_id] += row.length
    assert max(fill_levels.values()) == 1024
    assert (
        sum(map(len, ids_by_doc.values()))
        == sum(fill_levels.values())
        > 0.97 * 1024 * len(fill_levels)
    )
