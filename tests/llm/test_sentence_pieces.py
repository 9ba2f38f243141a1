import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from erario.llm import arrays, queries, sentence_pieces
from erario.llm.aho_corasick import ROOT, Automaton
from erario.llm.sentence_pieces import PieceCodec
from erario.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    rows,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="module")
def codec(path):
    return PieceCodec(path.read_bytes())


def build_unigram_model(scores: dict[str, float], kind: int = 1) -> bytes:
    """Serialize a SentencePiece model with the unknown piece, the given pieces and default settings."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        fields = (
            bytes([0x0A, len(text.encode())])
            + text.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, kind) for text, score in scores.items()
    )


def encode_texts(codec: PieceCodec, texts: list[str]) -> list[list[int]]:
    return arrays.to_lists(*codec.encode(pa.array(texts, pa.string()))).to_pylist()


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", min_size=1, max_size=4), unique=True), st.text("abcd"))
def test_output_links_yield_all_patterns_ending_at_each_position(patterns, text):
    automaton, state = Automaton(
        {pattern: pattern_id for pattern_id, pattern in enumerate(patterns)}
    ), np.array([ROOT])
    for end, character in enumerate(text, 1):
        state = automaton.advance(state, np.array([ord(character)]))
        matches = [
            patterns[pattern_ids[0]] for _, pattern_ids in automaton.matches(state)
        ]
        assert matches == sorted(
            filter(text[:end].endswith, patterns), key=len, reverse=True
        )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text("   aethn.-=é\n語🙂𐍈", max_size=80)))
def test_bpe_encoding_matches_sentencepiece(codec, library, texts):
    ids = encode_texts(codec, texts)
    assert ids == [library.encode(text) for text in texts]
    decoded = codec.decode(*arrays.from_lists(pa.array(ids, pa.list_(pa.int32()))))
    assert decoded.to_pylist() == [text.replace("▁", " ").encode() for text in texts]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("▁abc", min_size=1, max_size=4),
        st.integers(-40, -1).map(lambda n: n / 4),
        min_size=1,
    ),
    st.lists(st.text(" abcx", max_size=30), max_size=20),
)
def test_unigram_encoding_matches_sentencepiece(scores, texts):
    model_proto = build_unigram_model(scores)
    reference = SentencePieceProcessor(model_proto=model_proto)
    assert encode_texts(PieceCodec(model_proto), texts) == [
        reference.encode(text) for text in texts
    ]


@pytest.mark.parametrize("letters", ["a", "ab", "aethn"])
def test_long_word_encoding_matches_sentencepiece(codec, library, letters):
    word = "".join(random.Random(1).choices(letters, k=200_001))
    assert encode_texts(codec, [word]) == [library.encode(word)]
    model_proto = build_unigram_model(
        {"▁": -1, "a": -2, "aa": -3, "ab": -2.5, "ba": -2.5, "bb": -4}
    )
    assert encode_texts(PieceCodec(model_proto), [word]) == [
        SentencePieceProcessor(model_proto=model_proto).encode(word)
    ]


def test_rejects_models_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceCodec(build_unigram_model({"a": -1}, kind=4))


def test_edge_case_rows_round_trip(spark, path, library):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, " " * 70, prose(1, 200_000)]),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    docs = rows(spark, records).withColumns({"piece_ids": lit("old"), "other": lit(1)})
    encoded = sentence_pieces.encode(docs, path)
    decoded = collect_sorted_by_id(
        sentence_pieces.decode(encoded.withColumn("text", lit(0)), path)
    )
    assert [tuple(row) for row in decoded] == [
        (doc_id, text or "", library.encode(text or ""), 1) for doc_id, text in records
    ]
    assert sentence_pieces.encode(documents(spark, []), path).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, path, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [library.bos_id(), word_id, word_id],
        [word_id, None, -1, 10**6],
        [invalid_byte_id],
    ]
    encoded = spark.createDataFrame(
        [*enumerate(id_lists)], "doc_id long, piece_ids array<int>"
    )
    texts = [
        row.text for row in collect_sorted_by_id(sentence_pieces.decode(encoded, path))
    ]
    assert texts == ["", "", "the the", "the ⁇  ⁇  ⁇ ", "�"]


def test_sample_data_encoding_matches_sentencepiece(spark, sample_tables, library):
    sf_dir = sample_tables / "sf0.01"
    texts = [
        row.text
        for row in collect_sorted_by_id(
            spark.read.parquet(str(sf_dir / "documents.parquet"))
        )
    ]
    results = collect_sorted_by_id(queries.sentence_piece_ids(spark, str(sf_dir)))
    assert [row.piece_ids for row in results] == library.encode(texts)
    assert all(row.round_trip for row in results)
