"""SentencePiece encoding and decoding that produces the same ids as the reference library.

An Aho-Corasick automaton over the vocabulary scans each word once. At every character, its output links
list the pieces that end there, and each of them relaxes the best score for that position (Viterbi). Only
the model's Unicode normalization is delegated to the SentencePiece library.
"""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from erario.llm import arrays
from erario.llm.aho_corasick import ROOT, Automaton
from erario.llm.piece_model import SPACE_MARK, PieceModel
from erario.llm.tasks import Columns, with_computed_columns
from erario.llm.wordwise import SLICE_BYTES, Encoded, WordCache

# Vectorization only pays off across many segments, so the rare longer ones are processed individually.
_MAX_LOCKSTEP_LENGTH = 128


class PieceCodec:
    """Encodes and decodes batches of texts using the serialized model in ``content``."""

    def __init__(self, content: bytes):
        self._model = model = PieceModel(content)
        self._normalize = SentencePieceProcessor(model_proto=content).normalize
        self._automaton = Automaton(model.ids)
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._is_piece = np.zeros(0x110000, bool)
        self._is_piece[[ord(piece) for piece in model.ids if len(piece) == 1]] = True
        bigrams = {pair for piece in model.ids for pair in zip(piece, piece[1:])}
        self._joined = arrays.KeyIndex(
            np.array([ord(a) << 32 | ord(b) for a, b in bigrams], np.int64)
        )
        self._spans_words = SPACE_MARK not in model.ids or any(
            a != SPACE_MARK == b for a, b in bigrams
        )
        self._memo = WordCache(self._encode_words)
        self._read_one, self._may_follow_one = map(
            lru_cache(1 << 16), (self._read_one, self._may_follow_one)
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the flattened ids of all ``texts`` and each text's offset into them."""
        normalized = pa.array(
            [self._normalize(text or "") for text in texts.to_pylist()], pa.string()
        )
        if self._spans_words:
            return self._encode_words(normalized)
        data, offsets = arrays.from_binaries(normalized)
        first, second, third = SPACE_MARK.encode()
        is_word_start = np.zeros(len(data), bool)
        is_word_start[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_word_start[3:] &= ~is_word_start[:-3]
        return self._memo.encode(data, offsets, is_word_start)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of ids to bytes."""
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown
        ).astype(np.int32)
        data, piece_offsets = arrays.from_binaries(self._surfaces.take(ids))
        text_offsets = piece_offsets[offsets]
        if self._model.adds_space:
            starts = text_offsets[:-1][text_offsets[:-1] < text_offsets[1:]]
            dummy_prefixes = starts[
                self._model.begins_word[
                    ids[piece_offsets.searchsorted(starts, "right") - 1]
                ]
            ]
            data = np.delete(data, dummy_prefixes)
            text_offsets = text_offsets - dummy_prefixes.searchsorted(text_offsets)
        return arrays.to_binaries(data, text_offsets)

    def _encode_words(self, words: pa.Array) -> Encoded:
        data, offsets = arrays.from_binaries(words)
        characters = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        char_offsets = (data & 0xC0 != 0x80).nonzero()[0]
        is_word_start = np.zeros(len(characters) + 1, bool)
        is_word_start[char_offsets.searchsorted(offsets)] = True
        # No piece can span a bigram missing from the vocabulary, so split there. This also segments text without spaces.
        is_boundary = is_word_start.copy()
        is_boundary[1:-1] |= (
            self._joined.find(characters[:-1] << 32 | characters[1:]) < 0
        )
        pieces = self._best_paths(characters, is_boundary.nonzero()[0])

        is_unknown = pieces == self._model.unknown
        ids = np.full(len(data), -1)
        ids[char_offsets] = pieces
        if self._model.byte_ids is None:
            ids[
                char_offsets[1:][
                    is_unknown[1:] & is_unknown[:-1] & ~is_word_start[1:-1]
                ]
            ] = -1
        else:
            needs_byte_fallback = is_unknown.repeat(
                np.diff(char_offsets, append=len(data))
            )
            ids[needs_byte_fallback] = self._model.byte_ids[data[needs_byte_fallback]]
        id_positions = (ids >= 0).nonzero()[0]
        return ids[id_positions].astype(np.int32), id_positions.searchsorted(offsets)

    def _best_paths(self, characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi path of each segment, with each piece's id at its last character and -1 elsewhere."""
        model = self._model
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        last_pieces = np.full(len(characters), model.unknown)
        is_long = lengths > _MAX_LOCKSTEP_LENGTH
        self._relax_in_step(
            characters, starts[~is_long], lengths[~is_long], last_pieces
        )
        for segment in map(slice, starts[is_long], (starts + lengths)[is_long]):
            last_pieces[segment] = self._relax_alone(characters[segment].tolist())

        path = np.full(len(characters), -1)
        ends = offsets[1:] - 1
        while len(ends):
            path[ends] = last_pieces[ends]
            ends = ends - model.lengths[last_pieces[ends]]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        return path

    def _read(
        self, states: np.ndarray, characters: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Return the next automaton states and their ``(indices, piece ids)`` matches, with the unknown piece last."""
        states = self._automaton.advance(states, characters)
        unknown_indices = (~self._is_piece[characters]).nonzero()[0]
        return states, [
            *self._automaton.matches(states),
            (unknown_indices, np.full(len(unknown_indices), self._model.unknown)),
        ]

    def _relax_in_step(
        self,
        characters: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        last_pieces: np.ndarray,
    ) -> None:
        """Run a vectorized Viterbi forward pass, storing the best final piece at each character in ``last_pieces``."""
        model = self._model
        best_scores = np.full(len(characters), -np.inf)
        states = np.full(len(starts), ROOT)
        for step, positions in enumerate(arrays.lockstep_indices(starts, sizes)):
            states, matches = self._read(
                states[: len(positions)], characters[positions]
            )
            for indices, pieces in matches:
                ends = positions[indices]
                lengths = model.lengths[pieces]
                is_first = lengths > step
                prev_ends = ends - lengths
                scores = (
                    np.where(is_first, 0, best_scores[prev_ends]) + model.scores[pieces]
                )
                improved = (scores > best_scores[ends]).nonzero()[0]
                prev_pieces = np.where(
                    is_first[improved], model.unknown, last_pieces[prev_ends[improved]]
                )
                improved = improved[model.may_follow(prev_pieces, pieces[improved])]
                best_scores[ends[improved]], last_pieces[ends[improved]] = (
                    scores[improved],
                    pieces[improved],
                )

    def _relax_alone(self, characters: list[int]) -> list[int]:
        best_scores = [0.0]
        last_pieces = [self._model.unknown]
        state = ROOT
        for character in characters:
            state, matches = self._read_one(state, character)
            max_score = -np.inf
            best_piece = self._model.unknown
            for piece, length, score in matches:
                if best_scores[-length] + score > max_score and self._may_follow_one(
                    last_pieces[-length], piece
                ):
                    max_score = best_scores[-length] + score
                    best_piece = piece
            best_scores.append(max_score)
            last_pieces.append(best_piece)
        return last_pieces[1:]

    def _read_one(
        self, state: int, character: int
    ) -> tuple[int, list[tuple[int, int, float]]]:
        states, matches = self._read(np.array([state]), np.array([character]))
        model = self._model
        pieces = np.concatenate([pieces for _, pieces in matches])
        return states.item(), [
            *zip(
                pieces.tolist(),
                model.lengths[pieces].tolist(),
                model.scores[pieces].tolist(),
            )
        ]

    def _may_follow_one(self, prev_piece: int, next_piece: int) -> bool:
        return self._model.may_follow(
            np.array([prev_piece]), np.array([next_piece])
        ).item()


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> PieceCodec:
    """Return the worker's cached codec, so its automaton and word cache are reused across tasks."""
    return PieceCodec(content)


def encode(docs: DataFrame, model_path: str | Path, verify: bool = False) -> DataFrame:
    """Tokenize ``text`` into a ``piece_ids`` column without a shuffle. Null and empty texts get an empty array.

    Ties go to the path with the longest last piece. Invalid UTF-8 is converted to replacement
    characters. With ``verify``, the ids are decoded again and ``round_trip`` indicates whether the result
    matches the text. It will not if the model's normalization alters the text or it contains ``SPACE_MARK``.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def encode_batch(texts: pa.Array) -> Columns:
        codec = _get_codec(model_broadcast.value)
        ids, offsets = codec.encode(texts)
        columns = {"piece_ids": arrays.to_lists(ids, offsets)}
        if verify:
            columns["round_trip"] = pc.equal(
                codec.decode(ids, offsets), texts.fill_null("").cast(pa.binary())
            )
        return columns

    schema = "piece_ids array<int>" + (", round_trip boolean" if verify else "")
    return with_computed_columns(
        docs,
        make_valid_utf8(col("text").cast("string")),
        encode_batch,
        schema,
        SLICE_BYTES,
    )


def decode(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column. Null and empty arrays decode to an empty string.

    Null and out-of-range ids decode as the unknown piece, and invalid UTF-8 bytes as replacement characters.
    """
    model_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def decode_batch(id_lists: pa.Array) -> Columns:
        return {
            "text": _get_codec(model_broadcast.value).decode(
                *arrays.from_lists(id_lists)
            )
        }

    df = with_computed_columns(df, col("piece_ids"), decode_batch, "text binary")
    return df.withColumn("text", make_valid_utf8(col("text").cast("string")))
