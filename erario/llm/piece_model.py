"""Parse the parts of a SentencePiece model file that are needed for encoding."""

import struct
from collections.abc import Iterator

import numpy as np

SPACE_MARK = "▁"

# Field numbers and enum values from SentencePiece's protobuf model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _DUMMY_PREFIX = 3, 24, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
# SentencePiece's penalty (subtracted from the lowest piece score) and decoded text for unknown characters.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "

_PAIR_SLOTS = (1 << 20) - 3


class PieceModel:
    """A unigram or BPE model, represented as a lattice whose best path matches the model's encoding.

    A unigram model scores a path by its pieces' log-probabilities. BPE scores are only merge ranks
    and cannot be meaningfully summed. The BPE encoding is instead the unique path on which every
    adjacent pair of pieces re-encodes to itself (van Antwerpen and Neubeck 2024), so each piece
    costs 1 and all other transitions are disallowed.
    """

    def __init__(self, content: bytes):
        fields = list(_parse_protobuf_fields(content))
        pieces = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(_parse_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        texts = [piece[_TEXT].decode() for piece in pieces]
        piece_types = [piece.get(_KIND, _NORMAL) for piece in pieces]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type > _BPE
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or set(piece_types) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError(
                "only unigram and BPE models with leading spaces and no user-defined pieces are supported"
            )

        self.unknown = piece_types.index(_UNKNOWN)
        self.adds_space = bool(normalizer_spec.get(_DUMMY_PREFIX, True))
        self.ids = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if piece_types[piece_id] == _NORMAL
        }
        self.lengths = np.array(
            [
                len(text) if piece_type == _NORMAL else 1
                for text, piece_type in zip(texts, piece_types)
            ]
        )
        self.surfaces = [
            _surface_form(text, piece_type)
            for text, piece_type in zip(texts, piece_types)
        ]
        self.begins_word = np.array([text.startswith(SPACE_MARK) for text in texts])
        byte_ids = [
            piece_id
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _BYTE
        ]
        self.byte_ids = (
            np.array(sorted(byte_ids, key=self.surfaces.__getitem__))
            if byte_ids
            else None
        )

        scores = [
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ]
        self._merges = model_type == _BPE
        self._ranks = {text: scores[piece_id] for text, piece_id in self.ids.items()}
        self._texts = [
            text if piece_type == _NORMAL else ""
            for text, piece_type in zip(texts, piece_types)
        ]
        self._verdicts = np.full(_PAIR_SLOTS, -2)
        self.scores = np.full(len(scores), -1.0) if self._merges else np.array(scores)
        self.scores[self.unknown] = (
            self.scores[list(self.ids.values())].min() - _UNKNOWN_PENALTY
        )

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the valid transitions between pieces. The unknown id also marks the start of a path."""
        if not self._merges:
            return np.ones(len(right_ids), bool)
        pair_keys = left_ids * len(self._texts) + right_ids
        cache_entries = self._verdicts[pair_keys % _PAIR_SLOTS]
        if (is_miss := cache_entries >> 1 != pair_keys).any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            new_entries = new_keys << 1 | [
                self._stay_apart(*divmod(key, len(self._texts)))
                for key in new_keys.tolist()
            ]
            self._verdicts[new_keys % _PAIR_SLOTS] = new_entries
            cache_entries[is_miss] = new_entries[inverse]
        return cache_entries & 1 == 1

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        pieces = [
            text for text in (self._texts[left_id], self._texts[right_id]) if text
        ]
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            ranks = [
                self._ranks.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_rank := max(ranks)) == -np.inf:
                break
            index = ranks.index(best_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == pieces


def _surface_form(text: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes.fromhex(text[3:5])
    return {
        _NORMAL: text.replace(SPACE_MARK, " "),
        _UNKNOWN: _UNKNOWN_SURFACE,
        _CONTROL: "",
    }[piece_type].encode()


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            position, value, shift = (
                position + 1,
                value | (byte & 0x7F) << shift,
                shift + 7,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
