"""Tokenization and feature extraction for the secret tagger."""

from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

import numpy as np

from erario.llm import arrays
from erario.llm.texts import Spans, Texts, byte_set

_TEMPLATE_BITS = 15
_NUM_TEMPLATES = 12
N_FEATURES = _NUM_TEMPLATES << _TEMPLATE_BITS


def _build_flag_table(*char_classes: bytes) -> np.ndarray:
    """Build a lookup table from byte value to a bitmask of the ``char_classes`` that contain it."""
    return sum(byte_set(chars) << bit for bit, chars in enumerate(char_classes)).astype(
        np.uint8
    )


_NOT_HEXADECIMAL = "".join(sorted(set(ascii_letters) - set(hexdigits)))
_TOKEN_FLAGS = _build_flag_table(
    *(
        chars.encode()
        for chars in (
            ascii_lowercase,
            ascii_uppercase,
            digits,
            _NOT_HEXADECIMAL,
            "+/",
            "_",
            "-",
        )
    ),
    bytes(range(128, 256)),
)
_CASE_OR_DIGIT, _DIGIT = 0b111, 0b100
_GAP_FLAGS = _build_flag_table(
    b"=", b":", b"\"'`", b"\n", b" \t", b".", b"@", b"!#$%&*?^~"
)
_ASSIGNMENT_MASK = 0b11
_LENGTH_BINS = np.searchsorted([3, 6, 8, 12, 16, 20, 32], np.arange(33), "right")
_RATIO_BIN_EDGES = [0.02, 0.1, 0.3]


def find_token_spans(texts: Texts) -> Spans:
    """Find runs of letters, digits and ``+/_-``. Other punctuation splits a secret into multiple tokens."""
    return texts.runs(_TOKEN_FLAGS.take(texts.data) != 0)


def features(texts: Texts, tokens: Spans) -> Iterator[np.ndarray]:
    """Yield one array of feature ids below :data:`N_FEATURES` per template. Features never cross text boundaries."""
    for template, values in enumerate(_template_features(texts, tokens)):
        yield values + (template << _TEMPLATE_BITS)


def _template_features(texts: Texts, tokens: Spans) -> Iterator[np.ndarray]:
    first_tokens = tokens.offsets[:-1][tokens.counts > 0]
    last_tokens = tokens.offsets[1:][tokens.counts > 0] - 1

    def shift(values: np.ndarray, step: int) -> np.ndarray:
        shifted = np.roll(values, step)
        shifted[first_tokens if step > 0 else last_tokens] = 0
        return shifted

    # Token shape: character classes, length, and number of class transitions, which is high in random strings.
    char_flags = _TOKEN_FLAGS.take(texts.data)
    token_flags = np.bitwise_or.reduceat(char_flags, tokens.starts).astype(np.int64)
    length_bin = _LENGTH_BINS.take(tokens.lengths, mode="clip")
    char_flags &= _CASE_OR_DIGIT
    transitions = (
        (char_flags[1:] != char_flags[:-1])
        & (char_flags[1:] > 0)
        & (char_flags[:-1] > 0)
    ).nonzero()[0]
    transitions = np.bincount(
        tokens.starts.searchsorted(transitions, "right") - 1, minlength=len(length_bin)
    )
    shape = length_bin << 3 | token_flags & _CASE_OR_DIGIT
    yield length_bin << 8 | token_flags
    yield length_bin << 4 | np.minimum(transitions, 15)

    # Delimiters on either side, alone and combined with the shapes of adjacent tokens.
    gap_flags = _GAP_FLAGS.take(texts.data)
    gap_after = np.bitwise_or.reduceat(gap_flags, tokens.starts).astype(np.int64)
    gap_after[last_tokens] = 0
    gap_before = shift(gap_after, 1)
    yield gap_before
    yield gap_before << 6 | shape
    yield gap_after << 6 | shape
    yield gap_before << 6 | shift(shape, 1)

    # The token's prefix, plus its own and its neighbours' suffixes, so that DB_PASSWORD matches password.
    def hash_affixes(
        source: Texts, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        content = source.eight_bytes[starts] << (64 - 8 * lengths).astype(np.uint64)
        return (arrays.mix64(content) >> 64 - _TEMPLATE_BITS).view(np.int64)

    yield hash_affixes(texts, tokens.starts, np.minimum(tokens.lengths, 3)) * (
        tokens.lengths >= 16
    )
    suffix_length = np.minimum(tokens.lengths, 5)
    suffix_hash = hash_affixes(
        texts.lowered(), tokens.ends - suffix_length, suffix_length
    )
    yield suffix_hash
    yield shift(suffix_hash, 1)
    yield shift(shift(suffix_hash, 1), 1)
    yield shift(suffix_hash, -1)

    # Document context: the fractions of assignments and of tokens with digits distinguish config files from prose.
    assignment_bin, digit_bin = (
        np.searchsorted(
            _RATIO_BIN_EDGES, tokens.total(mask) / np.maximum(tokens.counts, 1)
        )
        for mask in (gap_after & _ASSIGNMENT_MASK > 0, token_flags & _DIGIT > 0)
    )
    yield (assignment_bin << 2 | digit_bin).repeat(tokens.counts) << 6 | shape
