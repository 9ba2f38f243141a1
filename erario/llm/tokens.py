"""Batch encoding of texts to token ids using a ``tokenizers`` file."""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from erario.llm import arrays
from erario.llm.tasks import iter_slices
from erario.llm.texts import byte_set
from erario.llm.wordwise import Encoded, WordCache

# UTF-8 leading bytes of all Unicode whitespace, plus the control characters.
_MAY_BEGIN_SPACE = byte_set(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")
_VISIBLE_ASCII = byte_set(bytes(range(33, 127)))
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to the same ids as the tokenizer, without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._memo = None
        if _splits_before_spaces(json.loads(definition)):
            self._memo = WordCache(self._encode_words)
            # A byte-level vocabulary represents each byte as one character; added tokens are plain text.
            sizes = {
                token_id: len(token)
                for token, token_id in self._tokenizer.get_vocab(False).items()
            }
            added_tokens = self._tokenizer.get_added_tokens_decoder()
            sizes |= {
                token_id: len(token.content.encode())
                for token_id, token in added_tokens.items()
            }
            self._token_bytes = np.array(
                [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
            )

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids of ``texts`` and the offset of each text's ids."""
        if self._memo is None:
            return self._encode_each(texts)
        data, offsets = arrays.from_binaries(texts)
        is_word_start = _mark_spaces_before_words(data)
        line_feeds = (data == ord("\n")).nonzero()[0]
        is_word_start[line_feeds] = _VISIBLE_ASCII[data[line_feeds - 1]]
        return self._memo.encode(data, offsets, is_word_start)

    def _encode_words(self, words: pa.Array) -> Encoded:
        """Encode ``words``, concatenating those that always start a new token to amortize per-call overhead."""
        data, offsets = arrays.from_binaries(words)
        can_concat = np.append(_mark_spaces_before_words(data), False)[offsets]
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_each(
            arrays.to_binaries(data, offsets[~can_concat]).cast(pa.string())
        )
        return ids, arrays.lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            offsets
        )

    def _encode_each(self, texts: pa.Array) -> Encoded:
        ids = []
        for chunk in iter_slices(texts, 1 << 16):
            batch = chunk.fill_null("").to_pylist()
            ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        return np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1]), offsets


def _mark_spaces_before_words(data: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    spaces = (data[:-1] == ord(" ")).nonzero()[0]
    mask[spaces] = ~_MAY_BEGIN_SPACE[data[spaces + 1]]
    return mask


def _splits_before_spaces(definition: dict) -> bool:
    """Return whether a token always starts at the space before a word and at a line feed directly after a word.

    This holds for plain byte-level BPE when the text is not normalized or otherwise modified first.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and definition["model"].get("type") == "BPE"
        and not any(
            map(
                definition["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and definition["model"]["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n")
            for token in definition["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the per-worker encoder, which reuses its word cache across tasks and is single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
