"""Detect and redact credentials in text.

Three regular expressions handle the simple cases. A conditional random field (CRF) covers what they
cannot express: it tags each token based on its shape, its neighbours and the type of document, so it
also detects bearer tokens, passwords in URLs and multi-line keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from erario.llm import arrays, crf
from erario.llm.sampling import bounded_sample
from erario.llm.secret_examples import Example, ExampleGenerator
from erario.llm.secret_features import N_FEATURES, features, find_token_spans
from erario.llm.tasks import Columns, utf8_bytes, with_computed_columns
from erario.llm.texts import Texts

SECRET_KINDS = ("assign", "access", "hex", "tagged")
MASK = "[REDACTED]"

_ASSIGNMENT_PATTERN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_MIN_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile(rb"[0-9a-f]{16,}")
_CONTEXT_CHARACTERS = 120


def _find_pattern_matches(texts: Texts) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(start, end, kind, full match start)`` for each secret matched by a regex.

    No pattern matches the newline that separates two texts.
    """
    for match in _ASSIGNMENT_PATTERN.finditer(texts.lowered().data):
        if len(match[1]) >= _MIN_VALUE_LENGTH:
            yield *match.span(1), SECRET_KINDS.index("assign"), match.start()
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        yield from (
            (*match.span(), SECRET_KINDS.index(kind), match.start())
            for match in pattern.finditer(texts.data)
        )


@dataclass(frozen=True)
class SecretScanner:
    """Scans full texts for secrets without a shuffle. Null and empty texts produce no matches."""

    tagger: crf.ChainTagger

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> SecretScanner:
        """Train on examples given as lists of ``(text, is_secret)`` segments."""
        segments = [
            segment for example in examples for segment in (*example, ("\n", False))
        ]
        segment_offsets = arrays.lengths_to_offsets(
            [len(text.encode()) for text, _ in segments]
        )
        texts = Texts.of(
            pa.array(
                ["".join(text for text, _ in example) for example in examples],
                pa.string(),
            )
        )
        tokens = find_token_spans(texts)
        segment = segment_offsets.searchsorted(tokens.ends) - 1
        is_secret = np.array([is_secret for _, is_secret in segments])[segment]
        tags = np.where(
            is_secret,
            np.where(arrays.change_mask(segment), crf.BEGIN, crf.INSIDE),
            crf.OUTSIDE,
        )
        return cls(
            crf.ChainTagger.fit(
                list(features(texts, tokens)), N_FEATURES, tags, tokens.offsets
            )
        )

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, n_examples: int = 3000, seed: int = 0
    ) -> SecretScanner:
        """Train on synthetic secrets embedded in ``n_examples`` short random excerpts of ``docs`` and in config files.

        Only the excerpts are collected to the driver. Falls back to built-in sentences if ``docs`` is empty.
        """
        text = make_valid_utf8(col("text").cast("string"))
        sampling_key = col("lot")
        start = (
            pmod(
                sampling_key, greatest(length(text) - _CONTEXT_CHARACTERS, lit(1))
            ).cast("int")
            + 1
        )
        keyed_docs = docs.select(
            xxhash64("text", lit(seed)).alias("lot"), "text"
        ).dropna()
        excerpts = keyed_docs.withColumn(
            "text", substring(text, start, _CONTEXT_CHARACTERS)
        )
        prose = [
            row.text
            for row in bounded_sample(
                excerpts, sampling_key, n_examples, docs.count()
            ).collect()
        ]
        prose = [
            excerpt
            for excerpt in dict.fromkeys(prose)
            if not any(_find_pattern_matches(Texts.of(pa.array([excerpt]))))
        ] + [""]
        generator = ExampleGenerator(seed)
        examples = [
            generator.in_prose(prose[i % len(prose)]) for i in range(n_examples)
        ]
        return cls.fit(
            examples + [generator.settings_file() for _ in range(n_examples // 2)]
        )

    def scan(self, docs: DataFrame, whole_matches: bool = False) -> DataFrame:
        """Add a ``secrets`` array of spans with ``kind``, ``start`` and exclusive ``end`` in code points.

        - ``assign``: a value of 12 or more characters assigned to a password, secret, token or API key;
        - ``access``: ``AKIA`` followed by 14 or more uppercase letters or digits;
        - ``hex``: 16 or more lowercase hexadecimal digits;
        - ``tagged``: a span predicted by the tagger that the other kinds do not fully cover.

        Spans are sorted by start, then in ``SECRET_KINDS`` order, and spans of different kinds may
        overlap. With ``whole_matches``, an ``assign`` span starts at the key name instead of the value.
        """

        def scan_batch(column: pa.Array) -> Columns:
            texts = Texts.of(column)
            starts, ends, kinds = self._find(texts, whole_matches)
            matches = texts.spans(starts, ends)
            continuation_positions = (~texts.begins_character).nonzero()[0]
            byte_offsets = np.stack([texts.offsets[matches.owners], starts, ends])
            text_starts, starts, ends = (
                byte_offsets - continuation_positions.searchsorted(byte_offsets)
            )
            fields = [
                pa.array(SECRET_KINDS).take(kinds),
                starts - text_starts,
                ends - text_starts,
            ]
            spans = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
            return {"secrets": arrays.to_lists(spans, matches.offsets)}

        return with_computed_columns(
            docs,
            utf8_bytes(),
            scan_batch,
            "secrets array<struct<kind string, start long, end long>>",
        )

    def redact(self, docs: DataFrame, mask: str = MASK) -> DataFrame:
        """Replace each merged span of secrets with ``mask``. Everything else, including null texts, is unchanged."""

        def redact_batch(column: pa.Array) -> Columns:
            texts = Texts.of(column)
            results = column.to_pylist()
            spans = texts.spans(*arrays.merge_intervals(*self._find(texts)[:2]))
            for row in spans.counts.nonzero()[0]:
                row_slice = slice(spans.offsets[row], spans.offsets[row + 1])
                text_start = texts.offsets[row]
                gaps = zip(
                    [0, *spans.ends[row_slice] - text_start],
                    [*spans.starts[row_slice] - text_start, None],
                )
                results[row] = mask.encode().join(
                    [results[row][start:end] for start, end in gaps]
                )
            return {"text": results}

        redacted = with_computed_columns(
            docs, col("text").cast("string").cast("binary"), redact_batch, "text binary"
        )
        return redacted.withColumn("text", col("text").cast("string"))

    def _find(self, texts: Texts, whole_matches: bool = False) -> np.ndarray:
        """Return the start and end byte offsets and the kinds of all detected secrets."""
        matches = np.array(list(_find_pattern_matches(texts)), np.int64).reshape(-1, 4)
        tokens = find_token_spans(texts)
        first_tokens, last_tokens = crf.spans(
            self.tagger.tag(features(texts, tokens), tokens.offsets), tokens.offsets
        )
        starts = tokens.starts[first_tokens]
        ends = tokens.ends[last_tokens]
        regex_starts, regex_ends = arrays.merge_intervals(matches[:, 0], matches[:, 1])
        is_new = (
            np.append(0, regex_ends)[regex_starts.searchsorted(starts, "right")] < ends
        )
        tagged = np.column_stack(
            [starts, ends, np.full(len(starts), SECRET_KINDS.index("tagged"))]
        )[is_new]
        spans = np.concatenate([matches[:, [3 if whole_matches else 0, 1, 2]], tagged])
        return spans[np.lexsort([spans[:, 2], spans[:, 0]])].T
