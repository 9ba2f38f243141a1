"""Quality filters that reject short, repetitive and incompressible documents.

The compression ratio of natural language falls in a narrow band that depends on text length, because
short texts give the compressor little context. Text below the band is repetitive, and text above it
is noise such as encoded data. Ratios are computed for the whole text and for fixed-size chunks, since
a mix of repetitive and noisy content would otherwise average out.

Menus and formatted word lists compress only slightly better than prose of the same length. A generic
threshold has to accept them, so the lower bound can be calibrated on the target corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, percentile, struct, when

from erario.llm import arrays
from erario.llm.tasks import Columns, utf8_bytes, with_computed_columns
from erario.llm.texts import Texts, byte_set, duplicate_masks

_SYMBOLS = byte_set(b"#*$%&|<>")
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    compression_ratio double, lowest_ratio double, highest_ratio double,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"""

_BINS_PER_DOUBLING = 8
# Representative length of each bin; no text is longer than the last one.
_BIN_LENGTHS = 2 ** (np.arange(31 * _BINS_PER_DOUBLING + 1) / _BINS_PER_DOUBLING)
_NEIGHBOURS = 3
# Weight of the existing threshold during calibration, as a pseudo-count of texts.
_PRIOR_TEXTS = 2
# Normal CDF at the mean and at one standard deviation above it.
_MEDIAN_AND_SIGMA_QUANTILES = [0.5, 0.8413]


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Each entry of ``bands`` is (length in bytes, min ratio, max ratio).

    Bounds are interpolated on a log scale between lengths and held constant outside their range.
    The defaults leave a wide margin around prose in European languages at Zstandard level 3.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[float, float, float], ...] = (
        (64, 0.55, 1.30),
        (256, 0.42, 0.86),
        (1024, 0.33, 0.74),
        (4096, 0.27, 0.68),
        (16384, 0.22, 0.65),
        (262144, 0.16, 0.62),
    )
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    level: int = 3

    def band(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum acceptable compression ratio for each text length."""
        band_lengths, min_ratios, max_ratios = zip(*self.bands)
        log_lengths = np.log(np.maximum(lengths, 1))
        return np.interp(log_lengths, np.log(band_lengths), min_ratios), np.interp(
            log_lengths, np.log(band_lengths), max_ratios
        )

    def calibrated(
        self, docs: DataFrame, n_sigmas: float = 4.0, min_margin: float = 0.05
    ) -> QualityRules:
        """Return a copy with the lower bounds raised to ``n_sigmas`` below the median of ``docs`` per length bin.

        The standard deviation is estimated above the median, where repetitive texts cannot skew it, and
        a bound stays below the median by at least the fraction ``min_margin``. Adjustments are smoothed
        with a rolling median over neighbouring bins, so a cluster of duplicates cannot set its own bound.
        Bins with fewer texts get smaller adjustments, and an empty DataFrame changes nothing. Null and
        empty texts are ignored. All others are aggregated in one pass that collects one row per bin.
        """
        counts, medians, upper_quantiles = _ratios_by_length(docs, self.level)
        min_ratios, max_ratios = self.band(_BIN_LENGTHS)
        empirical_bounds = medians - np.maximum(
            n_sigmas * (upper_quantiles - medians), min_margin * medians
        )
        deltas = (
            (empirical_bounds.clip(min_ratios, max_ratios) - min_ratios)
            * counts
            / (counts + _PRIOR_TEXTS)
        )
        adjusted = min_ratios + np.median(
            sliding_window_view(np.pad(deltas, _NEIGHBOURS), 2 * _NEIGHBOURS + 1),
            axis=1,
        )
        return replace(
            self,
            bands=tuple(
                zip(_BIN_LENGTHS.tolist(), adjusted.tolist(), max_ratios.tolist())
            ),
        )


def word_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the word, symbol and repetition counts described in :func:`judge`."""
    words, lines = texts.words, texts.lines
    _, is_duplicate_line = duplicate_masks(texts.hashes(lines), lines.owners)
    trigrams, trigram_starts = texts.ngrams(3)
    is_repeated_trigram, _ = duplicate_masks(trigrams, words.owners[trigram_starts])
    in_repeated_trigram = np.zeros(len(words.starts), bool)
    in_repeated_trigram[trigram_starts[is_repeated_trigram, None] + np.arange(3)] = True
    return {
        "n_words": words.counts,
        "word_chars": words.total(words.lengths) - texts.count(~texts.begins_character),
        "n_symbols": texts.count(_SYMBOLS.take(texts.data)),
        "n_dup_lines": lines.total(is_duplicate_line),
        "n_repeat_words": words.total(in_repeated_trigram),
    }


def compression_ratios(
    texts: Texts, starts: np.ndarray, lengths: np.ndarray, level: int
) -> np.ndarray:
    """Return compressed size divided by uncompressed size for each byte range, or 1 if it is empty."""
    compress = zstandard.ZstdCompressor(level=level).compress
    view = memoryview(texts.data)
    sizes = [
        len(compress(view[start:end]))
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    return np.where(lengths > 0, np.array(sizes) / np.maximum(lengths, 1), 1.0)


def _ratios_by_length(docs: DataFrame, level: int) -> np.ndarray:
    """Return the text count, median ratio and ratio one standard deviation above it for each length bin."""

    def compute_ratios(column: pa.Array) -> Columns:
        texts = Texts.of(column)
        return {
            "length": texts.lengths,
            "ratio": compression_ratios(
                texts, texts.offsets[:-1], texts.lengths, level
            ),
        }

    ratios = with_computed_columns(
        docs.select("text"), utf8_bytes(), compute_ratios, "length long, ratio double"
    ).filter("length > 0")
    length_bins = ratios.groupBy(
        F.round(log2("length") * _BINS_PER_DOUBLING).cast("int")
    )
    # Round to limit the number of distinct values the exact percentile has to track.
    summary = length_bins.agg(
        F.count("*"), percentile(F.round("ratio", 3), _MEDIAN_AND_SIGMA_QUANTILES)
    )
    stats = np.zeros((3, len(_BIN_LENGTHS)))
    for bin_index, count, percentiles in summary.collect():
        stats[:, bin_index] = count, *percentiles
    return stats


def _compression_metrics(texts: Texts, rules: QualityRules) -> dict[str, np.ndarray]:
    size = rules.chunk_bytes
    counts = np.where(texts.lengths < size, 0, -(-texts.lengths // size))
    offsets = arrays.lengths_to_offsets(counts)
    # Align the last chunk with the end of its text so that all chunks have the same length.
    relative_starts = np.minimum(
        arrays.concat_ranges(np.zeros_like(counts), counts) * size,
        (texts.lengths - size).repeat(counts),
    )
    starts = texts.offsets[:-1].repeat(counts) + relative_starts
    ratios = compression_ratios(texts, starts, np.full(len(starts), size), rules.level)
    (min_ratios, max_ratios), (min_chunk_ratio, max_chunk_ratio) = rules.band(
        texts.lengths
    ), rules.band(size)
    return {
        "compression_ratio": compression_ratios(
            texts, texts.offsets[:-1], texts.lengths, rules.level
        ),
        "lowest_ratio": min_ratios,
        "highest_ratio": max_ratios,
        "n_chunks": counts,
        "n_repetitive_chunks": arrays.segment_sums(ratios < min_chunk_ratio, offsets),
        "n_incompressible_chunks": arrays.segment_sums(
            ratios > max_chunk_ratio, offsets
        ),
    }


def judge(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics for ``text``, the first matching ``rejection`` reason and ``kept``, without a shuffle.

    Words are delimited by ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words that are part of a repeated trigram). ``base_failed`` flags texts with
    too few words or too many repeated words. The remaining texts are checked by compression ratio.

    A null or empty text has counts of 0 and a ratio of 1, and is rejected as short. A text shorter
    than the chunk size has no chunks. A metric exactly equal to its threshold passes.
    """

    def compute_metrics(column: pa.Array) -> Columns:
        texts = Texts.of(column)
        return word_counts(texts) | _compression_metrics(texts, rules)

    ratio = col("compression_ratio")
    n_repetitive = col("n_repetitive_chunks")
    n_incompressible = col("n_incompressible_chunks")
    is_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    too_many_outliers = (
        n_repetitive + n_incompressible > rules.max_odd_chunk_share * col("n_chunks")
    )
    rejection = (
        when(is_short, "short")
        .when(too_many_repeats, "repeated_words")
        .when(ratio < col("lowest_ratio"), "repetitive")
        .when(ratio > col("highest_ratio"), "incompressible")
        .when(
            too_many_outliers,
            when(n_repetitive >= n_incompressible, "repetitive_chunks").otherwise(
                "incompressible_chunks"
            ),
        )
    )
    result_columns = {
        "base_failed": is_short | too_many_repeats,
        "rejection": rejection,
        "kept": rejection.isNull(),
    }
    return with_computed_columns(
        docs, utf8_bytes(), compute_metrics, _METRICS_SCHEMA
    ).withColumns(result_columns)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`judge`, preserving input columns even if their names clash with its output."""
    return (
        judge(docs.select("text", struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )
