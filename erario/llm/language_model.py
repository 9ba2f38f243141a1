"""Score documents by masked pseudo-likelihood (Salazar et al. 2020).

Each word is predicted from its left and right context, and a document's score is the sum of these
log-probabilities. A softmax over millions of words would be too slow, so it is factored by class
(Goodman 2001): a window network predicts the word's class (its frequency band and form), and the
word's probability within that class comes from exact counts.

Both parts are trained on the whole corpus. The counts grow with the corpus, so they stay in a
DataFrame: the most frequent words are broadcast, and the rest are looked up with a join. The network
is trained locally in each partition, and the weights are averaged after each round (McMahan et al. 2017).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from erario.llm import arrays
from erario.llm.tasks import (
    Columns,
    OutputSchema,
    brief_shuffles,
    map_slices,
    utf8_bytes,
    with_computed_columns,
)
from erario.llm.texts import Texts, byte_set
from erario.llm.window_network import NetworkShape, WindowNetwork
from erario.operators.joins import join_on
from erario.workspace import spool

MAX_VOCAB_SIZE = 1 << 18

_CAPITAL = byte_set(ascii_uppercase.encode())
_PUNCTUATION = byte_set(punctuation.encode())
# A word's form encodes whether it is capitalized and whether it ends in punctuation.
_NUM_WORD_FORMS = 4
# The last frequency band holds all out-of-vocabulary words.
_NUM_BANDS = 16
# Other context words are encoded by last byte and capitalization; one extra token marks text boundaries.
_EMBEDDED_WORDS = 4096
_BOUNDARY_TOKEN = _EMBEDDED_WORDS + 2 * 256
_COUNT_BATCH_BYTES = 4 << 20
_MAX_BUFFERED_COUNTS = 2_000_000
_LEVELS_PER_DOUBLING = 16
_WEIGHTS_PER_ROW = 512


def _word_keys(texts: Texts) -> np.ndarray:
    """Hash each word to a key such that ``key % _NUM_WORD_FORMS`` is its form."""
    forms = (
        2 * _CAPITAL[texts.data[texts.words.starts]]
        + _PUNCTUATION[texts.data[texts.words.ends - 1]]
    )
    return texts.word_hashes.view(np.int64) & -_NUM_WORD_FORMS | forms


class _Examples(NamedTuple):
    """Each word's key, vocabulary rank (-1 if out of vocabulary), class and context window."""

    keys: np.ndarray
    ranks: np.ndarray
    classes: np.ndarray
    windows: np.ndarray


class _Vocabulary:
    """The most frequent words, supplied in descending count order, and the total count of each class."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, counts_by_form: np.ndarray
    ):
        self._index = arrays.KeyIndex(keys)
        bands = (
            arrays.lengths_to_offsets(counts)[:-1]
            / max(counts.sum(), 1)
            * (_NUM_BANDS - 1)
        )
        self._bands = np.append(bands, _NUM_BANDS - 1).astype(np.int8)
        self.log_counts = np.append(np.log(counts), 0)
        self.class_counts = np.bincount(
            self._bands[:-1] * _NUM_WORD_FORMS + keys % _NUM_WORD_FORMS,
            counts,
            _NUM_BANDS * _NUM_WORD_FORMS,
        )
        # Add one to account for words not seen in the corpus.
        self.class_counts[-_NUM_WORD_FORMS:] = (
            counts_by_form
            - np.bincount(keys % _NUM_WORD_FORMS, counts, _NUM_WORD_FORMS)
            + 1
        )

    def examples(self, texts: Texts, reach: int) -> _Examples:
        words, keys = texts.words, _word_keys(texts)
        forms = keys & _NUM_WORD_FORMS - 1
        ranks = self._index.find(keys)
        fallback_tokens = (
            _EMBEDDED_WORDS + 256 * (forms >> 1) + texts.data[words.ends - 1]
        )
        positions = np.arange(len(keys)) + reach * (words.owners + 1)
        tokens = np.full(len(keys) + reach * (len(texts) + 1), _BOUNDARY_TOKEN)
        tokens[positions] = np.where(
            (ranks >= 0) & (ranks < _EMBEDDED_WORDS), ranks, fallback_tokens
        )
        windows = np.stack(
            [
                tokens[positions + offset]
                for offset in range(-reach, reach + 1)
                if offset
            ],
            axis=1,
        )
        return _Examples(
            keys, ranks, self._bands[ranks] * _NUM_WORD_FORMS + forms, windows
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained ``network``, the broadcast vocabulary (``lexicon``) and a DataFrame of all word ``counts``."""

    network: WindowNetwork
    lexicon: Broadcast
    counts: DataFrame

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        reach: int = 2,
        rounds: int = 3,
        learning_rate: float = 0.1,
        common_words: int = MAX_VOCAB_SIZE,
        seed: int = 0,
    ) -> MaskedLanguageModel:
        """Train for one epoch on ``docs``, using ``reach`` context words on each side.

        Each of the ``rounds`` uses twice as many texts as the previous one, so the partitions
        converge early on a shared hidden representation. ``common_words`` caps the vocabulary that is
        collected and broadcast. As in any parallel training, the weights vary slightly with partitioning.
        """
        spark = docs.sparkSession
        with brief_shuffles(spark):
            partial_counts = map_slices(
                docs,
                utf8_bytes(),
                _count_words,
                "word long, count long",
                _COUNT_BATCH_BYTES,
            )
            counts = spool(
                partial_counts.repartition("word")
                .groupBy("word")
                .agg(F.sum("count").alias("count"))
            )
            vocab = _build_vocabulary(counts, common_words)
            network = WindowNetwork.untrained(
                NetworkShape(
                    _BOUNDARY_TOKEN + 1, _NUM_BANDS * _NUM_WORD_FORMS, 2 * reach
                ),
                vocab.class_counts,
                seed,
            )
            vocab = spark.sparkContext.broadcast(vocab)
            bucket = pmod(xxhash64(utf8_bytes(), lit(seed)), lit(2**rounds - 1)) + 1
            for round_index in range(rounds):
                round_docs = docs.filter(
                    bucket.between(2**round_index, 2 ** (round_index + 1) - 1)
                )
                network = _train_and_average(network, vocab, round_docs, learning_rate)
        return cls(network, vocab, counts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``pseudo_log_likelihood`` (in nats) and per-word ``pseudo_perplexity``.

        Words are split on ASCII whitespace, and words not seen in training get a count of one. A text
        that is null or has no words scores 0 with a null perplexity. Each row is scored independently,
        regardless of its id.
        """
        network = self.network
        broadcast_vocab = self.lexicon

        def predict(column: pa.Array) -> Columns:
            texts = Texts.of(column)
            vocab = broadcast_vocab.value
            keys, ranks, classes, windows = vocab.examples(
                texts, network.shape.window // 2
            )
            in_class_log_probs = (
                vocab.log_counts[ranks]
                - np.log(np.maximum(vocab.class_counts, 1))[classes]
            )
            return {
                "n_words": texts.words.counts,
                "partial": texts.words.total(
                    network.log_probabilities(windows, classes) + in_class_log_probs
                ),
                "rare": arrays.to_lists(
                    keys[ranks < 0],
                    arrays.lengths_to_offsets(texts.words.total(ranks < 0)),
                ),
            }

        rows = docs.select(monotonically_increasing_id().alias("row"), "doc_id", "text")
        predictions = with_computed_columns(
            rows,
            utf8_bytes(),
            predict,
            "n_words long, partial double, rare array<long>",
        )
        rows = spool(predictions.drop("text"))
        rare_counts = join_on(
            rows.select("row", explode("rare").alias("word")),
            self.counts.filter("count > 1"),
            "word",
        )
        rare_log_counts = rare_counts.groupBy("row").agg(
            F.sum(log("count")).alias("rest")
        )
        log_likelihood = col("partial") + coalesce("rest", lit(0.0))
        return rows.join(rare_log_counts, "row", "left").select(
            "doc_id",
            "n_words",
            log_likelihood.alias("pseudo_log_likelihood"),
            exp(-try_divide(log_likelihood, "n_words")).alias("pseudo_perplexity"),
        )


def _count_words(slices: Iterator[pa.Array]) -> Iterator[Columns]:
    """Yield partial word counts for a partition, flushing whenever the buffer is full."""
    words, counts = np.empty((2, 0), np.int64)
    for batch in slices:
        batch_words, batch_counts = np.unique(
            _word_keys(Texts.of(batch)), return_counts=True
        )
        words = np.concatenate([words, batch_words])
        counts = np.concatenate([counts, batch_counts])
        order = words.argsort(kind="stable")
        starts, lengths = arrays.runs(words[order])
        words = words[order[starts]]
        counts = arrays.segment_sums(counts[order], arrays.lengths_to_offsets(lengths))
        if len(words) >= _MAX_BUFFERED_COUNTS:
            yield {"word": words, "count": counts}
            words, counts = words[:0], counts[:0]
    yield {"word": words, "count": counts}


def _build_vocabulary(counts: DataFrame, max_size: int) -> _Vocabulary:
    """Collect up to ``max_size`` of the most frequent words, using a histogram to pick the count threshold."""
    level = floor(log2("count") * _LEVELS_PER_DOUBLING)
    form = pmod("word", lit(_NUM_WORD_FORMS))
    form_totals = [
        F.sum(when(form == form_id, col("count")).otherwise(0))
        for form_id in range(_NUM_WORD_FORMS)
    ]
    histogram = (
        counts.groupBy(level.alias("level"))
        .agg(F.min("count"), count("*"), *form_totals)
        .drop("level")
        .collect()
    )
    histogram = np.array(sorted(histogram, reverse=True), np.int64).reshape(
        -1, 2 + _NUM_WORD_FORMS
    )
    min_count = histogram[histogram[:, 1].cumsum() <= max_size, 0].min(
        initial=np.iinfo(np.int64).max
    )
    top_words = counts.filter(col("count") >= int(min_count)).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    return _Vocabulary(
        top_words["word"].to_numpy(),
        top_words["count"].to_numpy(),
        histogram[:, 2:].sum(axis=0),
    )


def _train_and_average(
    network: WindowNetwork,
    broadcast_vocab: Broadcast,
    docs: DataFrame,
    learning_rate: float,
) -> WindowNetwork:
    """Train a copy of ``network`` on each partition and return the average, weighted by word count.

    Weights are averaged in chunks, so neither a task nor the driver has to hold every full copy.
    """
    shape = network.shape
    initial_weights = network.weights
    chunk_offsets = np.append(
        np.arange(0, len(initial_weights), _WEIGHTS_PER_ROW), len(initial_weights)
    )
    output = OutputSchema(
        docs.sparkSession, "stretch long, words long, weights array<float>"
    )

    def train_partition(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        local_network = WindowNetwork(shape, initial_weights)
        num_words = 0
        for batch in slices:
            examples = broadcast_vocab.value.examples(
                Texts.of(batch), shape.window // 2
            )
            local_network.learn(examples.windows, examples.classes, learning_rate)
            num_words += len(examples.classes)
        if num_words:
            chunks = arrays.to_lists(local_network.weights, chunk_offsets)
            yield {
                "stretch": np.arange(len(chunks)),
                "words": [num_words] * len(chunks),
                "weights": chunks,
            }

    def average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sums = defaultdict(float)
        word_totals = defaultdict(int)
        for batch in batches:
            for chunk_id, num_words, weights in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            ):
                weighted_sums[chunk_id] += num_words * weights.astype(np.float64)
                word_totals[chunk_id] += num_words
        means = [
            (weighted_sums[chunk_id] / num_words).astype(np.float32)
            for chunk_id, num_words in word_totals.items()
        ]
        yield output.batch(
            {
                "stretch": list(word_totals),
                "words": list(word_totals.values()),
                "weights": means,
            }
        )

    local_weights = map_slices(docs, utf8_bytes(), train_partition, output.type)
    means = (
        local_weights.repartition("stretch")
        .mapInArrow(average_weights, output.type)
        .toArrow()
        .sort_by("stretch")
    )
    return (
        WindowNetwork(shape, arrays.from_lists(means["weights"])[0])
        if len(means)
        else network
    )
