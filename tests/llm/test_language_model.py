import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from erario.llm import queries
from erario.llm.language_model import MaskedLanguageModel
from erario.llm.texts import Texts
from erario.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    rows,
    split_words,
)


def sentences(seed: int, count: int = 60) -> str:
    """Generate synthetic sentences in which each word's role is predictable from its context."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(['The', 'A'])} noun{rng.randrange(40)} verb{rng.randrange(6)} end{rng.randrange(300)}."
        for _ in range(count)
    )


def shuffled(text: str) -> str:
    words = text.split()
    return " ".join(random.Random(1).sample(words, len(words)))


@pytest.fixture(scope="module")
def corpus() -> list:
    return [*map(sentences, range(1000)), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def model(spark, corpus) -> MaskedLanguageModel:
    return MaskedLanguageModel.train(documents(spark, corpus), common_words=100)


def test_backpropagation_matches_finite_differences():
    shape = NetworkShape(tokens=7, classes=5, window=4, embedding=3, hidden=6)
    rng = np.random.default_rng(1)
    weights = rng.normal(
        0, 0.5, len(WindowNetwork.untrained(shape, np.ones(5), 0).weights)
    )
    windows = rng.integers(7, size=(20, 4))
    classes = rng.integers(5, size=20)

    def compute_loss(delta: np.ndarray) -> float:
        return (
            -WindowNetwork(shape, weights + delta)
            .log_probabilities(windows, classes)
            .sum()
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-3
        for step in np.eye(len(weights)) * 1e-3
    ]
    assert WindowNetwork(shape, weights).gradient(windows, classes) == pytest.approx(
        numerical_gradient, abs=0.02
    )


@pytest.mark.parametrize("telling_place", [1, 2], ids=["left", "right"])
def test_network_uses_left_and_right_context(telling_place):
    windows = np.random.default_rng(1).integers(8, size=(100_000, 4))
    network = WindowNetwork.untrained(
        NetworkShape(tokens=8, classes=8, window=4), np.ones(8), 0
    )
    network.learn(windows[1000:], windows[1000:, telling_place], rate=0.1)
    assert (
        np.exp(
            network.log_probabilities(windows[:1000], windows[:1000, telling_place])
        ).mean()
        > 0.9
    )


def test_word_counts_match_corpus(model, corpus):
    counts = Counter(word for text in corpus for word in split_words(text))
    assert sorted(row["count"] for row in model.counts.collect()) == sorted(
        counts.values()
    )


def test_held_out_sentences_have_lower_perplexity_than_shuffled_text(spark, model):
    texts = [sentences(seed) for seed in range(2000, 2020)]
    scores = [
        row.pseudo_perplexity
        for row in collect_sorted_by_id(
            model.score(documents(spark, [*texts, *map(shuffled, texts)]))
        )
    ]
    optimal_perplexity = (2 * 40 * 6 * 300) ** 0.25
    assert np.mean(scores[:20]) == pytest.approx(optimal_perplexity, rel=0.1)
    assert min(scores[20:]) > 5 * max(scores[:20])


def test_scores_sum_class_and_word_log_probabilities(spark, model, corpus):
    def build_examples(text: str | None):
        return model.lexicon.value.examples(
            Texts.of(pa.array([text], pa.string())), reach=2
        )

    counts = Counter(word for text in corpus for word in split_words(text))
    class_totals = np.bincount(
        build_examples(" ".join(counts)).classes, list(counts.values()), 64
    ) + (np.arange(64) >= 60)

    def compute_expected_score(text: str | None) -> float:
        _, _, classes, windows = build_examples(text)
        word_probs = [
            counts.get(word, 1) / class_totals[class_id]
            for word, class_id in zip(split_words(text), classes)
        ]
        return (
            model.network.log_probabilities(windows, classes) + np.log(word_probs)
        ).sum()

    records = [*enumerate([*EDGE_CASE_TEXTS, prose(1), sentences(-1, 70_000)])]
    records += [(50, "A noun1"), (50, "A noun1"), (None, "end7.")]
    scored = collect_sorted_by_id(
        model.score(
            rows(spark, records).withColumns({"row": lit(1), "n_words": lit("old")})
        )
    )
    assert [(row.doc_id, row.n_words) for row in scored] == [
        (doc_id, len(split_words(text))) for doc_id, text in records
    ]
    expected = [compute_expected_score(text) for _, text in records]
    assert [row.pseudo_log_likelihood for row in scored] == pytest.approx(
        expected, rel=1e-5
    )
    assert [row.pseudo_perplexity for row in scored[:3]] == [None] * 3


@pytest.mark.parametrize("texts", [[], [None]])
def test_trains_and_scores_on_corpus_without_words(spark, texts):
    docs = documents(spark, texts)
    assert MaskedLanguageModel.train(docs).score(docs).collect() == [
        (0, 0, 0.0, None)
    ] * len(texts)


def test_scores_every_sample_document(spark, sample_tables):
    sf_dir = sample_tables / "sf0.001"
    docs = collect_sorted_by_id(spark.read.parquet(str(sf_dir / "documents.parquet")))
    scores = collect_sorted_by_id(queries.pseudo_likelihoods(spark, str(sf_dir)))
    assert [(row.doc_id, row.n_words) for row in scores] == [
        (row.doc_id, len(split_words(row.text))) for row in docs
    ]
    assert all(-np.inf < row.pseudo_log_likelihood < 0 for row in scores)
