import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from erario.llm import queries
from erario.llm.additive_model import Boosting
from erario.llm.quality_classifier import FEATURES, QualityClassifier, features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    rows,
)

LABEL_SCHEMA = "doc_id long, quality int"


def compute_accuracy(model, samples: np.ndarray, labels: np.ndarray) -> float:
    return ((model.probabilities(samples) >= 0.5) == labels).mean()


def test_single_feature_term_learns_nonlinear_relationship():
    samples = np.random.default_rng(1).uniform(-1, 1, (3000, 3))
    labels = (np.abs(samples[:, 1]) < 0.4).astype(int)
    model = Boosting().fit(samples[:2000], labels[:2000])
    assert compute_accuracy(model, samples[2000:], labels[2000:]) > 0.97
    assert max(model.terms, key=lambda term: np.ptp(term.table)).features == (1,)


def test_feature_interaction_requires_pairwise_term():
    samples = np.random.default_rng(2).uniform(-1, 1, (4000, 5))
    labels = (samples[:, 1] * samples[:, 3] > 0).astype(int)
    baseline, pairwise = (
        Boosting(pairs=n_pairs).fit(samples[:3000], labels[:3000]) for n_pairs in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert (
        compute_accuracy(baseline, samples[3000:], labels[3000:])
        < 0.6
        < 0.95
        < compute_accuracy(pairwise, samples[3000:], labels[3000:])
    )


def test_features_are_finite_and_do_not_depend_on_other_rows():
    batched = np.column_stack([*features(pa.array(EDGE_CASE_TEXTS)).values()])
    per_row = [
        np.concatenate([*features(pa.array([text], pa.string())).values()])
        for text in EDGE_CASE_TEXTS
    ]
    assert np.isfinite(batched).all() and (batched == per_row).all()


def test_fit_and_score_handle_edge_case_rows(spark):
    texts = [
        prose(seed) if seed % 2 else prose(seed).upper().replace(" ", "!! ")
        for seed in range(60)
    ]
    labels = [(seed, seed % 2) for seed in range(60)] + [
        (1, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (3, 7),
        (999, 0),
    ]
    classifier = QualityClassifier.fit(
        documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(99, 100_000)),
        (21, texts[0]),
        (21, texts[0]),
        (None, prose(98)),
    ]
    scored = collect_sorted_by_id(
        classifier.score(
            rows(spark, records).withColumns({"score": lit("old"), "label": lit(0)})
        )
    )

    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in records]
    assert (
        all(0 <= row.score <= 1 for row in scored)
        and scored[0].score == scored[1].score
    )
    assert [row.score >= 0.5 for row in scored[-4:]] == [True, False, False, True]
    assert {(name,) for name in FEATURES} <= classifier.terms.keys()


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(n, 1) for n in range(9)], 0.9)]
)
def test_score_falls_back_to_sample_prior_when_a_class_is_missing(
    spark, labels, expected
):
    docs = documents(spark, map(prose, range(9)))
    classifier = QualityClassifier.fit(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_rows=4
    )
    assert [row.score for row in classifier.score(docs).collect()] == pytest.approx(
        [expected] * 9
    )
    assert classifier.score(docs.limit(0)).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    sf_dir = sample_tables / "sf0.01"
    labels = dict(
        spark.read.parquet(str(sf_dir / "labels.parquet"))
        .select("doc_id", "quality")
        .collect()
    )
    scores = collect_sorted_by_id(queries.quality_scores(spark, str(sf_dir)))
    held_out = {
        row.doc_id: row.predicted
        for row in scores
        if row.held_out and row.doc_id in labels
    }
    assert held_out.keys() == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert (
        np.mean([labels[doc_id] == predicted for doc_id, predicted in held_out.items()])
        > 0.95
    )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    spark.createDataFrame(flipped_labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(sf_dir / "documents.parquet")
    assert collect_sorted_by_id(queries.quality_scores(spark, str(tmp_path))) == scores
