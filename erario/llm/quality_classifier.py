"""An interpretable quality classifier, trained on labelled documents and backed by inspectable lookup tables."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, xxhash64

from erario.llm import arrays
from erario.llm.additive_model import AdditiveModel, Boosting, Term
from erario.llm.quality_rules import compression_ratios, word_counts
from erario.llm.sampling import bounded_sample
from erario.llm.tasks import Columns, utf8_bytes, with_computed_columns
from erario.llm.texts import Texts, duplicate_masks

MAX_TRAINING_ROWS = 50_000

_BYTE_CLASSES = {
    "symbols": bytes(range(128)),
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "white_space": whitespace.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_TO_CLASS = np.array(
    [
        max(
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        )
        for byte in range(256)
    ]
)


def features(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute document-level features that apply to any language with whitespace-delimited words."""
    texts = Texts.of(column)
    words = texts.words
    lines = texts.lines
    counts = word_counts(texts)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    bin_ids = arrays.offsets_to_segment_ids(texts.offsets) * len(
        _BYTE_CLASSES
    ) + _BYTE_TO_CLASS.take(texts.data)
    class_counts = np.bincount(
        bin_ids, minlength=len(texts) * len(_BYTE_CLASSES)
    ).reshape(-1, len(_BYTE_CLASSES))
    is_consecutive_duplicate = ~arrays.change_mask(
        texts.word_hashes
    ) & ~arrays.change_mask(words.owners)
    return {
        **{
            f"share_of_{name}": class_counts[:, class_id] / (texts.lengths + 1)
            for class_id, name in enumerate(_BYTE_CLASSES)
        },
        "words": words.counts,
        "word_length": counts["word_chars"] / n_words,
        "words_per_line": words.counts / n_lines,
        "markup_per_word": counts["n_symbols"] / n_words,
        "short_words": words.total(words.lengths <= 3) / n_words,
        "long_words": words.total(words.lengths >= 20) / n_words,
        "repeated_words": words.total(
            duplicate_masks(texts.word_hashes, words.owners)[1]
        )
        / n_words,
        "doubled_words": words.total(is_consecutive_duplicate) / n_words,
        "repeated_phrases": counts["n_repeat_words"] / n_words,
        "repeated_lines": counts["n_dup_lines"] / n_lines,
        "finished_lines": lines.total(texts.data[lines.ends - 1] == ord(".")) / n_lines,
        "compression_ratio": compression_ratios(
            texts, texts.offsets[:-1], texts.lengths, level=1
        ),
    }


def _feature_matrix(column: pa.Array) -> np.ndarray:
    return np.column_stack(list(features(column).values()))


FEATURES = tuple(features(pa.array([""])))


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model over :data:`FEATURES`. Scores depend only on the document text."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        boosting: Boosting = Boosting(),
    ) -> QualityClassifier:
        """Fit the classifier on a random sample of up to ``max_rows`` labelled documents.

        ``labels`` maps ``doc_id`` to a binary ``quality``. ``max_rows`` also caps the broadcast ids and
        the collected feature rows. Labels with a null id or quality are ignored. Multiple labels for one
        document are resolved by majority vote, with ties counting as good. With no labels, every score is 0.5.
        """
        labels_by_doc = labels.filter(
            "doc_id IS NOT NULL AND quality IN (0, 1)"
        ).groupBy("doc_id")
        majority_labels = labels_by_doc.agg(
            (avg("quality") >= 0.5).cast("int").alias("label")
        )
        sample = bounded_sample(
            majority_labels, xxhash64("doc_id"), max_rows, majority_labels.count()
        )

        def extract_features(column: pa.Array) -> Columns:
            return {
                "features": arrays.to_lists(
                    _feature_matrix(column).ravel(),
                    np.arange(len(column) + 1) * len(FEATURES),
                )
            }

        labelled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        featurized_docs = with_computed_columns(
            labelled_docs, utf8_bytes(), extract_features, "features array<double>"
        ).drop("text")
        training_rows = (
            featurized_docs.orderBy(xxhash64("doc_id"), "features")
            .limit(max_rows)
            .toArrow()
        )
        feature_matrix = arrays.from_lists(training_rows["features"])[0].reshape(
            -1, len(FEATURES)
        )
        return cls(boosting.fit(feature_matrix, training_rows["label"].to_numpy()))

    @property
    def terms(self) -> dict[tuple[str, ...], Term]:
        """The log-odds contribution of each feature or feature pair, keyed by feature names."""
        return {
            tuple(FEATURES[feature] for feature in term.features): term
            for term in self.model.terms
        }

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of good quality, without a shuffle. Null text is treated as empty."""

        def predict(column: pa.Array) -> Columns:
            return {"score": self.model.probabilities(_feature_matrix(column))}

        return with_computed_columns(docs, utf8_bytes(), predict, "score double")
