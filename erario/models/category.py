"""Predict the category of an expense from its supplier and amount.

The model is a decision list (Yarowsky 1994). Each feature seen in training, such as a supplier ID
or the first word of its name, is stored with its most frequent category and a confidence score.
An expense gets the category of its highest-confidence feature, so an auditor can see why it was chosen.
Features are extracted per distinct supplier and per distinct document type and amount band, never per expense.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    substring_index,
    trim,
)

from erario.functions.ids import normalize_taxpayer_id
from erario.functions.text import normalize_supplier_name
from erario.models.features import amount_band
from erario.operators.frames import union_all
from erario.operators.joins import join_on
from erario.sources.lake import Lake

# Silver expense columns required for fitting and scoring.
COLUMNS = (
    "cnpj_cpf_fornecedor",
    "nome_fornecedor",
    "cod_tipo_documento",
    "valor_documento",
    "tipo_despesa",
)

_FEATURES_TABLE = "models/category_clues"
# Pseudocount of counterexamples added to every feature, so rare features get lower confidence.
_CONFIDENCE_SMOOTHING = 1


def _feature_key(feature_type: str, *values: Column) -> Column:
    return concat(
        lit(feature_type), *(concat(lit("|"), value.cast("string")) for value in values)
    )


def _supplier_features(suppliers: DataFrame) -> DataFrame:
    features = array(
        _feature_key("supplier", normalize_taxpayer_id(trim("cnpj_cpf_fornecedor"))),
        _feature_key("name", col("name")),
        _feature_key("trade", substring_index("name", " ", 1)),
    )
    return suppliers.withColumn(
        "name", normalize_supplier_name("nome_fornecedor")
    ).withColumn("clue", explode(features))


def _invoice_features(invoices: DataFrame) -> DataFrame:
    features = array(
        _feature_key("document and amount", col("cod_tipo_documento"), col("band")),
        _feature_key("any"),
    )
    return invoices.withColumn("clue", explode(features))


# Maps input columns to the function that extracts features from each combination of their values.
_FEATURE_EXTRACTORS: dict[tuple[str, ...], Callable[[DataFrame], DataFrame]] = {
    ("cod_tipo_documento", "band"): _invoice_features,
    ("cnpj_cpf_fornecedor", "nome_fornecedor"): _supplier_features,
}


@dataclass(frozen=True)
class CategoryModel:
    """Decision list classifier. ``clues`` maps each feature (``clue``) to its ``predicted`` category and ``confidence``."""

    clues: DataFrame

    @classmethod
    def fit(cls, expenses_df: DataFrame, lake: Lake) -> CategoryModel:
        """Fit the model on the expenses that have a category and save it to ``lake``."""
        labeled_df = _with_amount_band(expenses_df.dropna(subset="tipo_despesa"))
        label_count = col("count")
        feature_counts_df = union_all(
            extract_features(labeled_df.groupBy(*input_columns, "tipo_despesa").count())
            for input_columns, extract_features in _FEATURE_EXTRACTORS.items()
        )
        rules_df = (
            feature_counts_df.dropna(subset="clue")
            .groupBy("clue", "tipo_despesa")
            .agg(F.sum(label_count).alias("count"))
            .groupBy("clue")
            .agg(
                min_by("tipo_despesa", struct(-label_count, "tipo_despesa")).alias(
                    "predicted"
                ),
                (
                    F.max(label_count) / (F.sum(label_count) + _CONFIDENCE_SMOOTHING)
                ).alias("confidence"),
            )
        )
        return cls(lake.table(_FEATURES_TABLE).replace(rules_df))

    @classmethod
    def load(cls, lake: Lake) -> CategoryModel:
        return cls(lake.table(_FEATURES_TABLE).read())

    def score(self, expenses_df: DataFrame) -> DataFrame:
        """Add the ``confidence``, ``clue`` and ``predicted`` category columns. Scans ``expenses_df`` three times."""
        banded_df = _with_amount_band(expenses_df)
        scored_df = banded_df.withColumn("best", lit(None))
        for input_columns, extract_features in _FEATURE_EXTRACTORS.items():
            predictions_df = (
                join_on(
                    extract_features(banded_df.select(*input_columns).distinct()),
                    self.clues,
                    "clue",
                )
                .groupBy(*input_columns)
                .agg(F.max(struct("confidence", "clue", "predicted")).alias("verdict"))
            )
            scored_df = join_on(scored_df, predictions_df, input_columns, "left")
            scored_df = scored_df.withColumn("best", greatest("best", "verdict")).drop(
                "verdict"
            )
        return scored_df.select(*expenses_df.columns, "best.*")


def _with_amount_band(expenses_df: DataFrame) -> DataFrame:
    return expenses_df.withColumn("band", amount_band(F.abs("valor_documento")))
