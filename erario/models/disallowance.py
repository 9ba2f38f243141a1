"""Predict which invoices will be partially disallowed on review.

The base rate is estimated hierarchically: by category, then also by amount band, then also by
document type. Each group's rate is shrunk towards its parent's, so groups with few reviews carry
less weight. A per-supplier offset then adjusts the log odds by how far the supplier's history
deviates from the base rate. The model is stored as two tables, so supplier-sized data stays on the
executors. Review outcomes (``valor_glosa`` and ``valor_liquido``) are never used as features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, count, exp, grouping_id, lit

from erario.models.features import amount_band, category
from erario.operators.joins import join_on
from erario.sources.lake import Lake

# Silver expense columns required for fitting and scoring.
COLUMNS = (
    "cnpj_cpf_fornecedor",
    "tipo_despesa",
    "valor_documento",
    "cod_tipo_documento",
    "valor_glosa",
)

_RATES_TABLE = "models/disallowance_rates"
_SUPPLIER_SHIFTS_TABLE = "models/disallowance_suppliers"
_SUPPLIER_KEY = "cnpj_cpf_fornecedor"
_FEATURE_COLUMNS = ("category", "band", "kind")
# Number of reviews at which a group's rate has the same weight as its parent's.
_RATE_PRIOR = 20
# A supplier's history has the same weight as the base rate after about 50 reviewed invoices.
_SUPPLIER_PRIOR = 5


def is_disallowed() -> Column:
    """Return the label: whether part of the amount was disallowed, or null if not reviewed."""
    return col("valor_glosa") > 0


@dataclass(frozen=True)
class DisallowanceModel:
    """``rates`` counts ``reviews`` and disallowances (``cuts``) by the first ``depth`` features; shifts are in log odds."""

    rates: DataFrame
    supplier_shifts: DataFrame

    @classmethod
    def fit(cls, expenses_df: DataFrame, lake: Lake) -> DisallowanceModel:
        """Fit the model on the reviewed expenses and save it to ``lake``. Scans ``expenses_df`` twice."""
        reviewed_df = (
            _with_features(expenses_df)
            .withColumn("cut", is_disallowed().cast("int"))
            .dropna(subset="cut")
        )
        depth = len(_FEATURE_COLUMNS) - bit_count(grouping_id())
        rates_df = lake.table(_RATES_TABLE).replace(
            reviewed_df.groupBy(*_FEATURE_COLUMNS)
            .agg(count("*").alias("reviews"), F.sum("cut").alias("cuts"))
            .rollup(*_FEATURE_COLUMNS)
            .agg(
                depth.alias("depth"),
                F.sum("reviews").alias("reviews"),
                F.sum("cuts").alias("cuts"),
            )
        )
        rate = col("rate")
        shift = F.sum(col("cut") - rate) / (F.sum(rate * (1 - rate)) + _SUPPLIER_PRIOR)
        shifts_df = (
            _with_base_rate(reviewed_df.dropna(subset=_SUPPLIER_KEY), rates_df)
            .groupBy(_SUPPLIER_KEY)
            .agg(shift.alias("shift"))
        )
        return cls(rates_df, lake.table(_SUPPLIER_SHIFTS_TABLE).replace(shifts_df))

    @classmethod
    def load(cls, lake: Lake) -> DisallowanceModel:
        return cls(
            lake.table(_RATES_TABLE).read(), lake.table(_SUPPLIER_SHIFTS_TABLE).read()
        )

    def score(self, expenses_df: DataFrame) -> DataFrame:
        """Add the ``probability`` that each expense is partially disallowed on review."""
        joined_df = join_on(
            _with_base_rate(_with_features(expenses_df), self.rates),
            self.supplier_shifts,
            _SUPPLIER_KEY,
            "left",
        )
        scaled_rate = col("rate") * exp(coalesce("shift", lit(0.0)))
        return joined_df.select(
            *expenses_df.columns,
            (scaled_rate / (scaled_rate + (1 - col("rate")))).alias("probability"),
        )


def _with_features(expenses_df: DataFrame) -> DataFrame:
    features = category(), amount_band("valor_documento"), col("cod_tipo_documento")
    return expenses_df.withColumns(dict(zip(_FEATURE_COLUMNS, features)))


def _with_base_rate(features_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add the base ``rate`` column. Laplace smoothing keeps it strictly between 0 and 1."""
    global_rate_df = rates_df.filter(col("depth") == 0).select(
        (col("cuts") + 1) / (col("reviews") + 2)
    )
    features_df = features_df.withColumn(
        "rate", coalesce(global_rate_df.scalar(), lit(0.5))
    )
    smoothed_rate = (col("cuts") + _RATE_PRIOR * col("rate")) / (
        col("reviews") + _RATE_PRIOR
    )
    for depth in range(1, len(_FEATURE_COLUMNS) + 1):
        level_counts_df = rates_df.filter(col("depth") == depth).select(
            *_FEATURE_COLUMNS[:depth], "reviews", "cuts"
        )
        features_df = join_on(
            features_df, level_counts_df, _FEATURE_COLUMNS[:depth], "left"
        )
        features_df = features_df.withColumn(
            "rate", coalesce(smoothed_rate, "rate")
        ).drop("reviews", "cuts")
    return features_df
