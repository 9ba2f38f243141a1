"""Rank expenses by an anomaly score that combines several features.

Each feature is evaluated within a context, such as the amount band given the category. Its score
is how much rarer the value is than the most frequent one in that context, in bits. The sum over
all features is a histogram-based outlier score (HBOS; Goldstein and Dengel 2012).
An invoice that is slightly unusual in many features can therefore outrank one that violates a single rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    signum,
    struct,
    try_divide,
    weekday,
    when,
)

from erario.functions.dates import parse_iso_date, month_index, month_index_from_date
from erario.models.features import amount_band, category
from erario.operators.joins import join_on
from erario.operators.ordered import numbered
from erario.workspace import checkpoint, spool

_OUTPUT_COLUMNS = (
    "cod_documento",
    "deputado_id",
    "cnpj_cpf_fornecedor",
    "valor_liquido",
)
_ESTABLISHED_MONTHS = 32
_NEGLIGIBLE_CAPITAL_SHARE = 1 / 16

# Maps each feature to the column it is conditioned on; None compares it across all expenses.
_FEATURE_CONTEXTS = {
    "amount": "category",
    "whole_hundreds": "category",
    "weekend": "category",
    "delay": None,
    "category": "line_of_business",
    "company_age": None,
    "capital_share": None,
    "company_status": None,
}


def _profile() -> list[Column]:
    """Build the discretized feature and context columns. Null features are unknown and do not affect the score."""
    amount = col("valor_liquido").cast("double")
    document_date = col("data_documento")
    delay_months = month_index(col("ano_referencia"), col("mes_referencia")) - col(
        "month"
    )
    age_months = col("month") - col("opening_month")
    capital_share = try_divide(amount, col("capital"))
    features = {
        "amount": amount_band(amount),
        "whole_hundreds": when(amount > 0, floor(amount / 100) * 100 == amount),
        "weekend": weekday(document_date) >= 5,
        "delay": (signum(delay_months) * amount_band(F.abs(delay_months) + 1)).cast(
            "int"
        ),
        "category": category(),
        "line_of_business": col("cnae_principal_descricao"),
        "company_age": when(age_months < 0, -1).when(
            age_months >= 0,
            amount_band(least(age_months + 1, lit(_ESTABLISHED_MONTHS))),
        ),
        "capital_share": when(
            capital_share > 0,
            amount_band(greatest(capital_share, lit(_NEGLIGIBLE_CAPITAL_SHARE))),
        ),
        "company_status": col("situacao_cadastral"),
    }
    return [column.alias(name) for name, column in features.items()]


def rank_anomalies(expenses_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Return every expense with its ``anomaly_score``, top-scoring feature (``main_reason``) and rank (``posicao``).

    Expenses with the same feature profile have the same score, so only distinct profiles are scored.
    """
    registry_df = companies_df.dropna(subset="cnpj").select(
        col("cnpj").alias("cnpj_cpf_fornecedor"),
        month_index_from_date(parse_iso_date(col("data_abertura"))).alias(
            "opening_month"
        ),
        col("capital_social").cast("double").alias("capital"),
        "cnae_principal_descricao",
        "situacao_cadastral",
    )
    enriched_df = join_on(
        expenses_df, registry_df, "cnpj_cpf_fornecedor", "left"
    ).withColumn("month", month_index_from_date(col("data_documento")))
    features_df = checkpoint(enriched_df.select(*_OUTPUT_COLUMNS, *_profile()))
    profile_columns = features_df.drop(*_OUTPUT_COLUMNS).columns
    profiles_df = spool(
        features_df.groupBy(*profile_columns)
        .count()
        .withColumn("profile_id", monotonically_increasing_id())
    )
    scores_df = spool(
        profiles_df.join(_scores(profiles_df), "profile_id").drop("profile_id", "count")
    )
    scored_df = (
        join_on(features_df, scores_df, profile_columns, "left")
        .drop(*profile_columns)
        .fillna(0.0, "anomaly_score")
    )
    return numbered(scored_df, [desc("anomaly_score"), "cod_documento"], "posicao")


def _scores(profiles_df: DataFrame) -> DataFrame:
    """Compute ``anomaly_score`` and ``main_reason`` for each ``profile_id`` with at least one known feature."""

    def build_feature_struct(feature: str, context: str | None) -> Column:
        return struct(
            lit(feature).alias("trait"),
            (col(context) if context else lit("")).alias("context"),
            col(feature).cast("string").alias("value"),
        )

    feature_structs = array(
        *(
            build_feature_struct(feature, context)
            for feature, context in _FEATURE_CONTEXTS.items()
        )
    )
    unpivoted_df = profiles_df.select(
        "profile_id", "count", inline(feature_structs)
    ).dropna()
    histogram_df = unpivoted_df.groupBy("trait", "context", "value").agg(
        F.sum("count").alias("seen")
    )
    max_counts_df = histogram_df.groupBy("trait", "context").agg(
        F.max("seen").alias("commonest")
    )
    # Cast to decimal so the score does not depend on summation order.
    bits = log2(col("commonest") / col("seen")).cast("decimal(8,6)")
    feature_scores_df = spool(
        join_on(histogram_df, max_counts_df, ["trait", "context"]).withColumn(
            "bits", bits
        )
    )
    top_feature = max_by("trait", when(col("bits") > 0, struct("bits", "trait")))
    return (
        join_on(unpivoted_df, feature_scores_df, ["trait", "context", "value"])
        .groupBy("profile_id")
        .agg(
            F.sum("bits").cast("double").alias("anomaly_score"),
            top_feature.alias("main_reason"),
        )
    )
