"""Baseline statistics for auditing invoices and deputies, mostly estimated from compact sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from erario.functions.statistics import STDDEV_THRESHOLD
from erario.operators.clipping import clip
from erario.operators.similarity import find_similar_sets

SUPPLIER_SKETCHES = "gold/supplier_sketches"

# 2**14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
_SKETCH_LG_K = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 5_000
# The count error of a frequent-items sketch is at most (3.5 / counters) * total rows.
_COUNTERS_PER_CANDIDATE = 20


def supplier_sketches(expenses: DataFrame) -> DataFrame:
    """Compute the expense count and a HyperLogLog sketch of supplier ids per year and category."""
    return expenses.groupBy(col("ano_referencia").alias("ano"), "tipo_despesa").agg(
        count("*").alias("qtd_notas"),
        hll_sketch_agg("cnpj_cpf_fornecedor", _SKETCH_LG_K).alias("sketch"),
    )


def estimate_distinct_suppliers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct suppliers per year and category, per year and overall, using only :func:`supplier_sketches`."""
    rollup_columns = ("ano", "tipo_despesa")
    return (
        sketches.rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - bit_count(grouping_id())).alias("depth"),
            F.sum("qtd_notas").alias("qtd_notas"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("fornecedores"),
        )
        .select("depth", *rollup_columns, "qtd_notas", "fornecedores")
    )


def estimate_amount_quantiles(expenses: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the amounts per category and year."""
    estimates = percentile_approx(
        "valor_liquido", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        expenses.dropna(subset="valor_liquido")
        .groupBy("tipo_despesa", col("ano_referencia").alias("ano"))
        .agg(
            count("*").alias("qtd"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def estimate_frequent_suppliers(
    expenses: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return all suppliers with at least ``min_share`` of a year's invoices, and none with less than half that share.

    Tasks shuffle fixed-size sketches instead of per-supplier counts. The filter threshold lies
    between the two bounds, with a margin on each side that exceeds the sketch's maximum error.
    """
    num_candidates = int(2 / min_share)
    top_k = call_function(
        "approx_top_k",
        col("cnpj_cpf_fornecedor"),
        lit(num_candidates),
        lit(num_candidates * _COUNTERS_PER_CANDIDATE),
    )
    return (
        expenses.dropna(subset="cnpj_cpf_fornecedor")
        .groupBy(col("ano_referencia").alias("ano"))
        .agg(top_k.alias("top"), count("*").alias("total_notas"))
        .select("ano", inline("top").alias("cnpj_cpf", "qtd_notas"), "total_notas")
        .filter(col("qtd_notas") >= 0.75 * min_share * col("total_notas"))
    )


def find_similar_deputies(
    expenses: DataFrame,
    min_jaccard: float = 0.5,
    high_recall_jaccard: float = 0.6,
    min_suppliers: int = 10,
) -> DataFrame:
    """Find pairs of deputies with similar supplier id sets. Metrics are exact, but a few pairs may be missed."""
    purchases = expenses.select(
        col("deputado_id").alias("owner"), col("cnpj_cpf_fornecedor").alias("item")
    )
    pairs = find_similar_sets(
        purchases.dropna(), min_jaccard, high_recall_jaccard, min_suppliers
    )
    return pairs.withColumnsRenamed({"owner_a": "deputado_a", "owner_b": "deputado_b"})


def compute_sigma_clipped_limits(
    expenses: DataFrame, num_stddevs: float = STDDEV_THRESHOLD
) -> DataFrame:
    """Compute each category's outlier limit with iterative sigma clipping, so outliers do not inflate it."""
    return clip(
        expenses, "tipo_despesa", "valor_liquido", num_stddevs
    ).withColumnsRenamed(
        {
            "cuts": "rounds",
            "mean": "media",
            "deviation": "desvio_padrao",
            "limit": "limite",
        }
    )
