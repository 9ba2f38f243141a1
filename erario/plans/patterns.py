"""Detect billing anomalies that the six rules miss: split purchases, fabricated amounts and peer group outliers."""

from math import log10

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    struct,
    substring,
    try_divide,
    try_sum,
)

from erario.functions.money import ratio, total
from erario.functions.statistics import STDDEV_THRESHOLD
from erario.operators.joins import join_on
from erario.plans import rules, spending
from erario.workspace import checkpoint

# Minimum sample size for an expected count of five for every first digit, as the chi-square test requires.
MIN_BENFORD_INVOICES = 110
MIN_PEERS = 4

# Floor on the standard deviation, as a fraction of the mean, for peer groups with near-identical spending.
_MIN_SPREAD = 0.1

# Benford's law: the probability of each first digit in amounts that span several orders of magnitude.
_BENFORD_PROBABILITIES = {digit: log10(1 + 1 / digit) for digit in range(1, 10)}
# Critical value at p = 0.001 with 8 degrees of freedom (nine digits).
_CHI_SQUARE_CRITICAL_VALUE = 26.125


def find_split_invoices(
    expenses: DataFrame, num_stddevs: float = STDDEV_THRESHOLD
) -> DataFrame:
    """Find a deputy's same-day invoices from one supplier that exceed the category limit in total but not individually.

    The limit is the category mean plus ``num_stddevs`` standard deviations. Refunds are included when
    computing the limit, but excluded from the daily totals.
    """
    invoices = expenses.filter(col("valor_liquido") > 0).dropna(
        subset=["cnpj_cpf_fornecedor", "data_documento"]
    )
    dated_invoices = invoices.withColumn(
        "data_documento", col("data_documento").cast("date")
    )
    max_amount = F.max("valor_liquido").alias("maior_nota")
    group_cols = "deputado_id", "tipo_despesa", "data_documento"
    return (
        spending.by_supplier(dated_invoices, *group_cols, also=[max_amount])
        .filter(col("qtd_notas") > 1)
        .transform(
            join_on,
            rules.compute_group_limits(
                expenses, ["tipo_despesa"], "valor_liquido", num_stddevs
            ),
            "tipo_despesa",
        )
        .filter(
            (col("maior_nota") <= col("limite"))
            & (col("total_recebido") > col("limite"))
        )
        .select(
            *group_cols,
            "cnpj_cpf",
            "qtd_notas",
            "maior_nota",
            "total_recebido",
            "limite",
        )
    )


def run_benford_test(
    expenses: DataFrame, min_invoices: int = MIN_BENFORD_INVOICES
) -> DataFrame:
    """Test the first digits of gross amounts against Benford's law for each deputy with at least ``min_invoices``."""
    cents = (col("valor_documento") * 100).cast("bigint")
    count_cols = {digit: f"digit_{digit}" for digit in _BENFORD_PROBABILITIES}
    count_exprs = [
        count_if(col("digit") == digit).alias(name)
        for digit, name in count_cols.items()
    ]
    counts = (
        expenses.filter(cents > 0)
        .withColumn("digit", substring(cents.cast("string"), 1, 1).cast("int"))
        .groupBy("deputado_id")
        .agg(count("*").alias("qtd_notas"), *count_exprs)
    )
    expected = {
        digit: col("qtd_notas") * probability
        for digit, probability in _BENFORD_PROBABILITIES.items()
    }
    residuals = {
        digit: (col(count_cols[digit]) - expected[digit]) / sqrt(expected[digit])
        for digit in count_cols
    }
    max_residual = greatest(
        *(
            struct(residuals[digit].alias("excess"), lit(digit).alias("digit"))
            for digit in count_cols
        )
    )
    return (
        counts.filter(col("qtd_notas") >= min_invoices)
        .select(
            "deputado_id",
            "qtd_notas",
            max_residual["digit"].alias("overused_digit"),
            sum(residual**2 for residual in residuals.values()).alias("chi_square"),
        )
        .withColumn("departs", col("chi_square") > _CHI_SQUARE_CRITICAL_VALUE)
    )


def find_peer_outliers(
    expenses: DataFrame,
    deputies: DataFrame,
    num_stddevs: float = STDDEV_THRESHOLD,
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """Find deputies whose yearly category total is more than ``num_stddevs`` standard deviations above the peer mean.

    Peers are the other deputies from the same state with expenses in that year and category. The deputy is
    excluded from the mean and standard deviation; otherwise outliers in small states would be undetectable.
    """
    peer_group_cols = ["sigla_uf", "ano", "tipo_despesa"]
    yearly_totals = checkpoint(
        expenses.groupBy(
            "deputado_id", col("ano_referencia").alias("ano"), "tipo_despesa"
        )
        .agg(count("*").alias("qtd_notas"), total("valor_liquido").alias("total"))
        .transform(join_on, deputies.select("deputado_id", "sigla_uf"), "deputado_id")
        .dropna()
    )
    deputy_total = col("total")
    cents = (deputy_total * 100).try_cast("decimal(18,0)")
    group_stats = yearly_totals.groupBy(*peer_group_cols).agg(
        (count("*") - 1).alias("others"),
        total(deputy_total).alias("sum"),
        try_sum(cents * cents).alias("squares"),
    )
    peer_count = col("others")
    mean = col("media")
    stddev = col("desvio_padrao")
    sum_squares = (col("squares") - cents * cents).cast("double") / 100**2
    stddev_expr = sqrt(
        greatest(
            try_divide(sum_squares - peer_count * mean**2, peer_count - 1),
            (_MIN_SPREAD * mean) ** 2,
        )
    )
    return (
        join_on(
            yearly_totals, group_stats.filter(peer_count >= min_peers), peer_group_cols
        )
        .withColumn("media", ratio(col("sum") - deputy_total, peer_count))
        .withColumn("desvio_padrao", stddev_expr)
        .withColumns(
            {
                "limite": mean + num_stddevs * stddev,
                "z_score": try_divide(deputy_total - mean, stddev),
            }
        )
        .filter(col("z_score") > num_stddevs)
        .select(
            "deputado_id",
            *peer_group_cols,
            "qtd_notas",
            "total",
            "media",
            "desvio_padrao",
            "limite",
            "z_score",
        )
    )
