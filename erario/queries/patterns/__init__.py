"""Queries that detect billing patterns not covered by the six rules."""

from pyspark.sql import DataFrame, SparkSession

from erario.functions.statistics import STDDEV_THRESHOLD
from erario.plans import patterns
from erario.queries.inputs import QueryInputs


def split_invoices(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    deviations: float = STDDEV_THRESHOLD,
) -> DataFrame:
    """Find purchases split across same-day invoices whose combined amount is an outlier.

    Each invoice stays within three standard deviations of its category's mean, but their sum does not.
    """
    columns = (
        "deputado_id",
        "cnpj_cpf_fornecedor",
        "tipo_despesa",
        "data_documento",
        "valor_liquido",
    )
    return patterns.find_split_invoices(
        QueryInputs(spark, data_dir, lake_dir).shared_expenses(*columns), deviations
    )


def first_digit_test(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    min_invoices: int = patterns.MIN_BENFORD_INVOICES,
) -> DataFrame:
    """Test the leading digits of each deputy's invoice amounts against Benford's law.

    Fabricated amounts rarely conform, but neither do fixed charges such as monthly rent, so first review the
    invoices whose amount starts with ``overused_digit``.
    """
    return patterns.run_benford_test(
        QueryInputs(spark, data_dir, lake_dir).expenses(), min_invoices
    )


def peer_spending_outliers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    deviations: float = STDDEV_THRESHOLD,
) -> DataFrame:
    """Find deputies whose yearly spending in a category far exceeds that of peers from the same state.

    Many ordinary invoices can add up to an outlier. Peers are grouped by state because distances and prices
    vary between states.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    return patterns.find_peer_outliers(inputs.expenses(), inputs.deputies(), deviations)
