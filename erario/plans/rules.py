"""Anomaly detection rules. Each runs for all deputies at once and returns its findings with their details."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide

from erario.functions.dates import calendar_months, parse_iso_date
from erario.functions.ids import is_company_id
from erario.functions.money import exceeds_share, null_to_zero, percent, total
from erario.functions.statistics import STDDEV_THRESHOLD, outlier_limit
from erario.operators.joins import join_on
from erario.operators.ranking import keep_first
from erario.plans.spending import by_supplier, first_supplier_name, with_short_names

MAX_SUPPLIER_SHARE = 0.40
MIN_COMPANY_MONTHS = 12


def dominant_suppliers(
    spending: DataFrame, max_share: float = MAX_SUPPLIER_SHARE
) -> DataFrame:
    """Return the suppliers that account for more than ``max_share`` of a deputy's total spending.

    ``spending`` has one row per deputy and supplier id. It is joined with its own totals, because a
    window would shuffle all of a deputy's suppliers to a single task.
    """
    # Apply the not-null filter implied by a later join up front, so both sides get it and reuse one shuffle.
    deputy_spending = spending.filter(isnotnull("deputado_id"))
    supplier_amounts = deputy_spending.selectExpr(
        "deputado_id", "cnpj_cpf", "total_recebido AS valor_fornecedor"
    )
    totals = supplier_amounts.groupBy("deputado_id").agg(
        total("valor_fornecedor").alias("valor_total")
    )
    amount = col("valor_fornecedor")
    deputy_total = col("valor_total")
    dominant = join_on(supplier_amounts, totals, "deputado_id").filter(
        exceeds_share(amount, deputy_total, max_share)
    )
    return dominant.withColumn("percentual", percent(amount, deputy_total))


def find_supplier_concentration(
    spending: DataFrame, deputies: DataFrame, max_share: float = MAX_SUPPLIER_SHARE
) -> DataFrame:
    """Return the :func:`dominant_suppliers` of the given deputies, with each deputy's name and party."""
    deputy_details = deputies.selectExpr(
        "deputado_id", "nome_parlamentar AS deputado", "sigla_partido AS partido"
    )
    return dominant_suppliers(spending, max_share).join(deputy_details, "deputado_id")


def compute_global_limit(
    expenses: DataFrame, num_stddevs: float = STDDEV_THRESHOLD
) -> DataFrame:
    """Return one row with the outlier ``limit``, ``num_stddevs`` standard deviations above the overall mean amount."""
    return expenses.agg(outlier_limit("valor_liquido", num_stddevs).alias("limit"))


def find_outlier_invoices(
    expenses: DataFrame, global_limit: DataFrame, deputies: DataFrame
) -> DataFrame:
    """Return the given deputies' ``expenses`` that exceed the limit from :func:`compute_global_limit`."""
    stat_columns = [
        F.round(f"limit.{name}", 2).alias(name)
        for name in ("media", "desvio_padrao", "limite")
    ]
    return (
        with_short_names(expenses)
        .withColumns(
            {
                "valor": col("valor_liquido"),
                "limit": global_limit.select("limit").scalar(),
            }
        )
        .filter(col("valor") > col("limit.limite"))
        .select("cod_documento", "deputado_id", "valor", "cnpj_cpf", *stat_columns)
        .transform(join_on, deputies.select("deputado_id"), "deputado_id", "left_semi")
    )


def compute_group_limits(
    df: DataFrame, keys: Sequence[str], amount_column: str, num_stddevs: float
) -> DataFrame:
    """Compute the ``media``, ``desvio_padrao`` and outlier ``limite`` of ``amount_column``, grouped by ``keys``."""
    return (
        df.groupBy(*keys)
        .agg(outlier_limit(amount_column, num_stddevs).alias("limit"))
        .select(*keys, "limit.*")
    )


def find_outliers_per_deputy(
    expenses: DataFrame, num_stddevs: float = STDDEV_THRESHOLD
) -> DataFrame:
    """Return the expenses more than ``num_stddevs`` standard deviations above their deputy's mean amount."""
    amounts = expenses.selectExpr(
        "cod_documento", "deputado_id", "valor_liquido AS valor"
    )
    return (
        join_on(
            amounts,
            compute_group_limits(amounts, ["deputado_id"], "valor", num_stddevs),
            "deputado_id",
        )
        .filter(col("valor") > col("limite"))
        .withColumn(
            "z_score", try_divide(col("valor") - col("media"), col("desvio_padrao"))
        )
    )


def enrich_company_payments(
    payments: DataFrame,
    companies: DataFrame,
    count_months: Callable[[Column, Column], Column] = calendar_months,
) -> DataFrame:
    """Join ``payments`` to ``companies``, adding company age at first payment and the total as a percentage of capital.

    Filter the result with :func:`is_recent` or :func:`exceeds_capital`, so both rules share one join.
    """
    company_details = companies.dropna(subset="cnpj").select(
        "cnpj",
        "razao_social",
        "capital_social",
        parse_iso_date(col("data_abertura")).alias("data_abertura"),
    )
    return join_on(
        payments.withColumn("cnpj", col("cnpj_cpf")), company_details, "cnpj"
    ).withColumns(
        {
            "meses_diferenca": count_months(
                col("data_abertura"), col("primeira_despesa")
            ),
            "percentual_do_capital": percent(
                col("total_recebido"), col("capital_social")
            ),
        }
    )


def is_recent(months: int = MIN_COMPANY_MONTHS) -> Column:
    """Check whether a company was first paid before its opening date or less than ``months`` after it."""
    return col("meses_diferenca") < months


def exceeds_capital() -> Column:
    """Check whether a company has a positive declared capital and received more than that amount."""
    capital = col("capital_social")
    return (capital > 0) & (col("total_recebido") > capital)


def find_sanctioned_suppliers(
    expenses: DataFrame, sanctions: DataFrame, per: Sequence[str] = ("deputado_id",)
) -> DataFrame:
    """Return company suppliers that were ever sanctioned, grouped by ``per``, with their first entry in each ``lista``.

    Few suppliers are sanctioned, so it is faster to pre-filter expenses with :func:`~erario.plans.spending.paid_to`.
    """
    first_entries = keep_first(
        sanctions.filter(is_company_id("cnpj_cpf")), ["cnpj_cpf", "lista"]
    )
    details = first_entries.select(
        "cnpj_cpf",
        "lista",
        "tipo_sancao",
        "data_inicio",
        "data_fim",
        "orgao_sancionador",
    )
    return join_on(
        by_supplier(expenses, *per, also=[first_supplier_name()]), details, "cnpj_cpf"
    ).withColumns(
        {"cnpj": col("cnpj_cpf"), "total_recebido": null_to_zero("total_recebido")}
    )
