"""Expenses aggregated by supplier, the input to most rules and reports.

Skewed keys, such as a supplier or deputy with a third of all invoices, are aggregated map-side before any join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    when,
)

from erario.functions.ids import CNPJ_LENGTH, is_company_id, is_digits
from erario.functions.money import ratio, total
from erario.operators.joins import join_on
from erario.plans.silver import expense_sort_key

# Silver expense columns needed to find the name on a supplier's first expense.
NAME_COLUMNS = (
    "cnpj_cpf_fornecedor",
    "nome_fornecedor",
    "ano_referencia",
    "mes_referencia",
    "seq",
)


def with_short_names(rows: DataFrame) -> DataFrame:
    """Rename the supplier id and name columns to ``cnpj_cpf`` and ``fornecedor``, as used in alerts and reports."""
    return rows.withColumnsRenamed(
        {"cnpj_cpf_fornecedor": "cnpj_cpf", "nome_fornecedor": "fornecedor"}
    )


def first_supplier_name() -> Column:
    """Return an aggregate expression for the supplier name on the first expense, by period and then arrival order."""
    return min_by("fornecedor", expense_sort_key()).alias("fornecedor")


def earliest_date() -> Column:
    """Return an aggregate expression for the earliest valid document date."""
    return F.min("data_documento").alias("primeira_despesa")


def deputy_count() -> Column:
    """Return an aggregate expression for the number of distinct deputies."""
    return count_distinct("deputado_id").alias("deputados")


def invoice_totals() -> list[Column]:
    """Return aggregate expressions for the invoice count, non-null amount count and total amount."""
    amount_aggs = count("valor_liquido").alias("qtd_valores"), total(
        "valor_liquido"
    ).alias("total_recebido")
    return [count("*").alias("qtd_notas"), *amount_aggs]


def by_supplier(
    expenses: DataFrame, *keys: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute :func:`invoice_totals` grouped by supplier id (``cnpj_cpf``) and any additional ``keys``.

    ``also`` takes extra aggregate expressions, such as those defined above.
    """
    return (
        with_short_names(expenses)
        .groupBy("cnpj_cpf", *keys)
        .agg(*invoice_totals(), *also)
    )


def roll_up_totals(spending: DataFrame, *keys: str) -> DataFrame:
    """Re-aggregate the output of :func:`by_supplier` by fewer ``keys``, without rescanning the expenses."""
    counts = (F.sum(name).alias(name) for name in ("qtd_notas", "qtd_valores"))
    return spending.groupBy("cnpj_cpf", *keys).agg(
        *counts, total("total_recebido").alias("total_recebido")
    )


def by_spelling(expenses: DataFrame) -> DataFrame:
    """Apply :func:`by_supplier` per deputy and supplier name spelling, adding the earliest expense date."""
    return by_supplier(expenses, "deputado_id", "fornecedor", also=[earliest_date()])


def filter_company_expenses(expenses: DataFrame) -> DataFrame:
    """Return the expenses whose supplier id is long enough to be a company id."""
    return expenses.filter(is_company_id("cnpj_cpf_fornecedor"))


def paid_to(expenses: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the expenses whose supplier id exactly matches a ``cnpj_cpf`` in ``suppliers``."""
    supplier_ids = (
        suppliers.selectExpr("cnpj_cpf AS cnpj_cpf_fornecedor").dropna().distinct()
    )
    return join_on(expenses, supplier_ids, "cnpj_cpf_fornecedor", "left_semi")


def supplier_names(expenses: DataFrame) -> DataFrame:
    """Return the display name (``fornecedor``) used in reports for each ``cnpj_cpf``."""
    return with_short_names(expenses).groupBy("cnpj_cpf").agg(first_supplier_name())


def with_supplier_name(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``fornecedor`` from :func:`supplier_names`."""
    return join_on(rows, names.select("cnpj_cpf", "fornecedor"), "cnpj_cpf", "left")


def supplier_totals(expenses: DataFrame) -> DataFrame:
    """Compute the earliest date, total amount, invoice count and deputy count per supplier id and name spelling."""
    return by_supplier(
        expenses, "fornecedor", also=[earliest_date(), deputy_count()]
    ).select(
        "cnpj_cpf",
        "fornecedor",
        coalesce(is_company_id("cnpj_cpf"), lit(False)).alias("is_company"),
        "primeira_despesa",
        "total_recebido",
        "qtd_notas",
        "deputados",
    )


def find_enrichment_backlog(expenses: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the paid company ids missing from ``registry``, with their invoice count, deputy count and total."""
    payments = by_supplier(
        filter_company_expenses(expenses), also=[deputy_count()]
    ).withColumnRenamed("cnpj_cpf", "cnpj")
    return join_on(
        payments, registry.select("cnpj").distinct(), "cnpj", "left_anti"
    ).select(
        "cnpj",
        is_digits("cnpj", CNPJ_LENGTH).alias("well_formed"),
        "qtd_notas",
        "deputados",
        "total_recebido",
    )


def enrichment_coverage(expenses: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute ``registry`` coverage of each deputy's company suppliers, by company count and amount paid.

    The company rules cannot evaluate unmatched companies, so a lack of alerts is inconclusive when coverage is low.
    """
    registered_ids = registry.select(
        col("cnpj").alias("cnpj_cpf"), lit(True).alias("registered")
    ).distinct()
    total_paid = total("total_recebido")
    total_covered = total(when(col("registered"), col("total_recebido")).otherwise(0))
    return (
        join_on(
            by_supplier(filter_company_expenses(expenses), "deputado_id"),
            registered_ids,
            "cnpj_cpf",
            "left",
        )
        .groupBy("deputado_id")
        .agg(
            count("*").alias("empresas"),
            count("registered").alias("registered"),
            total_paid.alias("total"),
            total_covered.alias("total_registered"),
            ratio(total_covered, total_paid).alias("registered_share"),
        )
    )
