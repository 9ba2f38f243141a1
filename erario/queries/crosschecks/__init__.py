"""Queries that cross-check expenses against each other and against government registers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from erario.plans import crosschecks, spending
from erario.queries.inputs import QueryInputs
from erario.workspace import spool

_PAYMENT_COLUMNS = ("deputado_id", "cnpj_cpf_fornecedor", "valor_liquido")


def duplicate_invoices(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find invoices reimbursed more than once under different document codes.

    Deduplicating by document code misses them. ``repeated_liquido`` is the amount paid after the first claim.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    candidates = inputs.some_expenses(
        crosschecks.possible_duplicates, *_PAYMENT_COLUMNS, *crosschecks.INVOICE_KEY
    )
    return crosschecks.duplicate_invoices(candidates)


def payments_under_sanction(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find expenses dated within one of the supplier's sanction periods.

    This is stronger evidence than appearing on a sanction list at any time. A sanction without a parseable
    end date is treated as still active.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    sanctions = inputs.sanctions()
    expenses = inputs.some_expenses(
        partial(spending.paid_to, suppliers=sanctions),
        *_PAYMENT_COLUMNS,
        "data_documento"
    )
    return crosschecks.find_payments_under_sanction(expenses, sanctions)


def payments_to_inactive_companies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find expenses dated after the registry last showed the company as closed, suspended or unfit to trade."""
    inputs = QueryInputs(spark, data_dir, lake_dir)
    periods = spool(crosschecks.get_inactive_periods(inputs.raw.companies()))
    expenses = inputs.some_expenses(
        partial(spending.paid_to, suppliers=periods),
        *_PAYMENT_COLUMNS,
        "data_documento"
    )
    return crosschecks.payments_to_inactive_companies(expenses, periods)


def captive_suppliers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    min_invoices: int = crosschecks.MIN_CAPTIVE_INVOICES,
) -> DataFrame:
    """Find companies that repeatedly invoice only one deputy, which may indicate a front company."""
    return crosschecks.captive_suppliers(
        QueryInputs(spark, data_dir, lake_dir).expenses(), min_invoices
    )


def contracts_under_sanction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agency contracts signed within one of the contractor's sanction periods."""
    inputs = QueryInputs(spark, data_dir)
    return crosschecks.find_contracts_under_sanction(
        inputs.contracts(), inputs.sanctions()
    )


def suppliers_with_contracts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find companies that are paid by deputies and also hold agency contracts.

    The two totals show how much public money a company receives from each source.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    return crosschecks.find_suppliers_with_contracts(
        inputs.expenses(), inputs.contracts()
    )


def partners_in_civil_service(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find civil servants who are partners in companies that received payments.

    Each match is a potential conflict of interest. The registry masks person ids, so matches should be
    confirmed with ``check_servant``.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    partners = spool(
        crosschecks.find_servant_partners(inputs.partner_lists(), inputs.raw.servants())
    )
    expenses = inputs.some_expenses(
        partial(spending.paid_to, suppliers=partners), *_PAYMENT_COLUMNS
    )
    return crosschecks.find_paid_servant_partners(expenses, partners)
