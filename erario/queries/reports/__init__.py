"""Queries for the audit report sections and their supporting supplier lists."""

from pyspark.sql import DataFrame, SparkSession

from erario.plans import report, spending
from erario.queries.inputs import QueryInputs


def report_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the expense count, total, mean and supplier count for every deputy."""
    inputs = QueryInputs(spark, data_dir, lake_dir)
    return report.summary(
        spending.by_supplier(inputs.expenses(), "deputado_id"), inputs.deputies()
    )


def report_top_suppliers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    k: int = report.TOP_SUPPLIERS,
) -> DataFrame:
    """Return each deputy's top ``k`` suppliers (ten by default) by total amount."""
    inputs = QueryInputs(spark, data_dir, lake_dir)
    expenses = inputs.shared_expenses(
        "deputado_id", "valor_liquido", *spending.NAME_COLUMNS
    )
    supplier_spend = spending.by_supplier(expenses, "deputado_id")
    return report.top_suppliers(
        supplier_spend, inputs.deputies(), spending.supplier_names(expenses), k
    )


def report_partners(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    k: int = report.MAX_LISTED_PARTNERS,
) -> DataFrame:
    """Return the first ``k`` partners (twenty by default) of each deputy's company suppliers."""
    inputs = QueryInputs(spark, data_dir, lake_dir)
    supplier_spend = spending.by_supplier(inputs.expenses(), "deputado_id")
    return report.supplier_partners(
        supplier_spend, inputs.deputies(), inputs.companies(), inputs.partners(), k
    )


def report_amendments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each deputy's paid budget amendments, matched by name, with their total.

    The author name is the only available join key, so an amendment is attributed to all co-authors and to
    deputies with the same name.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    return report.paid_amendments(inputs.amendments(), inputs.deputies())


def supplier_totals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Summarize the first expense, total received, invoices and paying deputies by supplier id and name."""
    return spending.supplier_totals(QueryInputs(spark, data_dir, lake_dir).expenses())


def enrichment_backlog(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the ids of companies that were paid but have no registry record yet.

    Their totals help prioritize lookups. An id that is not ``well_formed`` must be corrected before lookup.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    return spending.find_enrichment_backlog(inputs.expenses(), inputs.raw.companies())


def enrichment_coverage(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the registry coverage of each deputy's company suppliers, by company count and amount paid."""
    inputs = QueryInputs(spark, data_dir, lake_dir)
    return spending.enrichment_coverage(inputs.expenses(), inputs.raw.companies())
