"""Streaming queries that read a raw table as a file stream and return once all available files are processed.

Rerunning a query with the same ``lake_dir`` processes only new files. They are read in a single
micro-batch unless ``files_per_batch`` limits the batch size.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from erario.plans import silver
from erario.queries.inputs import INCREMENT_START, QueryInputs, open_lake
from erario.sources.raw import RawTables, fetched_before
from erario.streaming.ingestion import (
    DailyIngestionStatsJob,
    NewSuppliersJob,
    RequestTracker,
    SilverExpensesJob,
)
from erario.streaming.screening import (
    ConcentrationAlertsJob,
    OutlierAlertsJob,
    SanctionHitsJob,
)


def stream_ingest_requests(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track paginated responses and mark each request complete once all its pages are valid."""
    response_stream = RawTables(spark, data_dir).response_stream(files_per_batch)
    return RequestTracker(open_lake(spark, lake_dir)).catch_up(response_stream)


def stream_silver_expenses(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the silver expenses table from incoming records."""
    expense_stream = RawTables(spark, data_dir).expense_stream(files_per_batch)
    expenses = SilverExpensesJob(open_lake(spark, lake_dir)).catch_up(expense_stream)
    return expenses.select(
        "cod_documento",
        "seq",
        "deputado_id",
        "ano_referencia",
        "mes_referencia",
        "tipo_despesa",
        "data_documento",
        "nome_fornecedor",
        "cnpj_cpf_fornecedor",
        "valor_liquido",
        "valor_glosa",
    )


def stream_new_suppliers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Queue each unregistered CNPJ for lookup once, and return all CNPJs seen."""
    raw = RawTables(spark, data_dir)
    return NewSuppliersJob(open_lake(spark, lake_dir), raw.companies()).catch_up(
        raw.expense_stream(files_per_batch)
    )


def stream_daily_landings(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count expense records, distinct deputies and late-arriving records per fetch date."""
    expense_stream = RawTables(spark, data_dir).expense_stream(files_per_batch)
    return DailyIngestionStatsJob(open_lake(spark, lake_dir)).catch_up(expense_stream)


def stream_concentration_alerts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the 40% concentration alerts, retracting those that no longer apply."""
    expense_stream = RawTables(spark, data_dir).expense_stream(files_per_batch)
    return ConcentrationAlertsJob(open_lake(spark, lake_dir)).catch_up(expense_stream)


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
    cutoff: date = INCREMENT_START,
) -> DataFrame:
    """Screen invoices fetched on or after ``cutoff`` against a fixed threshold computed from earlier ones."""
    raw = RawTables(spark, data_dir)
    history = silver.EXPENSES.clean(raw.expenses().filter(fetched_before(cutoff)))
    expense_stream = raw.expense_stream(files_per_batch).filter(~fetched_before(cutoff))
    return OutlierAlertsJob(open_lake(spark, lake_dir), history).catch_up(
        expense_stream
    )


def stream_sanction_hits(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running totals per deputy and supplier, for suppliers on either sanction list."""
    inputs = QueryInputs(spark, data_dir)
    expense_stream = inputs.raw.expense_stream(files_per_batch)
    return SanctionHitsJob(open_lake(spark, lake_dir), inputs.sanctions()).catch_up(
        expense_stream
    )
