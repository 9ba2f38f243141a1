"""Queries on HTTP responses and the bronze files ingested from them.

Bronze files are read from the subfolders of ``bronze_dir`` if it is set, otherwise from their archive table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, transform

from erario.functions.text import blank_to_null
from erario.operators.frames import blanks_to_null
from erario.plans import ingest, silver
from erario.queries.inputs import read_bronze_files, open_lake
from erario.sources import bronze, connectors, paging
from erario.sources.raw import RawTables


def ingest_expenses(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest complete expense requests into the bronze layer and return one row per request.

    A request is ingested only if all its expected pages are valid, which prevents partial loads of a deputy's
    spending. Its pages are merged, and the deputy id is added to each record.
    """
    return ingest.ingest_expenses(
        RawTables(spark, data_dir).responses(), open_lake(spark, lake_dir).bronze
    )


def ingest_deputies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest complete deputy listings, allowing retries of later pages, and return one row per request."""
    return ingest.ingest_deputies(
        RawTables(spark, data_dir).responses(), open_lake(spark, lake_dir).bronze
    )


def ingest_amendments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest amendment responses whose body is a JSON array and return one row per request.

    The outcome is ``landed``, ``failed`` for an error status, or ``invalid`` for a malformed body.
    """
    return ingest.ingest_amendments(
        RawTables(spark, data_dir).responses(), open_lake(spark, lake_dir).bronze
    )


def ingest_suppliers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest a registry record for each company that was paid and return one row per company id.

    The company rules depend on these records. The outcome is ``enriched``, ``failed`` if no lookup returned
    a valid record, or ``pending`` if no lookup was attempted.
    """
    raw = RawTables(spark, data_dir)
    expenses = silver.EXPENSES.clean(raw.expenses(optional=True))
    return ingest.ingest_suppliers(
        expenses, raw.responses(), open_lake(spark, lake_dir).bronze
    )


def merge_expense_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of each complete expense request in page order, with their deputy id."""
    connector = connectors.EXPENSES.only(
        "codDocumento", "tipoDespesa", "cnpjCpfFornecedor"
    )
    return paging.merge_page_records(
        RawTables(spark, data_dir).responses(), connector
    ).selectExpr(
        "request_id",
        "posicao",
        "pagina",
        "deputado_id",
        "coddocumento AS cod_documento",
        "tipodespesa AS tipo_despesa",
        "cnpjcpffornecedor AS cnpj_cpf_fornecedor",
    )


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that must be refetched to complete the paginated requests."""
    return paging.missing_pages(RawTables(spark, data_dir).responses())


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeouts, error statuses, malformed bodies and valid responses per source and day.

    A rise in timeouts or error statuses indicates an outage that requires a refetch. A rise in malformed
    bodies indicates that the source changed its format.
    """
    return ingest.source_health(RawTables(spark, data_dir).responses())


def validate_bronze_files(
    spark: SparkSession, data_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Validate each bronze file against its source's expected structure and report the reason for any failure.

    The readers silently skip invalid files, so use this query to find them.
    """
    return bronze.validate(read_bronze_files(spark, data_dir, bronze_dir))


def _read_typed_records(
    bronze_files: DataFrame, table: silver.SilverTable
) -> DataFrame:
    return table.typed(bronze.read_records(bronze_files, table.connector))


def read_expense_files(
    spark: SparkSession, data_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Read all bronze expense records as typed rows, with their source file and position."""
    return _read_typed_records(
        read_bronze_files(spark, data_dir, bronze_dir), silver.EXPENSES
    ).select(
        "seq.*",
        "deputado_id",
        "ano_referencia",
        "mes_referencia",
        "cod_documento",
        "tipo_despesa",
        "data_documento",
        "nome_fornecedor",
        "cnpj_cpf_fornecedor",
        "valor_documento",
        "valor_liquido",
        "valor_glosa",
    )


def read_deputy_files(
    spark: SparkSession, data_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Read all bronze deputy records as typed rows, with their source file and position."""
    return (
        _read_typed_records(
            read_bronze_files(spark, data_dir, bronze_dir), silver.DEPUTIES
        )
        .select("seq.*", "*")
        .drop("seq")
    )


def read_amendment_files(
    spark: SparkSession, data_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Read all bronze amendment records as typed rows, with their source file and position."""
    return _read_typed_records(
        read_bronze_files(spark, data_dir, bronze_dir), silver.AMENDMENTS
    ).select(
        "seq.*",
        "codigo_emenda",
        "ano",
        "nome_autor",
        "localidade_gasto",
        "funcao",
        "valor_empenhado",
        "valor_pago",
    )


def read_company_files(
    spark: SparkSession, data_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Read all bronze company registry records as typed rows, with their source file and partner names."""
    records = bronze.read_records(
        read_bronze_files(spark, data_dir, bronze_dir), connectors.COMPANIES
    )
    return blanks_to_null(records).select(
        "seq.file_path",
        "cnpj",
        "razao_social",
        col("data_inicio_atividade").alias("data_abertura"),
        "capital_social",
        col("descricao_situacao_cadastral").alias("situacao_cadastral"),
        "uf",
        coalesce(transform("qsa.nome_socio", blank_to_null), array()).alias("socios"),
    )
