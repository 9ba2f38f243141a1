"""Watchlist lookups and single-table filter queries. Passing ``None`` for a filter parameter disables that filter."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from erario.plans import lookups, registers
from erario.queries.inputs import QueryInputs
from erario.sources.raw import RawTables


def resolve_deputy(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return a numbered list of candidate deputies for each ID or partial name on the watchlist."""
    inputs = QueryInputs(spark, data_dir, lake_dir)
    return lookups.list_deputy_candidates(
        inputs.raw.watchlist("deputado"), inputs.deputies()
    )


def check_servant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each CPF on the watchlist belongs to a civil servant, and list the positions held."""
    raw = RawTables(spark, data_dir)
    return lookups.check_servants(raw.watchlist("servidor"), raw.servants())


def check_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's contracts, deduplicated by number, with contractor, truncated subject and value."""
    return lookups.format_contracts(QueryInputs(spark, data_dir).contracts())


def search_sanctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search both sanction lists for each ID or partial name on the watchlist."""
    inputs = QueryInputs(spark, data_dir)
    return lookups.search_sanctions(inputs.raw.watchlist("empresa"), inputs.sanctions())


def search_servants(
    spark: SparkSession,
    data_dir: str,
    cpf: str | None = None,
    name: str | None = "ões",
    agency: str | None = "Secretaria de Albaval",
) -> DataFrame:
    """Search civil servants by CPF, partial name and agency."""
    positions = lookups.search_servants(
        RawTables(spark, data_dir).servants(), cpf, name, agency
    )
    return positions.select("cpf", "nome", "orgao_lotacao", "cargo", "funcao")


def filter_expenses(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    year: int | None = 2024,
    month: int | None = None,
    deputy_id: int | None = None,
) -> DataFrame:
    """Filter expenses by year, month and deputy, paginated per deputy at 100 rows per page."""
    display_columns = (
        "cod_documento",
        "mes_referencia",
        "tipo_despesa",
        "nome_fornecedor",
        "valor_liquido",
    )
    apply_filters = partial(
        lookups.filter_expenses, year=year, month=month, deputy_id=deputy_id
    )
    columns = "deputado_id", "ano_referencia", "seq", *display_columns
    expenses = (
        QueryInputs(spark, data_dir, lake_dir)
        .some_expenses(apply_filters, *columns)
        .select(*columns)
    )
    return lookups.paginate_expenses(expenses).select(
        "deputado_id", "posicao", "pagina", *display_columns
    )


def filter_deputies(
    spark: SparkSession,
    data_dir: str,
    legislature: int | None = 57,
    state: str | None = "SP",
    party: str | None = None,
) -> DataFrame:
    """Filter deputies by legislature, state and party, sorted by name."""
    return lookups.filter_deputies(
        RawTables(spark, data_dir).deputies(), legislature, state, party
    )


def filter_amendments(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    year: int | None = 2024,
    author: str | None = None,
    code: str | None = None,
) -> DataFrame:
    """Filter budget amendments by year, author and code, sorted by amount paid in descending order."""
    return lookups.filter_amendments(
        QueryInputs(spark, data_dir, lake_dir).amendments(), year, author, code
    )


def filter_contracts(
    spark: SparkSession,
    data_dir: str,
    since: date | None = date(2024, 1, 1),
    until: date | None = date(2024, 12, 31),
    contractor: str | None = None,
) -> DataFrame:
    """Return the contracts signed by watchlist agencies within a date range, deduplicated by number."""
    raw = RawTables(spark, data_dir)
    records = registers.parse_contract_records(raw.contracts())
    return lookups.filter_contracts(
        records, raw.watchlist("orgao"), since, until, contractor
    ).select(
        "codigo_orgao",
        "numero",
        "data_assinatura",
        col("cnpj_cpf").alias("cnpj_contratado"),
        "valor",
    )
