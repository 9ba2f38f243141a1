"""Searches and filters on deputies, expenses, amendments, contracts, sanctions and civil servants.

``terms`` is a DataFrame of ``watch_id`` and ``termo``, the search terms as entered by auditors. All
terms are matched in one join, so any number of them costs a single pass over the searched table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    substring,
    when,
)

from erario.functions.ids import normalize_cpf, normalize_taxpayer_id, is_digits
from erario.functions.money import money_text
from erario.functions.text import contains_ignoring_case, null_to_blank
from erario.operators.frames import filter_by_values
from erario.operators.joins import join_containing, join_on
from erario.operators.ordered import numbered, add_group_row_number
from erario.plans import registers, silver

PAGE_SIZE = 100
SUBJECT_WIDTH = 60


def create_terms_df(spark: SparkSession, search_terms: Sequence[str]) -> DataFrame:
    """Create a terms DataFrame from a short list of ids or names, numbered from 1."""
    return spark.createDataFrame(
        list(enumerate(search_terms, 1)), "watch_id bigint, termo string"
    )


def match_deputies(terms: DataFrame, deputies: DataFrame) -> DataFrame:
    """Return the matching ``deputado_id`` values for each ``watch_id``.

    A numeric term is treated as an id, even if it is not in ``deputies``. Any other term is matched
    as a case-insensitive substring of the name.
    """
    is_id = is_digits("termo")
    id_matches = terms.filter(is_id).select(
        "watch_id", col("termo").try_cast("bigint").alias("deputado_id")
    )
    name_matches = join_containing(
        deputies, "nome_parlamentar", terms.filter(~is_id), "termo"
    )
    return id_matches.dropna(subset="deputado_id").unionByName(
        name_matches.select("watch_id", "deputado_id")
    )


def list_deputy_candidates(terms: DataFrame, deputies: DataFrame) -> DataFrame:
    """Return the result of :func:`match_deputies` as a numbered list of candidates per term."""
    candidates = join_on(
        match_deputies(terms, deputies), deputies, "deputado_id", "left"
    ).select(
        "watch_id",
        "deputado_id",
        col("nome_parlamentar").alias("nome"),
        col("sigla_partido").alias("partido"),
        col("sigla_uf").alias("uf"),
    )
    ranked = add_group_row_number(
        candidates, ["watch_id"], ["nome", "deputado_id"], "posicao"
    )
    return ranked.select("watch_id", "deputado_id", "posicao", "nome", "partido", "uf")


def filter_deputies(
    listings: DataFrame,
    legislature: int | None = None,
    state: str | None = None,
    party: str | None = None,
) -> DataFrame:
    """Return the deputies with a matching raw listing, numbered in name order.

    Filtering runs before cleaning, so it also finds deputies first listed in another legislature.
    """
    filtered = filter_by_values(
        listings, idlegislatura=legislature, siglauf=state, siglapartido=party
    )
    deputies = silver.DEPUTIES.clean(filtered).select(
        "deputado_id", "nome_parlamentar", "sigla_partido", "email"
    )
    ranked = numbered(deputies, silver.deputy_order(), "posicao")
    return ranked.select(
        "deputado_id", "posicao", "nome_parlamentar", "sigla_partido", "email"
    )


def filter_expenses(
    expenses: DataFrame,
    year: int | None = None,
    month: int | None = None,
    deputy_id: int | None = None,
) -> DataFrame:
    """Filter expenses by reference year, reference month and deputy."""
    return filter_by_values(
        expenses, ano_referencia=year, mes_referencia=month, deputado_id=deputy_id
    )


def paginate_expenses(expenses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add a row number (``posicao``) and page number (``pagina``) to each deputy's expenses, latest year first."""
    ranked = add_group_row_number(
        expenses, ["deputado_id"], [desc("ano_referencia"), "seq"], "posicao"
    )
    return ranked.withColumn("pagina", ceil(col("posicao") / page_size).cast("int"))


def filter_amendments(
    amendments: DataFrame,
    year: int | None = None,
    author: str | None = None,
    code: str | None = None,
) -> DataFrame:
    """Filter amendments and number them by year, highest payments first; ``author`` matches a name substring."""
    output_cols = ["nome_autor", "funcao", "valor_empenhado", "valor_pago"]
    filtered = filter_by_values(amendments, ano=year, codigo_emenda=code)
    if author is not None:
        filtered = filtered.filter(contains_ignoring_case("nome_autor", author))
    ranked = numbered(
        filtered.select("codigo_emenda", "ano", "seq", *output_cols),
        silver.amendment_order(),
        "posicao",
    )
    return ranked.select("codigo_emenda", "posicao", *output_cols)


def filter_contracts(
    records: DataFrame,
    agency_terms: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    contractor_id: str | None = None,
) -> DataFrame:
    """Filter contracts by agency (a terms DataFrame), inclusive signing date range and contractor, then deduplicate."""
    agency_codes = agency_terms.filter(col("termo") != "").select(
        col("termo").alias("codigo_orgao")
    )
    if agency_codes.isEmpty():
        raise ValueError("contracts are searched by agency: name at least one")
    filtered = join_on(records, agency_codes.distinct(), "codigo_orgao", "left_semi")
    if start_date is not None:
        filtered = filtered.filter(col("data_assinatura") >= start_date.isoformat())
    if end_date is not None:
        filtered = filtered.filter(col("data_assinatura") <= end_date.isoformat())
    if contractor_id is not None:
        filtered = filtered.filter(
            col("cnpj_cpf") == normalize_taxpayer_id(lit(contractor_id))
        )
    return registers.deduplicate_contracts(filtered)


def format_contracts(contracts: DataFrame) -> DataFrame:
    """Format contracts for reporting: truncate the subject and show a dash for a null or zero amount."""
    return contracts.select(
        "codigo_orgao",
        "numero",
        null_to_blank("fornecedor").alias("fornecedor"),
        substring(null_to_blank("objeto"), 1, SUBJECT_WIDTH).alias("objeto"),
        "valor",
        when(col("valor") != 0, money_text("valor"))
        .otherwise("—")
        .alias("valor_texto"),
    )


def search_sanctions(terms: DataFrame, sanctions: DataFrame) -> DataFrame:
    """Return the sanctions matching each term, by taxpayer id (with or without punctuation) or name substring."""
    is_id = coalesce(is_digits(normalize_taxpayer_id("termo")), lit(False))
    id_matches = join_on(
        sanctions,
        terms.filter(is_id).withColumn("cnpj_cpf", normalize_taxpayer_id("termo")),
        "cnpj_cpf",
    )
    name_matches = join_containing(sanctions, "nome", terms.filter(~is_id), "termo")
    return id_matches.unionByName(name_matches).select(
        "watch_id",
        "lista",
        "seq",
        "codigo",
        "nome",
        "tipo_sancao",
        "data_inicio",
        "data_fim",
    )


def _format_servant_positions(servants: DataFrame) -> DataFrame:
    """Format raw civil servant rows for reporting."""
    return servants.select(
        "nome",
        "cpf",
        col("orgaoservidorlotacao").alias("orgao_lotacao"),
        col("orgaoservidorexercicio").alias("orgao_exercicio"),
        "cargo",
        "funcao",
    ).fillna("")


def search_servants(
    servants: DataFrame,
    cpf: str | None = None,
    name: str | None = None,
    agency: str | None = None,
) -> DataFrame:
    """Return civil servant positions filtered by CPF, name substring and the agency where they work."""
    filtered = filter_by_values(servants, orgaoservidorexercicio=agency)
    if cpf is not None:
        filtered = filtered.filter(normalize_cpf("cpf") == normalize_cpf(lit(cpf)))
    if name is not None:
        filtered = filtered.filter(contains_ignoring_case("nome", name))
    return _format_servant_positions(filtered)


def check_servants(terms: DataFrame, servants: DataFrame) -> DataFrame:
    """Return the positions for each CPF in ``terms``, or one row with ``found`` set to false if there are none.

    The inner join comes first because Spark can broadcast a small ``terms`` table; a left outer
    join from the terms would shuffle the entire ``servants`` table.
    """
    positions = _format_servant_positions(servants)
    search_keys = terms.select(
        "watch_id", normalize_cpf("termo").alias("person")
    ).dropna()
    matched = join_on(
        positions.withColumn("person", normalize_cpf("cpf")), search_keys, "person"
    )
    unmatched = terms.select("watch_id").join(
        matched.select("watch_id").distinct(), "watch_id", "left_anti"
    )
    results = matched.unionByName(unmatched, allowMissingColumns=True)
    return results.select(
        "watch_id", isnotnull("person").alias("found"), *positions.columns
    )
