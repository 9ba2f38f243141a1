"""Test the optional filter parameters of the search queries."""

from datetime import date

import pytest

from erario.queries import searches
from tests.support import (
    FETCHED_AT,
    deputy,
    expense,
    create_raw_folder,
    get_sorted_rows,
)


def test_expenses_are_paginated_with_latest_year_first(spark, tmp_path):
    expenses = [
        expense(seq, ano=2023 if seq < 50 else 2024, mes=seq % 2 + 1)
        for seq in range(201)
    ]
    data_dir = create_raw_folder(
        tmp_path, raw_despesas=[*expenses, expense(300, deputado_id=2)]
    )

    result = searches.filter_expenses(spark, data_dir, year=None, deputy_id=1)
    rows = get_sorted_rows(result, "posicao", "pagina", "cod_documento")
    assert [code for _, _, code in rows] == [*range(50, 201), *range(50)]
    assert [page for _, page, _ in rows] == [1] * 100 + [2] * 100 + [3]
    assert searches.filter_expenses(spark, data_dir, year=2023, month=2).count() == 25


def test_filter_deputies_matches_any_record_version(spark, tmp_path):
    deputies = [
        deputy(1, siglapartido="PA"),
        deputy(1, seq=9, siglapartido="PB"),
        deputy(2, siglapartido="PA"),
    ]
    result = searches.filter_deputies(
        spark,
        create_raw_folder(tmp_path, raw_deputados=deputies),
        None,
        None,
        party="PB",
    )
    assert get_sorted_rows(result, "deputado_id", "sigla_partido") == [(1, "PB")]


def test_filter_amendments_by_author_or_code(spark, tmp_path):
    authors = {"A1": "DEP. JOÃO LIMA", "A2": "JOAO LIMA"}
    records = [
        {
            "seq": seq,
            "fetched_at": FETCHED_AT,
            "codigoemenda": code,
            "nomeautor": author,
        }
        for seq, (code, author) in enumerate(authors.items())
    ]
    data_dir = create_raw_folder(tmp_path, raw_emendas=records)
    assert get_sorted_rows(
        searches.filter_amendments(spark, data_dir, year=None, author="joão"),
        "codigo_emenda",
    ) == [("A1",)]
    assert get_sorted_rows(
        searches.filter_amendments(spark, data_dir, year=None, code="A2"),
        "codigo_emenda",
    ) == [("A2",)]


def test_filter_contracts_by_period_and_contractor_requires_agency(spark, tmp_path):
    contract_data = [
        ("2023-12-31", "1.2"),
        ("2024-01-01", "12"),
        ("unknown", "12"),
        ("2024-01-01", "3"),
    ]
    contracts = [
        {
            "seq": seq,
            "codigoorgao": "7",
            "numero": str(seq),
            "dataassinatura": day,
            "cnpjcontratado": contractor,
        }
        for seq, (day, contractor) in enumerate(contract_data)
    ]

    def create_data_dir(agency_code: str) -> str:
        watchlist = [{"watch_id": 1, "tipo": "orgao", "termo": agency_code}]
        return create_raw_folder(
            tmp_path / f"agency{agency_code}",
            raw_contratos=contracts,
            watchlist=watchlist,
        )

    data_dir = create_data_dir("7")
    assert get_sorted_rows(
        searches.filter_contracts(spark, data_dir, None, None, "1-2"), "numero"
    ) == [("0",), ("1",), ("2",)]
    assert get_sorted_rows(
        searches.filter_contracts(spark, data_dir, None, date(2023, 12, 31)), "numero"
    ) == [("0",)]
    with pytest.raises(ValueError, match="at least one"):
        searches.filter_contracts(spark, create_data_dir(""))


def test_search_servants_by_cpf_or_name(spark, tmp_path):
    servants = [
        {"cpf": "123.456.789-01", "nome": "Ana Simões"},
        {"cpf": None, "nome": "Ana Simoes"},
    ]
    data_dir = create_raw_folder(tmp_path, raw_servidores=servants)
    for filters in ({"cpf": "12345678901", "name": None}, {"name": "SIMÕES"}):
        assert get_sorted_rows(
            searches.search_servants(spark, data_dir, agency=None, **filters), "nome"
        ) == [("Ana Simões",)]
