"""Test history and cross-check queries against hand-computed results. All names and IDs are fictitious."""

from datetime import datetime

import pytest

from erario.queries import catalog
from tests.support import (
    FETCHED_AT,
    cnpj,
    company,
    deputy,
    make_api_response,
    expense,
    create_raw_folder,
    response,
    get_sorted_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: get_sorted_rows(
        catalog.discover_queries()[name](spark, create_raw_folder(tmp_path, **tables))
    )


def partners(*names: str, masked_id: str = "***456789**") -> list[dict]:
    return [{"nome_socio": name, "cnpj_cpf_do_socio": masked_id} for name in names]


def paid(*payments: tuple[int, int, int | None]) -> list[dict]:
    """Build expense records from (deputy ID, supplier ID, amount) tuples."""
    return [
        expense(seq, amount, deputado_id=deputy_id, cnpjcpffornecedor=cnpj(supplier_id))
        for seq, (deputy_id, supplier_id, amount) in enumerate(payments)
    ]


def make_linked_companies() -> list[dict]:
    """Build three companies where company 1 shares partner Ana with company 2 and partner Rui with company 3."""
    return [
        company(n, qsa=partners(*names))
        for n, names in enumerate([("Ana", "Rui"), ("Ana",), ("Rui",)], 1)
    ]


def month(number: int) -> datetime:
    return datetime(2024, number, 1)


def make_deputy_listings(*parties: str | None) -> list[dict]:
    """Build monthly snapshots of one deputy, ingested in reverse chronological order."""
    return [
        deputy(1, seq=-n, siglapartido=party, fetched_at=month(n))
        for n, party in enumerate(parties, 1)
    ]


def test_duplicate_invoices_require_distinct_document_codes(run):
    claims = [
        (1, "7", 1),
        (2, "7", 2),
        (3, "7", 2),
        (4, "07", 1),
        (5, "8", 1),
        (5, "8", 1),
    ]
    claims += [(6, "s/n", 1), (7, "s/n", 1)]
    records = [
        expense(
            seq,
            50,
            coddocumento=code,
            numdocumento=invoice_number,
            deputado_id=deputy_id,
            cnpjcpffornecedor="a",
        )
        for seq, (code, invoice_number, deputy_id) in enumerate(claims)
    ]
    assert run("duplicate_invoices", raw_despesas=records) == [
        ("a", "7", 50, 3, 2, 1, 100)
    ]


def test_group_concentration_links_suppliers_through_company_without_payments(run):
    records = paid(
        (1, 2, 25),
        (1, 3, 25),
        (1, 9, 50),
        (2, 2, 20),
        (2, 3, 20),
        (2, 9, 60),
        (3, 2, 100),
    )
    result = run(
        "group_concentration",
        raw_despesas=records,
        raw_empresas=make_linked_companies(),
    )
    assert result == [(1, cnpj(1), 2, 50, 100, 50.0)]


def test_partners_match_civil_servants_on_name_and_unmasked_cpf_digits(run):
    servants = [
        ("123.456.789-01", " josé dias ", "A"),
        *[("12345678901", "JOSÉ DIAS", "B")] * 2,
    ]
    servants += [("99945678999", "JOSE DIAS", "A"), ("12300000001", "JOSÉ DIAS", "A")]
    result = run(
        "partners_in_civil_service",
        raw_despesas=[
            expense(deputy_id, 30, deputado_id=deputy_id, cnpjcpffornecedor=cnpj(1))
            for deputy_id in (1, 2)
        ],
        raw_empresas=[
            company(company_id, qsa=partners("José Dias", "José Dias"))
            for company_id in (1, 2)
        ],
        raw_servidores=[
            {"cpf": cpf, "nome": name, "cargo": job_title}
            for cpf, name, job_title in servants
        ],
    )
    assert result == [(cnpj(1), "12345678901", 2, 2, 60)]


def test_captive_suppliers_ignores_cnpj_formatting(run):
    claims = (
        [(1, "00.000.000/0000-01")] * 10
        + [(2, cnpj(1))]
        + [(3, cnpj(2)), (3, "00.000.000/0000-02")] * 5
    )
    claims += [(4, "123.456.789-01")] * 10
    records = [
        expense(seq, 1, deputado_id=deputy_id, cnpjcpffornecedor=tax_id)
        for seq, (deputy_id, tax_id) in enumerate(claims)
    ]
    assert run("captive_suppliers", raw_despesas=records) == [(cnpj(2), 3, 10, 10)]


def test_shared_partner_requires_two_suppliers_of_same_deputy(run):
    records = paid((1, 2, 5), (1, 1, 10), (1, 1, 20), (2, 3, 40))
    assert run(
        "shared_partner_suppliers",
        raw_despesas=records,
        raw_empresas=make_linked_companies(),
    ) == [(1, "Ana", "***456789**", 2, [cnpj(1), cnpj(2)], 35)]


def test_payments_are_flagged_only_during_observed_inactive_period(run):
    statuses = {2: "BAIXADA", 4: "ATIVA"}
    snapshots = [
        company(1, seq=n, fetched_at=month(n), descricao_situacao_cadastral=statuses[n])
        for n in statuses
    ]
    records = [
        expense(n, cnpjcpffornecedor=cnpj(1), datadocumento=f"2024-0{n}-01")
        for n in range(1, 6)
    ]
    result = run(
        "payments_to_inactive_companies", raw_despesas=records, raw_empresas=snapshots
    )
    assert [(row[0], row[-1]) for row in result] == [
        (2, month(2).date()),
        (3, month(2).date()),
    ]


def test_enrichment_coverage_is_share_of_company_spend_matched_to_registry(run):
    records = [
        *paid((1, 1, 30), (1, 2, 90)),
        expense(9, 500, cnpjcpffornecedor="12345678901"),
    ]
    assert run(
        "enrichment_coverage", raw_despesas=records, raw_empresas=[company(1)]
    ) == [(1, 2, 1, 120, 30, 0.25)]


def test_sanctioned_supplier_is_aggregated_and_scored_across_deputies(run):
    tables = {
        "raw_despesas": paid((1, 1, 30), (2, 1, 10), (2, 2, 90)),
        "raw_deputados": [deputy(1), deputy(2)],
        "raw_ceis": [
            {"seq": seq, "sancionado": {"codigoformatado": "00.000.000/0000-01"}}
            for seq in (1, 2)
        ],
    }
    assert [row[:5] for row in run("sanctioned_suppliers_overall", **tables)] == [
        (cnpj(1), "SUP-003", 2, None, 40)
    ]
    assert run("risk_by_supplier") == [
        (cnpj(1), 2, 1, 0, 0, 0, 2, 0, 3, 8),
        (cnpj(2), 1, 1, 0, 0, 0, 0, 0, 1, 2),
    ]


def test_source_health_assigns_one_outcome_per_response(run):
    cases = [
        (None, None),
        (503, make_api_response([{}])),
        (200, "<html>"),
        (200, "[]"),
        (200, make_api_response([{}, {}, {}])),
    ]
    responses = [
        response(n, n, 1, body, http_status=status)
        for n, (status, body) in enumerate(cases)
    ]
    assert run("source_health", api_responses=responses) == [
        ("despesas", FETCHED_AT.date(), 5, 1, 1, 2, 1, 3)
    ]


def test_category_leaders_breaks_ties_by_lowest_id_and_excludes_unknown_deputies(run):
    records = [
        *paid(
            (1, 2, 50), (1, 1, 20), (2, 1, 40), (3, 1, -10), (3, 3, None), (9, 2, 500)
        ),
        expense(20, 500),
    ]
    deputies = [deputy(1, siglapartido="A"), deputy(2, siglapartido="A"), deputy(3)]
    assert run("category_leaders", raw_despesas=records, raw_deputados=deputies) == [
        (2024, None, 3, 100, cnpj(1), None, 50, 0.5, 3, 1)
    ]
