"""Test the six audit rules on small datasets with hand-computed results."""

import json
from decimal import Decimal

from erario.queries import audit
from tests.support import (
    cnpj,
    company,
    deputy,
    expense,
    create_raw_folder,
    get_sorted_rows,
)


def paid(*payments: tuple) -> list[dict]:
    """Build expense records from (deputy ID, supplier ID, amount[, date]) tuples."""
    return [
        expense(
            seq,
            amount,
            deputado_id=deputy_id,
            cnpjcpffornecedor=supplier_id and cnpj(supplier_id),
            datadocumento=(*day, None)[0],
        )
        for seq, (deputy_id, supplier_id, amount, *day) in enumerate(payments)
    ]


def test_concentration_alert_requires_share_strictly_above_threshold(spark, tmp_path):
    expenses = paid(
        *[(1, 1, 40), (1, None, "40.01"), (1, 3, "19.99")],
        *[(2, 1, 50), (2, 2, -50)],
        *[(3, 1, -90), (3, 2, 10)],
        (99, 1, 100),
    )
    data_dir = create_raw_folder(
        tmp_path, raw_despesas=expenses, raw_deputados=map(deputy, (1, 2, 3))
    )
    alerts = audit.alert_supplier_concentration(spark, data_dir)
    assert get_sorted_rows(alerts, "deputado_id", "cnpj_cpf", "percentual") == [
        (1, None, 40.01),
        (3, cnpj(1), 112.5),
    ]
    assert audit.alert_supplier_concentration(spark, data_dir, share=0.1).count() == 4


def test_unknown_deputies_count_in_outlier_baseline_but_do_not_alert(spark, tmp_path):
    expenses = paid(*[(99, 1, 0)] * 98, (99, 1, 100), (1, 1, 100), (1, 1, None))
    alerts = audit.alert_outlier_invoice(
        spark,
        create_raw_folder(tmp_path, raw_despesas=expenses, raw_deputados=[deputy(1)]),
    )
    assert get_sorted_rows(
        alerts, "deputado_id", "valor", "media", "desvio_padrao", "limite"
    ) == [(1, 100, 2.0, 14.07, 44.21)]


def test_recent_supplier_age_in_calendar_and_completed_months(spark, tmp_path):
    expense_dates = ["2024-06-01", "2025-01-01", "?"]
    opening_dates = [
        "2023-06-30",
        "2023-07-01",
        "2024-08-01",
        "2023-06-01",
        "2024-02-30",
    ]
    data_dir = create_raw_folder(
        tmp_path,
        raw_despesas=paid(
            *(
                (1, company_id, 1, day)
                for company_id in range(1, 6)
                for day in expense_dates
            )
        ),
        raw_empresas=[
            company(company_id, data_inicio_atividade=day)
            for company_id, day in enumerate(opening_dates, 1)
        ],
    )
    calendar = audit.alert_recent_supplier(spark, data_dir)
    completed = audit.recent_suppliers_overall(spark, data_dir)
    assert get_sorted_rows(calendar, "cnpj", "meses_diferenca") == [
        (cnpj(2), 11),
        (cnpj(3), -2),
    ]
    assert get_sorted_rows(completed, "cnpj", "meses_diferenca") == [
        (cnpj(1), 11),
        (cnpj(2), 11),
        (cnpj(3), -2),
    ]


def test_capital_mismatch_per_deputy_and_overall(spark, tmp_path):
    capitals = [Decimal(10_000), Decimal(12_600), Decimal(0), None]
    data_dir = create_raw_folder(
        tmp_path,
        raw_despesas=paid(
            *((1, company_id, 12_600) for company_id in range(1, 5)), (2, 2, 126)
        ),
        raw_empresas=[
            company(company_id, capital_social=capital)
            for company_id, capital in enumerate(capitals, 1)
        ],
    )
    columns = "cnpj", "percentual_do_capital"
    assert get_sorted_rows(audit.alert_capital_mismatch(spark, data_dir), *columns) == [
        (cnpj(1), 126.0)
    ]
    assert get_sorted_rows(
        audit.capital_mismatch_overall(spark, data_dir), *columns
    ) == [(cnpj(1), 126.0), (cnpj(2), 101.0)]


def test_one_invoice_can_raise_all_six_alerts(spark, tmp_path, lake):
    def make_sanction(seq: int, sanction_type: str | None) -> dict:
        sanctioned_entity = {"codigoformatado": "00.000.000/0000-01"}
        return {
            "seq": seq,
            "sancionado": sanctioned_entity,
            "tiposancao": {"descricaoresumida": sanction_type},
        }

    invoice = expense(
        1000,
        12_600,
        cnpjcpffornecedor=cnpj(1),
        nomefornecedor="Sol",
        datadocumento="2024-03-01",
    )
    data_dir = create_raw_folder(
        tmp_path,
        raw_despesas=[*paid(*[(2, 2, 0)] * 99), invoice],
        raw_deputados=[deputy(1)],
        raw_empresas=[
            company(
                1, capital_social=Decimal(10_000), data_inicio_atividade="2024-01-31"
            )
        ],
        raw_ceis=[make_sanction(2, "Later"), make_sanction(1, "Suspensão")],
        raw_cnep=[make_sanction(1, None)],
    )
    audit.alerts_all(spark, data_dir, lake.root)

    alerts = lake.table("report/alerts").read()
    assert get_sorted_rows(alerts, "code", "descricao") == [
        ("SPD-001", "Fornecedor concentra 100.0% dos gastos do parlamentar"),
        (
            "SPD-002",
            "Nota fiscal com valor R$12,600.00 acima de 3 desvios padrão (limite: R$3,906.00)",
        ),
        ("SUP-001", "Fornecedor criado 2 meses antes da primeira despesa"),
        ("SUP-002", "Fornecedor recebeu 126.0% do seu capital social"),
        ("SUP-003", "Fornecedor consta no CEIS (empresas inidôneas)"),
        ("SUP-004", "Fornecedor consta no CNEP (empresas punidas)"),
    ]
    assert [detail for _, detail in get_sorted_rows(alerts, "code", "detalhe")] == [
        "Sol (100.0%)",
        "R$12,600.00 - Sol",
        "Sol (2 meses)",
        "Sol (R$12,600.00 / capital R$10,000.00)",
        "Sol - CEIS (Suspensão)",
        "Sol - CNEP ()",
    ]
    details = {
        code: json.loads(text)
        for code, text in get_sorted_rows(alerts, "code", "details")
    }
    assert (
        details["SUP-001"]["data_abertura"],
        details["SPD-002"]["desvio_padrao"],
    ) == ("2024-01-31", 1260)
    assert get_sorted_rows(audit.risk_classification(spark, data_dir)) == [
        (1, 1, 1, 1, 1, 1, 1, 6, 14, "CRÍTICO")
    ]
