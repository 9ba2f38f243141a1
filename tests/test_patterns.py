"""Test billing pattern detection on small datasets with hand-computed results."""

from decimal import Decimal

from erario.queries import patterns
from tests.support import cnpj, deputy, expense, create_raw_folder, get_sorted_rows


def test_split_invoices_require_same_day_same_supplier_and_each_below_limit(
    spark, tmp_path
):
    def make_invoice(
        deputy_id: int, amount: int, day: str = "2024-03-01", supplier_id: int = 1
    ) -> dict:
        return {
            "amount": amount,
            "deputado_id": deputy_id,
            "datadocumento": day,
            "cnpjcpffornecedor": cnpj(supplier_id),
        }

    invoices = [
        *({"amount": amount} for amount in [50, 150] * 500),
        *[
            make_invoice(2, 200),
            make_invoice(2, 190, "2024-03-01T18:00:00"),
            make_invoice(2, -10),
        ],
        *[make_invoice(3, 200), make_invoice(3, 200, "2024-03-02")],
        *[make_invoice(4, 200), make_invoice(4, 200, supplier_id=2)],
        *[make_invoice(5, 390), make_invoice(5, 10)],
    ]
    data_dir = create_raw_folder(
        tmp_path,
        raw_despesas=[expense(seq, **fields) for seq, fields in enumerate(invoices)],
    )
    result = patterns.split_invoices(spark, data_dir)
    assert get_sorted_rows(
        result, "deputado_id", "qtd_notas", "maior_nota", "total_recebido"
    ) == [(2, 2, 200, 390)]


def test_benford_test_accepts_log_uniform_amounts_and_flags_overrepresented_digit(
    spark, tmp_path
):
    log_uniform = [round(Decimal(10 ** (step / 100 - 1)), 2) for step in range(400)]
    amounts_by_deputy = {
        1: log_uniform,
        2: [*log_uniform, *["0.09", "9.90", "990"] * 20],
        3: [990] * 109 + [0, -990, None],
    }
    claims = [
        (deputy_id, amount)
        for deputy_id, amounts in amounts_by_deputy.items()
        for amount in amounts
    ]
    expenses = [
        expense(seq, amount, deputado_id=deputy_id)
        for seq, (deputy_id, amount) in enumerate(claims)
    ]
    result = patterns.first_digit_test(
        spark, create_raw_folder(tmp_path, raw_despesas=expenses)
    )

    assert get_sorted_rows(result, "deputado_id", "qtd_notas", "departs") == [
        (1, 400, False),
        (2, 460, True),
    ]
    assert get_sorted_rows(result.filter("departs"), "overused_digit") == [(9,)]


def test_peer_outliers_compare_deputies_within_same_state(spark, tmp_path):
    deputies = [
        *(deputy(deputy_id, siglauf="SP") for deputy_id in range(1, 21)),
        deputy(21, siglauf="AC"),
    ]
    deputy_ids = [*range(1, 20), *[20, 21] * 10]
    expenses = [
        expense(seq, 100, deputado_id=deputy_id, tipodespesa="VOOS")
        for seq, deputy_id in enumerate(deputy_ids)
    ]
    result = patterns.peer_spending_outliers(
        spark,
        create_raw_folder(tmp_path, raw_despesas=expenses, raw_deputados=deputies),
    )
    assert get_sorted_rows(result, "deputado_id", "total", "media") == [
        (20, 1000, 100.0)
    ]


def test_peer_outlier_is_detected_in_state_with_ten_deputies(spark, tmp_path):
    amounts = [*range(60, 150, 10), 1_000_000]
    expenses = [
        expense(deputy_id, amount, deputado_id=deputy_id, tipodespesa="VOOS")
        for deputy_id, amount in enumerate(amounts)
    ]
    deputies = [deputy(deputy_id, siglauf="AC") for deputy_id in range(10)]
    result = patterns.peer_spending_outliers(
        spark,
        create_raw_folder(tmp_path, raw_despesas=expenses, raw_deputados=deputies),
    )
    assert get_sorted_rows(result, "deputado_id", "media", "desvio_padrao") == [
        (9, 100.0, 750**0.5)
    ]
