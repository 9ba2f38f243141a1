"""Test supplier entity resolution on id and name variants with known ground truth. The misspellings are synthetic."""

import re
from random import Random

import pyarrow.parquet as pq

from erario.queries import networks
from tests.support import (
    company,
    expense,
    create_raw_folder,
    get_sorted_rows,
    run_duckdb_query,
)

HOTEL = "00123456000190"
NORTH = "55555555000155"
SOUTH = "77777777000177"
PERSON = "01234567890"
REGISTRY = [
    company(
        1,
        cnpj=HOTEL,
        razao_social="HOTEL SÃO JOÃO DA SERRA LTDA",
        nome_fantasia="HOTEL SÃO JOÃO",
    ),
    company(2, cnpj=NORTH, razao_social="POSTO CENTRAL LTDA"),
    company(3, cnpj=SOUTH, razao_social="POSTO CENTRAL ME"),
]
# Maps each raw (id, name) pair to its expected (supplier id, match method).
RESOLUTION_CASES = {
    (HOTEL, "Any Name"): (HOTEL, "id"),
    ("00.123.456/0001-90 ", None): (HOTEL, "repaired_id"),
    ("123456000190", None): (HOTEL, "repaired_id"),
    ("00123456000198", "Hotel Sao Joao"): (HOTEL, "similar_id"),
    (None, "hotel são joão da serra "): (HOTEL, "name"),
    ("00000000000000", "HOTEL SAO JOAO DA SERA"): (HOTEL, "similar_name"),
    ("1234567890", "Maria Lima"): (PERSON, "repaired_id"),
    (None, "MARIA LIMA"): (PERSON, "name"),
    (NORTH, "Posto Central"): (NORTH, "id"),
    (SOUTH, "Posto Central"): (SOUTH, "id"),
    (None, "Posto Central"): ("nome:POSTO CENTRAL", "name_only"),
    (None, None): (None, "none"),
}


def written(seq: int, variant: tuple, amount: int = 10) -> dict:
    return expense(seq, amount, cnpjcpffornecedor=variant[0], nomefornecedor=variant[1])


def test_resolves_variants_without_merging_same_name_suppliers(spark, tmp_path):
    expenses = [written(seq, variant) for seq, variant in enumerate(RESOLUTION_CASES)]
    data_dir = create_raw_folder(tmp_path, raw_despesas=expenses, raw_empresas=REGISTRY)
    resolved_df = networks.resolve_supplier_identity(spark, data_dir)
    rows = get_sorted_rows(
        resolved_df, "cnpj_cpf", "fornecedor", "supplier_id", "matched_by"
    )
    assert {row[:2]: row[2:] for row in rows} == RESOLUTION_CASES


def test_cnpj_truncated_to_cpf_length_resolves_to_company_with_same_name(
    spark, tmp_path
):
    variants = [
        ("00012345000191", "Gráfica Aurora"),
        ("12345000191", "GRAFICA AURORA"),
        ("12345000191", "Rui Dias"),
    ]
    data_dir = create_raw_folder(
        tmp_path,
        raw_despesas=[written(seq, variant) for seq, variant in enumerate(variants)],
    )
    assert get_sorted_rows(
        networks.resolve_supplier_identity(spark, data_dir),
        "fornecedor",
        "supplier_id",
        "matched_by",
    ) == [
        ("GRAFICA AURORA", "00012345000191", "repaired_id"),
        ("Gráfica Aurora", "00012345000191", "id"),
        ("Rui Dias", "12345000191", "id"),
    ]


def test_name_prefix_match_applies_only_without_exact_match(spark, tmp_path):
    known_suppliers = [
        (PERSON, "Ana Lima Reis"),
        (HOTEL, "Posto Sol"),
        (NORTH, "Posto Sol Norte"),
    ]
    known_suppliers += [(NORTH, "Auto Mar Norte"), (SOUTH, "Auto Mar Sul")]
    variants = [
        *known_suppliers,
        (None, "Ana Lima"),
        (None, "Auto Mar"),
        (None, "Posto Sol"),
    ]
    data_dir = create_raw_folder(
        tmp_path,
        raw_despesas=[written(seq, variant) for seq, variant in enumerate(variants)],
    )
    resolved_df = networks.resolve_supplier_identity(spark, data_dir).filter(
        "cnpj_cpf IS NULL"
    )
    assert get_sorted_rows(resolved_df, "fornecedor", "supplier_id", "matched_by") == [
        ("Ana Lima", PERSON, "short_name"),
        ("Auto Mar", "nome:AUTO MAR", "name_only"),
        ("Posto Sol", HOTEL, "name"),
    ]


def test_fuzzy_match_tolerates_typo_at_end_of_very_long_name(spark, tmp_path):
    name = "Casa do Sol " * 5_000
    expenses = [written(1, (HOTEL, name + "Norte")), written(2, (None, name + "Nort"))]
    resolved_df = networks.resolve_supplier_identity(
        spark, create_raw_folder(tmp_path, raw_despesas=expenses)
    )
    assert get_sorted_rows(resolved_df, "supplier_id", "matched_by") == [
        (HOTEL, "id"),
        (HOTEL, "similar_name"),
    ]


def test_masked_ids_are_recovered_from_names(spark, sample_tables, tmp_path):
    expenses, companies = (
        pq.read_table(sample_tables / "sf0.01" / f"{name}.parquet").to_pylist()
        for name in ("raw_despesas", "raw_empresas")
    )
    rows_with_name = [row for row in expenses if row["nomefornecedor"]]
    rows_with_cnpj = [
        row
        for row in rows_with_name
        if re.fullmatch(r"\d{14}", row["cnpjcpffornecedor"] or "")
    ]
    original_ids = {}
    for mask_length, row in enumerate(Random(0).sample(rows_with_cnpj, 1000), 1):
        # A string of dashes is not a valid id, but its length identifies the invoice in the result.
        original_ids["-" * mask_length], row["cnpjcpffornecedor"] = (
            row["cnpjcpffornecedor"],
            "-" * mask_length,
        )
    data_dir = create_raw_folder(
        tmp_path, raw_despesas=expenses, raw_empresas=companies
    )

    resolved = get_sorted_rows(
        networks.resolve_supplier_identity(spark, data_dir),
        "cnpj_cpf",
        "supplier_id",
        "matched_by",
    )
    results = [
        (supplier_id == original_ids[mask], method)
        for mask, supplier_id, method in resolved
        if mask in original_ids
    ]
    matches = [is_correct for is_correct, method in results if method != "name_only"]
    assert sum(matches) >= 0.99 * len(matches) >= 0.95 * len(results) > 0


def test_every_invoice_belongs_to_exactly_one_variant(spark, odd_dir):
    columns = "cnpj_cpf", "fornecedor", "qtd_notas", "total_recebido"
    resolved_df = networks.resolve_supplier_identity(spark, odd_dir)
    assert get_sorted_rows(resolved_df, *columns) == get_sorted_rows(
        run_duckdb_query("supplier_totals", odd_dir), *columns
    )


def test_concentration_rule_flags_supplier_split_across_variants(spark, tmp_path):
    expenses = [written(seq, variant) for seq, variant in enumerate(RESOLUTION_CASES)]
    data_dir = create_raw_folder(tmp_path, raw_despesas=expenses, raw_empresas=REGISTRY)
    assert run_duckdb_query("dominant_suppliers", data_dir).num_rows == 0
    assert get_sorted_rows(
        networks.resolved_supplier_concentration(spark, data_dir)
    ) == [(1, HOTEL, 60, 120, 50.0)]
