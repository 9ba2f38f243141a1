"""End-to-end CLI tests that run commands in the order an operator would. The API responses are synthetic."""

import json
from pathlib import Path

import pytest

from erario import cli
from erario.sources import bronze
from tests.support import (
    cnpj,
    deputy,
    make_api_response,
    expense,
    create_raw_folder,
    response,
    get_sorted_rows,
)


@pytest.fixture
def erario(spark, tmp_path, lake, capsys):
    """Provide a function that runs a CLI command on a small dataset and returns its stdout."""
    deputies = [{"id": 1, "nome": "Ana Lima"}, {"id": 2, "nome": "Ana Paz"}]
    invoice = {
        "codDocumento": 1,
        "cnpjCpfFornecedor": cnpj(1),
        "nomeFornecedor": "Sol",
        "valorLiquido": 126,
    }
    company = {
        "cnpj": cnpj(1),
        "capital_social": 100,
        "qsa": [{"nome_socio": "Rui Dias"}],
    }
    amendments = [{"nomeAutor": "ANA LIMA", "valorPago": "1.000,50"}]
    data_dir = create_raw_folder(
        tmp_path / "raw",
        api_responses=[
            response(1, 1, 1, make_api_response(deputies), connector="deputados"),
            response(2, 2, 1, make_api_response([invoice])),
            response(3, 3, 1, json.dumps(company), connector="empresas", termo=cnpj(1)),
            response(4, 4, 1, json.dumps(amendments), connector="emendas"),
        ],
        raw_despesas=[
            expense(1, 10, deputado_id=5, ano=2023),
            expense(2, 20, deputado_id=5, ano=2024),
        ],
        raw_deputados=[
            deputy(5, siglauf="RJ"),
            deputy(6, siglauf="SP"),
            deputy(6, seq=7, idlegislatura=57),
        ],
        raw_servidores=[{"cpf": "12345678901", "cargo": "Analista"}],
        raw_contratos=[
            {
                "seq": 1,
                "codigoorgao": "26000",
                "objeto": "Limpeza",
                "dataassinatura": "2024-05-01",
            }
        ],
    )

    def run_cli(*args: str) -> str:
        cli.main(["--data", data_dir, "--lake", lake.root, *args])
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_api_responses_to_deputy_report(erario, lake):
    with pytest.raises(SystemExit, match="no finished layers"):
        erario("investigate", "--from", "lake", "lima")
    for source in ("deputies", "expenses", "amendments"):
        erario("ingest", source)
    erario("transform", "silver")
    assert "enriched" in erario("ingest", "suppliers")
    erario("transform", "silver")
    erario("transform", "gold")

    report_output = erario("investigate", "--from", "lake", "lima", "ana")

    for expected in (
        "ambiguous",
        "Ana Paz",
        "Rui Dias",
        "1000.50",
        "Fornecedor recebeu 126.0% do seu capital social",
    ):
        assert expected in report_output
    assert get_sorted_rows(
        lake.table("inquiry/risk").read(), "deputado_id", "classificacao"
    ) == [(1, "MÉDIO")]

    star_join = "fact_despesas_ceap JOIN dim_parlamentar USING (parlamentar_key) JOIN dim_fornecedor USING (fornecedor_key)"
    sql_output = erario(
        "sql",
        f"SELECT concat_ws(' ', nome_parlamentar, nome_fornecedor, valor_liquido) FROM {star_join}",
    )
    assert "Ana Lima Sol 126.00" in sql_output


def test_ingests_only_requested_deputies(erario, spark, lake):
    erario("ingest", "expenses", "2")
    assert bronze.read_folder(spark, lake.bronze).isEmpty()
    erario("ingest", "expenses", "2", "1")
    assert get_sorted_rows(bronze.read_folder(spark, lake.bronze), "connector") == [
        ("despesas",)
    ]


def test_investigate_filters_by_year(erario, lake, caplog):
    erario("investigate", "--year", "2023")
    assert get_sorted_rows(
        lake.table("inquiry/summary").read(), "deputado_id", "total_gasto"
    ) == [(5, 10), (6, None)]
    assert not lake.table("report/summary").exists()
    assert "holds no silver partners" in caplog.text


def test_compact_preserves_rows_and_lists_superseded_folders(
    erario, spark, tmp_path, lake
):
    erario("query", "upsert_expenses")
    erario("--output", str(tmp_path / "out"), "compact")
    assert get_sorted_rows(
        lake.table("silver/ceap_despesas").read(), "valor_liquido"
    ) == [(10,), (20,)]
    folders = get_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "superseded")), "folder"
    )
    assert [Path(folder).is_dir() for (folder,) in folders] == [True, True]


def test_legislature_filter_includes_deputies_first_listed_in_another(erario, lake):
    erario("investigate", "--legislature", "57", "ana")
    assert get_sorted_rows(lake.table("inquiry/summary").read(), "deputado_id") == [
        (6,)
    ]


def test_sorts_most_severe_alerts_first_within_each_rule(spark):
    expected = [
        ("SPD-002", 900.0),
        ("SPD-002", 5.0),
        ("SPD-002", None),
        ("SUP-001", -2.0),
        ("SUP-001", 11.0),
    ]
    alerts_df = spark.createDataFrame(expected[::-1], "code string, measure double")
    alerts_df = alerts_df.selectExpr(
        "*",
        "1 AS deputado_id",
        "'' AS cnpj_cpf",
        "'' AS fornecedor",
        "1 AS cod_documento",
    )
    assert [row[:2] for row in cli._sort_for_display(alerts_df).collect()] == expected


def test_lists_current_and_published_folders(erario, tmp_path, lake):
    for _ in range(2):
        erario("query", "gold_fact_expenses")
    output = erario("tables")
    assert (
        f"{lake.root}/gold/fact_despesas_ceap/00000002-full-write" in output
        and "00000001" not in output
    )
    assert "30.00" in erario("publish", str(tmp_path / "public"), "--format", "orc")
    assert f"{tmp_path}/public/gold/dim_fornecedor" in erario(
        "tables", "--published", str(tmp_path / "public")
    )


def test_check_commands_print_matching_records(erario):
    assert "Analista" in erario("check-servant", "123.456.789-01")
    assert "Limpeza" in erario("check-contracts", "26000")
    assert "Limpeza" not in erario("check-contracts", "26000", "--since", "2024-05-02")


def test_query_accepts_parameters_and_writes_output(erario, spark, tmp_path):
    erario(
        "--output",
        str(tmp_path / "out"),
        "query",
        "filter_deputies",
        "--legislature",
        "none",
        "--state",
        "RJ",
    )
    assert get_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "filter_deputies")), "deputado_id"
    ) == [(5,)]


def test_transform_requires_lake_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["transform", "gold"])
    assert "name it with --lake" in capsys.readouterr().err
