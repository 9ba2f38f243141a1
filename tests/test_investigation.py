"""End-to-end investigation tests: output tables, restarts, missing sources and reuse of stored layers."""

import json
from collections import defaultdict
from datetime import datetime
from decimal import Decimal, InvalidOperation
from pathlib import Path

import pyarrow.parquet as pq

from erario.plans import gold, investigation, silver
from erario.queries import audit
from erario.sources.lake import Lake
from erario.sources.raw import RawTables
from tests.support import (
    FETCHED_AT,
    RAW_SCHEMAS,
    append_parquet_file,
    assert_tables_equal,
    cnpj,
    company,
    deputy,
    expense,
    create_raw_folder,
    get_sorted_rows,
    run_duckdb_query,
    stop_at,
)

SECTIONS = {
    "summary": "report_summary",
    "top_suppliers": "report_top_suppliers",
    "partners": "report_partners",
    "amendments": "report_amendments",
    "risk": "risk_classification",
}


def test_restart_skips_completed_tables_and_later_queries_reuse_them(
    spark, odd_dir, tmp_path, lake
):
    with stop_at("report/alerts"):
        audit.investigate_all(spark, odd_dir, lake.root, run_id="monday")
    result_df = audit.investigate_all(spark, odd_dir, lake.root, run_id="monday")

    assert_tables_equal(result_df, run_duckdb_query("investigate_all", odd_dir))
    assert_tables_equal(
        gold.read_fact(lake), run_duckdb_query("gold_fact_expenses", odd_dir)
    )
    for section, query_name in SECTIONS.items():
        assert_tables_equal(
            lake.table(f"report/{section}").read(),
            run_duckdb_query(query_name, odd_dir),
        )
    messages = run_duckdb_query("alert_messages", odd_dir)
    assert_tables_equal(
        lake.table("report/alerts").read().select(messages.column_names), messages
    )

    for table in ("watchlist", "raw_ceis", "raw_cnep"):
        append_parquet_file(
            tmp_path / "lists",
            table,
            pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist(),
        )
    watchlist_result_df = audit.investigate_watchlist(
        spark, str(tmp_path / "lists"), lake.root
    )
    assert_tables_equal(
        watchlist_result_df, run_duckdb_query("investigate_watchlist", odd_dir)
    )
    assert {write_dir.name for write_dir in Path(lake.root).glob("*/*/*")} == {
        "00000001-full-monday"
    }


def test_missing_companies_and_amendments_skip_dependent_rules_and_sections(
    spark, tmp_path, lake
):
    append_parquet_file(
        tmp_path, "raw_despesas", [expense(1, cnpjcpffornecedor=cnpj(1))]
    )
    append_parquet_file(tmp_path, "raw_deputados", [deputy(1), deputy(2)])
    append_parquet_file(tmp_path, "raw_ceis", [])
    append_parquet_file(tmp_path, "raw_cnep", [])
    result_df = audit.investigate_all(spark, str(tmp_path), lake.root)

    assert get_sorted_rows(result_df, "deputado_id", "alertas", "classificacao") == [
        (1, 1, "BAIXO"),
        (2, 0, None),
    ]
    assert {path.name for path in Path(lake.root, "report").iterdir()} == {
        "summary",
        "top_suppliers",
        "alerts",
        "risk",
    }
    assert get_sorted_rows(audit.alerts_all(spark, str(tmp_path)), "code") == [
        ("SPD-001",)
    ]


def test_reused_lake_matches_fresh_lake(spark, tmp_path, lake):
    base_tables = {
        "raw_despesas": [expense(1, cnpjcpffornecedor=cnpj(1))],
        "raw_deputados": [deputy(1)],
    }
    registry = [company(1, capital_social=Decimal(1), qsa=[{"nome_socio": "Rui"}])]
    amendments = [{"seq": 1, "nomeautor": "ANA", "valorpago": "1,00"}]
    full_dir = create_raw_folder(
        tmp_path / "full", raw_empresas=registry, raw_emendas=amendments, **base_tables
    )
    assert get_sorted_rows(
        audit.investigate_all(spark, full_dir, lake.root, "monday"), "alertas"
    ) == [(2,)]

    def run_and_snapshot(target_lake: Lake) -> tuple:
        result_df = audit.investigate_all(
            spark,
            create_raw_folder(tmp_path / "bare", **base_tables),
            target_lake.root,
            "tuesday",
        )
        tables = target_lake.tables("silver") | target_lake.tables("report")
        return get_sorted_rows(result_df), {
            name: get_sorted_rows(table.read())
            for name, table in tables.items()
            if table.exists()
        }

    assert run_and_snapshot(lake) == run_and_snapshot(
        Lake(spark, str(tmp_path / "fresh"))
    )


def test_single_deputy_export_matches_filtered_full_export_and_includes_alert_messages(
    spark, odd_dir, lake
):
    full_export_df = audit.export_reports(spark, odd_dir, lake.root)
    deputy_id = full_export_df.filter("code = 'SPD-002'").first().deputado_id
    deputy_export_df = audit.export_reports(spark, odd_dir, lake.root, deputy_id)
    assert_tables_equal(
        deputy_export_df, full_export_df.filter(f"deputado_id = {deputy_id}")
    )

    lines = pq.read_table(
        lake.table(f"exports/report_{deputy_id}").folders()[0]
    ).to_pylist()
    assert [line["linha"] for line in lines] == list(range(1, len(lines) + 1))
    assert (
        lines[0]["resumo"]["total_despesas"] > 0 and lines[-1]["alertas"]["descricao"]
    )
    assert len(list(Path(lake.root).glob("gold/*/*"))) == 4


def test_alert_changes_match_diff_of_two_full_runs_after_interruption(
    spark, odd_dir, tmp_path, lake
):
    def read_rows_before_cutoff(table: str) -> list[dict]:
        rows = pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist()
        return [
            row
            for row in rows
            if row.get("fetched_at", FETCHED_AT) < datetime(2025, 1, 1)
        ]

    def compute_alerts_and_risks(data_dir: str) -> tuple[dict, dict]:
        alerts = get_sorted_rows(
            run_duckdb_query("alerts_all", data_dir).drop_columns("score")
        )
        risks = get_sorted_rows(
            run_duckdb_query("risk_classification", data_dir),
            "deputado_id",
            "score_total",
            "classificacao",
        )
        alerts_by_key = {
            (*row[:3], row[1] in ("SUP-001", "SUP-002") and row[3], row[4]): row
            for row in alerts
        }
        return alerts_by_key, defaultdict(
            lambda: (0, None), {row[0]: row[1:] for row in risks}
        )

    alerts_before, risk_before = compute_alerts_and_risks(
        create_raw_folder(
            tmp_path, **{table: read_rows_before_cutoff(table) for table in RAW_SCHEMAS}
        )
    )
    alerts_after, risk_after = compute_alerts_and_risks(odd_dir)
    expected = [
        (*row[:5], change, row[5], *risk_before[row[0]], *risk_after[row[0]])
        for change, left, right in [
            ("new", alerts_after, alerts_before),
            ("withdrawn", alerts_before, alerts_after),
        ]
        for row in map(left.get, left.keys() - right.keys())
    ]
    with stop_at("runs/changes"):
        audit.alert_changes(spark, odd_dir, lake.root)
    assert sorted(
        get_sorted_rows(audit.alert_changes(spark, odd_dir, lake.root)), key=repr
    ) == sorted(expected, key=repr)
    assert {row[5] for row in expected} == {"new", "withdrawn"}
    assert len(list(Path(lake.root).glob("runs/before-*/*"))) == 1


def to_raw_row(record: dict, seq: int) -> dict:
    """Convert a JSON record to a raw table row."""
    row = {key.lower(): value for key, value in record.items()}
    for name in row.keys() & {
        "valordocumento",
        "valorliquido",
        "valorglosa",
        "capital_social",
    }:
        try:
            row[name] = Decimal(str(row[name]))
        except InvalidOperation:
            row[name] = None
    return {**row, "seq": seq, "fetched_at": FETCHED_AT}


def parse_valid_document(response: dict, key: str) -> dict | None:
    try:
        document = (
            json.loads(response["body"]) if response["http_status"] == 200 else None
        )
    except (TypeError, ValueError):
        return None
    has_key = isinstance(document, dict) and key in document
    return (
        document
        if has_key and (key != "dados" or isinstance(document[key], list))
        else None
    )


def test_api_responses_and_raw_records_produce_same_results(
    spark, sample_tables, tmp_path, lake
):
    data_dir = sample_tables / "sf0.01"
    responses = (
        pq.read_table(data_dir / "api_responses.parquet")
        .sort_by("response_id")
        .to_pylist()
    )
    requests = defaultdict(list)
    for response in responses:
        requests[response["connector"], response["request_id"]].append(response)

    def get_landed_records(connector: str, query_name: str) -> list[dict]:
        landed = [
            row
            for row in run_duckdb_query(query_name, data_dir).to_pylist()
            if row["landed"]
        ]
        landed.sort(
            key=lambda row: (
                requests[connector, row["request_id"]][0]["fetched_at"],
                row["request_id"],
            )
        )
        records = []
        for row in landed:
            valid_responses = [
                attempt
                for attempt in requests[connector, row["request_id"]]
                if parse_valid_document(attempt, "dados")
            ]
            for page in range(1, row["pages"] + 1):
                page_response = next(
                    response
                    for response in valid_responses
                    if response["pagina"] == page
                )
                entries = json.loads(page_response["body"])["dados"]
                records += [
                    {**entry, "deputado_id": page_response["deputado_id"]}
                    for entry in entries
                ]
        return [to_raw_row(record, seq) for seq, record in enumerate(records)]

    companies = [
        parse_valid_document(response, "cnpj")
        for response in responses
        if response["connector"] == "empresas"
    ]
    records_dir = create_raw_folder(
        tmp_path,
        raw_despesas=get_landed_records("despesas", "ingest_expenses"),
        raw_deputados=get_landed_records("deputados", "ingest_deputies"),
        raw_empresas=[
            to_raw_row(record, seq) for seq, record in enumerate(companies) if record
        ],
        **{
            name: pq.read_table(data_dir / f"{name}.parquet").to_pylist()
            for name in ("raw_ceis", "raw_cnep")
        },
    )

    result_df = audit.investigate_responses(spark, str(data_dir), lake.root)

    assert_tables_equal(result_df, run_duckdb_query("investigate_all", records_dir))
    assert_tables_equal(
        silver.EXPENSES.read(lake).drop("seq"),
        run_duckdb_query("silver_expenses", records_dir),
    )
    assert result_df.filter("alertas > 0").count() > 0


def test_sanctions_are_filtered_to_suppliers_with_expenses(spark, tmp_path, lake):
    data_dir = create_raw_folder(
        tmp_path, raw_despesas=[expense(1, cnpjcpffornecedor=cnpj(1))]
    )
    investigation.ensure_layers(lake, RawTables(spark, data_dir))
    sanctions_df = spark.createDataFrame(
        [(cnpj(1), 1), (cnpj(1), 2), (cnpj(2), 3)], "cnpj_cpf string, seq long"
    )
    for load_evidence in (investigation.stored_evidence, investigation.star_evidence):
        assert get_sorted_rows(load_evidence(lake, sanctions_df).sanctions, "seq") == [
            (1,),
            (2,),
        ]
