"""Test the output tables and rerun behavior of the silver and gold jobs."""

import json
from datetime import datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from erario.plans import gold, incremental, investigation, silver
from erario.queries import catalog, layers
from erario.sources.raw import RawTables
from tests.support import (
    assert_tables_equal,
    company,
    deputy,
    make_api_response,
    expense,
    create_raw_folder,
    recorded_plans,
    get_sorted_rows,
    run_duckdb_query,
    stop_at,
)


def read_rows_in_file_order(table, *columns: str) -> list[tuple]:
    """Return the given columns in stored row order, reading the table's files in path order."""
    parts = [
        pq.read_table(urlparse(path).path, columns=list(columns))
        for path in sorted(table.read().inputFiles())
    ]
    return [tuple(row.values()) for part in parts for row in part.to_pylist()]


def nulls_last(row: tuple) -> list:
    return [(value is None, value) for value in row]


@pytest.mark.usefixtures("as_if_large")
def test_layers_are_written_sorted_with_keys_independent_of_partitioning(
    spark, odd_dir, lake
):
    investigation.build_silver_from_records(lake, RawTables(spark, odd_dir))
    gold.build_from_silver(lake)
    assert_tables_equal(
        gold.reconcile(lake), run_duckdb_query("transform_gold", odd_dir)
    )
    assert_tables_equal(
        gold.read_fact(lake), run_duckdb_query("gold_fact_expenses", odd_dir)
    )

    sort_keys = {
        "silver/ceap_despesas": ("ano_referencia", "mes_referencia"),
        "silver/deputados": ("nome_parlamentar", "deputado_id"),
        "silver/cnpj_empresas": ("nome_fantasia",),
        "gold/fact_despesas_ceap": ("ano_referencia", "mes_referencia", "despesa_key"),
    }
    for name, columns in sort_keys.items():
        rows = read_rows_in_file_order(lake.table(name), *columns)
        assert rows == sorted(rows, key=nulls_last), name
    payments = [
        (year, paid and -paid)
        for year, paid in read_rows_in_file_order(
            lake.table("silver/emendas"), "ano", "valor_pago"
        )
    ]
    assert payments == sorted(payments, key=nulls_last)


def test_queries_read_stored_silver_tables_instead_of_raw_records(
    spark, odd_dir, tmp_path, lake
):
    investigation.build_silver_from_records(lake, RawTables(spark, odd_dir))
    empty_raw_dir = create_raw_folder(tmp_path)
    for name in (
        "transform_gold",
        "report_partners",
        "duplicate_invoices",
        "filter_expenses",
        "amendment_execution",
    ):
        assert_tables_equal(
            catalog.discover_queries()[name](spark, empty_raw_dir, lake.root),
            run_duckdb_query(name, odd_dir),
        )


def test_empty_sources_are_skipped_and_rerun_overwrites_other_tables(
    spark, tmp_path, lake, caplog
):
    contents = {
        "deputados": make_api_response([{"id": 1}, {"id": 1}]),
        "empresas": json.dumps({"cnpj": "1"}),
        "emendas": "[]",
    }
    archive = [
        {"file_path": name, "connector": name, "content": content}
        for name, content in contents.items()
    ]
    data_dir = create_raw_folder(tmp_path, bronze_files=archive)
    for _ in range(2):
        assert get_sorted_rows(layers.transform_silver(spark, data_dir, lake.root)) == [
            ("ceap_despesas", "skipped", 0, 0),
            ("cnpj_empresas", "written", 1, 1),
            ("cnpj_socios", "skipped", 0, 0),
            ("deputados", "written", 2, 1),
            ("emendas", "skipped", 0, 0),
        ]

    assert [table.name for table in silver.TABLES if table.exists(lake)] == [
        "deputados",
        "cnpj_empresas",
    ]
    assert silver.DEPUTIES.read(lake).count() == 1
    assert "no records for silver/emendas" in caplog.text


def test_empty_source_overwrites_existing_table(spark, tmp_path, lake):
    layers.silver_companies(
        spark,
        create_raw_folder(tmp_path / "some", raw_empresas=[company(1)]),
        lake.root,
    )
    layers.silver_companies(spark, create_raw_folder(tmp_path / "none"), lake.root)
    assert silver.COMPANIES.read(lake).isEmpty()


def test_dashboard_queries_read_stored_star_schema(spark, odd_dir, tmp_path, lake):
    layers.transform_gold(spark, odd_dir, lake.root)
    empty_dir_by_query = dict.fromkeys(
        ["spend_by_deputy_name", "category_leaders"], create_raw_folder(tmp_path)
    )
    for name, data_dir in {**empty_dir_by_query, "spend_rollup": odd_dir}.items():
        result_df = catalog.discover_queries()[name](spark, data_dir, lake.root)
        assert any(gold.FACT_NAME in path for path in result_df.inputFiles())
        assert_tables_equal(result_df, run_duckdb_query(name, odd_dir))


def test_partners_table_is_not_written_without_partners(spark, tmp_path, lake):
    data_dir = create_raw_folder(
        tmp_path, raw_empresas=[company(1, qsa=None), company(2, qsa=[])]
    )
    assert layers.silver_partners(spark, data_dir, lake.root).isEmpty()
    assert not silver.PARTNERS.exists(lake)


def test_upsert_applies_corrections_exactly_once_after_interruption(
    spark, tmp_path, lake
):
    def create_raw_expenses(name: str, *rows: dict):
        return RawTables(
            spark, create_raw_folder(tmp_path / name, raw_despesas=rows)
        ).expenses()

    def read_stored_expenses() -> list:
        return get_sorted_rows(
            silver.EXPENSES.read(lake), "cod_documento", "valor_liquido"
        )

    silver.EXPENSES.write(
        lake,
        create_raw_expenses(
            "first", expense(1, 10), expense(5, 20), expense(6, 30, coddocumento=None)
        ),
    )
    updates_df = create_raw_expenses(
        "next",
        expense(7, 11, coddocumento=1),
        expense(2, 21, coddocumento=5),
        expense(8, 40),
    )

    with stop_at("ceap_despesas"):
        incremental.upsert_expenses(lake, updates_df)
    assert read_stored_expenses() == [(1, 10), (5, 20), (None, 30)]

    actions = get_sorted_rows(
        incremental.upsert_expenses(lake, updates_df), "cod_documento", "merge_action"
    )
    assert actions == [(1, "updated"), (5, "kept"), (8, "inserted"), (None, "kept")]
    assert (
        get_sorted_rows(incremental.upsert_expenses(lake, updates_df), "merge_action")
        == [("kept",)] * 4
    )
    assert read_stored_expenses() == [(1, 11), (5, 20), (8, 40), (None, 30)]


def test_incremental_load_preserves_surrogate_keys_and_is_idempotent(
    spark, tmp_path, lake
):
    def run_load(name: str, load_number: int, expenses: list, deputies: list) -> None:
        raw = RawTables(
            spark,
            create_raw_folder(
                tmp_path / name, raw_despesas=expenses, raw_deputados=deputies
            ),
        )
        cleaned_dfs = silver.EXPENSES.clean(raw.expenses()), silver.DEPUTIES.clean(
            raw.deputies()
        )
        incremental.load_star_increment(lake, load_number, *cleaned_dfs)

    run_load(
        "first",
        1,
        [expense(1, cnpjcpffornecedor="z", nomefornecedor="Zé")],
        [deputy(1, "Zilá")],
    )
    late_arrival_fields = {"ano": 2019, "fetched_at": datetime(2025, 6, 1)}
    expenses = [
        expense(
            2, cnpjcpffornecedor="z", nomefornecedor="Renamed", **late_arrival_fields
        ),
        expense(3, cnpjcpffornecedor=None, deputado_id=2, **late_arrival_fields),
        expense(
            4,
            cnpjcpffornecedor="only on a repeat",
            coddocumento=1,
            **late_arrival_fields
        ),
    ]
    with stop_at(gold.FACT_NAME):
        run_load("stopped", 2, expenses, [deputy(2, "Ana")])
    run_load("restarted", 2, expenses, [deputy(2, "Ana")])
    run_load("repeated", 2, expenses, [deputy(2, "Ana")])
    run_load("renumbered", 3, expenses, [deputy(2, "Ana")])

    assert get_sorted_rows(
        incremental.read_dimension_with_first_load(lake, gold.DIM_SUPPLIER)
    ) == [(1, "z", "Zé", 1), (2, None, None, 2)]
    keys = get_sorted_rows(
        gold.read_fact(lake),
        "cod_documento",
        "despesa_key",
        "fornecedor_key",
        "parlamentar_key",
    )
    assert keys == [(1, 1, 1, 1), (2, 2, 1, 1), (3, 3, 2, 2)]


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_shuffles_full_rows_once_and_keeps_first_version_across_months(
    spark, tmp_path, lake
):
    records = [
        expense(1, mes=9),
        expense(1, mes=9),
        expense(2, coddocumento=1),
        expense(3, ano=None, mes=None),
    ]
    records += [
        expense(4, coddocumento=None),
        expense(5, coddocumento=None, ano=2020),
        expense(4, coddocumento=6),
    ]
    with recorded_plans() as plans:
        stored_df = silver.EXPENSES.write(
            lake,
            RawTables(
                spark, create_raw_folder(tmp_path, raw_despesas=records)
            ).expenses(),
        )
    assert get_sorted_rows(stored_df, "seq", "cod_documento") == [
        (1, 1),
        (3, 3),
        (4, 6),
        (4, None),
    ]
    [plan] = plans
    assert plan.count("Exchange") == 2
    assert (
        "urldocumento"
        not in plan[plan.index("Exchange hashpartitioning(cod_documento") :]
    )


def test_stored_and_published_tables_use_zstd_compression(spark, tmp_path, lake):
    layers.publish_tables(
        spark, create_raw_folder(tmp_path / "raw", raw_despesas=[expense(1)]), lake.root
    )
    parts = [
        pq.read_metadata(path) for path in (tmp_path / "lake").rglob("part-*.parquet")
    ]
    assert {
        part.row_group(0).column(0).compression for part in parts if part.num_rows
    } == {"ZSTD"}
