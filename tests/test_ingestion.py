"""Test landing API responses as bronze files and reading them back, using synthetic valid and malformed responses."""

import json
import logging
import shutil
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from erario.plans import ingest
from erario.queries import catalog, ingestion, layers
from erario.sources import bronze, connectors
from tests.support import (
    FETCHED_AT,
    append_parquet_file,
    assert_tables_equal,
    cnpj,
    make_api_response,
    expense,
    create_raw_folder,
    response,
    get_sorted_rows,
    run_duckdb_query,
)


def landed(lake) -> list[str]:
    return [
        content
        for _, content in get_sorted_rows(
            bronze.read_folder(lake.spark, lake.bronze), "file_path", "content"
        )
    ]


def read_json_files(folder: str | Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(folder).rglob("*.json")}


def test_merges_pages_of_complete_request_and_skips_failed_request(
    spark, tmp_path, lake
):
    responses = [
        response(
            1,
            1,
            1,
            make_api_response([{"n": 1, "novo": {"ç": [1.5]}}, {}], last_page=3),
            deputado_id=7,
        ),
        response(2, 1, 3, make_api_response([{"n": 3}]), deputado_id=7),
        response(3, 1, 2, make_api_response([]), deputado_id=7),
        response(4, 1, 3, make_api_response([{"n": "answered twice"}]), deputado_id=7),
        response(5, 1, 4, make_api_response([{"n": "not announced"}]), deputado_id=7),
        response(6, 2, 1, make_api_response([{"n": "incomplete"}], last_page=2)),
        response(7, 2, 2, None, http_status=None),
        response(8, 2, 2, make_api_response([{"n": "no retries"}])),
    ]
    status_df = ingestion.ingest_expenses(
        spark, create_raw_folder(tmp_path, api_responses=responses), lake.root
    )

    assert get_sorted_rows(status_df) == [(1, 7, True, 3, 3), (2, 1, False, 2, 0)]
    records = [
        {**record, "deputado_id": 7}
        for record in ({"n": 1, "novo": {"ç": [1.5]}}, {}, {"n": 3})
    ]
    assert [json.loads(content) for content in landed(lake)] == [
        {"dados": records, "links": []}
    ]
    assert {path.parent for path in read_json_files(lake.bronze)} == {
        Path(lake.bronze, "despesas", "date=2024-06-01")
    }


def test_listing_allows_three_attempts_only_after_first_page(spark, tmp_path, lake):
    page1 = make_api_response([{"id": 1}], last_page=2)
    page2 = make_api_response([{"id": 2}])
    invalid = "<html>"
    requests = {
        1: [(1, page1), (2, invalid), (2, invalid), (2, page2)],
        2: [(1, page1), (2, invalid), (2, invalid), (2, invalid), (2, page2)],
        3: [(1, invalid), (1, page1), (2, page2)],
    }
    responses = [
        response(
            10 * request_id + index,
            request_id,
            page,
            body,
            connector="deputados",
            termo="57",
        )
        for request_id, attempts in requests.items()
        for index, (page, body) in enumerate(attempts)
    ]
    status_df = ingestion.ingest_deputies(
        spark, create_raw_folder(tmp_path, api_responses=responses), lake.root
    )

    assert get_sorted_rows(status_df) == [
        (1, "57", True, 2, 2, 2),
        (2, "57", False, 2, 0, 0),
        (3, "57", False, None, 0, 0),
    ]
    assert [json.loads(content)["dados"] for content in landed(lake)] == [
        [{"id": 1}, {"id": 2}]
    ]


def test_large_request_is_split_across_documents_in_page_order(spark, tmp_path, lake):
    pages = range(1, 2 * ingest.PAGES_PER_DOCUMENT + 2)
    responses = [
        response(-page, 1, page, make_api_response([{"codDocumento": page}], pages[-1]))
        for page in pages
    ]
    data_dir = create_raw_folder(tmp_path, api_responses=responses)
    ingestion.ingest_expenses(spark, data_dir, lake.root)

    expenses_df = ingestion.read_expense_files(spark, data_dir, lake.bronze)
    records = get_sorted_rows(expenses_df, "file_path", "posicao", "cod_documento")
    assert [code for _, _, code in records] == list(pages)
    assert len({path for path, _, _ in records}) == 3


def test_partially_landed_request_is_not_visible_to_readers(spark, lake):
    parts = [
        (FETCHED_AT, "request", part, 2, make_api_response([{"codDocumento": part}]))
        for part in (1, 2)
    ]
    parts = spark.createDataFrame(
        parts,
        "fetched_at timestamp_ntz, name string, part int, parts int, content string",
    )
    bronze.land_documents(parts.filter("part = 2"), lake.bronze, connectors.EXPENSES)
    assert landed(lake) == []
    bronze.land_documents(parts, lake.bronze, connectors.EXPENSES)
    assert landed(lake) == [content for (content,) in get_sorted_rows(parts, "content")]


def test_page_count_overflow_leaves_request_incomplete(spark, tmp_path, lake):
    responses = [
        response(
            page, 1, page, make_api_response([{"n": page}], last_page=3_000_000_000)
        )
        for page in (1, 3)
    ]
    data_dir = create_raw_folder(tmp_path, api_responses=responses)
    assert get_sorted_rows(ingestion.ingest_expenses(spark, data_dir, lake.root)) == [
        (1, 1, False, None, 0)
    ]
    assert (
        landed(lake) == [] and ingestion.merge_expense_pages(spark, data_dir).isEmpty()
    )
    assert get_sorted_rows(
        ingestion.missing_pages(spark, data_dir), "pagina", "pages"
    ) == [(2, None), (4, None)]
    for name in (
        "ingest_expenses",
        "merge_expense_pages",
        "missing_pages",
        "stream_ingest_requests",
    ):
        assert_tables_equal(
            catalog.discover_queries()[name](spark, data_dir),
            run_duckdb_query(name, data_dir),
        )


def test_malformed_record_does_not_invalidate_very_large_document(spark):
    record = json.dumps({"codDocumento": 1, "urlDocumento": "x" * 150_000})
    content = concat(
        lit('{"dados":['), repeat(lit(f"{record},"), col("id").cast("int")), lit("7]}")
    )
    columns = {"file_path": lit("a"), "connector": lit("despesas"), "content": content}
    documents_df = spark.range(1000, 1001).withColumns(columns)
    assert get_sorted_rows(bronze.validate(documents_df), "verdict", "records") == [
        ("valid", 1001)
    ]
    codes_df = bronze.read_records(documents_df, connectors.EXPENSES).select(
        "coddocumento"
    )
    assert get_sorted_rows(codes_df) == [(1,)] * 1000 + [(None,)]


def test_restart_lands_missing_files_without_modifying_existing_ones(
    spark, tmp_path, lake
):
    bodies = ['[ {"valorPago": "1,00",\n "x": 1.50} ]', "[]", '[{"ano": 2024}]']
    timestamps = [
        datetime(2024, 6, 1, 23, 59, 59),
        datetime(2024, 6, 1, 23, 59, 59),
        datetime(2024, 6, 2),
    ]
    responses = [
        response(index, index, 1, body, connector="emendas", fetched_at=timestamp)
        for index, (body, timestamp) in enumerate(zip(bodies, timestamps))
    ]
    data_dir = create_raw_folder(tmp_path, api_responses=responses[:1])
    ingestion.ingest_amendments(spark, data_dir, lake.root)
    files_before = read_json_files(lake.bronze)

    append_parquet_file(tmp_path, "api_responses", responses[1:])
    for _ in range(2):
        ingestion.ingest_amendments(spark, data_dir, lake.root)

    assert landed(lake) == bodies
    assert files_before.items() <= read_json_files(lake.bronze).items()


def test_uncommitted_files_from_interrupted_job_do_not_create_duplicates(
    spark, tmp_path, lake
):
    data_dir = create_raw_folder(
        tmp_path, api_responses=[response(1, 1, 1, "[1]", connector="emendas")]
    )
    ingestion.ingest_amendments(spark, data_dir, str(tmp_path / "other"))
    staging_dir = Path(
        lake.bronze, "emendas", "_temporary", "0", "task_202401010000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "other" / "bronze" / "emendas", staging_dir)

    ingestion.ingest_amendments(spark, data_dir, lake.root)
    assert landed(lake) == ["[1]"]


def test_enrichment_lands_one_valid_record_per_company(spark, tmp_path, lake, caplog):
    supplier_ids = [cnpj(1), cnpj(2), cnpj(3), "123"]
    valid = json.dumps({"cnpj": None, "razao_social": "Sol"})
    lookups = [
        (1, '{"message": "not found"}'),
        (1, valid),
        (1, '{"cnpj": "later"}'),
        (2, '{"cnpj":'),
        (9, valid),
    ]
    data_dir = create_raw_folder(
        tmp_path,
        raw_despesas=[
            expense(seq, cnpjcpffornecedor=supplier_id)
            for seq, supplier_id in enumerate(supplier_ids)
        ],
        api_responses=[
            response(
                index, index, 1, body, connector="empresas", termo=cnpj(company_number)
            )
            for index, (company_number, body) in enumerate(lookups)
        ],
    )
    with caplog.at_level(logging.INFO, "erario"):
        status_df = ingestion.ingest_suppliers(spark, data_dir, lake.root)

    assert get_sorted_rows(status_df) == [
        (cnpj(1), "enriched", 3, "Sol"),
        (cnpj(2), "failed", 1, None),
        (cnpj(3), "pending", 0, None),
    ]
    assert landed(lake) == [valid]
    assert "enriched 1 of 3 company ids" in caplog.text


def test_enrichment_is_noop_without_expense_table(spark, tmp_path, lake):
    append_parquet_file(
        tmp_path,
        "api_responses",
        [response(1, 1, 1, '{"cnpj": "1"}', connector="empresas", termo=cnpj(1))],
    )
    assert ingestion.ingest_suppliers(spark, str(tmp_path), lake.root).isEmpty()
    assert landed(lake) == []


def test_amounts_preserve_decimal_precision(spark, tmp_path):
    content = '{"dados": [{"valorDocumento": 9999999999999999.99, "valorLiquido": "12.345", "valorGlosa": 1e2}]}'
    data_dir = create_raw_folder(
        tmp_path,
        bronze_files=[{"file_path": "a", "connector": "despesas", "content": content}],
    )
    amounts = get_sorted_rows(
        ingestion.read_expense_files(spark, data_dir),
        "valor_documento",
        "valor_liquido",
        "valor_glosa",
    )
    assert amounts == [(Decimal("9999999999999999.99"), Decimal("12.35"), Decimal(100))]


@pytest.fixture(scope="module")
def bronze_dir(sample_tables, tmp_path_factory) -> str:
    """Extract the archived sample documents into date-partitioned folders, one file per document."""
    root = tmp_path_factory.mktemp("files")
    for row in pq.read_table(
        sample_tables / "sf0.001" / "bronze_files.parquet"
    ).to_pylist():
        path = root / row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(row["content"], encoding="utf-8")
    return str(root / "bronze")


@pytest.mark.parametrize(
    "query",
    [
        ingestion.read_expense_files,
        ingestion.read_deputy_files,
        ingestion.read_amendment_files,
        ingestion.read_company_files,
        layers.transform_silver,
    ],
)
def test_bronze_folder_and_archive_produce_same_results(
    spark, sample_tables, bronze_dir, query
):
    files_before = read_json_files(bronze_dir)
    result_df = query(spark, "no raw tables", bronze_dir=bronze_dir)
    assert_tables_equal(
        result_df, run_duckdb_query(query.__name__, sample_tables / "sf0.001")
    )
    assert read_json_files(bronze_dir) == files_before


def test_missing_folder_reads_as_empty(spark, tmp_path):
    assert ingestion.read_expense_files(
        spark, "no raw tables", str(tmp_path / "none")
    ).isEmpty()
