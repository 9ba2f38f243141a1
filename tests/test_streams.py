"""Test that streaming results are independent of batch boundaries, arrival order and restarts."""

import shutil
from itertools import permutations
from pathlib import Path

import pytest

from erario.plans import upkeep
from erario.queries import catalog, layers, streams
from tests.support import (
    append_parquet_file,
    assert_tables_equal,
    expense,
    create_raw_folder,
    get_sorted_rows,
    run_duckdb_query,
    stop_at,
)

# Maps each stream to the last table it writes in a micro-batch.
STREAMS = {
    "stream_ingest_requests": "requests/requests",
    "stream_silver_expenses": "silver/ceap_despesas",
    "stream_new_suppliers": "lookup_queue",
    "stream_daily_landings": "daily_landings/days",
    "stream_concentration_alerts": "alerts/alerts",
    "stream_outlier_alerts": "alerts/alerts",
    "stream_sanction_hits": "sanction_hits/alerts",
}


@pytest.mark.parametrize("name", STREAMS)
def test_three_micro_batches_with_restart_match_single_batch(
    spark, odd_dir, lake, name
):
    query = catalog.discover_queries()[name]
    with stop_at(STREAMS[name], label="batch1"):
        query(spark, odd_dir, lake.root, files_per_batch=1)
    result = query(spark, odd_dir, lake.root, files_per_batch=1)

    assert_tables_equal(result, run_duckdb_query(name, odd_dir))
    assert len(list(Path(lake.root).glob("streams/*/checkpoint/commits/[0-9]"))) == 3
    if name == "stream_new_suppliers":
        queue = lake.table("streams/new_suppliers/lookup_queue").read()
        assert (
            get_sorted_rows(queue)
            == get_sorted_rows(result.filter("NOT registered"), "cnpj")
            != []
        )


@pytest.mark.parametrize(
    "name", ["stream_silver_expenses", "stream_concentration_alerts"]
)
def test_checkpoint_loss_mid_batch_causes_no_data_loss(spark, tmp_path, lake, name):
    query = catalog.discover_queries()[name]
    data_dir = create_raw_folder(
        tmp_path, raw_despesas=[expense(1, 10, cnpjcpffornecedor="a")]
    )
    query(spark, data_dir, lake.root)
    append_parquet_file(
        tmp_path, "raw_despesas", [expense(2, 50, cnpjcpffornecedor="b")]
    )
    with stop_at(STREAMS[name], label="batch1"):
        query(spark, data_dir, lake.root)

    restored_root = shutil.copytree(
        lake.root, tmp_path / "restored", ignore=shutil.ignore_patterns("checkpoint")
    )
    append_parquet_file(
        tmp_path, "raw_despesas", [expense(3, 45, cnpjcpffornecedor="c")]
    )
    assert_tables_equal(
        query(spark, data_dir, str(restored_root)), run_duckdb_query(name, data_dir)
    )


@pytest.mark.parametrize(
    "writers", [*permutations([streams.stream_silver_expenses, layers.upsert_expenses])]
)
def test_mixing_keep_first_and_upsert_writers_on_one_table_raises(
    spark, tmp_path, lake, writers
):
    data_dir = create_raw_folder(tmp_path, raw_despesas=[expense(1)])
    writers[0](spark, data_dir, lake.root)
    upkeep.compact_silver(lake)
    with pytest.raises(ValueError, match="version of each document"):
        writers[1](spark, data_dir, lake.root)


def test_late_arriving_record_retracts_alert(spark, tmp_path, lake):
    def run_alert_stream() -> list:
        return get_sorted_rows(
            streams.stream_concentration_alerts(spark, data_dir, lake.root),
            "cnpj_cpf",
            "percentual",
        )

    expenses = [
        expense(5, 70, cnpjcpffornecedor="a"),
        expense(6, 30, cnpjcpffornecedor="b"),
    ]
    data_dir = create_raw_folder(tmp_path, raw_despesas=expenses)
    assert run_alert_stream() == [("a", 70.0)]
    append_parquet_file(
        tmp_path,
        "raw_despesas",
        [expense(1, 10, coddocumento=5, cnpjcpffornecedor="c")],
    )
    assert run_alert_stream() == [("b", 75.0)]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path, lake):
    (tmp_path / "raw_despesas.parquet").mkdir()
    assert streams.stream_daily_landings(spark, str(tmp_path), lake.root).isEmpty()
    append_parquet_file(tmp_path, "raw_despesas", [expense(1), expense(1)])
    assert get_sorted_rows(
        streams.stream_daily_landings(spark, str(tmp_path), lake.root),
        "records",
        "total",
    ) == [(1, 100)]
