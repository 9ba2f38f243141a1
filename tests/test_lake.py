"""Test lake tables: versioning, interrupted writes, merges and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from erario.sources import files
from erario.sources.keyed import KeyedTable
from erario.sources.lake import Lake
from erario.workspace import (
    checkpoint,
    materialize_with_cleanup,
    run_concurrently,
    create_scratch_folder,
    short_lived_scratch,
    spool,
)
from tests.support import get_physical_plan, get_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key bigint, value bigint")


def test_read_returns_latest_full_write_and_later_appends(spark, tmp_path, pairs):
    root = str(tmp_path / "odd [name]")
    table = Lake(spark, root).table("silver/pairs")
    previous_df = table.replace(pairs((1, 1)))
    table.replace(pairs((2, 2)))
    table.append(pairs((3, 3)))

    assert get_sorted_rows(Lake(spark, root).table("silver/pairs").read()) == [
        (2, 2),
        (3, 3),
    ]
    assert get_sorted_rows(previous_df) == [(1, 1)]
    assert [Path(folder).name for folder in table.superseded()] == [
        "00000001-full-write"
    ]


def test_interrupted_write_preserves_previous_version(lake, pairs):
    table = lake.table("silver/pairs")
    table.replace(pairs((1, 1)))
    no_marker_writer = pairs((2, 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table.path}/00000002-full-write")
    assert get_sorted_rows(table.read()) == [(1, 1)]

    table.replace(pairs((3, 3)))
    assert get_sorted_rows(table.read()) == [(3, 3)]


def test_missing_table_and_invalid_label_raise_errors(lake, pairs):
    with pytest.raises(FileNotFoundError):
        lake.table("silver/none").read()
    with pytest.raises(ValueError, match="label"):
        lake.table("silver/pairs").replace(pairs(), "../elsewhere")


def test_publish_is_idempotent_per_run_id(spark, tmp_path, pairs):
    def publish(run_id: str | None, value: int) -> list:
        return get_sorted_rows(
            Lake(spark, str(tmp_path), run_id).publish(
                "gold/pairs", lambda: pairs((1, value))
            ),
            "value",
        )

    attempts = [("monday", 1), ("monday", 2), ("tuesday", 3), (None, 4), (None, 5)]
    assert [publish(*attempt) for attempt in attempts] == [
        [(1,)],
        [(1,)],
        [(3,)],
        [(4,)],
        [(5,)],
    ]


def test_merge_writes_and_returns_only_changed_rows(lake, pairs):
    table = KeyedTable(lake.table("pairs"), ["key"])
    table.keep_first(pairs((1, 5), (1, 6), (2, 5), (None, 5)), ["value"])
    changes_df = table.keep_first(pairs((1, 7), (2, 5), (None, 4), (3, 9)), ["value"])

    assert get_sorted_rows(changes_df) == [(3, 9, 1), (None, 4, 1), (None, 5, -1)]
    assert get_sorted_rows(table.current()) == [(1, 5), (2, 5), (3, 9), (None, 4)]


def test_wide_table_retractions_contain_only_key_and_version(spark, lake):
    def create_versioned_df(*rows: tuple):
        return spark.createDataFrame(rows, "key bigint, version bigint, text string")

    table = KeyedTable(lake.table("texts"), ["key"], withdrawn_columns=["version"])
    table.keep_last(
        create_versioned_df((1, 1, "old"), (2, 5, "newest"), (None, 1, "same")),
        ["version"],
    )
    changes_df = table.keep_last(
        create_versioned_df(
            (1, 2, "passed"), (1, 3, "new"), (2, 4, "late"), (None, 1, "same")
        ),
        ["version"],
    )

    assert get_sorted_rows(changes_df) == [(1, 1, None, -1), (1, 3, "new", 1)]
    assert get_sorted_rows(table.current()) == [
        (1, 3, "new"),
        (2, 5, "newest"),
        (None, 1, "same"),
    ]


def test_sums_are_correct_after_batch_replay_and_compaction(lake, pairs):
    table = KeyedTable(lake.table("pairs"), ["key"], max_updates=2)
    for batch in range(5):
        first_df, replayed_df = (
            table.add(pairs((0, 1), (batch + 1, 10)), f"batch{batch}") for _ in range(2)
        )
        assert get_sorted_rows(first_df) == get_sorted_rows(replayed_df)

    assert get_sorted_rows(table.current()) == [
        (0, 5),
        *((key, 10) for key in range(1, 6)),
    ]
    assert len(table.table.writes()) == 3


def test_retracted_row_can_be_reinserted(lake, pairs):
    table = KeyedTable(lake.table("pairs"), ["key"])
    keys_df = pairs((1, 0)).select("key")
    table.replace(pairs((1, 1), (2, 2)), keys_df)
    table.replace(pairs(), keys_df)
    assert get_sorted_rows(table.current()) == [(2, 2)]
    table.replace(pairs((1, 1)), keys_df)
    assert get_sorted_rows(table.current()) == [(1, 1), (2, 2)]


def test_key_filter_is_pushed_down_as_range_predicates(spark, lake, pairs):
    table = KeyedTable(lake.table("pairs"), ["key"])
    table.keep_first(
        spark.range(1000).select(col("id").alias("key"), col("id").alias("value")),
        ["value"],
    )
    filtered_df = table.current(pairs((7, 0), (900, 0)).select("key"))
    assert get_sorted_rows(filtered_df) == [(7, 7), (900, 900)]
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(key," in get_physical_plan(
        filtered_df
    )


def test_small_update_reads_and_rewrites_only_affected_buckets(spark, lake):
    def hash_keys(ids_df):
        return ids_df.selectExpr("md5(string(id)) AS key", "id AS value")

    def extract_buckets(paths) -> set[str]:
        return {
            part
            for path in paths
            for part in Path(path).parts
            if part.startswith("bucket_of_")
        }

    table = KeyedTable(lake.table("names"), ["key"], max_updates=2, bucket_bytes=40_000)
    updates_df = hash_keys(spark.range(1, 3))
    table.keep_first(hash_keys(spark.range(20_000)), ["value"])
    table.add(updates_df, "first")
    partitions_before = table.table.partitions()
    affected_buckets = extract_buckets(
        table.current(updates_df.select("key")).inputFiles()
    )
    assert len(partitions_before) > 10 and 1 <= len(affected_buckets) <= 2

    table.add(updates_df, "second")
    table.add(updates_df, "third")
    assert {
        name
        for name, folder in table.table.partitions().items()
        if folder != partitions_before[name]
    } == affected_buckets
    assert extract_buckets(table.table.superseded()) == affected_buckets
    assert get_sorted_rows(table.current(), "value") == sorted(
        (value,) for value in [0, 4, 8, *range(3, 20_000)]
    )

    table.replace(updates_df, hash_keys(spark.range(20_000)).select("key"))
    table.compact()
    assert get_sorted_rows(table.current()) == get_sorted_rows(updates_df)


def test_retired_table_is_treated_as_missing_until_rewritten(lake, pairs):
    table = lake.table("report/pairs")
    table.replace(pairs((1, 1)))
    table.retire()
    assert not table.exists() and table.folders() == [] and len(table.superseded()) == 1
    table.replace(pairs((2, 2)))
    assert get_sorted_rows(table.read()) == [(2, 2)]


def test_scratch_data_is_written_to_shared_checkpoint_dir(spark, pairs):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in spool(pairs((1, 1))).inputFiles())
    assert get_sorted_rows(checkpoint(pairs((1, 1)))) == [(1, 1)]
    assert list(Path(checkpoint_dir).glob("*/rdd-*/part-*"))


def test_short_lived_scratch_removes_only_its_own_folders(spark):
    before = create_scratch_folder(spark)
    with short_lived_scratch():
        within = run_concurrently(
            spark, {"in a thread": lambda: create_scratch_folder(spark)}
        )["in a thread"]
    after = create_scratch_folder(spark)
    assert [files.exists(spark, folder) for folder in (before, within, after)] == [
        True,
        False,
        True,
    ]


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediate_files(
    spark, pairs
):
    intermediate_dfs = []

    def double_values():
        intermediate_dfs.append(spool(pairs((1, 1))))
        return intermediate_dfs[0].withColumn("value", col("value") * 2)

    assert get_sorted_rows(materialize_with_cleanup(spark, double_values)) == [(1, 2)]
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
