"""The bronze layer: raw JSON documents, partitioned by connector and date.

A connector's folder may contain two file layouts. Fetchers outside Spark write one document per
file, such as ``despesas/2026-01-31/120000.json``. :func:`land_documents` packs many documents into
splittable JSON Lines files, ``despesas/date=2026-01-31/part-*.json``, where each line holds a document's
name and raw text. :func:`read_folder` returns both layouts as rows of ``file_path``, ``connector``
and ``content``. Sorting lexicographically by ``file_path`` gives the fetch order.

Very large responses are split into parts, which may be written by different tasks. The parts are
stored in a ``parts=N`` subpartition of their date and are read only once all of them are present.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    format_string,
    isnotnull,
    lit,
    octet_length,
    regexp_extract,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from erario.functions import json
from erario.operators.frames import empty, union_all
from erario.operators.joins import join_on
from erario.sources import files, schemas
from erario.sources.connectors import (
    CONNECTORS,
    Connector,
    parse_by_connector,
    record_count,
)
from erario.workspace import checkpoint, run_concurrently

_PACKED_SCHEMA = "file_path string, content string"
_PACKED_PREFIX = "part-"
_PART_SEPARATOR = "-part-"
_TARGET_FILE_BYTES = 256 * 2**20


def land_documents(documents: DataFrame, root: str, connector: Connector) -> None:
    """Append documents with columns ``fetched_at``, an identifying ``name``, ``part``, ``parts`` and ``content``.

    Existing files are never modified. Each document is a single line, so it is written atomically.
    The write is idempotent: stored documents are skipped, so a restart adds only the missing ones.
    """
    spark = documents.sparkSession
    folder = f"{root}/{connector.name}"
    is_single_part = col("parts") == 1
    timestamp_path = translate(
        substring(col("fetched_at").cast("string"), 1, 19), " :", "/"
    )
    suffix = when(is_single_part, ".json").otherwise(
        format_string(f"{_PART_SEPARATOR}%08d-of-%d.json", "part", "parts")
    )
    path = _document_path(connector, concat(timestamp_path, lit("-"), "name", suffix))
    packed_df = checkpoint(
        documents.select(
            col("fetched_at").cast("date").alias("date"), "parts", path, "content"
        )
    )
    daily_stats = packed_df.groupBy("date").agg(
        F.sum(octet_length("content")).alias("size"), F.max("parts").alias("parts")
    )
    daily_stats = daily_stats.collect()

    if existing_partitions := {f"date={day.date}" for day in daily_stats} & set(
        files.list_subfolders(spark, folder)
    ):
        partition_paths = [
            files.escape_glob(f"{folder}/{partition}")
            for partition in existing_partitions
        ]
        existing_df = spark.read.json(
            partition_paths, _PACKED_SCHEMA, recursiveFileLookup=True
        )
        packed_df = checkpoint(packed_df.join(existing_df, "file_path", "left_anti"))
    # Range partitioning by path splits a large day into several files and spreads small days across cores.
    num_tasks = max(
        sum(day.size for day in daily_stats) // _TARGET_FILE_BYTES + 1,
        min(len(daily_stats), spark.sparkContext.defaultParallelism),
    )

    def append(df: DataFrame, *partition_by: str) -> None:
        writer = (
            df.repartitionByRange(num_tasks, "file_path")
            .write.mode("append")
            .partitionBy(*partition_by)
        )
        # The default commit algorithm would also commit an interrupted job's pending files, creating duplicates.
        writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").json(
            folder
        )

    append(packed_df.filter(is_single_part).drop("parts"), "date")
    if any(day.parts > 1 for day in daily_stats):
        append(packed_df.filter(~is_single_part), "date", "parts")


def read_folder(
    spark: SparkSession, root: str, sources: Iterable[Connector] = CONNECTORS
) -> DataFrame:
    """Read the documents of each connector in ``sources`` from its folder under ``root``."""
    readers = {
        source: partial(read_connector, spark, f"{root}/{source.name}", source)
        for source in sources
    }
    return union_all(run_concurrently(spark, readers).values())


def read_connector(spark: SparkSession, folder: str, connector: Connector) -> DataFrame:
    """Read the documents in all date partitions of ``folder``. Missing folders and empty files yield no rows."""
    if not files.exists(spark, folder):
        return empty(spark, schemas.BRONZE_FILES)
    pattern = files.escape_glob(folder)
    packed_df = spark.read.json(
        pattern,
        _PACKED_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=f"{_PACKED_PREFIX}*.json*",
    )
    is_multipart = col("_metadata.file_path").rlike("/parts=[0-9]+/[^/]*$")
    parts_df = packed_df.filter(is_multipart)
    packed_df = packed_df.filter(~is_multipart)
    if files.matches(spark, folder, "*/parts=*"):
        packed_df = packed_df.unionByName(_filter_complete_requests(parts_df))
    relative_path = substring_index("_metadata.file_path", "/", -2)
    standalone_df = (
        spark.read.text(
            pattern, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
        )
        .filter(~col("_metadata.file_name").startswith(_PACKED_PREFIX))
        .select(_document_path(connector, relative_path), col("value").alias("content"))
    )
    return packed_df.unionByName(standalone_df).select(
        "file_path", lit(connector.name).alias("connector"), "content"
    )


def _filter_complete_requests(parts_df: DataFrame) -> DataFrame:
    parts_df = parts_df.withColumn(
        "request", substring_index("file_path", _PART_SEPARATOR, 1)
    )
    expected_parts = regexp_extract("file_path", r"-of-([0-9]+)\.json$", 1).cast(
        "bigint"
    )
    status_df = parts_df.groupBy("request").agg(
        (count_distinct("file_path") == F.max(expected_parts)).alias("complete")
    )
    return join_on(parts_df, status_df.filter("complete"), "request", "left_semi").drop(
        "request"
    )


def _document_path(connector: Connector, relative_path: Column) -> Column:
    return concat(lit(f"bronze/{connector.name}/"), relative_path).alias("file_path")


def validate(documents: DataFrame) -> DataFrame:
    """Return each document's ``verdict`` (valid, wrong_shape or not_json) and its number of ``records``."""
    content = col("content")
    verdict = (
        when(isnotnull("records"), "valid")
        .when(json.is_well_formed(content), "wrong_shape")
        .otherwise("not_json")
    )
    return parse_by_connector(documents, content).select(
        "file_path",
        "connector",
        verdict.alias("verdict"),
        record_count().alias("records"),
    )


def read_records(documents: DataFrame, connector: Connector) -> DataFrame:
    """Parse a connector's valid documents into records with the columns of its raw table.

    A missing or mistyped field becomes null without affecting the other fields. Here ``seq``, the
    arrival order, is a struct of ``file_path`` and ``posicao``. Downstream steps only compare it,
    so assigning row numbers would add an unnecessary sort.
    """
    parsed_df = connector.shape.read(
        connector.own(documents), col("content"), connector.record
    )
    records = connector.unnest(parsed_df, "file_path")
    return records.withColumn("seq", struct("file_path", "posicao")).drop(
        "file_path", "posicao"
    )
