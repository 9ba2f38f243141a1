"""Read and write ``.warc.zst`` web archives: a shared dictionary followed by one Zstandard frame per record.

Executors stream the files through Arrow file systems (local, HDFS, S3 or GCS), so each task buffers
only a few megabytes of an archive at a time.
"""

import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from math import inf
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    octet_length,
    pmod,
    sha1,
    struct,
    unhex,
    xxhash64,
)

from erario.llm import warc_records
from erario.llm.tasks import SLICE_BYTES, OutputSchema, utf8_bytes
from erario.llm.zstd_frames import Frame, FrameReader, FrameWriter
from erario.operators.joins import join_on
from erario.sources import files
from erario.workspace import spool

ARCHIVE_BYTES = 16 << 20
# Most crawlers roll over to a new archive at about 1 GB, so typical archives are read without splitting.
SPLIT_BYTES = 2 << 30

_RECORD_SCHEMA = """path string, offset long, frame_bytes long, error string, record_id string, record_type string,
    target_uri string, headers map<string, string>, payload binary"""
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HEADER_BYTES = 500
# Bytes sampled from an archive's first records to train its compression dictionary.
_SAMPLE_BYTES = 1 << 20
_SAMPLE_BYTES_PER_RECORD = 32 << 10


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Recursively read all ``*.warc.zst`` files under ``folder``. See :func:`read_records` for the schema.

    Archives larger than ``split_bytes`` are split at frame boundaries, and the splits are decoded by
    separate tasks. Splitting does not change the output rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    files_df = reader.load(files.escape_glob(folder))
    is_large = col("length") > split_bytes
    records_df = read_records(files_df.filter(~is_large).select("path"))
    large_files_df = files_df.filter(is_large)
    if large_bytes := large_files_df.agg(F.sum("length")).first()[0]:
        splits_df = _split_archives(
            large_files_df.select("path"), split_bytes
        ).repartition(large_bytes // split_bytes + 1)
        records_df = records_df.union(fetch_records(splits_df))
    return records_df


def _split_archives(archives_df: DataFrame, split_bytes: int) -> DataFrame:
    output = OutputSchema(
        archives_df.sparkSession, "path string, offset long, frame_bytes long"
    )

    def compute_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in map(itemgetter("path"), _iter_rows(batches)):
            with _open(path) as stream:
                offsets, sizes = zip(*FrameReader(stream).stretches(split_bytes))
            yield output.batch(
                {"path": [path] * len(sizes), "offset": offsets, "frame_bytes": sizes}
            )

    return archives_df.mapInArrow(compute_splits, output.type)


def fetch_records(ranges_df: DataFrame) -> DataFrame:
    """Read the records in each byte range (``path``, ``offset``, ``frame_bytes``) without scanning the whole archive.

    Any rows from an earlier read can be used as ranges. Duplicate ranges are fetched again. Ranges
    that contain a null or start past the end of the archive produce no rows.
    """
    return _parse_records(ranges_df.select("path", "offset", "frame_bytes").dropna())


def read_records(archives_df: DataFrame) -> DataFrame:
    """Read one row per frame from the archives at ``path``, or from the ``content`` column if present.

    Returns the frame location (``path``, ``offset`` and ``frame_bytes``) along with ``record_id``,
    ``record_type``, ``target_uri``, ``headers`` (lowercase names) and ``payload``. Invalid frames and
    records are not dropped: each produces a row with only its location and an ``error``.
    Empty files and input rows with neither a path nor content produce no rows.
    """
    return _parse_records(
        archives_df.select(
            *(name for name in ("path", "content") if name in archives_df.columns)
        )
    )


def _parse_records(archives_df: DataFrame) -> DataFrame:
    output = OutputSchema(archives_df.sparkSession, _RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in _iter_rows(batches):
            for frame in _read_frames(**archive):
                rows.append(
                    {
                        "path": archive["path"],
                        "offset": frame.offset,
                        "frame_bytes": frame.size,
                    }
                    | _row(frame)
                )
                buffered_bytes += len(frame.content or b"") + _HEADER_BYTES
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, output.schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, output.schema)

    return archives_df.mapInArrow(read_partition, output.type)


def _read_frames(
    path: str | None,
    content: bytes | None = None,
    offset: int = 0,
    frame_bytes: float = inf,
) -> Iterator[Frame]:
    if content is not None or path is not None:
        with _open(path) if content is None else io.BytesIO(content) as stream:
            yield from FrameReader(stream, warc_records.stated_size).frames(
                offset, frame_bytes
            )


def _row(frame: Frame) -> dict:
    if frame.error:
        return {"error": frame.error}
    try:
        headers, payload = warc_records.parse(frame.content)
    except warc_records.InvalidRecord as error:
        return {"error": str(error)}
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
    }


def with_originals(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record whose ``record_id`` matches ``refers_to``.

    The struct is null if ``refers_to`` is null or the referenced record is missing.
    """
    records_df = spool(records_df.drop("original"))
    is_original = col("refers_to").isNull()
    originals_df = records_df.filter(is_original).groupBy(
        col("record_id").alias("refers_to")
    )
    originals_df = originals_df.agg(F.min(struct(*columns)).alias("original"))
    revisits_df = join_on(
        records_df.filter(~is_original), originals_df, "refers_to", "left"
    )
    return records_df.filter(is_original).unionByName(
        revisits_df, allowMissingColumns=True
    )


def write_archives(
    pages_df: DataFrame,
    folder: str,
    archive_bytes: int = ARCHIVE_BYTES,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    dictionary_bytes: int = 32 << 10,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new ``folder``.

    Returns the ``path`` and ``n_records`` of each archive. Archives hold about ``archive_bytes`` before
    compression. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the
    largest ``page_id`` is stored as a response, and the rest as revisits of it. This also applies to
    duplicate rows; null IDs rank lowest. A null ``html`` is written as an empty payload, and a null
    ``url`` as ``about:blank``. The ID is stored in the ``Page-ID`` header.

    Payloads are shuffled once and never partitioned by digest alone, so heavily duplicated pages do
    not cause skew. Archive names and contents are deterministic, and each file is moved into place
    only when complete, so task retries are idempotent.
    """
    spark = pages_df.sparkSession
    folder = files.create_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    output = OutputSchema(spark, "path string, n_records long")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_id, rows in groupby(_iter_rows(batches), itemgetter("archive")):
            path = f"{folder}/{archive_id:08d}.warc.zst"
            n_records = _write_archive(
                path, (_serialize(row, date) for row in rows), dictionary_bytes, level
            )
            yield output.batch({"path": [path], "n_records": [n_records]})

    return spool(
        _assign_archives(pages_df, archive_bytes, min_revisit_bytes).mapInArrow(
            write_partition, output.type
        )
    )


def _assign_archives(
    pages_df: DataFrame, archive_bytes: int, min_revisit_bytes: int
) -> DataFrame:
    """Partition and sort pages by ``archive``, adding a ``copy`` number and, for duplicates, the original ``response``."""
    pages_df = pages_df.select(
        col("page_id").cast("long"),
        utf8_bytes("url").alias("url"),
        utf8_bytes("html").alias("payload"),
    )
    pages_df = pages_df.withColumn("digest", unhex(sha1("payload")))
    index_df = spool(
        pages_df.select("page_id", "digest", octet_length("payload").alias("size"))
    )
    n_archives = (
        index_df.agg(F.sum(col("size") + _HEADER_BYTES)).first()[0] or 0
    ) // archive_bytes + 1
    archive_id = (
        pmod(xxhash64("page_id", "digest"), lit(n_archives))
        .cast("int")
        .alias("archive")
    )

    digests_df = index_df.filter(col("size") >= min_revisit_bytes).groupBy("digest")
    digests_df = digests_df.agg(
        struct(F.max("page_id").alias("page_id")).alias("response"),
        count("*").alias("copies"),
    )
    markers_df = (
        join_on(index_df, digests_df.filter("copies > 1"), "digest")
        .select(archive_id, "digest", "response")
        .distinct()
    )

    # Union the duplicate marker rows with the pages and sort them first to avoid joining the payloads.
    is_page = col("payload").isNotNull()
    digest_window = Window.partitionBy("archive", "digest").orderBy(
        is_page, desc("page_id"), "url"
    )
    running_window = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        pages_df.select(archive_id, "*")
        .unionByName(markers_df, allowMissingColumns=True)
        .repartitionById(n_archives, "archive")
        .withColumns(
            {
                "response": first("response").over(running_window),
                "copy": count_if(is_page).over(running_window),
            }
        )
        .filter(is_page)
    )


def _serialize(page: dict, date: str) -> bytes:
    digest = warc_records.base32(page["digest"])

    def build_record_id(page_id: int | None, copy_number: int) -> str:
        return (
            f"<{uuid5(NAMESPACE_URL, f'{date} {digest} {page_id} {copy_number}').urn}>"
        )

    record_id = build_record_id(page["page_id"], page["copy"])
    original_id = (
        build_record_id(page["response"]["page_id"], 1)
        if page["response"]
        else record_id
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_SAFE_CHARS) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD % len(page["payload"])
    if record_id == original_id:
        return warc_records.serialize(headers, http_head + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_id,
    }
    return warc_records.serialize(headers | revisit_headers, http_head)


def _write_archive(
    path: str, records: Iterator[bytes], dictionary_bytes: int, level: int
) -> int:
    buffered_records = []
    samples = []
    sampled_bytes = 0
    while sampled_bytes < _SAMPLE_BYTES and (record := next(records, None)):
        buffered_records.append(record)
        samples.append(record[:_SAMPLE_BYTES_PER_RECORD])
        sampled_bytes += len(samples[-1])
    filesystem, fs_path = _locate(path)
    temp_path = f"{fs_path}.{uuid4().hex}.open"
    n_records = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        writer = FrameWriter(stream, samples, dictionary_bytes, level)
        for record in chain(buffered_records, records):
            writer.write(record)
            n_records += 1
    filesystem.move(temp_path, fs_path)
    return n_records


def _open(path: str) -> BinaryIO:
    filesystem, fs_path = _locate(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), SLICE_BYTES)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and path. Spark's URIs are unescaped and use ``s3a`` for S3."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), "/:@"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()
