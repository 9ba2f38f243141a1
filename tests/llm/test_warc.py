import io
import struct
from datetime import UTC, datetime

import duckdb
import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from erario.llm import queries, warc, warc_records
from erario.llm.zstd_frames import FrameReader
from erario.queries import statements
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import assert_tables_equal, recorded_plans

PAGE_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
    "WARC-Target-URI": "https://example.org/",
}


def record(block: bytes = b"hello", **overrides: str | None) -> bytes:
    return warc_records.serialize(
        HEADERS | {name.replace("_", "-"): value for name, value in overrides.items()},
        block,
    )


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def outcomes(archive: bytes) -> list:
    return [frame.error or frame.content for frame in FrameReader(io.BytesIO(archive))]


@pytest.fixture(scope="module")
def dictionary():
    return zstandard.train_dictionary(
        2000, [record(prose(seed).encode()) for seed in range(100)]
    )


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_loads_raw_or_compressed_leading_dictionary(dictionary, pack):
    records = [
        record(prose(1).encode()),
        record(b"\0" * 500_000),
        record(prose(2, 50_000).encode()),
    ]
    frames = map(
        zstandard.ZstdCompressor(
            dict_data=dictionary, write_content_size=False
        ).compress,
        records,
    )
    body = make_skippable_frame(0x184D2A50, b"an extension").join(frames)
    assert (
        outcomes(make_skippable_frame(0x184D2A5D, pack(dictionary.as_bytes())) + body)
        == records
    )
    assert outcomes(body) == ["bad_frame"] * 3


def test_resumes_after_corrupt_frame_when_boundary_is_known():
    # These archives are corrupted on purpose.
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(record())
    corrupt_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    assert outcomes(corrupt_frame + frame) == ["bad_frame", record()]
    assert outcomes(frame + b"plain text" + frame) == [record(), "not_zstandard"]
    assert outcomes(make_skippable_frame(0x184D2A5D, corrupt_frame) + frame) == [
        "bad_dictionary"
    ]
    assert outcomes(b"") == []
    for length in range(1, len(frame)):
        assert outcomes(frame + frame[:length]) == [record(), "truncated"]


@pytest.mark.parametrize(
    ("defect", "content"),
    [
        ("bad_version", record().replace(b"WARC/1.1", b"WARC/9.9")),
        ("bad_version", b""),
        ("bad_header", record().replace(b"WARC-Date:", b"WARC Date:")),
        ("bad_header", record(Content_Length="5")),
        ("missing_header", record(WARC_Record_ID=None)),
        ("missing_header", record(WARC_Target_URI=None)),
        ("missing_header", record(WARC_Type="revisit")),
        ("bad_date", record(WARC_Date="yesterday")),
        ("bad_length", record().replace(b"Length: 5", b"Length: 4")),
        ("bad_length", record().replace(b"Length: 5", b"Length: 6")),
        ("bad_length", record().replace(b"Length: 5", b"Length: -4")),
        ("bad_length", record() + record()),
        ("bad_digest", record(WARC_Block_Digest="sha1:AAAA")),
        ("bad_digest", record(WARC_Payload_Digest="md5:00")),
    ],
)
def test_invalid_record_raises_with_error_code(defect, content):
    with pytest.raises(warc_records.InvalidRecord, match=defect):
        warc_records.parse(content)


def test_parses_folded_headers_and_hex_digests():
    parsed = warc_records.parse(
        record(
            Note="a\r\n\t b", WARC_Block_Digest="md5:5d41402abc4b2a76b9719d911017c592"
        )
    )
    assert (parsed.headers["note"], parsed.payload) == ("a b", b"hello")


def test_reports_invalid_records_with_offsets(spark):
    frames = [
        zstandard.compress(content)
        for content in (record(), record(WARC_Date=None), record(b""))
    ]
    archives = [("a", b"".join(frames), 0), ("empty", b"", 0), (None, None, 0)]
    records = warc.read_records(
        spark.createDataFrame(archives, "path string, content binary, offset int")
    ).collect()
    assert [(row.error, row.payload) for row in records] == [
        (None, b"hello"),
        ("missing_header", None),
        (None, b""),
    ]
    assert [
        archives[0][1][row.offset :][: row.frame_bytes] for row in records
    ] == frames


def test_rejects_frames_exceeding_declared_size():
    # The first two records are corrupted on purpose.
    padding = b"\0" * (9 << 20)
    contents = [
        record() + padding,
        b"junk\r\n\r\n" + padding,
        record(padding),
        record(Note="n" * (9 << 20)),
    ]
    frames = FrameReader(
        io.BytesIO(b"".join(map(zstandard.compress, contents))),
        warc_records.stated_size,
    )
    assert [frame.error or frame.content for frame in frames] == [
        "bad_length",
        "bad_length",
        *contents[2:],
    ]


def test_splits_large_archives_and_fetches_individual_records(
    spark, dictionary, tmp_path
):
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = [compressor.compress(record(prose(seed).encode())) for seed in range(60)]
    # One frame and the end of the large archive are corrupted on purpose.
    frames[30] = frames[30][:-4] + bytes(4)
    dictionary_frame = make_skippable_frame(0x184D2A5D, dictionary.as_bytes())
    (tmp_path / "large.warc.zst").write_bytes(
        dictionary_frame + b"".join(frames) + frames[0][:20]
    )
    (tmp_path / "small.warc.zst").write_bytes(zstandard.compress(record()))
    unsplit_df = warc.read_archives(spark, str(tmp_path))
    split_df = warc.read_archives(spark, str(tmp_path), split_bytes=5000)

    assert dict(unsplit_df.groupBy("error").count().collect()) == {
        None: 60,
        "bad_frame": 1,
        "truncated": 1,
    }
    assert sorted(split_df.collect()) == sorted(unsplit_df.collect())
    assert (
        split_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 20
    )
    subset_df = unsplit_df.filter("offset % 3 = 0")
    assert sorted(warc.fetch_records(subset_df).collect()) == sorted(
        subset_df.collect()
    )


def test_payloads_round_trip_across_multiple_archives(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS[1:],
        "\r\n\r\nWARC/1.1\r\n",
        prose(0, 400_000),
        *(prose(seed) for seed in range(1, 300)),
    ]
    pages_df = spark.createDataFrame(
        [(n, f"https://example.org/é {n}\r\n", html) for n, html in enumerate(bodies)],
        PAGE_SCHEMA,
    )
    pages_df = pages_df.withColumns({"payload": lit(1), "archive": lit(2)})
    output_dir = tmp_path / "crawl 100%"
    with recorded_plans() as plans:
        manifest = warc.write_archives(
            pages_df, str(output_dir), archive_bytes=1 << 20
        ).collect()
    records = warc.read_archives(spark, str(output_dir)).collect()

    assert plans[-1].partition("Union")[0].count("Exchange") == 1
    assert len(manifest) > 1 and sum(row.n_records for row in manifest) == len(bodies)
    assert {path.read_bytes()[:4] for path in output_dir.iterdir()} == {
        struct.pack("<I", 0x184D2A5D)
    }
    assert {
        int(row.headers["page-id"]): row.payload.decode() for row in records
    } == dict(enumerate(bodies))
    assert "https://example.org/%C3%A9%200%0D%0A" in {row.target_uri for row in records}
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(output_dir))


def test_duplicates_do_not_cause_skew_and_archives_are_reproducible(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "u", "tiny" if n % 10 == 0 else prose(1)) for n in range(400)], PAGE_SCHEMA
    )
    options = {
        "archive_bytes": 100_000,
        "min_revisit_bytes": 5,
        "captured_at": datetime(2024, 1, 1, tzinfo=UTC),
    }
    for name, df in {"a": pages_df, "b": pages_df.repartition(3)}.items():
        assert (
            max(
                row.n_records
                for row in warc.write_archives(
                    df, str(tmp_path / name), **options
                ).collect()
            )
            < 120
        )
    first, second = (
        {path.name: path.read_bytes() for path in (tmp_path / name).iterdir()}
        for name in "ab"
    )
    assert first == second
    type_counts_df = (
        warc.read_archives(spark, str(tmp_path / "a")).groupBy("record_type").count()
    )
    assert dict(type_counts_df.collect()) == {"response": 41, "revisit": 359}


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_round_trip_matches_duckdb(spark, sample_tables, tmp_path, tables):
    edge_cases = [
        (1, "u", "a"),
        (5, None, "a"),
        (5, None, "a"),
        (None, "u", "a"),
        (2, "", None),
        (3, "u", ""),
        (3, "u", "b"),
    ]
    edge_cases += [(None, None, "c")] * 2
    sample_df = spark.read.parquet(str(sample_tables / "sf0.01/pages.parquet"))
    pages_df = {
        "sample": sample_df,
        "odd": spark.createDataFrame(edge_cases, PAGE_SCHEMA),
        "empty": sample_df.limit(0),
    }[tables]
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as connection:
        connection.register("pages", pages_df.toArrow())
        expected = connection.sql(
            statements.load_sql("warc_round_trip")
        ).to_arrow_table()
    assert_tables_equal(queries.warc_round_trip(spark, str(tmp_path)), expected)
