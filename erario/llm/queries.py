"""Queries that run the operators on a directory of Parquet tables, each called as ``(spark, data_dir)``.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``. Large outputs are reported
as digests so that two runs can be compared row by row; the underlying operators return them in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    substring_index,
    transform,
)

from erario.llm import packing, quality_rules, sentence_pieces, warc
from erario.llm.jaccard import JaccardJoin
from erario.llm.language_model import MaskedLanguageModel
from erario.llm.neighbours import NeighbourSearch
from erario.llm.quality_classifier import QualityClassifier
from erario.llm.secret_scan import SECRET_KINDS, SecretScanner
from erario.llm.suffix_dedup import SubstringDeduplicator
from erario.llm.tasks import brief_shuffles
from erario.llm.tokens import resolve_tokenizer_path
from erario.workspace import create_scratch_folder

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents").select("doc_id", "text")


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back one row per record.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for a revisit record, where
    ``refers_to`` is the page that stores it. ``error`` is null unless an archive is corrupt.
    """
    archive_dir = archive_dir or f"{create_scratch_folder(spark)}/archives"
    with brief_shuffles(spark):
        warc.write_archives(_read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).select(
        "record_id",
        "record_type",
        "error",
        col("headers")["page-id"].cast("long").alias("page_id"),
        col("headers")["warc-refers-to"].alias("refers_to"),
        substring_index(col("headers")["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        octet_length("payload").cast("long").alias("payload_bytes"),
    )
    return warc.with_originals(records, "page_id", "payload_bytes").select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
        "error",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents into connected components at 80% Jaccard similarity of five-word shingles."""
    return JaccardJoin().components(_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50+ bytes of an earlier one, with a digest of the remaining bytes."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return (
        SubstringDeduplicator()
        .spans(_texts(spark, data_dir))
        .select(
            "doc_id",
            "n_bytes",
            n_removed.alias("n_removed"),
            size("removed").cast("long").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score each document. A third of the ids are ``held_out`` for evaluation."""
    docs = _texts(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    classifier = QualityClassifier.fit(
        docs, _read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = sentence_pieces.encode(
        _texts(spark, data_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
        verify=True,
    )
    return encoded.select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "round_trip",
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = _texts(spark, data_dir)
    return MaskedLanguageModel.train(docs).score(docs)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1024-token sequences and return each chunk's position and token id checksum."""
    docs = _texts(spark, data_dir)
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir)
    )
    digests = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_best_fit(digests, packing.estimate_shard_count(docs))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours among all embeddings for each vector whose id is a multiple of 100."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return NeighbourSearch().nearest(
        embeddings, queries=embeddings.filter(col("vec_id") % 100 == 0)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratio, quality filter result and any rejection reason.

    The minimum compression ratios are calibrated on all documents.
    """
    docs = _texts(spark, data_dir)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality_rules.judge(docs, quality_rules.QualityRules().calibrated(docs))
    return results.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "rejection",
        "compression_ratio",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, their counts by kind, and a digest of the regex matches."""
    docs = _texts(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = {
        kind: size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in SECRET_KINDS
    }
    n_tagged = counts.pop("tagged")
    return (
        SecretScanner.for_corpus(docs)
        .scan(docs, whole_matches=True)
        .select(
            "doc_id",
            *counts.values(),
            sha2(format_spans(filter_by_kind(*counts)), 256).alias("base_sha256"),
            format_spans(col("secrets")).alias("spans"),
            n_tagged,
        )
    )
