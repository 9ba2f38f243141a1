"""Turn raw documents into training sequences: filter, deduplicate documents and substrings, redact secrets and pack.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All but the last preserve their input columns. The quality rules drop null and empty texts, and the
near-duplicate stage removes duplicate rows, but every stage accepts such input when run on its own.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from erario.llm import packing, quality_rules
from erario.llm.jaccard import JaccardJoin
from erario.llm.queries import BYTE_PAIR_TOKENIZER
from erario.llm.secret_scan import SecretScanner
from erario.llm.suffix_dedup import SubstringDeduplicator
from erario.llm.tasks import brief_shuffles
from erario.llm.tokens import resolve_tokenizer_path
from erario.sources.lake import Lake
from erario.workspace import materialize_with_cleanup, short_lived_scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, incompressible, or far more repetitive than others of similar length."""
    return quality_rules.filter_by_quality(
        docs, quality_rules.QualityRules().calibrated(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return JaccardJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each substring of 50 bytes or more only in its first document, and drop documents left empty."""
    return _update_char_counts(SubstringDeduplicator().apply(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the document text."""
    return _update_char_counts(SecretScanner.for_corpus(docs).redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1024 tokens, one row each with ``input_ids`` and ``doc_ids``."""
    return packing.pack(
        docs, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER), id_type="<u2"
    )


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current text."""
    dtypes = dict(docs.dtypes)
    return (
        docs.withColumn("n_chars", length("text").cast(dtypes["n_chars"]))
        if "n_chars" in dtypes
        else docs
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized in the shared scratch space and deleted once the next stage completes.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return _read_documents(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    with brief_shuffles(spark):
        return run_stages(len(STAGES))


def run_in_lake(lake: Lake, sf_dir: str) -> DataFrame:
    """Like :func:`run`, but persist each stage's output as the table ``corpus/<stage>``.

    A restart with the same lake run id resumes after the last completed stage.
    """
    docs = _read_documents(lake.spark, sf_dir)
    for name, stage in STAGES:
        with brief_shuffles(lake.spark), short_lived_scratch():
            docs = lake.publish(
                f"corpus/{name}", partial(stage, lake.spark, docs, sf_dir)
            )
    return docs


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")
