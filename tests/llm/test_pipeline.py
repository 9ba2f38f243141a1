from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from erario.llm import queries
from erario.llm.secret_scan import MASK
from erario.llm.tokens import resolve_tokenizer_path
from erario.sources.lake import Lake
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    rows,
)


def unpack_sequences(sequences: list) -> dict[int, str]:
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER))
    )
    chunks_by_doc = defaultdict(list)
    for row in sequences:
        for doc_id, start, ids in zip(
            row.doc_ids, row.starts, np.split(row.input_ids, np.cumsum(row.lengths))
        ):
            chunks_by_doc[doc_id].append((start, ids.tolist()))
    return {
        doc_id: tokenizer.decode(
            [token_id for _, ids in sorted(chunks) for token_id in ids][:-1]
        )
        for doc_id, chunks in chunks_by_doc.items()
    }


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    passage, long_text = prose(1, 60), prose(2, 5000)
    # The token is fake test data.
    leak_template = f'{prose(3)} token = "{{}}" {prose(4)}'
    texts = [
        long_text,
        long_text,
        replace_random_words(long_text, 20, 1),
        "buy now " * 100,
        None,
    ]
    texts += [
        f"{prose(5)}<{passage}>{prose(6)}",
        f"{prose(7)}[{passage}]{prose(8)}",
        leak_template.format("5e" * 20),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = {
        0: long_text,
        5: texts[5],
        6: f"{prose(7)}[]{prose(8)}",
        7: leak_template.format(MASK),
    }
    assert (
        unpack_sequences(corpus_pipeline.run(spark, str(tmp_path)).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 3),
        ("near_copies", 13),
        ("repeated_passages", 14),
        ("secrets", 14),
    ],
)
def test_each_stage_handles_edge_cases_and_preserves_schema(spark, name, n_rows):
    records = [*enumerate(EDGE_CASE_TEXTS), (20, prose(1)), (20, prose(1))]
    records.append((None, f"{prose(1, 30)} {prose(2, 30_000)} {'0' * 16}"))
    extra_columns = dict.fromkeys(
        ("lang", "source", "kept", "block", "others", "row", "secrets"),
        lit(None).cast("string"),
    )
    docs = rows(spark, records).withColumns(
        extra_columns | {"n_chars": length("text").cast("long")}
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert [
        row[0] for row in result.selectExpr("n_chars <=> length(text)").collect()
    ] == [True] * n_rows


@pytest.mark.parametrize("name", ["near_copies", "repeated_passages"])
def test_accepts_null_type_text_column(spark, name):
    docs = spark.range(2).selectExpr("int(id) AS doc_id", "NULL AS text")
    assert sorted(dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect()) == [
        (0, None),
        (1, None),
    ]


def test_intermediate_output_is_deleted_after_next_stage_completes(
    spark, tmp_path, monkeypatch
):
    input_paths, existence_snapshots = [], []

    def spy_stage(spark, docs, sf_dir):
        existence_snapshots.append([path.exists() for path in input_paths])
        input_paths.append(Path(urlparse(docs.inputFiles()[0]).path))
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, spy_stage) for name in "abcd"]
    )
    documents(spark, ["a text"]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == [(0, "a text")]
    assert existence_snapshots[-1] == [True, False, False]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        raise InterruptedError

    def run_with_stages(*stages):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [*zip(("quality_rules", "packing"), stages)]
        )
        return corpus_pipeline.run_in_lake(
            Lake(spark, str(tmp_path / "lake"), "first"), str(tmp_path)
        )

    documents(spark, [prose(1), "short"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(InterruptedError):
        run_with_stages(corpus_pipeline.drop_low_quality, failing_stage)
    assert unpack_sequences(
        run_with_stages(failing_stage, corpus_pipeline.pack_sequences).collect()
    ) == {0: prose(1)}


def test_empty_input_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
