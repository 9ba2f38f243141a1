import hashlib
import random
import re
from itertools import product
from string import ascii_letters, digits

import numpy as np
import pytest
from pyspark.sql.functions import lit

from erario.llm import arrays, crf, queries
from erario.llm.secret_examples import ExampleGenerator
from erario.llm.secret_scan import MASK, SecretScanner
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    rows,
)

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_spans_by_regex(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_fake_key(seed: int, length: int = 40) -> str:
    """Generate a random alphanumeric string to use as a fake credential."""
    return "".join(random.Random(seed).choices(ascii_letters + digits, k=length))


def score_all_paths(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[(0, *path), (*path, 0)].sum()
        for path in product(range(3), repeat=len(emissions))
    }


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    return SecretScanner.for_corpus(
        documents(spark, [*EDGE_CASE_TEXTS, *map(prose, range(300))])
    )


@pytest.mark.parametrize("seed", range(30))
def test_crf_tags_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = arrays.lengths_to_offsets([3, 0, 6, 1, 5])
    tagger = crf.ChainTagger(rng.normal(-2, 4, (15, 2)), rng.normal(0, 2, (3, 3)))
    emissions = np.column_stack([np.zeros(15), tagger.weights])
    best_tags = []
    tag_marginals = np.zeros((15, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in {*zip(offsets, offsets[1:])} - {(3, 3)}:
        path_scores = score_all_paths(emissions[start:end], tagger.transitions)
        best_tags += zip(range(start, end), max(path_scores, key=path_scores.get))
        for path, prob in zip(
            path_scores,
            np.exp([*path_scores.values()]) / np.exp([*path_scores.values()]).sum(),
        ):
            tag_marginals[range(start, end), path] += prob
            np.add.at(transition_counts, ((0, *path), (*path, 0)), prob)
    assert [*enumerate(tagger.tag([np.arange(15)], offsets))] == sorted(best_tags)
    assert all(
        map(
            np.allclose,
            crf.marginals(emissions, offsets, tagger.transitions),
            (tag_marginals, transition_counts),
        )
    )


def test_spans_split_at_begin_tags_and_sequence_boundaries():
    starts, ends = crf.spans(np.array([1, 2, 1, 0, 2, 2, 2]), np.array([0, 6, 7]))
    assert [*zip(starts, ends)] == [(0, 1), (2, 2), (4, 5), (6, 6)]


def test_pattern_spans_use_code_point_offsets_and_are_always_reported(spark, scanner):
    # The credentials are fake test data.
    fragments = [
        "é🙂 ",
        "Token",
        "API_KEY'",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "A1B2C3D",
        "0123abcd",
        "x.y-z=",
        "\n",
        " ",
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=300)) for _ in range(100)),
    ]
    texts.append(f"{prose(1, 200_000)} {'ab12' * 4}")
    scanned = collect_sorted_by_id(
        scanner.scan(documents(spark, texts).withColumn("secrets", lit(0))).drop("text")
    )
    pattern_spans = [
        [tuple(span) for span in row.secrets if span.kind != "tagged"]
        for row in scanned
    ]
    assert pattern_spans == [find_spans_by_regex(text) for text in texts]
    assert {kind for spans in pattern_spans for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_redacts_secrets_missed_by_patterns_without_false_positives(spark, scanner):
    # All keys, passwords and addresses are fake test data.
    pem_template = "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----"
    secrets_by_template = {
        "curl -H 'Authorization: Bearer {}' and wait": make_fake_key(1),
        f"{prose(1)} {{}} {prose(2)}": "ghp_" + make_fake_key(2, 36),
        "url: mysql://admin:{}@db.example/shop": make_fake_key(3, 14),
        "host=db\nDB_PASSWORD={}\nport=5432": "k7Qz!p9Xw2",
        pem_template: "\n".join(make_fake_key(seed, 64) for seed in range(20)),
    }
    benign_texts = [
        *EDGE_CASE_TEXTS,
        prose(900, 5000),
        "Reset your password tomorrow, or call +1 (555) 010-7209 from 10.0.0.17.",
    ]
    benign_texts += [
        "id: 3f2a9c1e-77b0-4d1c-9e2f-0a1b2c3d4e5f\nclass: AbstractConnectionFactory"
    ]
    texts = [
        *(template.format(secret) for template, secret in secrets_by_template.items()),
        *benign_texts,
    ]
    redacted = [
        row.text
        for row in collect_sorted_by_id(scanner.redact(documents(spark, texts)))
    ]
    assert redacted == [
        *(template.format(MASK) for template in secrets_by_template),
        *benign_texts,
    ]


def test_redaction_exact_match_rate_on_held_out_examples(spark, scanner):
    generator = ExampleGenerator(seed=99)
    examples = [generator.in_prose(prose(seed)) for seed in range(1000, 1400)] + [
        generator.settings_file() for _ in range(200)
    ]
    redacted = collect_sorted_by_id(
        scanner.redact(
            documents(
                spark, ("".join(text for text, _ in example) for example in examples)
            )
        )
    )
    expected = [
        "".join(MASK if is_secret else text for text, is_secret in example)
        for example in examples
    ]
    assert np.mean([row.text == text for row, text in zip(redacted, expected)]) > 0.95


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, scanner):
    # The token is fake test data.
    docs = rows(spark, [(None, f'token = "{"9f" * 20}"')] * 2).withColumn(
        "mask", lit(1)
    )
    assert [tuple(row) for row in scanner.redact(docs).collect()] == [
        (None, f'token = "{MASK}"', 1)
    ] * 2
    assert (
        SecretScanner.for_corpus(docs.limit(0), n_examples=50)
        .scan(docs.limit(0))
        .collect()
        == []
    )


def test_scans_sample_data_with_few_false_positives(spark, sample_tables):
    sf_dir = sample_tables / "sf0.01"
    reports = collect_sorted_by_id(queries.secret_spans(spark, str(sf_dir)))
    for doc, report in zip(
        collect_sorted_by_id(spark.read.parquet(str(sf_dir / "documents.parquet"))),
        reports,
        strict=True,
    ):
        spans = [
            ":".join(map(str, span))
            for span in find_spans_by_regex(doc.text, whole_matches=True)
        ]
        assert report[1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind, *_ in PATTERNS
        )
        assert (
            report.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert set(spans) <= set(report.spans.split(","))
    assert sum(report.n_tagged for report in reports) <= 0.005 * len(reports)


def test_reported_assignment_span_covers_key_and_value(spark, tmp_path):
    # The credentials are fake test data.
    expected = {
        f'é🙂 Token = "{"9f" * 8}"': "assign:3:28,hex:12:28",
        f"db_password:AKIA{'Z' * 14}": "assign:3:30,access:12:30",
        f"{'0' * 15}apikey={'z' * 12}": "hex:0:16,assign:15:34",
        "password = elevenchars": "",
        None: "",
    }
    documents(spark, expected).write.parquet(str(tmp_path / "documents.parquet"))
    for report, spans in zip(
        collect_sorted_by_id(queries.secret_spans(spark, str(tmp_path))),
        expected.values(),
        strict=True,
    ):
        assert (
            ",".join(
                span
                for span in report.spans.split(",")
                if not span.startswith("tagged")
            )
            == spans
        )
        assert report[1:4] == tuple(spans.count(kind) for kind, *_ in PATTERNS)
        assert report.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
