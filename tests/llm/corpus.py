"""Synthetic documents for the tests."""

import random
import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ne ru sta ver qui zo ph é ña tion ble gr ou".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
WEIGHTS = [1 / (rank + 3) ** 0.8 for rank in range(len(WORDS))]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words\n\n",
    "a b c 　 d\x85e \x1f f\x00g",
    "日本語のテキスト 🙂🙂 Ünïcödé ſ K İ",
    "ha " * 400,
    "x" * 3000,
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "it's  they'll\n\n  indented\ttab <|endoftext|> end ",
]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences with Zipf-like word frequencies; texts from different seeds share no passages."""
    rng = random.Random(seed)
    words, ends_sentence = [], True
    for word in rng.choices(WORDS, WEIGHTS, k=n_words):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 8, 4])[0]
        words.append((word.capitalize() if ends_sentence else word) + separator)
        ends_sentence = "." in separator
    return "".join(words).rstrip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def rows(
    spark: SparkSession, pairs: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(pairs), 3), "doc_id long, text string"
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame from ``texts`` with sequential document IDs starting at 0."""
    return rows(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
