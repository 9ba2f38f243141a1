from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from erario.llm import arrays, census, tasks
from erario.llm.blocks import Blocks
from erario.llm.sampling import bounded_sample
from tests.llm.corpus import documents, prose


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1), unique=True),
    st.lists(st.integers(-3, 3)),
)
def test_key_index_matches_list_lookup(keys, extra_keys):
    lookup_keys = [*extra_keys, *reversed(keys)]
    indices = arrays.KeyIndex(np.array(keys, np.int64)).find(
        np.array(lookup_keys, np.int64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in lookup_keys
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9), min_size=1).map(sorted),
    st.integers(1, 5),
    st.integers(1, 64),
)
def test_rebatch_by_key_never_splits_a_group(keys, batch_size, limit):
    tables = list(
        tasks.rebatch_by_key(
            pa.table({"key": keys}).to_batches(batch_size), "key", limit
        )
    )
    assert pa.concat_tables(tables)["key"].to_pylist() == keys
    assert sum(len(table["key"].unique()) for table in tables) == len(set(keys))


def test_bounded_sample_returns_rows_with_smallest_hashes(spark):
    df = spark.range(100_000)
    row_hash = xxhash64("id")
    assert (
        bounded_sample(df, row_hash, 50, 100_000).collect()
        == df.orderBy(row_hash).limit(50).collect()
    )


def test_shared_word_lookup_returns_count_and_first_document(spark):
    texts = [
        f"everywhere own{seed} own{seed} {prose(seed, 12)}" for seed in range(1500)
    ]
    blocks = Blocks.of(documents(spark, texts), block_bytes=60_000)
    num_buckets = blocks.count

    def get_occurrences(block):
        return census.Occurrences(
            block.texts.word_hashes, block.texts.words.owners, block.texts.words.owners
        )

    def look_up_shared_words(block, shared_keys):
        positions, counts, first_doc_addresses = census.look_up(
            shared_keys, num_buckets, block.texts.word_hashes
        )
        words = np.array(
            [word for text in block.texts for word in bytes(text).decode().split()]
        )
        doc_addresses = block.number << 16 | block.texts.words.owners
        return {
            "word": words[positions].tolist(),
            "times": counts,
            "home": first_doc_addresses,
            "own": doc_addresses[positions],
        }

    shared_keys = census.find_shared_keys(blocks, get_occurrences)
    rows_by_word = defaultdict(list)
    for row in blocks.map_with(
        shared_keys,
        look_up_shared_words,
        "word string, times long, home long, own long",
    ).collect():
        rows_by_word[row.word].append(row)
    doc_frequencies = Counter(word for text in texts for word in set(text.split()))
    assert num_buckets > 3 and rows_by_word.keys() == {
        word for word, count in doc_frequencies.items() if count > 1
    }
    for rows in rows_by_word.values():
        assert {(row.times, row.home) for row in rows} == {
            (len(rows), min(row.own for row in rows))
        }
