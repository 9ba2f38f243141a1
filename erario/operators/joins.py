"""Null-safe, skew-tolerant equi-joins, and a substring join that avoids a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    least,
    lit,
    lower,
    sequence,
    substring,
    when,
)

from erario.functions.text import compact_join_key
from erario.workspace import spool

_PREFIX_LENGTH = 4
_CHUNK_SIZE = 256
_MAX_PUSHDOWN_VALUES = 1_000


def join_on(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality, keeping the key columns of ``left``.

    Also use this join when ``left`` may have skewed keys. Adaptive query execution broadcasts
    ``right`` if it is small at runtime and otherwise splits the skewed partition, but only if the join
    shares no shuffle with an upstream or downstream aggregation. A null-safe join hashes its keys
    differently, so it never shares one.
    """
    keys = [keys] if isinstance(keys, str) else keys
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def among(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Filter ``df`` to the rows that match a non-null value in the single-column ``lookup``.

    A short value list becomes an ``isin`` filter, which is pushed down to the scan for data skipping.
    A longer one falls back to a semi join.
    """
    [key], lookup = lookup.columns, lookup.dropna()
    values = [value for (value,) in lookup.take(_MAX_PUSHDOWN_VALUES + 1)]
    if len(values) > _MAX_PUSHDOWN_VALUES:
        return join_on(df, lookup, key, "left_semi")
    return df.filter(col(key).isin(values))


def join_containing(
    left: DataFrame,
    text_col: Column | str,
    right: DataFrame,
    substring_col: Column | str,
) -> DataFrame:
    """Join rows where ``text_col`` contains ``substring_col`` as a literal, after lowercasing both.

    Null and empty substrings never match. The search runs on distinct values, so a heavily repeated
    text or substring is searched only once.
    """
    right = right.withColumn("_piece", lower(substring_col))
    matches = _find_substring_matches(
        left.select(lower(text_col).alias("text")).filter(col("text") != "").distinct(),
        right.select("_piece").filter(col("_piece") != "").distinct(),
    )
    matched = join_on(
        left.withColumn("_text_key", compact_join_key(lower(text_col))),
        spool(matches),
        "_text_key",
    )
    return join_on(matched, right, "_piece").drop("_text_key", "_piece")


def _find_substring_matches(texts: DataFrame, substrings: DataFrame) -> DataFrame:
    """Return the distinct (``_text_key``, ``_piece``) pairs where the substring occurs in the text.

    The prefix at each text position determines which substring lengths can start there. A slice of
    each candidate length is then looked up in ``substrings``. Both steps are equi-joins, and the work
    per position scales with the number of lengths, not the number of substrings. Long texts are split
    into chunks that overlap by the longest substring, so the full text is not copied for every position.
    """
    length = F.length("_piece")
    prefix_length = when(length >= _PREFIX_LENGTH, _PREFIX_LENGTH).otherwise(1)
    prefix_index = spool(
        substrings.select(
            F.left("_piece", prefix_length).alias("anchor"), length.alias("length")
        ).distinct()
    )
    overlap = prefix_index.agg(F.max("length")).first()[0] or 0

    prefixes = [
        substring("stretch", col("start"), size) for size in (1, _PREFIX_LENGTH)
    ]
    chunk_offsets = explode(sequence(lit(1), F.length("text"), lit(_CHUNK_SIZE)))
    return (
        texts.withColumn("_text_key", compact_join_key("text"))
        .withColumn("offset", chunk_offsets)
        .select(
            "_text_key",
            substring("text", col("offset"), _CHUNK_SIZE + overlap).alias("stretch"),
        )
        .withColumn(
            "start",
            explode(sequence(lit(1), least(F.length("stretch"), lit(_CHUNK_SIZE)))),
        )
        .withColumn("anchor", explode(array(*prefixes)))
        .transform(join_on, prefix_index, "anchor")
        .select(
            "_text_key",
            substring("stretch", col("start"), col("length")).alias("_piece"),
        )
        .transform(join_on, substrings, "_piece", "left_semi")
        .distinct()
    )
