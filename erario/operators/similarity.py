"""Set-similarity join using MinHash LSH (Broder 1997), with exact verification of each candidate pair."""

from decimal import Decimal
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from erario.operators.joins import join_on
from erario.workspace import spool

# With this many hashes per band, a few items common to nearly all sets rarely determine a whole band.
_HASHES_PER_BAND = 5
_FALSE_NEGATIVE_RATE = 0.02
_BITMAP_COLUMNS = tuple(f"bits_{word}" for word in range(4))


def compute_num_bands(jaccard: float) -> int:
    """Return the number of bands needed for 98% recall at this similarity. More similar pairs have higher recall."""
    return (
        ceil(log(_FALSE_NEGATIVE_RATE) / log(1 - jaccard**_HASHES_PER_BAND))
        if jaccard < 1
        else 1
    )


def find_similar_sets(
    members: DataFrame,
    min_jaccard: float,
    high_recall_jaccard: float,
    min_size: int = 1,
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least ``min_jaccard``.

    The search is approximate, but finds nearly all pairs at or above ``high_recall_jaccard``.

    ``members`` has the columns ``owner`` and ``item``. The result has ``owner_a`` < ``owner_b``,
    the exact number of ``shared`` items and the exact ``jaccard`` similarity.
    """
    if not 0 < min_jaccard <= high_recall_jaccard <= 1:
        raise ValueError(
            "the similarities must lie above 0 and at most at 1, the sure one not below the least"
        )
    threshold = lit(Decimal(str(min_jaccard)))
    members = spool(members.select("owner", "item").distinct())
    item_frequencies = members.groupBy("item").agg(count("*").alias("holders"))
    sets = spool(
        join_on(members, item_frequencies, "item")
        .groupBy("owner")
        .agg(
            count("*").alias("size"),
            count_if(col("holders") > 1).alias("shareable"),
            *_bitmap_aggs(),
        )
        .filter(
            (col("size") >= min_size) & (col("shareable") >= threshold * col("size"))
        )
    )
    # Co-locate each set's members, since a task shuffles one row per band for every set in its partition.
    members = spool(
        join_on(members, sets.select("owner", "size"), "owner").repartitionByRange(
            "owner", "item"
        )
    )
    signatures = spool(
        join_on(
            compute_minhash_signatures(members, compute_num_bands(high_recall_jaccard)),
            sets.select("owner", *_BITMAP_COLUMNS),
            "owner",
        )
    )
    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        _find_candidate_pairs(signatures, threshold)
        .transform(join_on, members.selectExpr("owner AS owner_a", "item"), "owner_a")
        .transform(
            join_on,
            members.selectExpr("owner AS owner_b", "item"),
            ["owner_b", "item"],
            "left_semi",
        )
        .groupBy("owner_a", "owner_b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= threshold * union_size)
        .select(
            least("owner_a", "owner_b").alias("owner_a"),
            greatest("owner_a", "owner_b").alias("owner_b"),
            "shared",
            (col("shared") / union_size).alias("jaccard"),
        )
    )


def compute_minhash_signatures(members: DataFrame, bands: int) -> DataFrame:
    """Return ``owner``, ``size`` and one ``signature`` per band, regardless of set size. Minima are computed map-side."""
    min_hashes = [
        F.min(xxhash64("code", "band", lit(seed))) for seed in range(_HASHES_PER_BAND)
    ]
    return (
        members.select("owner", "size", xxhash64("item").alias("code"))
        .withColumn("band", explode(sequence(lit(1), lit(bands))))
        .groupBy("owner", "size", "band")
        .agg(xxhash64(*min_hashes).alias("signature"))
        .drop("band")
    )


def _bitmap_aggs() -> list[Column]:
    """Return one aggregate expression per 64-bit word of a bitmap in which each ``item`` sets one bit."""
    position = pmod(xxhash64("item"), lit(64 * len(_BITMAP_COLUMNS))).cast("int")
    word_index = shiftright(position, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), position % 64)
    return [
        bit_or(when(word_index == index, bit_mask).otherwise(0)).alias(name)
        for index, name in enumerate(_BITMAP_COLUMNS)
    ]


def _find_candidate_pairs(signatures: DataFrame, threshold: Column) -> DataFrame:
    """Return the pairs that share a signature and pass the size and bitmap filters for ``threshold``.

    Small sets often collide in a band on frequent items alone, and such pairs grow quadratically with
    the number of sets. Each differing bit between two bitmaps implies an item in only one of the sets
    (Sandes et al. 2020), so these pairs are pruned inside the join, before they are shuffled. The
    filters introduce no false negatives.
    """
    columns = ("owner", "size", *_BITMAP_COLUMNS)
    smaller, larger = (
        signatures.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})
        for suffix in "ab"
    )
    hamming_distance = sum(
        bit_count(col(f"{name}_a").bitwiseXOR(col(f"{name}_b")))
        for name in _BITMAP_COLUMNS
    )
    total_size = col("size_a") + col("size_b")
    # Doubles are much cheaper than decimals for this many pairs; the 0.5 margin absorbs their rounding error.
    max_distance = (
        total_size * ((1 - threshold.cast("double")) / (1 + threshold.cast("double")))
        + 0.5
    )
    return (
        join_on(smaller, larger, "signature")
        .filter(hamming_distance <= max_distance)
        .filter(struct("size_a", "owner_a") < struct("size_b", "owner_b"))
        .filter(col("size_a") >= threshold * col("size_b"))
        .select("owner_a", "size_a", "owner_b", "size_b")
        .distinct()
    )
