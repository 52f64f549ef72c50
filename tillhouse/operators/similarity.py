"""Similarity self-join on edit distance, using blocking and signatures to avoid a full cross join."""

import json
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    from_json,
    levenshtein,
    lit,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join

MAX_EDITS = 2

_NUM_SEGMENTS = 7

# Possible length changes from each of two edits, restricted to a non-negative net change.
_SHIFTS = [
    (first, second)
    for first in (-1, 0, 1)
    for second in (-1, 0, 1)
    if first + second >= 0
]


def find_similar_pairs(
    df: DataFrame, block_keys: Sequence[str], text_col: str, pairwise_limit: int = 32
) -> DataFrame:
    """Find all pairs of distinct strings in the same block with an edit distance of at most two.

    Returns one row per pair with the block keys, ``text_a``, ``text_b`` and ``distance``. Blocks of up to
    ``pairwise_limit`` strings are compared exhaustively. In larger blocks, only strings sharing a signature are compared.
    """
    distinct_texts = df.select(*block_keys, col(text_col).alias("text")).distinct()
    block_sizes = distinct_texts.groupBy(*block_keys).count().filter(col("count") > 1)
    sized_df = lookup_join(distinct_texts, block_sizes, block_keys, "inner")

    def explode_signatures(signatures: Column, alias: str) -> DataFrame:
        join_keys = when(col("count") > pairwise_limit, signatures).otherwise(
            array(lit(0).cast("long"))
        )
        return sized_df.select(
            *block_keys, col("text").alias(alias), explode(join_keys).alias("signature")
        )

    a, b = col("text_a"), col("text_b")
    shorter_first = struct(F.length(a), a) < struct(F.length(b), b)
    left = explode_signatures(_deletion_signatures([(0, 0)]), "text_a")
    right = explode_signatures(_deletion_signatures(_SHIFTS), "text_b")
    candidates = left.join(right, [*block_keys, "signature"])
    return (
        candidates.filter(shorter_first)
        .select(
            *block_keys,
            a,
            b,
            levenshtein(a, b, MAX_EDITS).cast("long").alias("distance")
        )
        .filter(col("distance") >= 0)
        .distinct()
    )


def _deletion_signatures(shifts: Sequence[tuple[int, int]]) -> Column:
    """Return hashes of the shorter string with each possible pair of segments deleted.

    Two edits affect at most two segments. The substrings before, between and after those segments also occur
    in the longer string, offset by any insertions or deletions. ``shifts`` lists the offsets to try.
    """
    text = col("text")
    variants = [
        [*segments, *shift]
        for segments in combinations(range(_NUM_SEGMENTS), 2)
        for shift in shifts
    ]

    def hash_variant(variant: Column) -> Column:
        i, j, first_shift, second_shift = (variant[index] for index in range(4))
        length = F.length(text) - first_shift - second_shift

        def segment_start(segment: Column) -> Column:
            return floor(length * segment / _NUM_SEGMENTS).cast("int")

        prefix = F.left(text, segment_start(i))
        middle = substr(
            text,
            segment_start(i + 1) + first_shift + 1,
            segment_start(j) - segment_start(i + 1),
        )
        suffix = F.right(text, length - segment_start(j + 1))
        return xxhash64(length, i, j, prefix, middle, suffix)

    return array_distinct(
        transform(
            from_json(lit(json.dumps(variants)), "array<array<int>>"), hash_variant
        )
    )
