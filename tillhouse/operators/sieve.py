"""Prefilter rows by key with a Bloom filter, so non-matching rows are not shuffled.

The filter is a table holding at most 8 MB of bits, and is broadcast regardless of the number of keys. It has no
false negatives, but the false positive rate grows with the number of keys, so an exact match must follow.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftright, xxhash64

_WORD, _BITS = "_sieve_word", "_sieve_bits"

# A key's hash selects one of 2 ** 20 words, and three of the 2 ** 6 bits in that word.
_WORD_WIDTH, _BIT_WIDTH, _BITS_PER_KEY = 20, 6, 3


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter table using all columns of ``keys`` as a composite key. Only nonzero words are stored."""
    word_index, mask = _word_index_and_mask(keys.columns)
    return keys.groupBy(word_index.alias(_WORD)).agg(bit_or(mask).alias(_BITS))


def split_by_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches. Key types must match those used to build the filter."""
    word_index, mask = _word_index_and_mask(keys)
    might_contain = (word_index == col(_WORD)) & (col(_BITS).bitwiseAND(mask) == mask)
    broadcast_filter = bloom_filter.hint("broadcast")
    return df.join(broadcast_filter, might_contain, "semi"), df.join(
        broadcast_filter, might_contain, "anti"
    )


def _word_index_and_mask(keys: Sequence[Column | str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)

    def extract_bits(offset: int, width: int) -> Column:
        return shiftright(key_hash, offset).bitwiseAND((1 << width) - 1)

    positions = (
        extract_bits(_WORD_WIDTH + i * _BIT_WIDTH, _BIT_WIDTH).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return extract_bits(0, _WORD_WIDTH), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
