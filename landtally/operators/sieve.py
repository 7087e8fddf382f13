"""Bloom filter that separates out rows with no possible join match, without shuffling them.

The other side's join keys are broadcast as a Bloom filter; each key sets a few bits of one word.
The filter size is capped. Past the cap, false positives increase, but there are no false negatives.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    get,
    pmod,
    shiftright,
    when,
    xxhash64,
)

MAX_FILTER_BYTES = 32 << 20

_BITS_PER_KEY = 12
_BLOCK_WORDS = 16
_BLOCK_BYTES = 8 * _BLOCK_WORDS


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows that may match ``build_df`` on ``keys`` and rows that cannot.

    Nulls match each other, and the keys must have the same types on both sides. Both sides are
    read more than once and should be materialized.
    """
    filter_bytes = min(build_df.count() * _BITS_PER_KEY / 8, MAX_FILTER_BYTES)
    block_count = max(math.ceil(filter_bytes / _BLOCK_BYTES), 1)
    # From least significant bit up, the hash encodes three bit positions, the word and the block.
    bits = (
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    mask = expr(" | ".join(bits))
    word_idx = pmod(shiftright("_hash", 18), _BLOCK_WORDS).cast("int")
    block_idx = pmod(shiftright("_hash", 24), block_count)

    words = (
        bit_or(when(word_idx == i, mask).otherwise(0)) for i in range(_BLOCK_WORDS)
    )
    bloom_filter = broadcast(
        build_df.select(xxhash64(*keys).alias("_hash"))
        .groupBy(block_idx.alias("_block"))
        .agg(array(*words).alias("_words"))
    )
    hashed = probe_df.withColumn("_hash", xxhash64(*keys))
    might_match = (block_idx == col("_block")) & (
        get("_words", word_idx).bitwiseAND(mask) == mask
    )
    return (
        hashed.join(bloom_filter, might_match, "left_semi").drop("_hash"),
        hashed.join(bloom_filter, might_match, "left_anti").drop("_hash"),
    )
