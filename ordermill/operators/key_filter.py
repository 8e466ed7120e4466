"""Pre-filter a DataFrame against a large set of keys without shuffling it.

The keys are stored in a Bloom filter of about two bytes per key, which can be broadcast even when the keys cannot.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.workspace import checkpoint_eagerly

# The Bloom filter is a table of blocks of 64-bit words. Each key sets four bits in one word.
_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 64
_BYTES_PER_BLOCK = 192


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, num_keys: int, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches, comparing the ``keys_df`` columns null-safely.

    There are no false negatives. The false positive rate is under 1% unless ``max_bytes`` limits the filter size.
    """
    if df.select(*keys_df.columns).dtypes != keys_df.dtypes:
        # Equal values of different types hash differently, so treat every row as a possible match.
        return df, df.limit(0)
    num_blocks = max(
        1, min(num_keys // _KEYS_PER_BLOCK + 1, max_bytes // _BYTES_PER_BLOCK)
    )
    digest = F.xxhash64(*keys_df.columns).alias("_digest")
    block_idx = _extract_digest_digit(28, num_blocks)
    word_idx = _extract_digest_digit(24, _WORDS_PER_BLOCK)
    bits = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), _extract_digest_digit(start, 64)
        )
        for start in range(0, 24, 6)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    hashed_keys = (
        keys_df.select(digest).withColumn("_block", block_idx).repartition("_block")
    )
    hashed_keys = hashed_keys.select(
        "_block", word_idx.alias("word"), mask.alias("mask")
    )
    words = (
        F.bit_or(F.when(F.col("word") == n, F.col("mask")).otherwise(0))
        for n in range(_WORDS_PER_BLOCK)
    )
    bloom_filter = checkpoint_eagerly(
        hashed_keys.groupBy("_block").agg(F.array(*words).alias("_words"))
    )

    probed_df = (
        df.select("*", digest)
        .withColumn("_block", block_idx)
        .join(F.broadcast(bloom_filter), "_block", "left")
    )
    may_match = F.get("_words", word_idx).bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.where(may_match).select(*df.columns), probed_df.where(
        ~may_match
    ).select(*df.columns)


def _extract_digest_digit(bit_offset: int, modulus: int) -> Column:
    """Return ``_digest`` shifted right by ``bit_offset`` bits, modulo ``modulus``."""
    return (F.shiftrightunsigned("_digest", bit_offset) % modulus).cast("int")
