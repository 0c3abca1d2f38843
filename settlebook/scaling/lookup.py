"""Key lookups that avoid shuffling a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

FILTER_WORDS_SETTING = "spark.settlebook.keyFilterWords"
# Size in 64-bit words: a few hundred MB, with a 1 in 15 false positive rate at 50 million keys.
DEFAULT_FILTER_WORDS = 5_000_000


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` to the keys in ``lookup_df`` before a join. May keep false positives.

    The lookup keys are broadcast as a Bloom filter in which each key sets three bits of one word.
    Only non-zero words are sent, and ``FILTER_WORDS_SETTING`` caps the size for any number of keys.
    """
    num_words = int(
        df.sparkSession.conf.get(FILTER_WORDS_SETTING, str(DEFAULT_FILTER_WORDS))
    )
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(num_words))
    one = lit(1).cast("bigint")
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (46, 52, 58)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
