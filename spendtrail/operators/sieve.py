"""Filter a large history table by a batch's keys, using a Bloom filter to avoid shuffling the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words. With five million keys, the false positive rate is about 1 in 700.
_MAX_WORDS = 2**21
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys_df` and rows that definitely do not.

    Keys are compared by hash, so the key columns must have the same types on both sides. The Bloom filter's size is
    bounded regardless of the number of keys; more keys only raise the false positive rate.
    """
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 32), {_MAX_WORDS})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({key_hash} >> {6 * i} & 63))"
            for i in range(_BITS_PER_KEY)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        F.bitwise_not("_bits").bitwiseAND(bit_mask) == 0
    )
    return df.join(F.broadcast(bloom_df), may_match, "left_semi"), df.join(
        F.broadcast(bloom_df), may_match, "left_anti"
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a row of `keys_df` on all of its columns.

    An exact semi join removes the false positives left by `split_by_bloom_filter`.
    """
    candidates_df, _ = split_by_bloom_filter(df, keys_df)
    return candidates_df.join(keys_df.distinct(), keys_df.columns, "left_semi")
