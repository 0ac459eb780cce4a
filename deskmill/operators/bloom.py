"""Prefilter a large stored table to the rows whose keys may match a batch, before any shuffle.

Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007), in which each key sets a few bits of one 64-bit word.
Spark builds the filter as an aggregate with one row per non-empty word and probes it with a broadcast join. Its size is
therefore bounded by both the number of keys in the batch and the configured number of words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# These settings give a false positive rate of about 1 in 200 at eight million keys. The rate rises with more keys.
FILTER_WORDS = 1 << 21
BITS_PER_KEY = 5

_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": _MICROSECOND_TIMESTAMP_FORMAT,
    "timestampFormat": _MICROSECOND_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


def fingerprint(*columns: Column | str) -> Column:
    """Return a fixed-size 16-byte hash of the columns. The hash is null-safe: null matches only null."""
    indexed_struct = F.named_struct(
        *(arg for i, column in enumerate(columns) for arg in (F.lit(str(i)), column))
    )
    return F.unhex(
        F.substring(
            F.sha2(F.to_json(indexed_struct, _LOSSLESS_JSON_OPTIONS), 256), 1, 32
        )
    )


def apply_bloom_filter(
    df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    num_words: int = FILTER_WORDS,
) -> DataFrame:
    """Keep rows whose key (null included) is in ``build_df``, plus a few false positives, without shuffling ``df``."""
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64({hash_sql}), {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    word_index = F.expr(f"pmod({hash_sql}, {num_words})")
    mask = F.expr(" | ".join(bit_exprs))
    cast_keys_df = build_df.select(
        *(F.col(name).try_cast(df.schema[name].dataType).alias(name) for name in keys)
    )
    bloom_df = cast_keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        [word_index == F.col("_word"), F.col("_bits").bitwiseAND(mask) == mask],
        "left_semi",
    )
