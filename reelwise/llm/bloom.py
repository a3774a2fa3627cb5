"""A size-bounded Bloom filter that keeps unmatched rows out of a join's shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words to broadcast. Extra keys only send more false positives to the exact join.
MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 6


def split_by_presence(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on ``key`` in the materialized ``lookup_df``."""
    n_words = min(lookup_df.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = F.pmod(F.xxhash64(key), F.lit(n_words))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64({key}) >> {shift} & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)
