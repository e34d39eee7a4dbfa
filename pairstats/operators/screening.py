"""Exclude non-matching rows from a join's shuffle using a Bloom filter of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pairstats.operators.columns import aggregate
from pairstats.session import broadcast_bytes

# The bitmap has as many 64-bit words as the broadcast limit allows, regardless of the key count.
_BYTES_PER_WORD = 128
_MIN_FILTER_WORDS = 1 << 19


def split_by_membership_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys are definitely not in ``lookup_df`` and possible matches.

    ``df`` is not shuffled. The possible matches include false positives: the rate is 3% at one
    million keys per 64 MiB of the broadcast limit, and grows with more keys.
    """
    num_words = max(
        _MIN_FILTER_WORDS, broadcast_bytes(df.sparkSession) // _BYTES_PER_WORD
    )
    word_index = f"pmod(xxhash64({', '.join(keys)}), {num_words}) AS _word"
    bit_mask = f"shiftleft(1L, pmod(hash({', '.join(keys)}), 64))"
    bitmap = aggregate(
        lookup_df.selectExpr(*keys, word_index),
        ["_word"],
        f"bit_or({bit_mask}) AS _bits",
    )
    joined = df.selectExpr("*", word_index).join(broadcast(bitmap), "_word", "left")
    may_match = expr(f"(ifnull(_bits, 0) & {bit_mask}) != 0")
    return joined.filter(~may_match).select(df.columns), joined.filter(
        may_match
    ).select(df.columns)
