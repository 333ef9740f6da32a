"""Ruling out rows without a shuffle, by a Bloom filter of bounded size. It takes built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

# The filter is broadcast as at most 2**20 words of 64 bits, however many keys it holds.
_WORD_BITS = 20
_BITS_PER_KEY = 3
# With this many keys, the filter lets about half of all other rows through.
MAX_BLOOM_FILTER_KEYS = 32 * 2**_WORD_BITS


def with_bloom_filter_flag(rows: DataFrame, listed: DataFrame, *on: str) -> DataFrame:
    """Add ``maybe_listed``: true on every row whose columns ``on`` equal those of a listed row, and on a few others."""
    digest = f"xxhash64({', '.join(on)})"
    bits = (
        f"shiftleft(1L, int(shiftright({digest}, {6 * number}) & 63))"
        for number in range(_BITS_PER_KEY)
    )
    slot = {
        "filter_word": expr(f"shiftrightunsigned({digest}, {64 - _WORD_BITS})"),
        "key_bits": expr(" | ".join(bits)),
    }
    words = (
        listed.withColumns(slot)
        .groupBy("filter_word")
        .agg(bit_or("key_bits").alias("filter_bits"))
    )
    probed = rows.withColumns(slot).join(broadcast(words), "filter_word", "left")
    return probed.select(
        *rows.columns, expr("(filter_bits & key_bits) <=> key_bits AS maybe_listed")
    )
