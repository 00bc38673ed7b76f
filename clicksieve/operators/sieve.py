"""Prefilter rows by join key so that only potential matches have to be shuffled.

Uses a Bloom filter stored as a table. A key's hash selects one 64-bit word and a few bits within it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Limits the broadcast size. Beyond about five million keys, the filter saturates and false positives increase.
WORDS = 1 << 19
_BITS_PER_KEY = 4


class PrefilterResult(NamedTuple):
    """A disjoint split of all input rows. ``suspects`` contains every match plus a few false positives."""

    suspects: DataFrame
    others: DataFrame


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> PrefilterResult:
    """Split the rows, without shuffling them, by whether their keys may be in ``lookup``.

    Key types must match on both sides, and null is treated as a value. Each output rescans ``rows``.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda acc, position: acc.bitwiseOR(call_function("shiftleft", one, position)),
        bit_positions,
        lit(0),
    )
    word_index = pmod(key_hash, lit(WORDS))
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    return PrefilterResult(
        *(
            probed.filter(condition).select(*rows.columns)
            for condition in (may_match, ~may_match)
        )
    )
