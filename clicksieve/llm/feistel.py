"""A keyed permutation of mixed-radix numbers, as a Spark expression.

This is an alternating Feistel network with digit-wise addition, as in the FFX mode of Bellare,
Rogaway and Spies (2010). The digits at even and odd indices form the two halves. Each round adds a
keyed hash of one half to the other, modulo each digit's own radix, so every digit stays in its range
and running the rounds in reverse inverts the permutation.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    lit,
    pmod,
    sha2,
    transform,
    when,
    xxhash64,
)

from clicksieve.llm.expressions import bind

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Map an array of at least two digits to another with the same radices. The permutation differs per tweak."""
    secret = lit(hashlib.sha256(key.encode()).hexdigest())
    rounds = list(range(ROUNDS))

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_active(i: Column) -> Column:
            return i % 2 == round_index % 2

        def shift(digest: Column, digit: Column, i: Column) -> Column:
            offset = pmod(xxhash64(digest, i), radices[i])
            return pmod(digit - offset if inverse else digit + offset, radices[i]).cast(
                "int"
            )

        def update_active_half(digest: Column) -> Column:
            return transform(
                state,
                lambda digit, i: when(is_active(i), shift(digest, digit, i)).otherwise(
                    digit
                ),
            )

        other_half = F.filter(state, lambda _, i: ~is_active(i))
        message = concat_ws(
            "|", tweak, round_index, radices.cast("string"), other_half.cast("string")
        )
        # SHA-384 is a truncated hash, so prefixing the key is not vulnerable to length extension attacks.
        return bind(sha2(concat(secret, message), 384), update_active_half)

    return aggregate(lit(rounds[::-1] if inverse else rounds), digits, apply_round)
