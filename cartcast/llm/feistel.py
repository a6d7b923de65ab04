"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    lit,
    pmod,
    sha2,
    transform,
    when,
    xxhash64,
)

from cartcast.llm.expressions import let

_PASSES = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Map an array of ``digits``, each less than its radix, bijectively to another array with the same radices.

    Uses an alternating Feistel network. Each round shifts every other digit by an offset derived from the SHA-256
    of the key and the remaining digits. Those digits are left unchanged, which makes the round invertible.
    """

    def apply_round(state: Column, round_idx: Column) -> Column:
        fixed_digits = F.filter(state, lambda _, i: i % 2 != round_idx % 2)
        hash_inputs = concat(array(round_idx), radices, fixed_digits).cast(
            "array<string>"
        )

        def shift_digits(digest: Column) -> Column:
            def shift_digit(digit: Column, i: Column) -> Column:
                offset = pmod(xxhash64(digest, i), radices[i])
                shifted = pmod(
                    digit - offset if inverse else digit + offset, radices[i]
                ).cast("int")
                return when(i % 2 == round_idx % 2, shifted).otherwise(digit)

            return transform(state, shift_digit)

        return let(sha2(concat_ws(":", key, hash_inputs), 256), shift_digits)

    return aggregate(lit(sorted(range(_PASSES), reverse=inverse)), digits, apply_round)
