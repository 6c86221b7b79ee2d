"""A keyed permutation of short digit strings, using only built-in Spark functions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

from tallyloom.llm.columns import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Apply a keyed permutation to a mixed-radix digit array, or its inverse if ``inverse`` is set.

    A Feistel network encrypts the digits: alternating rounds shift the even and odd positions by a
    keyed hash of the other half. The first digit is then incremented, and the network is run in
    reverse. The mapping is therefore a bijection for each key and ``tweak``, and unlike plain
    encryption it has no fixed points, however small the format's domain is.
    """
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())

    def run_round(state: Column, step: Column) -> Column:
        """Encrypt for a negative step, increment the first digit at 0, and decrypt otherwise."""
        round_number = F.abs(step)
        fixed_half = F.filter(state, lambda _, index: (index + round_number) % 2 == 1)
        seed = concat_ws(
            "|", key_digest, tweak, round_number, fixed_half.cast("array<string>")
        )

        def get_shift(seed: Column, index: Column) -> Column:
            digest = sha2(concat_ws("#", seed, index), 256)
            amount = conv(substring(digest, 1, 12), 16, 10).cast("bigint")
            return (
                when(step == 0, when(index == 0, -1 if inverse else 1).otherwise(0))
                .when((index + round_number) % 2 == 1, 0)
                .otherwise(when(step < 0, 1).otherwise(-1) * amount)
            )

        return let(
            seed,
            lambda seed: transform(
                state,
                lambda digit, index: pmod(
                    digit + get_shift(seed, index), radices[index]
                ),
            ),
        )

    steps = sequence(lit(-ROUNDS), lit(ROUNDS))
    return aggregate(steps, digits.cast("array<bigint>"), run_round)
