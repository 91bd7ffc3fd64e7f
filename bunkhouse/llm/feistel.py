"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

Uses an alternating Feistel network (Black and Rogaway, "Ciphers with Arbitrary Finite Domains",
CT-RSA 2002). The digits at even and odd positions form the two halves, and each round adds a keyed hash
of one half to the other, digit by digit. Each digit is reduced modulo its radix, so results stay in range.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by `key`. Set `inverse` to apply the inverse permutation."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, tweak: str) -> Column:
        """Encrypt or decrypt `digits`, preserving their `radices`. Each `tweak` selects a separate permutation."""
        derived_key = sha256(f"{tweak}:{self.key}".encode()).hexdigest()
        rounds = (
            F.sequence(F.lit(ROUNDS - 1), F.lit(0))
            if self.inverse
            else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
        )

        def apply_round(state: Column, round_num: Column, radices: Column) -> Column:
            fixed_half = F.array_join(
                F.filter(state, lambda _, i: i % 2 != round_num % 2).cast(
                    "array<string>"
                ),
                ",",
            )
            seed = F.sha2(
                F.concat_ws(
                    ":", F.lit(derived_key), round_num, F.size(state), fixed_half
                ),
                256,
            )

            def shift_digit(digit: Column, index: Column, seed: Column) -> Column:
                shift = F.conv(
                    F.left(F.sha2(F.concat_ws(":", seed, index), 256), F.lit(15)),
                    16,
                    10,
                ).cast("bigint")
                shifted = F.pmod(
                    digit - shift if self.inverse else digit + shift,
                    F.get(radices, index),
                )
                return F.when(index % 2 == round_num % 2, shifted).otherwise(digit)

            return let(
                seed,
                lambda seed: F.transform(
                    state, lambda digit, i: shift_digit(digit, i, seed)
                ),
            )

        def apply_all_rounds(radices: Column) -> Column:
            return F.aggregate(
                rounds,
                digits.cast("array<bigint>"),
                lambda state, i: apply_round(state, i, radices),
            )

        return let(radices, apply_all_rounds)
