"""Composable polynomial hashes for fingerprinting sequences of turns.

The *product* of a sequence holds its ``turns`` and ``words`` counts and, modulo each of four
primes, the polynomial ``x0 + x1 B + x2 B^2 + ...`` of its turn hashes. The product of a
concatenation depends only on those of its two parts: the appended polynomial is multiplied by a
power of B. Since B has a modular inverse, a prefix can also be removed.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64, zeroifnull

from askloom.functions.columns import bigint_array_literal

# The largest primes under 2^28: a product of two residues, or a sum of 2^35, fits in a bigint.
PRIMES = (268_435_399, 268_435_367, 268_435_361, 268_435_337)

_DIGIT_BITS = 7


class Product(NamedTuple):
    """The column expressions for one element of the monoid."""

    turns: Column
    words: Column
    lanes: Sequence[Column]

    def as_columns(self, prefix: str) -> dict[str, Column]:
        """Flatten into columns named with ``prefix``, which can be aggregated without a sort."""
        lanes = {f"{prefix}_lane{i}": lane for i, lane in enumerate(self.lanes)}
        return {f"{prefix}_turns": self.turns, f"{prefix}_words": self.words, **lanes}


class Monoid:
    """Operations on products. Different ``seed`` values give independent fingerprints."""

    def __init__(self, seed: int = 0, primes: Sequence[int] = PRIMES) -> None:
        rng = random.Random(seed)
        self.seed = seed
        self._fields = [(prime, rng.randrange(2, prime)) for prime in primes]

    def column_names(self, prefix: str) -> list[str]:
        """Return the column names of the product stored under ``prefix``."""
        return list(self.stored(prefix).as_columns(prefix))

    def stored(self, prefix: str) -> Product:
        """Read the product stored under ``prefix``, treating nulls as the empty sequence."""
        lanes = [zeroifnull(f"{prefix}_lane{i}") for i in range(len(self._fields))]
        return Product(
            zeroifnull(f"{prefix}_turns"), zeroifnull(f"{prefix}_words"), lanes
        )

    def term(self, content: Column, word_count: Column, position: Column) -> Product:
        """Return a turn's term at a zero-based position. A product is the sum of its terms."""
        hashes = [
            pmod(xxhash64(lit(self.seed), lit(i), content), lit(prime))
            for i, (prime, _) in enumerate(self._fields)
        ]
        return Product(lit(1), word_count, self._shifted(hashes, position))

    def reduced(self, total: Product) -> Product:
        """Convert a sum of terms to a product by reducing each lane modulo its prime."""
        lanes = [
            pmod(lane, lit(prime))
            for lane, (prime, _) in zip(total.lanes, self._fields)
        ]
        return total._replace(lanes=lanes)

    def joined(self, head: Product, tail: Product) -> Product:
        """Return the product of the concatenation of ``head`` and ``tail``."""
        lanes = [
            a + b for a, b in zip(head.lanes, self._shifted(tail.lanes, head.turns))
        ]
        return self.reduced(
            Product(head.turns + tail.turns, head.words + tail.words, lanes)
        )

    def after(self, head: Product, full: Product) -> Product:
        """Return the product of the suffix left by removing the prefix ``head`` from ``full``."""
        lanes = [b - a for a, b in zip(head.lanes, full.lanes)]
        suffix_lanes = self._shifted(lanes, -head.turns)
        return Product(full.turns - head.turns, full.words - head.words, suffix_lanes)

    def _shifted(self, lanes: Sequence[Column], offset: Column) -> list[Column]:
        return [
            _multiply_by_power_mod(lane, base, offset, prime)
            for lane, (prime, base) in zip(lanes, self._fields)
        ]


def _multiply_by_power_mod(
    value: Column, base: int, exponent: Column, prime: int
) -> Column:
    """Compute ``value * base ** exponent % prime`` with a small lookup table per exponent digit."""
    exponent = pmod(exponent, lit(prime - 1)).cast("int")
    for shift in range(0, prime.bit_length(), _DIGIT_BITS):
        powers = bigint_array_literal(
            pow(base, n << shift, prime) for n in range(2**_DIGIT_BITS)
        )
        digit = shiftright(exponent, shift).bitwiseAND(2**_DIGIT_BITS - 1)
        value = pmod(value * powers[digit], lit(prime))
    return value
