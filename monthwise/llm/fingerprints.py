"""Polynomial rolling hashes that support concatenation and prefix removal without rehashing.

The fingerprint of a sequence x1, x2, ... holds its length and, in each of several independent hash
*lanes*, the polynomial x1 + x2 b + x3 b^2 + ... modulo a prime (Karp and Rabin, 1987). Fingerprints
form a monoid under concatenation: the suffix is multiplied by b raised to the prefix length. Since
b has a modular inverse, a known prefix can also be removed. All operations are column expressions.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.llm.expressions import array_literal, make_struct

_DIGIT_BITS = 8


@dataclass(frozen=True)
class FingerprintFamily:
    """A seeded family of rolling hashes. The prime is below 2**31, so products fit in 64 bits."""

    seed: int = 0
    n_lanes: int = 4
    prime: int = 2**31 - 1

    @property
    def lanes(self) -> list[str]:
        """The names of the fingerprint's hash fields, excluding ``length``."""
        return [f"lane_{i}" for i in range(self.n_lanes)]

    def stronger(self) -> FingerprintFamily:
        """Return an independent family with twice as many lanes, for use after a hash collision."""
        return replace(self, seed=self.seed + 1, n_lanes=2 * self.n_lanes)

    def of(self, length: Column, values: Iterable[Column]) -> Column:
        """Build a fingerprint from a length and one value per lane."""
        residues = [F.pmod(value.cast("long"), F.lit(self.prime)) for value in values]
        return make_struct(
            length=length.cast("long"), **dict(zip(self.lanes, residues, strict=True))
        )

    def _by_lane(self, length: Column, lane_fn: Callable[[str], Column]) -> Column:
        return self.of(length, map(lane_fn, self.lanes))

    def empty(self) -> Column:
        """Return the fingerprint of the empty sequence."""
        return self._by_lane(F.lit(0), lambda _: F.lit(0))

    def of_item(self, *fields: Column | str) -> Column:
        """Return the fingerprint of a single item."""
        return self._by_lane(
            F.lit(1), lambda lane: F.xxhash64(F.lit(f"{self.seed} {lane}"), *fields)
        )

    def _power(self, lane: str, exponent: Column) -> Column:
        """Raise the lane's base to an integer power mod the prime, with a table lookup per byte."""
        base = random.Random(f"{self.seed} {lane}").randrange(2, self.prime)
        exponent = F.pmod(exponent, F.lit(self.prime - 1))
        product = F.lit(1)
        for shift in range(0, self.prime.bit_length(), _DIGIT_BITS):
            powers = [
                pow(base, digit << shift, self.prime)
                for digit in range(1 << _DIGIT_BITS)
            ]
            digit = F.shiftright(exponent, shift) % len(powers)
            product = (
                product
                * F.get(array_literal(powers, "long"), digit.cast("int"))
                % self.prime
            )
        return product

    def shifted(self, fingerprint: Column, lane: str, offset: Column) -> Column:
        """Return a sequence's lane hash shifted by ``offset`` positions, which may be negative."""
        return fingerprint[lane] * self._power(lane, offset) % self.prime

    def concat(self, prefix: Column, suffix: Column) -> Column:
        """Return the fingerprint of ``prefix`` followed by ``suffix``."""
        return self._by_lane(
            prefix["length"] + suffix["length"],
            lambda lane: prefix[lane] + self.shifted(suffix, lane, prefix["length"]),
        )

    def after(self, fingerprint: Column, prefix: Column) -> Column:
        """Return the fingerprint of the suffix after ``prefix``, which must start the sequence."""
        difference = make_struct(
            **{lane: fingerprint[lane] - prefix[lane] for lane in self.lanes}
        )
        return self._by_lane(
            fingerprint["length"] - prefix["length"],
            lambda lane: self.shifted(difference, lane, -prefix["length"]),
        )
