"""Exact set membership using a Bloom filter cascade, evaluated as a native column expression.

The first level contains the members. The second contains the first level's false positives, the
third the members that are false positives of the second, and so on until a level has none. See
Larisch et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers" (2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.expressions import array_literal
from monthwise.runtime.folders import Workspace

# Each level is sized to produce one false positive per this many inserted keys.
_SHRINK_FACTOR = 8

# The cascade is serialized with every task, so its size is checked before each level is built.
MAX_BITS = 1 << 26


def _bit_positions(key: Column, depth: int, num_hashes: int, num_bits: int) -> Column:
    seeds = F.sequence(F.lit(1), F.lit(num_hashes))
    return F.transform(
        seeds, lambda seed: F.pmod(F.xxhash64(F.lit(depth), seed, key), F.lit(num_bits))
    )


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter stored as 64-bit words. ``depth`` seeds its hash functions."""

    depth: int
    hashes: int
    words: tuple[int, ...]

    def admits(self, key: Column) -> Column:
        words = array_literal(self.words, "long")
        return F.forall(
            _bit_positions(key, self.depth, self.hashes, 64 * len(self.words)),
            lambda bit: F.getbit(words[F.shiftright(bit, 6)], (bit % 64).cast("int"))
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact for the members and universe it was built from.

    Other keys may be false positives.
    """

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Check that the key matches the first level and is not one of its false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.admits(key) & ~is_member
        return is_member


def _build_level(
    keys_df: DataFrame,
    depth: int,
    num_included: int,
    num_excluded: int,
    remaining_bits: int,
) -> BloomLevel:
    num_hashes = math.ceil(
        math.log2(_SHRINK_FACTOR * max(num_excluded / num_included, 1))
    )
    num_words = math.ceil(num_included * num_hashes / math.log(2) / 64)
    if 64 * num_words > remaining_bits:
        raise ValueError(
            f"level {depth} needs {64 * num_words} bits; raise max_bits or split the list"
        )
    bits_df = keys_df.select(
        F.explode(
            _bit_positions(F.col("key"), depth, num_hashes, 64 * num_words)
        ).alias("bit")
    )
    words_by_index = dict(
        bits_df.groupBy(F.shiftright("bit", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")))
        .collect()
    )
    return BloomLevel(
        depth, num_hashes, tuple(words_by_index.get(i, 0) for i in range(num_words))
    )


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bits: int = MAX_BITS
) -> BloomCascade:
    """Build a cascade that distinguishes ``members_df`` from all other keys in ``universe_df``.

    Both inputs need a ``key`` column; nulls are ignored and duplicates are allowed. The universe is
    scanned twice, and only the few keys that pass the first level are shuffled. The cascade uses
    tens of bits per member, growing logarithmically with the size of the universe.
    """
    key, levels = F.col("key"), []
    with Workspace() as workspace:
        included_df = workspace.store(members_df.select("key").dropna().distinct())
        excluded_df = universe_df.select("key").dropna()
        num_included, num_excluded = included_df.count(), excluded_df.count()
        while num_included:
            used_bits = sum(64 * len(level.words) for level in levels)
            levels.append(
                _build_level(
                    included_df,
                    len(levels),
                    num_included,
                    num_excluded,
                    max_bits - used_bits,
                )
            )
            candidates_df = excluded_df.filter(levels[-1].admits(key)).distinct()
            # Catalyst would push an anti-join below distinct() and shuffle every row of a hot key.
            flagged_df = candidates_df.join(
                included_df.withColumn("held", F.lit(True)), "key", "left"
            )
            false_positives_df = workspace.store(
                flagged_df.filter(F.col("held").isNull()).select("key")
            )
            included_df, excluded_df, num_included, num_excluded = (
                false_positives_df,
                included_df,
                false_positives_df.count(),
                num_included,
            )
    return BloomCascade(tuple(levels))
