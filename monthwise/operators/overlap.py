"""Exact pairwise intersection sizes for many sets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.numbers import bit_mask

_BITS_PER_WORD = 64


def intersection_sizes(
    members: DataFrame, member_col: str, set_col: str, sets: int
) -> DataFrame:
    """Return ``set_a``, ``set_b`` and ``shared`` for intersecting sets, with ``set_a <= set_b``.

    Sets are numbered from 0 to ``sets - 1``, and duplicate memberships are allowed. A set paired
    with itself gives its cardinality. To avoid generating pairs per member, each member is encoded
    as a bitmap of its sets, and the bitmaps of a set's members are summed per bit position.
    """
    word_index = F.floor(F.col(set_col) / _BITS_PER_WORD)
    set_mask = bit_mask(F.col(set_col) % _BITS_PER_WORD)
    words = [
        F.bit_or(F.when(word_index == n, set_mask).otherwise(0))
        for n in range(max(1, math.ceil(sets / _BITS_PER_WORD)))
    ]
    bitmaps = members.groupBy(member_col).agg(F.array(*words).alias("bitmap"))

    bit_positions = F.sequence(F.lit(0), F.lit(_BITS_PER_WORD - 1))
    memberships = (
        bitmaps.select("bitmap", F.posexplode("bitmap").alias("word_a", "word"))
        .filter(F.col("word") != 0)
        .withColumn("bit_a", F.explode(bit_positions))
        .filter(F.getbit("word", "bit_a") == 1)
        .select("word_a", "bit_a", F.posexplode("bitmap").alias("word_b", "word"))
        .filter((F.col("word") != 0) & (F.col("word_b") >= F.col("word_a")))
    )
    bit_sums = F.expr(
        f"array({', '.join(f'sum(getbit(word, {n}))' for n in range(_BITS_PER_WORD))})"
    )
    return (
        memberships.groupBy("word_a", "bit_a", "word_b")
        .agg(bit_sums.alias("sums"))
        .select("*", F.posexplode("sums").alias("bit_b", "shared"))
        .select(
            (F.col("word_a") * _BITS_PER_WORD + F.col("bit_a")).alias("set_a"),
            (F.col("word_b") * _BITS_PER_WORD + F.col("bit_b")).alias("set_b"),
            "shared",
        )
        .filter((F.col("shared") > 0) & (F.col("set_a") <= F.col("set_b")))
    )
