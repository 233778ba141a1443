"""Helpers for vectorized processing of Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Keeps a task's temporary arrays small, regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20

# Rolling hash multiplier: 2**64 over the golden ratio. It is odd, so multiplying loses no bits.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Arrays are split into stripes and summed in two stages: per group of tasks, then globally.
_STRIPES, _TASKS_PER_RUN = 64, 512

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Yield batch slices with about ``chunk_bytes`` of ``text`` each, never splitting a text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.unique(
            (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True
        )[1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the word count of each text.

    Words are delimited by the ASCII ``separators``, which must include the space. A null text has
    no words. Hashing is vectorized over eight-byte blocks and creates no per-word strings.
    """
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    buffer = b" ".join([b"", *encoded, b" " * 8])
    in_word = np.frombuffer(
        buffer.translate(bytes(n not in separators for n in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    text_starts = counts_to_offsets(np.array([len(text) + 1 for text in encoded]))

    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_words = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    offsets = 8 * (positions_within_runs(extra_blocks) + 1)
    blocks = (
        uint64_view[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix64(blocks ^ mix64(offsets.astype(np.uint64))))
    return mix64(hashes + sizes.astype(np.uint64)), np.diff(
        np.searchsorted(starts, text_starts)
    )


def _compute_stripes(
    batches: Batches, compute: Callable[[Batches], np.ndarray]
) -> Batches:
    for stripe_id, stripe in enumerate(
        np.array_split(compute(batches).ravel(), _STRIPES)
    ):
        if stripe.any():
            yield pa.record_batch(
                {"stripe": [stripe_id], "sums": [stripe.astype("<f8").tobytes()]}
            )


def _sum_stripes(batches: Batches) -> Batches:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe_id, sums in zip(batch["stripe"].to_pylist(), batch["sums"]):
            totals[stripe_id] = totals.get(stripe_id, 0) + np.frombuffer(
                sums.as_buffer(), "<f8"
            )
    for stripe_id, total in totals.items():
        yield pa.record_batch({"stripe": [stripe_id], "sums": [total.tobytes()]})


def sum_partition_arrays(
    df: DataFrame, compute: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-size arrays that ``compute`` returns for each partition.

    The arrays are reduced stripe by stripe on the executors, so the driver collects only the total.
    """
    schema = "stripe bigint, sums binary"
    partial_sums = df.mapInArrow(partial(_compute_stripes, compute=compute), schema)
    grouped_df = partial_sums.withColumn(
        "run", F.floor(F.spark_partition_id() / _TASKS_PER_RUN)
    )
    group_sums = grouped_df.repartition("stripe", "run").mapInArrow(
        _sum_stripes, schema
    )
    stripe_sums = (
        group_sums.repartition("stripe").mapInArrow(_sum_stripes, schema).toArrow()
    )
    total = np.zeros(shape)
    stripes = np.array_split(total.reshape(-1), _STRIPES)
    for stripe_id, sums in zip(stripe_sums["stripe"].to_pylist(), stripe_sums["sums"]):
        stripes[stripe_id][:] = np.frombuffer(sums.as_buffer(), "<f8")
    return total
