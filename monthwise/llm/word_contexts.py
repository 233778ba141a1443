"""Per-word neighbour lists, for a vocabulary whose class assignments fit on one page.

The page is broadcast, so a task can process all neighbours of a word together. The contexts are
written once and the exchange steps only read them: nothing is shuffled or stored between steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from monthwise.llm.batches import Batches, counts_to_offsets
from monthwise.llm.word_profiles import (
    AFTER,
    BEFORE,
    ITSELF,
    ShardLayout,
    Profiles,
    repartition_by_shard,
    get_update_slots,
    iter_word_aligned_chunks,
)

Context = dict[str, np.ndarray]

# Columns per side: each word's number of distinct neighbours, the neighbour IDs, and their counts.
_FIELDS_BY_SIDE = {
    AFTER: ("after_sizes", "after_words", "after_counts"),
    BEFORE: ("before_sizes", "before_words", "before_counts"),
}

# Counting transitions needs only the forward columns; building profiles needs both directions.
FORWARD_FIELDS = ("words", "loops", *_FIELDS_BY_SIDE[AFTER])
BIDIRECTIONAL_FIELDS = (*FORWARD_FIELDS, *_FIELDS_BY_SIDE[BEFORE])


def _pack_min_width(values: np.ndarray) -> bytes:
    """Serialise the values in the narrowest dtype that fits, with the item size as a final byte."""
    dtype = np.min_scalar_type(values.max(initial=0))
    return values.astype(dtype).tobytes() + bytes([dtype.itemsize])


def _contexts(batches: Batches, layout: ShardLayout) -> Batches:
    for _, keys, counts in iter_word_aligned_chunks(batches, 4 << layout.page_bits):
        sides = keys >> layout.page_bits & 3
        neighbours = keys & (layout.page_words - 1)
        is_self = sides == ITSELF
        arrays, word_idx = {
            "words": neighbours[is_self],
            "loops": counts[is_self],
        }, np.cumsum(is_self)
        for side, fields in _FIELDS_BY_SIDE.items():
            side_idx = np.flatnonzero(sides == side)
            sizes = np.bincount(word_idx[side_idx], minlength=word_idx[-1])
            arrays |= dict(zip(fields, (sizes, neighbours[side_idx], counts[side_idx])))
        slots = get_update_slots(arrays["words"])
        packed = {name: [_pack_min_width(values)] for name, values in arrays.items()}
        yield pa.record_batch(
            {"first_turn": [slots.min()], "last_turn": [slots.max()]} | packed
        )


def build_word_contexts(entries: DataFrame, layout: ShardLayout) -> DataFrame:
    """Merge ``build_bigram_entries`` output into rows of complete word contexts.

    Each row covers a range of update slots, from ``first_turn`` to ``last_turn``.
    """
    array_fields = ", ".join(f"{name} binary" for name in BIDIRECTIONAL_FIELDS)
    schema = f"first_turn bigint, last_turn bigint, {array_fields}"
    return repartition_by_shard(entries).mapInArrow(
        partial(_contexts, layout=layout), schema
    )


def read_contexts(batches: Batches) -> Iterator[Context]:
    """Yield each row as a dict of zero-copy NumPy arrays."""
    for batch in batches:
        for i in range(len(batch)):
            buffers = {name: batch[name][i].as_buffer() for name in batch.schema.names}
            yield {
                name: np.frombuffer(buf[:-1], f"u{buf[-1]}")
                for name, buf in buffers.items()
            }


def count_transitions(
    context: Context, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the class transition counts of the context's words, flattened in row-major order."""
    word_classes = classes.take(context["words"]).astype(np.int64)
    sizes, neighbours, counts = map(context.get, _FIELDS_BY_SIDE[AFTER])
    cells = np.repeat(word_classes * n_classes, sizes) + classes.take(neighbours)
    self_loops = np.bincount(
        word_classes * (n_classes + 1), context["loops"], n_classes**2
    )
    return (np.bincount(cells, counts, n_classes**2) + self_loops).astype(np.int64)


def iter_profile_blocks(
    context: Context, classes: np.ndarray, n_classes: int, block_size: int
) -> Iterator[Profiles]:
    """Yield the context's ``Profiles`` under ``classes``, in blocks of ``block_size`` words."""
    words = context["words"].astype(np.int64)
    width = 2 * n_classes
    offsets = {
        side: counts_to_offsets(context[fields[0]])
        for side, fields in _FIELDS_BY_SIDE.items()
    }
    for start, end in pairwise([*range(0, len(words), block_size), len(words)]):
        dense = np.zeros((end - start) * width)
        row_offsets = np.arange(end - start) * width
        for side, fields in _FIELDS_BY_SIDE.items():
            sizes, neighbours, counts = map(context.get, fields)
            span = slice(offsets[side][start], offsets[side][end])
            base_idx = np.repeat(row_offsets + side * n_classes, sizes[start:end])
            dense += np.bincount(
                base_idx + classes.take(neighbours[span]), counts[span], len(dense)
            )
        nonzero = np.flatnonzero(dense > 0)
        word_ids = words[start:end]
        self_loops = context["loops"][start:end].astype(np.int64)
        counts = np.int64(dense[nonzero])
        yield Profiles(
            word_ids,
            classes[word_ids].astype(np.int64),
            self_loops,
            *divmod(nonzero, width),
            counts,
        )
