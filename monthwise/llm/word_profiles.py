"""Distributed counts of how often each class precedes and follows each word.

Word IDs start at 0, in descending order of frequency. Class assignments are stored with one row per
*page* of consecutive IDs. Bigrams are sharded by the neighbour's page, so a join with that page
maps neighbours to classes. The ``shelf`` column holds the shard ID. Rows hold packed,
bounded-length arrays of keys and counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.batches import Batches
from monthwise.runtime import sizing

PACKED_SCHEMA = "shelf bigint, keys binary, counts binary"

# A neighbour's position relative to the word. Every word has an ITSELF entry, which counts its
# self-loops (the times it follows itself).
AFTER, BEFORE, ITSELF = range(3)

# Each word maps to one update slot, and a step may move the words in a contiguous range of slots.
NUM_UPDATE_SLOTS = 1 << 16

_PAGE_BITS = 20
_MIN_STRIPES, _STRIPE_TOKENS = 32, 1 << 20
_ROW_ENTRIES, _ENTRIES_AT_ONCE = 1 << 18, 1 << 19

Entries = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning of words into pages, and of each page's entries into stripes.

    A shard is one stripe of one page. If the class assignments of all words are small enough to
    broadcast, there is a single page.
    """

    n_classes: int
    n_words: int
    page_bits: int
    stripes: int

    @classmethod
    def of(cls, n_classes: int, n_words: int, n_tokens: int) -> ShardLayout:
        stripes = max(1 << (n_tokens // _STRIPE_TOKENS).bit_length(), _MIN_STRIPES)
        is_small = (
            n_words * np.min_scalar_type(n_classes - 1).itemsize <= sizing.SMALL_BYTES
        )
        return cls(
            n_classes,
            n_words,
            n_words.bit_length() if is_small else _PAGE_BITS,
            stripes,
        )

    @property
    def page_words(self) -> int:
        return 1 << self.page_bits

    @property
    def n_pages(self) -> int:
        return -(-self.n_words // self.page_words)

    @property
    def class_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_classes - 1)

    def shelves(self, page_ids: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the shard IDs. Later pages hold rarer words, so they need fewer stripes."""
        stripes = [
            max(self.stripes >> i.bit_length(), _MIN_STRIPES)
            for i in range(self.n_pages)
        ]
        return page_ids * self.stripes + (words & (np.array(stripes) - 1)[page_ids])


def get_update_slots(words: np.ndarray) -> np.ndarray:
    """Reverse the low bits of each word ID, so that a stripe's words get contiguous slots."""
    n_bits = NUM_UPDATE_SLOTS.bit_length() - 1
    return sum((words >> bit & 1) << (n_bits - 1 - bit) for bit in range(n_bits))


def _sum_by_key(parts: list[Entries]) -> Entries:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _row(shelf: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    downcast = counts.astype(np.min_scalar_type(counts.max()))
    # Byte-shuffle the keys (all first bytes, then all second bytes, and so on), because sorted
    # keys compress far better that way.
    planes = keys.view(np.uint8).reshape(-1, 8).T
    return {
        "shelf": int(shelf),
        "keys": planes.copy().tobytes(),
        "counts": downcast.tobytes(),
    }


def unpack_rows(batches: Batches) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each row with its keys and counts decoded into arrays."""
    for batch in batches:
        for i in range(len(batch)):
            (row,) = batch.slice(i, 1).to_pylist()
            planes = np.frombuffer(row["keys"], np.uint8).reshape(8, -1)
            keys = np.column_stack(planes).view(np.int64).ravel()
            yield row, keys, np.frombuffer(
                row["counts"], f"u{len(row['counts']) // len(keys)}"
            )


def _pack_by_shard(
    shards: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(shards.astype(np.min_scalar_type(shards.max())), kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(shards[order])) + 1)
    return pa.RecordBatch.from_pylist(
        [_row(shards[idx[0]], keys[idx], counts[idx]) for idx in groups]
    )


def _merge_shard_entries(
    batches: Batches, whole: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sum each shard's counts by key.

    Yields one result per shard if ``whole`` is set, otherwise partial sums that may share keys.
    """
    for shard, rows in groupby(unpack_rows(batches), lambda item: item[0]["shelf"]):
        parts, n_pending = [], 0
        for _, keys, counts in rows:
            if n_pending >= _ENTRIES_AT_ONCE and n_pending >= len(parts[0][0]):
                parts, n_pending = [_sum_by_key(parts)], 0
                if not whole:
                    yield shard, *parts.pop()
            parts.append((keys, counts))
            n_pending += len(keys)
        yield shard, *_sum_by_key(parts)


def iter_word_aligned_chunks(
    batches: Batches, width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard's summed entries in chunks split on word boundaries.

    Each word occupies a range of ``width`` keys.
    """
    for shard, keys, counts in _merge_shard_entries(batches, whole=True):
        chunk_starts = np.unique(
            np.searchsorted(keys, keys[::_ROW_ENTRIES] // width * width)
        )
        for start, end in pairwise([*chunk_starts, len(keys)]):
            yield shard, keys[start:end], counts[start:end]


def repartition_by_shard(entries: DataFrame) -> DataFrame:
    return entries.repartition("shelf").sortWithinPartitions("shelf")


def build_bigram_entries(words: np.ndarray, layout: ShardLayout) -> Batches:
    """Yield packed bigram counts for a sequence of word IDs, one side at a time.

    The sequence wraps around: the first word follows the last.
    """
    n_bits = layout.n_words.bit_length()
    if 2 * n_bits > 62:
        raise ValueError(
            f"{layout.n_words} different words do not fit in 64-bit bigram keys"
        )

    def pack(
        word: np.ndarray, side: int, neighbour: np.ndarray, freq: np.ndarray
    ) -> pa.RecordBatch:
        keys = (word << 2 | side) << layout.page_bits | neighbour & (
            layout.page_words - 1
        )
        return _pack_by_shard(
            layout.shelves(neighbour >> layout.page_bits, word), keys, freq
        )

    for side, shift in ((AFTER, -1), (BEFORE, 1)):
        pairs, counts = np.unique(
            words << n_bits | np.roll(words, shift), return_counts=True
        )
        word_ids, neighbour_ids = np.divmod(pairs, 1 << n_bits)
        if (not_self := word_ids != neighbour_ids).any():
            yield pack(
                word_ids[not_self], side, neighbour_ids[not_self], counts[not_self]
            )
    starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
    yield pack(
        word_ids[starts],
        ITSELF,
        word_ids[starts],
        np.add.reduceat(counts * ~not_self, starts),
    )


def _compact(batches: Batches) -> Batches:
    for shard, keys, counts in _merge_shard_entries(batches, whole=False):
        for start in range(0, len(keys), _ROW_ENTRIES):
            chunk = slice(start, start + _ROW_ENTRIES)
            yield pa.RecordBatch.from_pylist([_row(shard, keys[chunk], counts[chunk])])


def build_neighbour_lists(entries: DataFrame) -> DataFrame:
    """Compact the output of ``build_bigram_entries`` into fewer, larger rows."""
    return repartition_by_shard(entries).mapInArrow(_compact, PACKED_SCHEMA)


def _count_classes(batches: Batches, layout: ShardLayout) -> Batches:
    for row, keys, counts in unpack_rows(batches):
        classes = np.frombuffer(row["classes"], layout.class_type)[
            keys & (layout.page_words - 1)
        ]
        keys, counts = _sum_by_key(
            [((keys >> layout.page_bits) * layout.n_classes + classes, counts)]
        )
        words = keys // (4 * layout.n_classes)
        yield _pack_by_shard(
            layout.shelves(words >> layout.page_bits, words), keys, counts
        )


def _profiles(batches: Batches, n_classes: int) -> Batches:
    for shard, *chunk in iter_word_aligned_chunks(batches, 4 * n_classes):
        cells = Profiles.of(*chunk, n_classes).transitions(n_classes).ravel()
        yield pa.RecordBatch.from_pylist([_row(shard, *chunk) | {"cells": cells}])


def build_class_profiles(
    neighbours: DataFrame, pages: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Build packed ``Profiles`` for all words from the class assignments in ``pages``.

    The ``cells`` column holds each row's contribution to the transition counts.
    """
    page_id = F.expr(f"shelf div {layout.stripes}")
    shards = neighbours.select("shelf").distinct().withColumn("page", page_id)
    replicated_pages = pages.join(shards.hint("shuffle_hash"), "page")
    joined = neighbours.join(replicated_pages.hint("merge"), "shelf")
    class_counts = joined.mapInArrow(
        partial(_count_classes, layout=layout), PACKED_SCHEMA
    )
    merge = partial(_profiles, n_classes=layout.n_classes)
    return repartition_by_shard(class_counts).mapInArrow(
        merge, f"{PACKED_SCHEMA}, cells array<bigint>"
    )


@dataclass(frozen=True)
class Profiles:
    """A block of ``words`` with their ``classes``, self-loop counts (``loops``) and neighbours.

    The other arrays count the remaining neighbours as a sparse COO matrix, sorted by row.
    ``owners`` holds the row, an index into ``words``. ``cells`` holds the column: the neighbour's
    class, offset by the number of classes if the neighbour precedes the word.
    """

    words: np.ndarray
    classes: np.ndarray
    loops: np.ndarray
    owners: np.ndarray
    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, n_classes: int) -> Profiles:
        words = keys // (4 * n_classes)
        counts = counts.astype(np.int64)
        cells = keys - words * (4 * n_classes)
        is_self = cells >= ITSELF * n_classes
        classes = cells[is_self] - ITSELF * n_classes
        word_idx = np.cumsum(is_self)[~is_self]
        return cls(
            words[is_self],
            classes,
            counts[is_self],
            word_idx,
            cells[~is_self],
            counts[~is_self],
        )

    def transitions(self, n_classes: int) -> np.ndarray:
        """Return the class transition counts for the bigrams that start with these words."""
        flat_idx = self.classes[self.owners] * 2 * n_classes + self.cells
        table = np.bincount(flat_idx, self.counts, 2 * n_classes**2).reshape(
            n_classes, -1
        )
        self_loops = np.diag(np.bincount(self.classes, self.loops, n_classes))
        return (table[:, :n_classes] + self_loops).astype(np.int64)
