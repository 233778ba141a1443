"""Word classes by exchange clustering, for a class-based bigram model.

Words move to the class that maximises the corpus likelihood; see Martin, Liermann and Ney,
"Algorithms for Bigram and Trigram Word Clustering" (1998). As in Uszkoreit and Brants (2008), each
task reassigns a subset of its words against a shared snapshot, and the counts are then recomputed.
"""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.batches import Batches
from monthwise.llm.word_contexts import (
    BIDIRECTIONAL_FIELDS,
    FORWARD_FIELDS,
    count_transitions,
    iter_profile_blocks,
    read_contexts,
    build_word_contexts,
)
from monthwise.llm.word_profiles import (
    NUM_UPDATE_SLOTS,
    ShardLayout,
    Profiles,
    build_class_profiles,
    build_neighbour_lists,
    get_update_slots,
    unpack_rows,
)
from monthwise.runtime.folders import Workspace

log = logging.getLogger(__name__)

_WORD_BLOCK_SIZE = 1024
_PAGE_SCHEMA = "page bigint, classes binary"
_MEMBERSHIP_SCHEMA = "number bigint, word_class bigint"


def transition_counts(profiles_df: DataFrame, n_classes: int) -> np.ndarray:
    """Sum the partial counts in ``cells`` into a class-to-class transition matrix."""
    cell_sums = (
        profiles_df.select(F.posexplode("cells")).groupBy("pos").sum("col").toArrow()
    )
    table = np.zeros(n_classes * n_classes)
    table[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return table.reshape(n_classes, n_classes)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + delta) - _n_log_n(counts)


def log_likelihood(table: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood, in nats."""
    return float(_n_log_n(table).sum() - 2 * _n_log_n(table.sum(axis=1)).sum())


def compute_move_gains(table: np.ndarray, profiles: Profiles) -> np.ndarray:
    """Return, per word and class, the change in ``log_likelihood`` from moving only that word."""
    word_idx = profiles.owners
    cells = profiles.cells
    counts = profiles.counts
    current = profiles.classes
    self_loops = profiles.loops
    n_classes = len(table)
    stacked = np.vstack([table.T, table])
    class_totals = table.sum(axis=1)
    diag = table.diagonal()
    rows = np.arange(len(current))
    neighbour_counts = np.zeros((len(current), 2 * n_classes))
    neighbour_counts[word_idx, cells] = counts
    after = neighbour_counts[:, :n_classes]
    before = neighbour_counts[:, n_classes:]
    word_freqs = after.sum(axis=1) + self_loops

    # Rare words share a few distinct counts, so compute each term once per distinct value.
    distinct, inverse = np.unique(word_freqs, return_inverse=True)
    gains = (-2 * _n_log_n_delta(class_totals, distinct[:, None]))[inverse]
    distinct, inverse = np.unique(counts * len(stacked) + cells, return_inverse=True)
    terms = _n_log_n_delta(
        stacked[distinct % len(stacked)], distinct[:, None] // len(stacked)
    )
    lengths = np.bincount(word_idx, minlength=len(current))
    starts = np.searchsorted(word_idx, rows)
    for length in np.unique(lengths):
        bucket = np.flatnonzero(lengths == length)
        gains[bucket] += terms[
            inverse[np.arange(length)[:, None] + starts[bucket]]
        ].sum(axis=0)

    # Correct the cells that change twice: those between the source and destination classes, and
    # the destination's diagonal cell.
    word, dst = np.nonzero(after + before + self_loops[:, None])
    src = current[word]
    outgoing = after[word, dst]
    incoming = before[word, dst]
    gains[word, dst] += (
        _n_log_n_delta(table[dst, src] - incoming, after[word, src])
        - _n_log_n_delta(table[dst, src], after[word, src])
        + _n_log_n_delta(table[src, dst] - outgoing, before[word, src])
        - _n_log_n_delta(table[src, dst], before[word, src])
        + _n_log_n_delta(diag[dst] + outgoing, incoming + self_loops[word])
        - _n_log_n_delta(diag[dst], incoming)
    )

    off_diag = counts * (cells % n_classes != current[word_idx])
    removal_delta = (
        np.bincount(
            word_idx,
            _n_log_n_delta(stacked[cells, current[word_idx]], -off_diag),
            len(current),
        )
        + _n_log_n_delta(
            diag[current], -(after[rows, current] + before[rows, current] + self_loops)
        )
        - 2 * _n_log_n_delta(class_totals[current], -word_freqs)
    )
    gains += removal_delta[:, None]
    gains[rows, current] = 0
    return gains


def _select_best_classes(table: np.ndarray, profiles: Profiles) -> np.ndarray:
    """Return each word's best class, keeping the current one if gains are within rounding error."""
    gains = compute_move_gains(table, profiles)
    epsilon = 1e-14 * _n_log_n(table.sum())
    return np.where(gains.max(axis=1) > epsilon, gains.argmax(axis=1), profiles.classes)


def _assign_initial_classes(words: np.ndarray, layout: ShardLayout) -> np.ndarray:
    return np.minimum(words, layout.n_classes - 1).astype(layout.class_type)


def _count_local_transitions(
    batches: Batches, page: Broadcast, n_classes: int
) -> Batches:
    row_counts = (
        count_transitions(ctx, page.value, n_classes) for ctx in read_contexts(batches)
    )
    yield pa.record_batch(
        {"cells": [sum(row_counts, np.zeros(n_classes**2, np.int64))]}
    )


def _find_local_moves(
    batches: Batches, page: Broadcast, table: np.ndarray, turns: range
) -> Batches:
    """Yield the words in update slots ``turns`` that should move, with their new classes."""
    for context in read_contexts(batches):
        blocks = iter_profile_blocks(context, page.value, len(table), _WORD_BLOCK_SIZE)
        best = np.concatenate([_select_best_classes(table, block) for block in blocks])
        words = context["words"].astype(np.int32)
        slots = get_update_slots(words)
        is_move = (
            (best != page.value[words]) & (slots >= turns.start) & (slots < turns.stop)
        )
        yield pa.record_batch(
            {"words": [words[is_move]], "classes": [np.int32(best[is_move])]}
        )


def _get_local_memberships(batches: Batches, page: Broadcast) -> Batches:
    for context in read_contexts(batches):
        words = context["words"].astype(np.int64)
        yield pa.record_batch(
            {"number": words, "word_class": np.int64(page.value[words])}
        )


class _BroadcastClustering:
    """Class assignments broadcast as a single page. Each step collects only the moves."""

    def __init__(
        self, contexts: DataFrame, n_classes: int, classes: np.ndarray
    ) -> None:
        self._contexts, self._classes = contexts, classes
        self._page = contexts.sparkSession.sparkContext.broadcast(classes)
        count_fn = partial(
            _count_local_transitions, page=self._page, n_classes=n_classes
        )
        counts_df = contexts.select(*FORWARD_FIELDS).mapInArrow(
            count_fn, "cells array<bigint>"
        )
        self.table = transition_counts(counts_df, n_classes)

    def exchanged(self, turns: range) -> _BroadcastClustering:
        overlaps_slots = (F.col("last_turn") >= turns.start) & (
            F.col("first_turn") < turns.stop
        )
        find_moves = partial(
            _find_local_moves, page=self._page, table=self.table, turns=turns
        )
        active_df = self._contexts.filter(overlaps_slots).select(*BIDIRECTIONAL_FIELDS)
        moves = active_df.mapInArrow(
            find_moves, "words array<int>, classes array<int>"
        ).toArrow()
        words, new_classes = (
            col.combine_chunks().flatten().to_numpy() for col in moves.columns
        )
        classes = self._classes.copy()
        classes[words] = new_classes
        return _BroadcastClustering(self._contexts, len(self.table), classes)

    def members(self) -> DataFrame:
        get_memberships = partial(_get_local_memberships, page=self._page)
        return self._contexts.select("words").mapInArrow(
            get_memberships, _MEMBERSHIP_SCHEMA
        )

    def release(self) -> None:
        self._page.destroy()


def _init_pages(batches: Batches, layout: ShardLayout) -> Batches:
    for batch in batches:
        for page in batch["id"].to_pylist():
            words = page * layout.page_words + np.arange(layout.page_words)
            classes = _assign_initial_classes(words, layout)
            yield pa.record_batch({"page": [page], "classes": [classes.tobytes()]})


def _apply_moves(
    batches: Batches, layout: ShardLayout, table: np.ndarray, turns: range
) -> Batches:
    """Yield partial pages with the words in update slots ``turns`` moved to their best class."""
    for _, keys, counts in unpack_rows(batches):
        profiles = Profiles.of(keys, counts, len(table))
        words = keys // (4 * len(table))
        slots = get_update_slots(words)
        active_idx = np.flatnonzero((slots >= turns.start) & (slots < turns.stop))
        classes = profiles.classes.astype(layout.class_type)
        block_starts = np.flatnonzero(np.diff(words[active_idx], prepend=-1))[
            ::_WORD_BLOCK_SIZE
        ]
        for block_idx in np.split(active_idx, block_starts)[1:]:
            block = Profiles.of(keys[block_idx], counts[block_idx], len(table))
            classes[np.searchsorted(profiles.words, block.words)] = (
                _select_best_classes(table, block)
            )
        page_ids, offsets = np.divmod(profiles.words, layout.page_words)
        packed = {
            "places": [offsets.astype(np.uint32).tobytes()],
            "classes": [classes.tobytes()],
        }
        yield pa.record_batch({"page": page_ids[:1]} | packed)


def _merge_page_parts(batches: Batches, layout: ShardLayout) -> Batches:
    pages: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            page = pages.setdefault(
                row["page"], np.zeros(layout.page_words, layout.class_type)
            )
            offsets = np.frombuffer(row["places"], np.uint32)
            page[offsets] = np.frombuffer(row["classes"], layout.class_type)
    for page_id, page in pages.items():
        yield pa.record_batch({"page": [page_id], "classes": [page.tobytes()]})


def _extract_memberships(batches: Batches, n_classes: int) -> Batches:
    for _, keys, counts in unpack_rows(batches):
        profiles = Profiles.of(keys, counts, n_classes)
        yield pa.record_batch(
            {"number": profiles.words, "word_class": profiles.classes}
        )


class _PartitionedClustering:
    """Class assignments held in a DataFrame, for a vocabulary of any size.

    Each step joins the assignments to the neighbour lists and materialises all profiles.
    """

    def __init__(
        self,
        neighbours: DataFrame,
        layout: ShardLayout,
        workspace: Workspace,
        pages: DataFrame,
    ) -> None:
        self._lists = neighbours
        self._layout = layout
        self._work = workspace
        self._profiles = workspace.store(
            build_class_profiles(neighbours, pages, layout)
        )
        self.table = transition_counts(self._profiles, layout.n_classes)

    def exchanged(self, turns: range) -> _PartitionedClustering:
        layout = self._layout
        schema = "page bigint, places binary, classes binary"
        apply_moves = partial(
            _apply_moves, layout=layout, table=self.table, turns=turns
        )
        parts = self._profiles.drop("cells").mapInArrow(apply_moves, schema)
        pages = parts.repartition("page").mapInArrow(
            partial(_merge_page_parts, layout=layout), _PAGE_SCHEMA
        )
        return _PartitionedClustering(self._lists, layout, self._work, pages)

    def members(self) -> DataFrame:
        get_memberships = partial(
            _extract_memberships, n_classes=self._layout.n_classes
        )
        return self._profiles.drop("cells").mapInArrow(
            get_memberships, _MEMBERSHIP_SCHEMA
        )

    def release(self) -> None:
        self._work.release(self._profiles)


Clustering = _BroadcastClustering | _PartitionedClustering


def init_clustering(
    entries: DataFrame, layout: ShardLayout, workspace: Workspace
) -> Clustering:
    """Build the initial clustering from the output of ``build_bigram_entries``.

    The most frequent words each get their own class, and all other words share the last one.
    """
    if layout.n_pages <= 1:
        classes = _assign_initial_classes(np.arange(layout.n_words), layout)
        return _BroadcastClustering(
            workspace.store(build_word_contexts(entries, layout)),
            layout.n_classes,
            classes,
        )
    page_ids = entries.sparkSession.range(layout.n_pages)
    pages = page_ids.mapInArrow(partial(_init_pages, layout=layout), _PAGE_SCHEMA)
    return _PartitionedClustering(
        workspace.store(build_neighbour_lists(entries)), layout, workspace, pages
    )


def run_exchange_clustering(
    current: Clustering, tolerance: float, steps: int | None
) -> Clustering:
    """Return the optimised clustering, which exposes ``members()`` and a transition ``table``.

    Sweeps over the vocabulary repeat until one gains at most ``tolerance`` nats per token, or
    until the optional ``steps`` limit is reached. Each step may move up to half of the words.
    Simultaneous moves can conflict; such a step is rolled back and retried with half as many
    words. The result is independent of both the partitioning and the number of pages.
    """
    slot = 0
    n_slots = NUM_UPDATE_SLOTS // 2
    n_steps = 0
    n_rollbacks = 0
    baseline = log_likelihood(current.table)
    while steps is None or n_steps < steps:
        slots = range(slot, min(slot + n_slots, NUM_UPDATE_SLOTS))
        table = current.table
        candidate = current.exchanged(slots)
        improved = log_likelihood(candidate.table) > log_likelihood(table)
        (current if improved else candidate).release()
        n_steps += 1
        if improved:
            current = candidate
        elif (candidate.table != table).any() and len(slots) > 1:
            n_slots = len(slots) // 2
            n_rollbacks = n_rollbacks + 1
            continue
        slot = slots.stop % NUM_UPDATE_SLOTS
        n_slots = min(2 * n_slots, NUM_UPDATE_SLOTS // 2)
        if slot == 0:
            gain = (log_likelihood(current.table) - baseline) / max(table.sum(), 1)
            log.info(
                "sweep gained %.5f nats per token; %d steps, %d undone",
                gain,
                n_steps,
                n_rollbacks,
            )
            if gain <= tolerance:
                break
            baseline = log_likelihood(current.table)
    return current
