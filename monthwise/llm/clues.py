"""Lossless prefilter for candidate passages that have enough of an item's words in or near them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from monthwise.llm.batches import (
    ODD_MULTIPLIER,
    counts_to_offsets,
    positions_within_runs,
)
from monthwise.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    N_TERM_BUCKETS,
    hashes_to_terms,
)

# Weights are scaled by this factor and rounded up to integers so that cumulative sums are exact.
_WEIGHT_SCALE = 1 << 30

# Items are processed in batches of roughly this many feature hits.
_HITS_PER_BATCH = 1 << 19


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every n-gram of ``n`` consecutive words."""
    if len(word_hashes) < n:
        return word_hashes[:0]
    return np.correlate(word_hashes, np.full(n, ODD_MULTIPLIER).cumprod())


@dataclass(frozen=True)
class CandidateIndex:
    """Weighted word and n-gram hashes (features) per item, with each item's weight threshold.

    A feature counts once for each passage that contains it or is within the item's ``reach`` of it.
    """

    hashes: np.ndarray
    weights: np.ndarray
    items: np.ndarray
    needed: np.ndarray
    reach: np.ndarray
    run_length: int

    @classmethod
    def of(
        cls,
        item_specs: Sequence[tuple[dict[int, float], float]],
        max_distances: list[int],
        ngram_size: int,
    ) -> CandidateIndex:
        item_features, thresholds = zip(*item_specs)
        weights = np.array(
            [weight for features in item_features for weight in features.values()]
        )
        return cls(
            np.array(
                [feature for features in item_features for feature in features],
                np.uint64,
            ),
            np.ceil(weights * _WEIGHT_SCALE).astype(np.int64),
            np.repeat(np.arange(len(item_features)), list(map(len, item_features))),
            np.maximum(np.array(thresholds) * _WEIGHT_SCALE, 1).astype(np.int64),
            np.array(max_distances),
            ngram_size,
        )

    def _hits(self, word_hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hits as (feature ids, word positions), sorted in that order, per batch of items."""
        features = np.concatenate(
            [word_hashes, ngram_hashes(word_hashes, self.run_length)]
        )
        bucket_mask = np.zeros(N_TERM_BUCKETS, bool)
        bucket_mask[hashes_to_terms(self.hashes)] = True
        positions = np.flatnonzero(bucket_mask[hashes_to_terms(features)])
        positions = positions[np.argsort(features[positions], kind="stable")]
        starts = np.searchsorted(features[positions], self.hashes)
        counts = np.searchsorted(features[positions], self.hashes, "right") - starts
        batch_ids = (
            counts_to_offsets(counts)[np.searchsorted(self.items, self.items)]
            // _HITS_PER_BATCH
        )
        for batch_id in np.unique(batch_ids[counts > 0]):
            batch_features = np.flatnonzero(batch_ids == batch_id)
            feature_ids = np.repeat(batch_features, counts[batch_features])
            yield feature_ids, positions[
                starts[feature_ids] + positions_within_runs(counts[batch_features])
            ] % len(word_hashes)

    def passages(
        self,
        word_hashes: np.ndarray,
        word_starts: np.ndarray,
        stride_starts: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item that meets its threshold, with the start strides of matching passages."""
        word_to_text = np.repeat(np.arange(len(word_starts) - 1), np.diff(word_starts))
        last_passage = np.diff(stride_starts) - 2
        n_strides = stride_starts[-1]
        for feature_ids, positions in self._hits(word_hashes):
            item_ids = self.items[feature_ids]
            text_ids = word_to_text[positions]
            word_offset = positions - word_starts[text_ids]
            max_distance = self.reach[item_ids]
            base_offset = item_ids * n_strides + stride_starts[text_ids]
            starts = base_offset + np.maximum(
                (word_offset - max_distance - PASSAGE_WORDS) // STRIDE + 1, 0
            )
            ends = (
                base_offset
                + np.minimum(
                    (word_offset + max_distance) // STRIDE, last_passage[text_ids]
                )
                + 1
            )
            repeat_hits = np.flatnonzero(feature_ids[1:] == feature_ids[:-1]) + 1
            starts[repeat_hits] = np.maximum(starts[repeat_hits], ends[repeat_hits - 1])

            boundaries = np.concatenate([starts, ends])
            weights = self.weights[feature_ids]
            order = np.argsort(boundaries)
            boundaries = boundaries[order]
            running_weights = np.concatenate([weights, -weights])[order].cumsum()
            matches = np.flatnonzero(
                running_weights >= self.needed[boundaries // n_strides]
            )
            lengths = boundaries[matches + 1] - boundaries[matches]
            flat_indices = np.repeat(
                boundaries[matches], lengths
            ) + positions_within_runs(lengths)
            matched_items, item_starts = np.unique(
                flat_indices // n_strides, return_index=True
            )
            yield from zip(
                matched_items.tolist(),
                np.split(flat_indices % n_strides, item_starts[1:]),
            )
