"""Detect benchmark items in a corpus, including paraphrased copies.

Each passage is projected into a latent semantic space and becomes a candidate for items with high
cosine similarity. The words around a candidate are then verified against the item by n-gram match,
longest common subsequence and presence of the answer. A low-rank space misses some weak matches,
so by default a lossless word-overlap filter generates additional candidates.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.batches import Batches, counts_to_offsets, iter_text_chunks
from monthwise.llm.clues import CandidateIndex, ngram_hashes
from monthwise.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    TermColumns,
    to_padded_rows,
    compute_idf,
    deduplicate_terms,
    hash_normalized_words,
    singular_vectors,
    iter_slices,
    hashes_to_terms,
)
from monthwise.llm.rows import exclude_keys, select_row_attributes, row_key
from monthwise.llm.verbatim import VerbatimSearch
from monthwise.runtime.folders import Workspace, materialize
from monthwise.sources.tables import literal_table

# Items are split into query pieces of at most this many words.
_QUERY_WORDS = 2 * PASSAGE_WORDS

# Limits the size of the cosine similarity matrix that a task holds in memory.
_COSINES_PER_BATCH = 1 << 19

# If an item has no answer, this many trailing words are used as its answer.
_TRAILING_WORDS = 5

_LEAK_METRICS = ("overlap", "answered", "cosine", "near_word")


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for matching text to an item. Overlaps are fractions of the item's IDF weight."""

    # Minimum overlap on its own, and minimum overlap when the answer appears verbatim.
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    # This many consecutive item words also count as a match, which catches partial quotes.
    min_run: int = 13
    # Fewer shared words than this are inconclusive, so shorter items only match verbatim.
    min_words: int = 8
    # Items with fewer alphanumeric characters than this match by chance and are skipped.
    min_chars: int = 10
    # Minimum cosine similarity for a passage to become a candidate for an item.
    min_cosine: float = 0.3
    # Whether the word-overlap filter adds candidates that the cosine search missed.
    exhaustive: bool = True


@dataclass(frozen=True)
class BenchmarkBlock:
    """A block of benchmark items with their words, answers and query pieces (rows of terms)."""

    ids: pa.Array
    words: list[np.ndarray]
    answers: list[np.ndarray]
    pieces: np.ndarray
    item_of_piece: np.ndarray
    verbatim: VerbatimSearch

    @classmethod
    def of(cls, block: pa.Table, min_words: int) -> BenchmarkBlock:
        def tokenize(column_name: str) -> list[np.ndarray]:
            hashes, counts = hash_normalized_words(block[column_name].combine_chunks())
            return np.split(hashes, counts_to_offsets(counts)[1:])[:-1]

        texts = tokenize("text")
        answers = tokenize("answer")
        valid_indices = [i for i, words in enumerate(texts) if len(words)]
        valid_items = block.take(pa.array(valid_indices, pa.int64()))
        words = [texts[i] for i in valid_indices]
        pieces = [np.array_split(item, -(-len(item) // _QUERY_WORDS)) for item in words]
        piece_sizes = np.array(
            [len(piece) for item in pieces for piece in item], np.int64
        )
        return cls(
            valid_items["item_id"].combine_chunks(),
            words,
            [
                answers[i] if len(answers[i]) else texts[i][-_TRAILING_WORDS:]
                for i in valid_indices
            ],
            to_padded_rows(
                np.concatenate([np.zeros(0, np.uint64), *words]),
                piece_sizes,
                _QUERY_WORDS,
            )[0],
            np.repeat(np.arange(len(words)), [len(item) for item in pieces]),
            VerbatimSearch.of(
                *(valid_items[name].combine_chunks() for name in ("text", "answer")),
                min_words,
            ),
        )


def longest_common_subsequence(
    item: np.ndarray, weights: np.ndarray, text: np.ndarray
) -> np.ndarray:
    """Return the maximum length and the maximum weight over all common subsequences."""
    scores = np.zeros((2, len(text) + 1))
    for word, gains in zip(
        item, np.column_stack([np.ones(len(item)), weights])[:, :, None]
    ):
        extended = scores[:, :-1] + gains * (text == word)
        scores[:, 1:] = np.maximum.accumulate(
            np.maximum(scores[:, 1:], extended), axis=1
        )
    return scores[:, -1]


def _ngram_hash_list(words: np.ndarray, length: int) -> list[int]:
    return ngram_hashes(words, length).tolist()


@dataclass(frozen=True)
class ItemMatcher:
    """Verifies candidates for one item, using its normalized IDF weights by position and word."""

    words: np.ndarray
    answer: np.ndarray
    shares: np.ndarray
    word_shares: dict[int, float]
    runs: frozenset[int]
    rules: LeakThresholds

    @classmethod
    def of(
        cls,
        words: np.ndarray,
        answer: np.ndarray,
        idf: np.ndarray,
        rules: LeakThresholds,
    ) -> Self:
        weights = idf[hashes_to_terms(words)] / idf[hashes_to_terms(words)].sum(
            dtype=float
        )
        unique_words, inverse = np.unique(words, return_inverse=True)
        word_weights = dict(
            zip(unique_words.tolist(), np.bincount(inverse, weights).tolist())
        )
        return cls(
            words,
            answer,
            weights,
            word_weights,
            frozenset(_ngram_hash_list(words, rules.min_run)),
            rules,
        )

    def clues(self, idf: np.ndarray) -> tuple[dict[int, float], float]:
        """Return word and n-gram weights, and a score threshold that every ``around`` match meets.

        The most frequent words, up to half the minimum overlap, are assumed to always be present.
        """
        min_overlap = min(
            self.rules.min_overlap, self.rules.min_overlap_with_answer, 1.0
        )
        if len(self.words) < self.rules.min_words:
            return dict.fromkeys(self.runs, 1.0), min_overlap
        unique_words = np.unique(self.words)
        weights = dict(self.word_shares)
        threshold = min_overlap
        for word in unique_words[
            np.argsort(idf[hashes_to_terms(unique_words)])
        ].tolist():
            if threshold - weights[word] >= min_overlap / 2:
                threshold -= weights.pop(word)
        return weights | dict.fromkeys(self.runs, 1.0), threshold - 1e-6

    def around(self, text: np.ndarray, start: int) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if the item matches near this passage, else None."""
        rules = self.rules
        window_end = start + PASSAGE_WORDS + len(self.words)
        window_start = max(start - len(self.words), 0)
        window = text[window_start:window_end]
        min_overlap = min(rules.min_overlap, rules.min_overlap_with_answer)
        has_ngram_match = not self.runs.isdisjoint(
            _ngram_hash_list(window, rules.min_run)
        )
        # Bag-of-words overlap is an upper bound on the weight of any common subsequence.
        upper_bound = sum(
            map(self.word_shares.get, self.word_shares.keys() & window.tolist())
        )
        if not has_ngram_match and upper_bound < min_overlap - 1e-9:
            return None
        length, overlap = (
            longest_common_subsequence(self.words, self.shares, window)
            .round(6)
            .tolist()
        )
        answer_len = len(self.answer)
        has_answer = _ngram_hash_list(self.answer, answer_len)[0] in _ngram_hash_list(
            text[window_start : window_end + answer_len], answer_len
        )
        meets_thresholds = (
            overlap >= (min_overlap if has_answer else rules.min_overlap)
            and length >= rules.min_words
        )
        return (overlap, has_answer) if has_ngram_match or meets_thresholds else None


def _project_passages(
    passages: np.ndarray, columns: TermColumns, vectors: np.ndarray
) -> np.ndarray:
    """Project L2-normalized passage vectors into the latent space, counting each term once."""
    unique_terms = deduplicate_terms(passages)
    squared_norms = np.square(columns.idf.take(unique_terms)).sum(axis=1, keepdims=True)
    return columns.multiply(unique_terms, vectors) / np.sqrt(
        np.maximum(squared_norms, 1)
    )


@dataclass(frozen=True)
class SearchContext:
    """State that a task needs to search its texts for one block of benchmark items."""

    items: BenchmarkBlock
    columns: TermColumns
    term_vectors: np.ndarray
    piece_vectors: np.ndarray
    checks: list[ItemMatcher]
    clues: CandidateIndex

    @classmethod
    def of(
        cls,
        items: BenchmarkBlock,
        columns: TermColumns,
        vectors: np.ndarray,
        rules: LeakThresholds,
    ) -> SearchContext:
        embeddings = _project_passages(items.pieces, columns, vectors)
        # Rescale so that each piece has cosine 1 with itself, regardless of projection loss.
        squared_norms = np.maximum(
            np.square(embeddings).sum(axis=1, keepdims=True), 1e-12
        )
        pairs = zip(items.words, items.answers)
        matchers = [
            ItemMatcher.of(words, answer, columns.idf, rules) for words, answer in pairs
        ]
        item_features = [matcher.clues(columns.idf) for matcher in matchers]
        candidate_index = CandidateIndex.of(
            item_features, list(map(len, items.words)), rules.min_run
        )
        return cls(
            items,
            columns,
            vectors,
            embeddings / squared_norms,
            matchers,
            candidate_index,
        )

    def _latent(self, strides: np.ndarray, passage_starts: np.ndarray) -> np.ndarray:
        passages = np.hstack([strides[passage_starts], strides[passage_starts + 1]])
        return _project_passages(passages, self.columns, self.term_vectors)

    def close_passages(
        self, strides: np.ndarray, passage_starts: np.ndarray, min_cosine: float
    ) -> dict[int, dict[int, float]]:
        """Map each item to the passages similar to any of its pieces, with their cosine scores."""
        candidates: dict[int, dict[int, float]] = {}
        for rows in iter_slices(
            len(passage_starts),
            1 + _COSINES_PER_BATCH // max(len(self.piece_vectors), 256),
        ):
            cosines = self._latent(strides, passage_starts[rows]) @ self.piece_vectors.T
            passage_idx, piece_idx = np.divmod(
                np.flatnonzero(cosines >= min_cosine), cosines.shape[1]
            )
            hits = (
                self.items.item_of_piece[piece_idx],
                passage_starts[rows][passage_idx],
                cosines[passage_idx, piece_idx],
            )
            for item, start, cosine in zip(*(column.tolist() for column in hits)):
                scores = candidates.setdefault(item, {})
                scores[start] = min(max(cosine, scores.get(start, cosine)), 1.0)
        return candidates

    def cosines(
        self, item: int, strides: np.ndarray, passage_starts: np.ndarray
    ) -> Iterator[float]:
        """Yield the max cosine to the item's pieces for the passages starting at these strides."""
        piece_start, piece_end = np.searchsorted(
            self.items.item_of_piece, [item, item + 1]
        )
        for rows in iter_slices(
            len(passage_starts),
            1 + _COSINES_PER_BATCH // max(piece_end - piece_start, 256),
        ):
            cosines = (
                self._latent(strides, passage_starts[rows])
                @ self.piece_vectors[piece_start:piece_end].T
            )
            yield from cosines.max(axis=1).clip(-1, 1).tolist()


def _find_leaks_in_batches(
    batches: Batches, search: SearchContext, rules: LeakThresholds
) -> Batches:
    for chunk in iter_text_chunks(batches):
        hashes, counts = hash_normalized_words(chunk["text"])
        strides, n_strides = to_padded_rows(hashes, counts, STRIDE, least=2)
        stride_to_text = np.repeat(np.arange(len(counts)), n_strides)
        word_offsets = counts_to_offsets(counts)
        stride_offsets = counts_to_offsets(n_strides)
        best_leaks: dict[tuple[int, int], tuple[float, bool, float, int]] = {}
        passages = np.flatnonzero(stride_to_text[:-1] == stride_to_text[1:])
        candidates = search.close_passages(strides, passages, rules.min_cosine)
        if rules.exhaustive:
            for item, passage_starts in search.clues.passages(
                hashes, word_offsets, stride_offsets
            ):
                scores = candidates.setdefault(item, {})
                unscored = passage_starts[
                    [
                        passage_start not in scores
                        for passage_start in passage_starts.tolist()
                    ]
                ]
                scores.update(
                    zip(unscored.tolist(), search.cosines(item, strides, unscored))
                )
        for item, scores in candidates.items():
            for cosine, stride in sorted(zip(scores.values(), scores), reverse=True):
                text_idx = stride_to_text[stride]
                if best_leaks.get((text_idx, item), ())[:2] == (1.0, True):
                    continue
                start = int(STRIDE * (stride - stride_offsets[text_idx]))
                words = hashes[word_offsets[text_idx] : word_offsets[text_idx + 1]]
                if match := search.checks[item].around(words, start):
                    leak = (*match, round(cosine, 3), start)
                    best_leaks[text_idx, item] = max(
                        leak, best_leaks.get((text_idx, item), leak)
                    )
        for text_idx, item, has_answer, word_idx in search.items.verbatim.copies(
            chunk["text"]
        ):
            stride = min(word_idx // STRIDE, n_strides[text_idx] - 2)
            (cosine,) = search.cosines(
                item, strides, stride_offsets[[text_idx]] + stride
            )
            leak = (1.0, has_answer, round(cosine, 3), int(STRIDE * stride))
            best_leaks[text_idx, item] = max(
                leak, best_leaks.get((text_idx, item), leak)
            )
        if best_leaks:
            text_indices, item_indices = map(list, zip(*best_leaks))
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"].take(text_indices),
                    "item_id": search.items.ids.take(item_indices),
                }
                | dict(zip(_LEAK_METRICS, map(list, zip(*best_leaks.values()))))
            )


def _is_searchable(rules: LeakThresholds) -> Column:
    return F.regexp_count("text", F.lit(r"[\p{L}\p{M}\p{N}]")) >= max(
        rules.min_chars, 1
    )


def find_unsearchable_items(
    benchmark: DataFrame, rules: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return ``item_id`` and ``text`` of the items too short for ``find_leaks`` to search for."""
    return benchmark.filter(~_is_searchable(rules)).select("item_id", "text").distinct()


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[pa.Table]:
    """Yield the benchmark in blocks of about ``block_chars`` to bound the data sent to tasks."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        "item_id", "text", answer.cast("string").alias("answer")
    ).distinct()
    total_chars = (
        items.agg(F.sum(F.length(F.concat_ws(" ", "text", "answer")))).first()[0] or 0
    )
    n_blocks = -(-total_chars // block_chars)
    for block_id in range(n_blocks):
        block_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        yield block_df.toArrow().sort_by(
            [(name, "ascending") for name in items.columns]
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakThresholds = LeakThresholds(),
    rank: int = 128,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return ``row_key`` and ``leaks`` (best match first) for each text that contains an item.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer`` column. Each leak has the
    ``overlap``, ``answered`` (whether the answer is present), the passage's ``cosine`` similarity,
    ``near_word`` (the passage's starting word offset) and the ``item_id``. Leaks are sorted by
    these fields in that order. Matching ignores case and punctuation.

    Items shorter than ``rules.min_words`` only match verbatim and in full. Items shorter than
    ``rules.min_chars`` are skipped; a warning reports their count, and ``find_unsearchable_items``
    lists them.

    The corpus is scanned once to compute IDF, then twice per benchmark block of ``block_chars``:
    once for the SVD of the given ``rank`` and once for the search. It is never shuffled.
    """
    texts = docs.select("text")
    keyed_texts = docs.select(row_key().alias("row_key"), "text")
    schema = (
        f"row_key {keyed_texts.schema['row_key'].dataType.simpleString()}, "
        f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, "
        "overlap double, answered boolean, cosine double, near_word bigint"
    )
    idf, n_passages = compute_idf(texts)
    leak_dfs = [literal_table(docs.sparkSession, [], schema)]
    if n_unsearchable := find_unsearchable_items(benchmark, rules).count():
        message = f"items of under {rules.min_chars} letters and digits cannot be searched for"
        warnings.warn(f"{message}: {n_unsearchable}", stacklevel=2)
    with Workspace() as workspace:
        for block in _iter_benchmark_blocks(
            benchmark.filter(_is_searchable(rules)), block_chars
        ):
            if (items := BenchmarkBlock.of(block, rules.min_words)).words:
                columns = TermColumns.used_by(items.pieces, idf)
                vectors = singular_vectors(
                    texts, n_passages, items.pieces, columns, rank
                )
                search = SearchContext.of(items, columns, vectors, rules)
                search_batches = partial(
                    _find_leaks_in_batches, search=search, rules=rules
                )
                leak_dfs.append(
                    workspace.store(keyed_texts.mapInArrow(search_batches, schema))
                )
        leaks = F.sort_array(
            F.collect_set(F.struct(*_LEAK_METRICS, "item_id")), asc=False
        )
        grouped = reduce(lambda acc, df: acc.union(df), leak_dfs).groupBy("row_key")
        return materialize(grouped.agg(leaks.alias("leaks")))


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``leaks`` per input row, given ``find_leaks`` output.

    Texts are searched in full. Null or empty text is never flagged, and an empty benchmark flags
    nothing. Null items are ignored and duplicate items count once. Rows with a duplicate or null id
    are evaluated independently on their own text. Other columns are ignored, and empty input
    returns an empty result.
    """
    return select_row_attributes(docs, leaks).select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the input rows for which ``find_leaks`` found no leaks, unchanged."""
    return exclude_keys(docs, leaks)
