"""Latent semantic analysis of passages, using a randomised SVD of their TF-IDF matrix.

The matrix has one row per corpus passage and is never materialized. Each task multiplies its own
rows and returns only fixed-size partial sums. The decomposition is the single-pass Nyström method
from Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from monthwise.llm.batches import (
    Batches,
    hash_words,
    counts_to_offsets,
    positions_within_runs,
    sum_partition_arrays,
    iter_text_chunks,
)

# Number of hash buckets for words. One extra term id is reserved for padding short passages.
N_TERM_BUCKETS = 1 << 20
PADDING_TERM = N_TERM_BUCKETS

# A passage is two strides long, so any span of one stride is fully contained in some passage.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_OVERSAMPLING = 8
_ROWS_PER_BATCH = 64
_PASSAGES_PER_BATCH = 8192
_NOT_ALPHANUMERIC = bytes(n for n in range(128) if not chr(n).isalnum())
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


def iter_slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased alphanumeric words, and the word count per text."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    )
    return hash_words(normalized, _NOT_ALPHANUMERIC)


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(N_TERM_BUCKETS - 1)).astype(np.int32)


def to_padded_rows(
    hashes: np.ndarray, counts: np.ndarray, width: int, least: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text's terms into at least ``least`` padded rows of length ``width``.

    Returns the rows and the row count per text.
    """
    n_rows = np.maximum(-(-counts // width), least)
    padded = np.full(n_rows.sum() * width, PADDING_TERM, np.int32)
    starts = np.repeat(width * counts_to_offsets(n_rows)[:-1], counts)
    padded[starts + positions_within_runs(counts)] = hashes_to_terms(hashes)
    return padded.reshape(-1, width), n_rows


def _count_passage_frequencies(batches: Batches) -> np.ndarray:
    """Count the passages containing each term. Index ``PADDING_TERM`` holds the passage total."""
    frequencies = np.zeros(N_TERM_BUCKETS + 1)
    for chunk in iter_text_chunks(batches):
        passages = np.sort(
            to_padded_rows(*hash_normalized_words(chunk["text"]), PASSAGE_WORDS)[0],
            axis=1,
        )
        is_first = np.diff(passages, axis=1, prepend=np.int32(-1)) != 0
        np.add.at(frequencies, passages[is_first & (passages != PADDING_TERM)], 1.0)
        frequencies[PADDING_TERM] += len(passages)
    return frequencies


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's smoothed IDF over all passages, and the number of passages."""
    frequencies = sum_partition_arrays(
        texts, _count_passage_frequencies, (N_TERM_BUCKETS + 1,)
    )
    idf = 1 + np.log((1 + frequencies[PADDING_TERM]) / (1 + frequencies))
    idf[PADDING_TERM] = 0
    return idf.astype(np.float32), int(frequencies[PADDING_TERM])


def deduplicate_terms(passages: np.ndarray) -> np.ndarray:
    """Sort each row and replace duplicate terms with padding, so no repeated word dominates."""
    sorted_terms = np.sort(passages, axis=1)
    sorted_terms[:, 1:][sorted_terms[:, 1:] == sorted_terms[:, :-1]] = PADDING_TERM
    return sorted_terms


def tfidf_norms(passages: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row's TF-IDF vector, or 1 for an empty row."""
    sorted_terms = np.sort(passages, axis=1)
    positions = np.arange(passages.shape[1], dtype=np.int32)
    is_first = np.diff(sorted_terms, axis=1, prepend=np.int32(-1)) != 0
    prior_counts = positions - np.maximum.accumulate(positions * is_first, axis=1)
    # The first n odd numbers sum to n squared, which gives the squared term frequency.
    squares = np.square(idf.take(sorted_terms)) * (2 * prior_counts + 1).astype(
        np.float32
    )
    return np.sqrt(np.maximum(squares.sum(axis=1), 1))


@dataclass(frozen=True)
class TermColumns:
    """Maps terms to matrix columns. Out-of-vocabulary terms share column 0, which is ignored."""

    idf: np.ndarray
    of_term: np.ndarray
    count: int

    @classmethod
    def used_by(cls, passages: np.ndarray, idf: np.ndarray) -> TermColumns:
        vocabulary = np.unique(passages[passages != PADDING_TERM])
        term_to_column = np.zeros(
            N_TERM_BUCKETS + 1, np.min_scalar_type(len(vocabulary))
        )
        term_to_column[vocabulary] = np.arange(1, len(vocabulary) + 1)
        return cls(idf, term_to_column, len(vocabulary) + 1)

    def multiply(self, passages: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passages' TF-IDF vectors by ``matrix``, whose row 0 must be zero."""
        product = np.empty((len(passages), 1, matrix.shape[1]), np.float32)
        weights = self.idf.take(passages)[:, None, :]
        columns = self.of_term.take(passages)
        for rows in iter_slices(len(passages), _ROWS_PER_BATCH):
            np.matmul(
                weights[rows], matrix.take(columns[rows], axis=0), out=product[rows]
            )
        return product[:, 0]

    def add_gram_product(
        self, total: np.ndarray, passages: np.ndarray, matrix: np.ndarray
    ) -> None:
        """Add ``A.T @ A @ matrix`` to ``total``, where A holds the passages' unit TF-IDF vectors."""
        projections = (
            self.multiply(passages, matrix)
            / tfidf_norms(passages, self.idf)[:, None] ** 2
        )
        indices = np.flatnonzero(self.of_term.take(passages))
        entries = np.sort(
            passages.take(indices).astype(np.int64) << 32 | indices // passages.shape[1]
        )
        starts = np.flatnonzero(np.diff(entries >> 32, prepend=-1))
        terms = entries[starts] >> 32
        rows = entries & 0xFFFFFFFF
        counts = np.diff(starts, append=len(entries))
        # Batch terms with the same entry count so they can be summed as one dense block.
        for count in np.unique(counts):
            term_indices = np.flatnonzero(counts == count)
            block = projections.take(
                rows[starts[term_indices, None] + np.arange(count)], axis=0
            )
            sums = np.ones(count, np.float32) @ block
            total[self.of_term[terms[term_indices]]] += (
                sums * self.idf[terms[term_indices], None]
            )


def _corpus_gram_product(
    batches: Batches, columns: TermColumns, matrix: np.ndarray
) -> np.ndarray:
    total = np.zeros(matrix.shape)
    for chunk in iter_text_chunks(batches):
        passages, _ = to_padded_rows(
            *hash_normalized_words(chunk["text"]), PASSAGE_WORDS
        )
        for rows in iter_slices(len(passages), _PASSAGES_PER_BATCH):
            columns.add_gram_product(total, passages[rows], matrix)
    return total


def singular_vectors(
    texts: DataFrame,
    n_passages: int,
    queries: np.ndarray,
    columns: TermColumns,
    rank: int,
    power_iterations: int = 0,
) -> np.ndarray:
    """Return the top right singular vectors of the corpus passages stacked with the ``queries``.

    The corpus is scaled to the same total weight as the queries. Otherwise the most frequent words
    of a large corpus would dominate every dimension, leaving none to distinguish the queries. Each
    power iteration improves accuracy at the cost of one more pass over the texts.
    """
    sketch_size = min(rank + _OVERSAMPLING, columns.count - 1)
    sketch = np.random.default_rng(0).standard_normal((columns.count, sketch_size))
    for _ in range(1 + power_iterations):
        basis = np.vstack([np.zeros(sketch_size), np.linalg.qr(sketch[1:])[0]]).astype(
            np.float32
        )
        gram_product = partial(_corpus_gram_product, columns=columns, matrix=basis)
        sketch = (
            sum_partition_arrays(texts, gram_product, basis.shape)
            * len(queries)
            / max(n_passages, 1)
        )
        columns.add_gram_product(sketch, queries, basis)

    core = basis.T @ sketch
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    top_vectors = np.linalg.svd(factor[1:], full_matrices=False)[0][:, :rank]
    return np.vstack([np.zeros(top_vectors.shape[1]), top_vectors]).astype(np.float32)
