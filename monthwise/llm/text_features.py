"""Compact text feature vectors: byte, character-class and word frequencies, and repetition."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from monthwise.llm.batches import (
    ODD_MULTIPLIER,
    hash_words,
    positions_within_runs,
    mix64,
)
from monthwise.llm.expressions import WHITESPACE

# Character classes. Two more classes cover the remaining ASCII bytes and all non-ASCII bytes.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " \t", "\r\n", ".,;:?'\"()-")
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES) + (byte > 127),
    )
    for byte in range(256)
)

_WORD_BUCKETS = 256
_REPEAT_NGRAM_SIZES = (1, 2, 5)
_SHORT_TEXT_THRESHOLDS = (4, 16, 64, 256)

N_FEATURES = (
    256
    + _N_CHAR_CLASSES**2
    + _WORD_BUCKETS
    + len(_REPEAT_NGRAM_SIZES)
    + len(_SHORT_TEXT_THRESHOLDS)
)


def _sqrt_frequencies(values: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Return the square root of each value's relative frequency, per text.

    Each row has unit L2 norm, or is all zeros if the text has no values.
    """
    flat_indices = np.repeat(np.arange(len(sizes)) * width, sizes) + values
    counts = np.bincount(flat_indices, minlength=len(sizes) * width).reshape(-1, width)
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None])


def _repeated_ngram_ratio(
    word_hashes: np.ndarray, n_words: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the fraction of each text's word n-grams that duplicate an earlier n-gram."""
    ngrams = np.zeros_like(word_hashes)
    for lag in range(ngram_size):
        ngrams = ngrams * ODD_MULTIPLIER + np.roll(word_hashes, lag)
    hash_bits = np.uint64(64 - len(n_words).bit_length())
    text_indices = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    keys = text_indices << hash_bits | mix64(ngrams) >> (np.uint64(64) - hash_bits)
    keys = np.sort(keys[positions_within_runs(n_words) >= ngram_size - 1])
    repeat_text_indices = (keys[1:][keys[1:] == keys[:-1]] >> hash_bits).astype(
        np.int64
    )
    return np.bincount(repeat_text_indices, minlength=len(n_words)) / np.maximum(
        n_words - ngram_size + 1, 1
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return ``N_FEATURES`` values in [0, 1] for each text. Nulls are treated as empty strings."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    # Prefix every text with a newline so that its features do not depend on the previous text.
    joined = b"\n".join([b"", *encoded, b""])
    n_bytes = np.array([len(text) + 1 for text in encoded])
    char_classes = np.frombuffer(joined.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    word_hashes, n_words = hash_words(pc.ascii_lower(texts), WHITESPACE.encode())
    features = [
        _sqrt_frequencies(np.frombuffer(joined, np.uint8)[:-1], n_bytes, 256),
        _sqrt_frequencies(
            char_classes[:-1] * _N_CHAR_CLASSES + char_classes[1:],
            n_bytes,
            _N_CHAR_CLASSES**2,
        ),
        _sqrt_frequencies(
            (word_hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64),
            n_words,
            _WORD_BUCKETS,
        ),
        *[
            _repeated_ngram_ratio(word_hashes, n_words, ngram_size)
            for ngram_size in _REPEAT_NGRAM_SIZES
        ],
        *[np.exp(-n_words / threshold) for threshold in _SHORT_TEXT_THRESHOLDS],
    ]
    return np.column_stack(features).astype(np.float32)
