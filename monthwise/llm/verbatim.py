"""Exact-match search for items that are too short for fuzzy matching or written without spaces."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from monthwise.llm.batches import counts_to_offsets
from monthwise.llm.clues import ngram_hashes
from monthwise.llm.latent_space import PASSAGE_WORDS, hash_normalized_words

# In these scripts a word may start at any character, so each character is a token.
_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
    "Tibetan",
    "Yi",
)
_UNSPACED_CHAR_PATTERN = (
    "([" + "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS) + "])"
)

# Items are looked up by a prefix of up to this many tokens, then compared in full.
_PREFIX_TOKENS = 8


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and each text's start offset."""
    hashes, counts = hash_normalized_words(
        pc.replace_substring_regex(texts, _UNSPACED_CHAR_PATTERN, r" \1 ")
    )
    return hashes, counts_to_offsets(counts)


def _word_starts(text: pa.Array) -> np.ndarray:
    """Return the token offset at which each word (a run of letters and digits) starts."""
    words = pc.split_pattern_regex(text, r"[^\p{L}\p{M}\p{N}]+").flatten()
    return np.unique(_hash_tokens(words)[1])


@dataclass(frozen=True)
class VerbatimSearch:
    """Exact-match index: prefix length -> prefix hash -> [(item index, tokens, answer tokens)]."""

    openings: dict[int, dict[int, list[tuple[int, np.ndarray, np.ndarray]]]]

    @classmethod
    def of(cls, texts: pa.Array, answers: pa.Array, min_words: int) -> VerbatimSearch:
        has_unspaced_script = np.asarray(
            pc.match_substring_regex(texts, _UNSPACED_CHAR_PATTERN)
        )
        prefix_index = {}
        for item_idx in np.flatnonzero(
            has_unspaced_script | (hash_normalized_words(texts)[1] < min_words)
        ).tolist():
            tokens, answer = (
                _hash_tokens(column.slice(item_idx, 1))[0]
                for column in (texts, answers)
            )
            prefix_len = min(len(tokens), _PREFIX_TOKENS)
            prefix_hash = int(ngram_hashes(tokens, prefix_len)[0])
            prefix_index.setdefault(prefix_len, {}).setdefault(prefix_hash, []).append(
                (item_idx, tokens, answer)
            )
        return cls(prefix_index)

    def copies(self, texts: pa.Array) -> Iterator[tuple[int, int, bool, int]]:
        """Yield (text index, item index, answer is nearby, start word) per item found in a text."""
        if not self.openings:
            return
        hashes, offsets = _hash_tokens(texts)
        matches_by_text: dict[int, dict[int, tuple[bool, int]]] = {}
        for prefix_len, items_by_prefix in self.openings.items():
            ngrams = ngram_hashes(hashes, prefix_len)
            hits = np.flatnonzero(
                np.isin(ngrams, np.array(list(items_by_prefix), np.uint64))
            )
            for hit, text_idx in zip(
                hits, (np.searchsorted(offsets, hits, "right") - 1).tolist()
            ):
                text_tokens = hashes[offsets[text_idx] : offsets[text_idx + 1]]
                start = hit - offsets[text_idx]
                for item_idx, tokens, answer in items_by_prefix[int(ngrams[hit])]:
                    if np.array_equal(text_tokens[start : start + len(tokens)], tokens):
                        answer_len = len(answer)
                        best_matches = matches_by_text.setdefault(text_idx, {})
                        radius = PASSAGE_WORDS + answer_len
                        context = text_tokens[
                            max(start - radius, 0) : start + len(tokens) + radius
                        ]
                        has_answer = not answer_len or ngram_hashes(answer, answer_len)[
                            0
                        ] in ngram_hashes(context, answer_len)
                        best_matches[item_idx] = max(
                            (has_answer, start), best_matches.get(item_idx, ())
                        )
        for text_idx, best_matches in matches_by_text.items():
            word_starts = _word_starts(texts.slice(text_idx, 1))
            for item_idx, (has_answer, start) in best_matches.items():
                yield text_idx, item_idx, has_answer, int(
                    np.searchsorted(word_starts, start, "right")
                ) - 1
