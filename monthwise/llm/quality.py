"""Quality filtering with heuristic rules, then a likelihood ratio between trusted and raw text.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023):
unigrams and bigrams are hashed into buckets, and each corpus is modelled as a multinomial over them.
A text's tokens are its words, followed by its punctuation runs. There are few enough distinct runs
to learn them from a small trusted sample, in any language.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.columns import let, evaluate_once
from monthwise.llm.expressions import (
    WORD_PATTERN,
    array_literal,
    split_lines,
    null_to_empty,
    make_struct,
    words,
)
from monthwise.llm.rows import with_fields

SYMBOL_PATTERN = r"[#*$%&|<>]"

_PUNCTUATION_PATTERN = r"\p{Punct}+"

# A sort key packs a window's hash into its high 32 bits and its position into the low 32 bits.
_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    # In nats per n-gram: the average n-gram may be up to 25% less likely in trusted text.
    min_log_ratio: float = math.log(3 / 4)

    def __post_init__(self) -> None:
        if self.repeat_window < 2:
            raise ValueError("a repeat window needs two words or more")


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 50_000
) -> DataFrame:
    """Return the ids and texts of documents that are labelled as good and never as poor.

    At most ``max_documents`` ids are sampled by hash. This bounds the size of the broadcast join
    that selects the texts without a shuffle. Null ids and null labels are ignored.
    """
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("worst"))
        .filter(F.col("worst") == 1)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        .select("doc_id")
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(trusted_ids), "doc_id", "left_semi"
    )


def _tokenize(text: Column) -> Column:
    punctuation_runs = F.regexp_extract_all(
        null_to_empty(text), F.lit(_PUNCTUATION_PATTERN), 0
    )
    return make_struct(words=words(text), punctuation=punctuation_runs)


def _hash_tokens(tokens: Column) -> Column:
    return F.transform(
        F.concat(tokens["words"], tokens["punctuation"]), lambda t: F.xxhash64(t)
    )


def _hash_pair(first: Column, second: Column) -> Column:
    """Combine two hashes into one order-dependent hash."""
    return first.bitwiseXOR(F.shiftleft(second, 1))


def _map_adjacent_pairs(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    n_pairs = F.greatest(F.size(items) - 1, F.lit(0))
    return F.zip_with(F.slice(items, 1, n_pairs), F.slice(items, 2, n_pairs), combine)


def _bucket_counts(docs: DataFrame, n_buckets: int) -> dict[int, int]:
    """Count the n-grams in each hash bucket, collecting at most ``n_buckets`` entries."""
    token = F.col("token")
    counts = (
        docs.select(
            evaluate_once(let(_tokenize(F.col("text")), _hash_tokens)).alias("hashes")
        )
        .select("hashes", F.posexplode_outer("hashes").alias("at", "token"))
        .select(
            F.explode(
                F.array(token, _hash_pair(token, F.get("hashes", F.col("at") + 1)))
            )
        )
        .groupBy(F.pmod("col", F.lit(n_buckets)))
        .count()
    )
    return {bucket: count for bucket, count in counts.collect() if bucket is not None}


def fit_log_ratios(
    raw_docs: DataFrame,
    trusted_docs: DataFrame,
    n_buckets: int = 1 << 16,
    prior: float = 4.0,
) -> list[float]:
    """Estimate each bucket's log probability ratio between ``trusted_docs`` and ``raw_docs``.

    Raw counts are scaled to the trusted total and both are smoothed with ``prior`` pseudocounts,
    so a bucket with little evidence has a log ratio near 0. If either corpus has no tokens, all
    log ratios are 0.
    """
    raw_counts = _bucket_counts(raw_docs, n_buckets)
    trusted_counts = _bucket_counts(trusted_docs, n_buckets)
    if not raw_counts or not trusted_counts:
        return [0.0]
    scale = sum(trusted_counts.values()) / sum(raw_counts.values())
    return [
        round(
            math.log(
                (trusted_counts.get(bucket, 0) + prior)
                / (raw_counts.get(bucket, 0) * scale + prior)
            ),
            4,
        )
        for bucket in range(n_buckets)
    ]


def _mean_log_ratio(log_ratios: Sequence[float], ngrams: Column) -> Column:
    ratio_table = array_literal(log_ratios, "double")
    total = F.aggregate(
        ngrams,
        F.lit(0.0),
        lambda acc, ngram: acc + ratio_table[F.pmod(ngram, len(log_ratios))],
    )
    return total / F.greatest(F.size(ngrams), F.lit(1))


def _candidate_repeat_starts(
    bigram_hashes: Column, n_words: Column, width: int
) -> Column:
    """Return the start positions of windows whose first and last bigrams hash like another window's.

    The candidates include every repeated window and are cheap to find by sorting integers.
    """

    def pack_sort_key(first: Column, position: Column) -> Column:
        last = F.shiftright(bigram_hashes[position + (width - 2)], 2)
        return F.shiftleft(first.bitwiseXOR(last), 32).bitwiseOR(position)

    def match_hashes(lower: Column, upper: Column) -> Column:
        same_hash = upper <= lower.bitwiseOR(_POSITION_MASK)
        starts = [key.bitwiseAND(_POSITION_MASK).cast("int") for key in (lower, upper)]
        return F.when(same_hash, F.array(*starts)).otherwise(F.array())

    first_bigrams = F.slice(bigram_hashes, 1, F.greatest(n_words - width + 1, F.lit(0)))
    matches = let(
        F.sort_array(F.transform(first_bigrams, pack_sort_key)),
        lambda keys: _map_adjacent_pairs(keys, match_hashes),
    )
    return F.array_distinct(F.flatten(matches))


def _count_words_in_repeats(
    all_words: Column, bigram_hashes: Column, width: int
) -> Column:
    """Count the words covered by windows whose exact text occurs more than once."""

    def build_window(start: Column) -> Column:
        return make_struct(
            text=F.array_join(F.slice(all_words, start + 1, width), " "), start=start
        )

    def match_texts(left: Column, right: Column) -> Column:
        starts = F.array(left["start"], right["start"])
        return F.when(left["text"] == right["text"], starts).otherwise(F.array())

    def count_covered_words(starts: Column) -> Column:
        increments = _map_adjacent_pairs(
            starts, lambda start, next_start: F.least(next_start - start, F.lit(width))
        )
        total = F.aggregate(increments, F.lit(width), lambda acc, x: acc + x)
        return F.when(F.size(starts) > 0, total).otherwise(0)

    candidates = F.sort_array(
        F.transform(
            _candidate_repeat_starts(bigram_hashes, F.size(all_words), width),
            build_window,
        )
    )
    repeat_starts = F.flatten(
        let(candidates, lambda windows: _map_adjacent_pairs(windows, match_texts))
    )
    return let(F.sort_array(repeat_starts), count_covered_words)


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        lines_with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _evaluate_text(
    text: Column, log_ratios: Sequence[float], rules: QualityRules
) -> Column:
    def compute_metrics(
        tokens: Column, token_hashes: Column, bigram_hashes: Column
    ) -> Column:
        counts = {
            "n_words": F.size(tokens["words"]),
            "word_chars": F.length(F.array_join(tokens["words"], "")),
            "n_symbols": F.regexp_count(
                F.array_join(tokens["punctuation"], ""), F.lit(SYMBOL_PATTERN)
            ),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_words_in_repeats(
                tokens["words"], bigram_hashes, rules.repeat_window
            ),
        }
        return make_struct(
            **{name: count.cast("long") for name, count in counts.items()},
            base_failed=F.lit(False),
            kept=F.lit(True),
            log_ratio=let(
                F.concat(token_hashes, bigram_hashes),
                partial(_mean_log_ratio, log_ratios),
            ),
        )

    def with_token_hashes(tokens: Column) -> Column:
        def with_bigram_hashes(token_hashes: Column) -> Column:
            return let(
                _map_adjacent_pairs(token_hashes, _hash_pair),
                partial(compute_metrics, tokens, token_hashes),
            )

        return let(_hash_tokens(tokens), with_bigram_hashes)

    def apply_rules(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | is_repetitive
        passed = ~base_failed & (metrics["log_ratio"] >= rules.min_log_ratio)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    return let(let(_tokenize(text), with_token_hashes), apply_rules)


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags to every input row, without a shuffle.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols``: characters that are typical of markup.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words in a window that occurs twice or more, first occurrence included.
    - ``base_failed``: the text is too short or too repetitive.
    - ``kept``: the text passes the base rules and its log ratio meets the threshold.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams.

    These replace any columns with the same names; others pass through. A null or empty text has no
    words and a log ratio of 0, and fails. Duplicate rows are evaluated independently, and empty
    input produces empty output. Cost is O(n log n) in text length.
    """
    return with_fields(docs, _evaluate_text(F.col("text"), log_ratios, rules))


def filter_by_quality(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows, unchanged, that ``evaluate_quality`` would flag as ``kept``."""
    return docs.filter(_evaluate_text(F.col("text"), log_ratios, rules)["kept"])
