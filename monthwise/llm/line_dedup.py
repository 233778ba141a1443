"""Line-level deduplication of text shared across documents: menus, notices, signatures and copied passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.columns import let
from monthwise.llm.expressions import WHITESPACE, split_lines, lower_ascii
from monthwise.llm.rows import join_attributes, skew_join, row_key
from monthwise.runtime.folders import Workspace, materialize

# Two 64-bit hashes, because one would collide among the trillion lines of a large corpus.
_LINE_HASH_COLUMNS = ("hash_a", "hash_b")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and hashes of every line long enough to be deduplicated."""
    trimmed_line = F.btrim("line", F.lit(WHITESPACE))
    return (
        docs.select(
            row_key().alias("row_key"),
            split_lines(lower_ascii(F.col("text"))).alias("lines"),
        )
        .select("row_key", F.posexplode_outer("lines").alias("position", "line"))
        .filter(F.length(trimmed_line) >= min_chars)
        .select(
            "row_key",
            "position",
            *[
                F.xxhash64(F.lit(seed), trimmed_line).alias(name)
                for seed, name in enumerate(_LINE_HASH_COLUMNS)
            ],
        )
    )


def find_repeated_lines(
    docs: DataFrame, min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """Return ``row_key`` and the sorted ``dropped_lines`` positions for each row with lines to remove."""
    doc_id = F.col("row_key.doc_id")
    with Workspace() as workspace:
        line_hashes = workspace.store(_hash_lines(docs, min_chars))
        repeated_hashes = workspace.store(
            line_hashes.select(*_LINE_HASH_COLUMNS, doc_id)
            .distinct()
            .groupBy(*_LINE_HASH_COLUMNS)
            .agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))
            .filter(F.col("documents") >= min_documents)
        )
        return materialize(
            skew_join(
                line_hashes,
                repeated_hashes,
                _LINE_HASH_COLUMNS,
                "documents",
                spread_by="row_key",
            )
            .filter(~doc_id.eqNullSafe(F.col("keeper")))
            .groupBy("row_key")
            .agg(F.sort_array(F.collect_set("position")).alias("dropped_lines"))
        )


def _remove_lines(dropped_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_lines
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    return F.when(dropped_lines.isNull(), F.col("text")).otherwise(
        let(split_lines("text"), join_remaining_lines)
    )


def dedup_lines(
    docs: DataFrame, min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """Remove lines that already occur in an earlier document, returning every input row.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A line of at least
    ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only in
    the one with the smallest ``doc_id``, including any repeats there. Counting uses only hashes;
    texts are shuffled once, to join them to the positions to drop.

    Rewrites ``text`` and adds ``n_lines`` (before deduplication), ``n_dropped`` and ``dropped_lines``
    (0-based positions), replacing any columns with those names. Other columns pass through.

    A null or empty text counts as one empty line and is unchanged. A text with all lines removed
    becomes empty. Cost is linear in text length. Rows that share an id are treated as one
    document, but each gets its own output row. Rows with a null id are treated as one document
    that sorts last. Empty input produces empty output.
    """
    dropped_lines = F.col("dropped_lines")
    positions = F.coalesce(dropped_lines, F.array().cast("array<int>"))
    return join_attributes(
        docs, find_repeated_lines(docs, min_chars, min_documents)
    ).withColumns(
        {
            "text": _remove_lines(dropped_lines),
            "dropped_lines": positions,
            "n_lines": F.size(split_lines("text")).cast("long"),
            "n_dropped": F.size(positions).cast("long"),
        }
    )


def strip_repeated_lines(
    docs: DataFrame, min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """Deduplicate lines like ``dedup_lines``, but only rewrite ``text`` and add no columns."""
    temp_col = "x" * (1 + max(map(len, docs.columns)))
    positions = find_repeated_lines(docs, min_chars, min_documents).toDF(
        "row_key", temp_col
    )
    return (
        join_attributes(docs, positions)
        .withColumn("text", _remove_lines(F.col(temp_col)))
        .drop(temp_col)
    )


def find_overtrimmed_docs(
    docs: DataFrame, original_docs: DataFrame, min_words: int
) -> DataFrame:
    """Return the materialized ``row_key`` of each document trimmed to fewer than ``min_words`` words.

    Excludes documents that were already too short in ``original_docs`` or have no matching id there.
    """
    has_min_words = F.col("text").rlike(rf"\A(?:\s*+\S++){{{min_words}}}")
    short_docs = materialize(
        docs.filter(~has_min_words).select("doc_id", row_key().alias("row_key"))
    )
    originally_long_ids = original_docs.filter(has_min_words).select("doc_id")
    return materialize(
        short_docs.join(originally_long_ids, "doc_id", "left_semi").select("row_key")
    )
