"""Word shingle sets for documents, and a cheap, exact prefix filter to prune sets with no match."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.batches import (
    ODD_MULTIPLIER,
    Batches,
    hash_words,
    list_array,
    counts_to_offsets,
    mix64,
    iter_text_chunks,
)
from monthwise.llm.expressions import WHITESPACE
from monthwise.llm.rows import join_attributes_deduplicated, row_key
from monthwise.runtime.folders import Workspace

# The prefix filter requires one shared sketch hash per this many shingles of minimum overlap.
_SKETCH_MATCHES = 6


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes.

    A non-empty text with fewer than ``width`` words forms a single shingle.
    """
    word_hashes, word_counts = hash_words(pc.ascii_lower(texts), WHITESPACE.encode())
    # Zero padding stops shingles from spanning two texts and completes the shingles of short texts.
    padded = np.zeros(len(word_hashes) + width * (len(word_counts) + 1), np.uint64)
    padded[
        np.arange(len(word_hashes))
        + np.repeat(width * np.arange(len(word_counts)), word_counts)
    ] = word_hashes
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles = shingles * ODD_MULTIPLIER + padded[offset : offset - width]
    shingles = mix64(shingles).view(np.int64)
    for start, count in zip(
        counts_to_offsets(word_counts + width).tolist(), word_counts.tolist()
    ):
        sorted_hashes = np.sort(
            shingles[start : start + max(count - width + 1, min(count, 1))]
        )
        yield np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )


def _min_overlap(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def _sketch_batches(batches: Batches, width: int, percent: int) -> Batches:
    for chunk in iter_text_chunks(batches):
        shingle_sets = list(iter_shingle_sets(chunk["text"], width))
        min_overlaps = [_min_overlap(len(hashes), percent) for hashes in shingle_sets]
        prefixes = [
            hashes[: len(hashes) - overlap + 1 + overlap // _SKETCH_MATCHES]
            for hashes, overlap in zip(shingle_sets, min_overlaps)
        ]
        # A matching set has at least ``overlap`` shingles, so this many prefix hashes are shared.
        min_shared = [
            1 + _min_overlap(overlap, percent) // _SKETCH_MATCHES
            for overlap in min_overlaps
        ]
        prefix_lengths = np.array([len(prefix) for prefix in prefixes])
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"],
                "fingerprint": [
                    hashlib.sha1(hashes).digest()[:16] for hashes in shingle_sets
                ],
                "size": [len(hashes) for hashes in shingle_sets],
                "allowance": prefix_lengths - min_shared,
                "lowest": list_array(prefix_lengths, np.concatenate(prefixes)),
            }
        )


def screen_candidates(
    docs: DataFrame, width: int, percent: int, workspace: Workspace
) -> DataFrame:
    """Return each row's ``row_key``, set ``size``, ``fingerprint`` and ``promising`` flag.

    Uses prefix filtering: if two sets share n shingles, the k lowest shared hashes are among the
    size - n + k lowest of either set, so only about 3/8 of the hashes are counted. If too many of a
    set's prefix hashes occur only in its exact duplicates, it cannot match any different set, and
    its first row is marked ``isolated``. A row is ``promising`` (a near-duplicate candidate) unless
    it is isolated and has no exact duplicate. ``row_no`` uniquely identifies each row.
    """
    keyed_docs = docs.select(row_key().alias("row_key"), "text")
    schema = (
        f"row_key {keyed_docs.schema['row_key'].dataType.simpleString()}, fingerprint binary, "
        "size bigint, allowance bigint, lowest array<bigint>"
    )
    sketches = workspace.store(
        keyed_docs.mapInArrow(
            partial(_sketch_batches, width=width, percent=percent), schema
        ).withColumn("row_no", F.monotonically_increasing_id())
    )
    count_and_first_row = (
        F.count("*").alias("holders"),
        F.min("row_no").alias("row_no"),
    )
    duplicate_counts = (
        sketches.groupBy("fingerprint").agg(*count_and_first_row).drop("fingerprint")
    )
    # Duplicate sets share a prefix, so a hash with the same row count occurs in no other prefix.
    unshared_counts = (
        sketches.select("row_no", F.explode("lowest").alias("shingle"))
        .groupBy("shingle")
        .agg(*count_and_first_row)
        .groupBy("row_no", "holders")
        .agg(F.count("*").alias("unshared"))
        .join(duplicate_counts, ["row_no", "holders"])
    )
    is_isolated = F.coalesce("unshared", F.lit(0)) > F.col("allowance")
    has_duplicates = F.coalesce("holders", F.lit(1)) > 1
    screened = workspace.store(
        sketches.join(unshared_counts, "row_no", "left")
        .withColumns(
            {"isolated": is_isolated, "promising": has_duplicates | ~is_isolated}
        )
        .select("row_no", "row_key", "size", "fingerprint", "isolated", "promising")
    )
    workspace.release(sketches)
    return screened


def _shingle_batches(batches: Batches, width: int) -> Batches:
    for chunk in iter_text_chunks(batches):
        shingle_sets = list(iter_shingle_sets(chunk["text"], width))
        shingles = list_array(
            np.array([len(hashes) for hashes in shingle_sets]),
            np.concatenate(shingle_sets),
        )
        yield pa.record_batch({"set_id": chunk["set_id"], "shingles": shingles})


def compute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return ``set_id`` and all ``shingles`` per ``row_key`` and ``set_id`` in ``candidates``."""
    texts = join_attributes_deduplicated(docs.select("doc_id", "text"), candidates)
    return texts.select("set_id", "text").mapInArrow(
        partial(_shingle_batches, width=width), "set_id bigint, shingles array<bigint>"
    )
