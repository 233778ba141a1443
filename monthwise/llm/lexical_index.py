"""An impact-ordered inverted index with integer BM25 scores.

The corpus is split into *shards* as it is scanned, each with its own posting lists. Building the
index therefore needs no shuffle, and a posting list is bounded by the shard size even for a term
that appears in every document.

The index is a single table. A row with a ``term`` is that term's posting list in one ``shard``:
the shard-local document numbers (``docs``) and their ``impacts``, in descending impact order. Each
shard also has a row with a null term that holds its ``doc_ids`` in ascending order; a document's
number is its position in that array.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.batches import Batches, list_array, iter_text_chunks

SHARD_BYTES = 12 << 20

# Each posting is packed into a 64-bit sort key: term, inverted impact, then document number.
_DOC_BITS, _IMPACT_BITS = 14, 20
_MAX_IMPACT = (1 << _IMPACT_BITS) - 1

# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZE_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)
).lower()


@dataclass(frozen=True)
class Bm25Params:
    """BM25 k1 (in tenths) and b (in percent). Integers keep sums independent of addition order."""

    saturation: int = 8
    length_percent: int = 90

    def __post_init__(self) -> None:
        if self.saturation < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(
                "k1 cannot be negative, and b is between 0 and 100 percent"
            )

    def dampers(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return k1 times each document's length normalization factor, in thousandths."""
        percent = self.length_percent
        factors = [
            100 - percent + percent * n * n_documents // n_terms
            for n in doc_lengths.tolist()
        ]
        return self.saturation * np.array(factors, np.int64)

    @staticmethod
    def impacts(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths of the term's weight."""
        return 10**9 * term_freqs // (1000 * term_freqs + length_norms)


def idf_weight(doc_freq: Column, n_documents: int) -> Column:
    """Return a term's inverse document frequency as an integer, in thousandths."""
    return F.floor(1000 * F.log(F.lit(2.0 * n_documents + 2) / (2 * doc_freq + 1)))


def _split_terms(texts: pa.Array) -> pa.Array:
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    normalized = [text.translate(_NORMALIZE_TABLE).strip() or None for text in encoded]
    return pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into runs of letters, digits and non-ASCII characters.

    ASCII letters are lowercased. Returns null if the text has no terms.
    """
    return F.arrow_udf(_split_terms, "array<string>")(text)


def _count_terms(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        tokens = _split_terms(chunk["text"])
        totals = {
            "documents": [len(tokens) - tokens.null_count],
            "terms": [len(tokens.flatten())],
        }
        yield pa.record_batch(totals)


def _build_shard(
    chunk: pa.RecordBatch, bm25: Bm25Params, n_documents: int, n_terms: int
) -> pa.RecordBatch:
    """Build one shard's posting lists, followed by the row holding its document ids."""
    shard_id = chunk["row_no"][0]
    chunk = chunk.sort_by("doc_id")
    tokens = _split_terms(chunk["text"])
    doc_ids = chunk["doc_id"].filter(tokens.is_valid())
    doc_lengths = pc.list_value_length(tokens).drop_null().to_numpy()
    tokens = tokens.flatten().dictionary_encode()
    keys = tokens.indices.to_numpy().astype(np.int64) << _DOC_BITS
    keys, term_freqs = np.unique(
        keys | np.repeat(np.arange(len(doc_lengths)), doc_lengths), return_counts=True
    )
    term_ids, docs = np.divmod(keys, 1 << _DOC_BITS)
    impacts = bm25.impacts(
        term_freqs, bm25.dampers(doc_lengths, n_documents, n_terms)[docs]
    )
    keys = np.sort(
        (term_ids << _IMPACT_BITS | _MAX_IMPACT - impacts) << _DOC_BITS | docs
    )
    docs = keys % (1 << _DOC_BITS)
    impacts = _MAX_IMPACT - (keys >> _DOC_BITS & _MAX_IMPACT)
    list_lengths = np.bincount(term_ids, minlength=len(tokens.dictionary) + 1)
    return pa.record_batch(
        {
            "shard": pa.repeat(shard_id, len(list_lengths)),
            "term": pa.concat_arrays([tokens.dictionary, pa.nulls(1, pa.string())]),
            "docs": list_array(list_lengths, docs.astype(np.int16)),
            "impacts": list_array(list_lengths, impacts.astype(np.int32)),
            "doc_ids": list_array(
                np.append(0 * list_lengths[1:], len(doc_ids)), doc_ids
            ),
        }
    )


def _build_shards(batches: Batches, shard_bytes: int, **corpus: object) -> Batches:
    for chunk in iter_text_chunks(batches, shard_bytes):
        for start in range(0, len(chunk), 1 << _DOC_BITS):
            yield _build_shard(chunk.slice(start, 1 << _DOC_BITS), **corpus)


def build_index(
    docs: DataFrame, bm25: Bm25Params = Bm25Params(), shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Build an inverted index of all terms in ``text``. Persist it to reuse it across searches.

    Texts are not truncated and are scanned twice, first to compute their mean length. A shard holds
    up to about ``shard_bytes`` of text, or a single longer text. Texts without terms, such as null
    and empty ones, are not indexed and do not count as documents. Rows with a duplicate or null id
    are separate documents. Other columns are ignored, and empty input gives an empty index.
    """
    chunk_counts = docs.select("text").mapInArrow(
        _count_terms, "documents bigint, terms bigint"
    )
    n_documents, n_terms = chunk_counts.agg(F.sum("documents"), F.sum("terms")).first()
    schema = (
        "shard bigint, term string, docs array<smallint>, impacts array<int>, "
        f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>"
    )
    index_partition = partial(
        _build_shards,
        shard_bytes=shard_bytes,
        bm25=bm25,
        n_documents=n_documents,
        n_terms=n_terms,
    )
    numbered_docs = docs.select(
        "doc_id", "text", F.monotonically_increasing_id().alias("row_no")
    )
    return numbered_docs.mapInArrow(index_partition, schema)
