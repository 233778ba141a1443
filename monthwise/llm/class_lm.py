"""Score text with a class-based bigram language model, following Brown et al. (1992).

A word's probability is P(class | previous word's class) * P(word | class). Tokens are the words,
with ASCII letters lowercased, plus one end token per text, which also serves as the context for
the first word.

Every training word is clustered on its own bigrams, and its count and class are stored in a
distributed vocabulary table. Only out-of-vocabulary words are classified by suffix.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.batches import (
    Batches,
    list_array,
    counts_to_offsets,
    positions_within_runs,
    iter_text_chunks,
)
from monthwise.llm.word_classes import (
    Clustering,
    run_exchange_clustering,
    init_clustering,
)
from monthwise.llm.word_profiles import PACKED_SCHEMA, ShardLayout, build_bigram_entries
from monthwise.operators.ordering import with_running_totals
from monthwise.runtime.folders import Workspace, materialize
from monthwise.runtime.session import temporary_settings
from monthwise.runtime.sizing import broadcast_if_small

_SUFFIX_LENGTH = 3
_SUFFIX_BUCKETS = 2048

# Bytes of text a task counts per batch. Larger batches leave fewer rows for Spark to aggregate.
_COUNT_BATCH_BYTES = 4 << 20
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_COUNT_BATCH_BYTES)
}

# monotonically_increasing_id stores the row position in these low bits and the partition id above.
_POSITION_BITS = 33


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words and their counts, in descending order of frequency."""

    words: pa.Array
    counts: np.ndarray

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or -1 if it is missing."""
        return pc.index_in(words, self.words).fill_null(-1).to_numpy()

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index and slot: the index, or a suffix bucket after the lexicon."""
        indices = self.places(words)
        suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
        hashes = [
            zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()
        ]
        suffix_slots = len(self.words) + np.array(hashes, np.int64) % _SUFFIX_BUCKETS
        return indices, np.where(
            indices >= 0, indices, suffix_slots[suffixes.indices.to_numpy()]
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` has every training ``word``, its ``n`` and ``word_class``.

    The end token is the empty string. ``classes`` is indexed by lexicon slot, with the suffix slots
    used for out-of-vocabulary words. ``class_words`` is the number of distinct words per class.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray


def _tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield each chunk with its distinct tokens, token id sequence and token count per text."""
    for chunk in iter_text_chunks(batches, _COUNT_BATCH_BYTES):
        # Appending a space after trimming makes the last token of each text the only empty one.
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(chunk["text"].fill_null("")))
        terminated = pc.binary_join_element_wise(trimmed.cast(pa.string()), "", " ")
        token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
        encoded = token_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(token_lists)
        yield chunk, encoded.dictionary, encoded.indices.to_numpy(), counts.to_numpy()
    # The Python worker is reused, and its next task may need this memory for NumPy.
    pa.default_memory_pool().release_unused()


def _count_words(batches: Batches) -> Batches:
    for _, tokens, token_ids, _ in _tokenize_batches(batches):
        yield pa.record_batch({"word": tokens, "n": np.bincount(token_ids)})


def _encode_token_streams(batches: Batches, lexicon: Lexicon) -> Batches:
    """Encode each chunk's tokens as lexicon indices, or as -1 minus their index in ``rare``."""
    for _, tokens, token_ids, _ in _tokenize_batches(batches):
        indices = lexicon.places(tokens)
        stream = np.where(indices < 0, -np.cumsum(indices < 0), indices).astype(
            np.int32
        )[token_ids]
        rare_words = tokens.filter(indices < 0)
        yield pa.record_batch(
            {
                "stream": [stream.tobytes()],
                "rare": list_array([len(rare_words)], rare_words),
            }
        )


def _count_bigrams(batches: Batches, layout: ShardLayout) -> Batches:
    for batch in batches:
        for i, stream in enumerate(batch["stream"]):
            word_ids = np.frombuffer(stream.as_buffer(), np.int32).astype(np.int64)
            positions, rare_ids = map(
                np.asarray, batch["rare"].slice(i, 1).flatten().flatten()
            )
            word_ids[word_ids < 0] = rare_ids[np.argsort(positions)][
                -1 - word_ids[word_ids < 0]
            ]
            yield from build_bigram_entries(word_ids, layout)


def _rank_words(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``word`` with its count ``n`` and frequency rank ``number``, using one sort."""
    partial_counts = texts.mapInArrow(_count_words, "word string, n bigint")
    counts = workspace.store(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    sorted_counts = counts.orderBy(F.desc("n"), F.xxhash64("word"), "word")
    with_ids = workspace.store(
        sorted_counts.withColumn("id", F.monotonically_increasing_id())
    )
    workspace.release(counts)
    with_partition = with_ids.withColumn("part", F.shiftright("id", _POSITION_BITS))
    offsets = with_running_totals(
        workspace.store(with_partition.groupBy("part").count()), [], ["part"], ["count"]
    )
    rank = F.col("count_before") + F.col("id") % (1 << _POSITION_BITS)
    joined = with_partition.join(broadcast_if_small(workspace.store(offsets)), "part")
    return joined.select("word", "n", rank.alias("number"))


def _init_clustering(
    texts: DataFrame,
    ranked_words: DataFrame,
    lexicon: Lexicon,
    layout: ShardLayout,
    workspace: Workspace,
) -> Clustering:
    """Store all bigrams and initialize clustering. Words outside the lexicon get ids by a join."""
    schema = "stream binary, rare array<string>"
    encoded = texts.mapInArrow(partial(_encode_token_streams, lexicon=lexicon), schema)
    streams = workspace.store(
        encoded.withColumn("chunk", F.monotonically_increasing_id())
    )
    rare_ids = (
        streams.select("chunk", F.posexplode("rare").alias("place", "word"))
        .join(ranked_words, "word")
        .repartition("chunk")
        .groupBy("chunk")
        .agg(F.collect_list(F.struct("place", "number")).alias("rare"))
    )
    joined = workspace.store(
        streams.drop("rare").join(rare_ids.hint("merge"), "chunk", "left")
    )
    workspace.release(streams)
    entries = joined.mapInArrow(partial(_count_bigrams, layout=layout), PACKED_SCHEMA)
    clustering = init_clustering(entries, layout, workspace)
    workspace.release(joined)
    return clustering


def _count_words_by_suffix(vocabulary: DataFrame, n_classes: int) -> np.ndarray:
    """Count distinct words per suffix bucket and class."""
    suffix_bucket = F.crc32(F.right("word", F.lit(_SUFFIX_LENGTH))) % _SUFFIX_BUCKETS
    counts = vocabulary.groupBy(suffix_bucket, "word_class").count().toArrow()
    matrix = np.zeros((_SUFFIX_BUCKETS, n_classes))
    matrix[counts[0].to_numpy(), counts[1].to_numpy()] = counts[2].to_numpy()
    return matrix


def fit_class_model(
    training_df: DataFrame,
    n_classes: int = 64,
    exchange_steps: int | None = None,
    broadcast_words: int = 1 << 18,
    tolerance: float = 0.005,
) -> ClassModel:
    """Count all tokens and bigrams in the training texts, and cluster the words into classes.

    The ``broadcast_words`` most frequent words are shipped with each task and the rest are joined;
    this limit does not affect scores. Clustering starts with the most frequent words in singleton
    classes and all other words in one class. Frequency ties are broken by hash. Duplicate rows are
    all counted. An out-of-vocabulary word gets the class with the most words in its suffix bucket.

    Clustering converges when a sweep over all words gains at most ``tolerance`` nats per token,
    roughly the same relative drop in training perplexity. Set ``exchange_steps`` to stop earlier.
    """
    texts = training_df.select("text")
    with Workspace() as workspace, temporary_settings(
        texts.sparkSession, _ARROW_BATCH_CONF
    ):
        ranked_words = _rank_words(texts, workspace)
        in_lexicon = F.col("number") < broadcast_words
        top_words = ranked_words.filter(in_lexicon).toArrow().sort_by("number")
        lexicon = Lexicon(top_words["word"].combine_chunks(), top_words["n"].to_numpy())

        n_words, n_tokens = ranked_words.agg(F.count("*"), F.sum("n")).first()
        layout = ShardLayout.of(n_classes, n_words, n_tokens or 0)
        initial_clustering = _init_clustering(
            texts, ranked_words, lexicon, layout, workspace
        )
        clustering = run_exchange_clustering(
            initial_clustering, tolerance, exchange_steps
        )
        vocabulary = materialize(ranked_words.join(clustering.members(), "number"))

    suffix_counts = _count_words_by_suffix(vocabulary, n_classes)
    class_words = suffix_counts.sum(axis=0)
    # The fractional term resolves ties and unseen suffixes in favour of the class with most words.
    oov_classes = (suffix_counts + class_words / (n_words + 1)).argmax(axis=1)
    lexicon_classes = (
        vocabulary.filter(in_lexicon)
        .select("number", "word_class")
        .toArrow()
        .sort_by("number")
    )
    classes = np.concatenate(
        [lexicon_classes["word_class"].to_numpy(), oov_classes]
    ).astype(layout.class_type)
    return ClassModel(
        vocabulary.drop("number"), lexicon, classes, clustering.table, class_words
    )


def transition_probabilities(counts: np.ndarray, unigram_weight: float) -> np.ndarray:
    """Return class transition probabilities, interpolated with the class unigram distribution."""
    totals = counts.sum(axis=1, keepdims=True)
    unigram_probs = (totals.T + 1) / (totals.sum() + len(counts))
    return (1 - unigram_weight) * (counts + unigram_probs) / (
        totals + 1
    ) + unigram_weight * unigram_probs


def _compute_local_sums(
    batches: Batches, lexicon: Lexicon, classes: np.ndarray, smoothing: float
) -> Batches:
    """Compute per-text partial sums from the lexicon, and list the ``rare`` words missing from it.

    In the ``classes`` column, rare words are provisionally treated as out-of-vocabulary.
    """
    for chunk, tokens, token_ids, n_tokens in _tokenize_batches(batches):
        indices, slots = lexicon.look_up(tokens)
        counts, starts = (
            np.append(lexicon.counts, 0)[indices],
            counts_to_offsets(n_tokens)[:-1],
        )
        is_rare, token_classes = (indices < 0)[token_ids], classes[slots][token_ids]
        sum_per_text = partial(np.add.reduceat, indices=starts)
        fields = [
            positions_within_runs(n_tokens)[is_rare],
            tokens.take(token_ids[is_rare]),
        ]
        rare_tokens = pa.StructArray.from_arrays(fields, ["place", "word"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": n_tokens.astype(np.int64),
                "n_common": sum_per_text(~is_rare, dtype=np.int64),
                "classes": [
                    part.tobytes() for part in np.split(token_classes, starts[1:])
                ],
                "emitted": sum_per_text(np.log10(1 + counts / smoothing)[token_ids]),
                "added_one": sum_per_text(np.log10(1 + counts)[token_ids]),
                "rare": list_array(sum_per_text(is_rare, dtype=np.int64), rare_tokens),
            }
        )


def _add_transition_scores(
    batches: Batches, steps: np.ndarray, class_type: np.dtype
) -> Batches:
    """Fill in the ``rare_classes``, then sum each text's class transition scores from ``steps``."""
    for batch in filter(len, batches):
        classes = np.frombuffer(
            b"".join(batch["classes"].to_pylist()), class_type
        ).copy()
        starts = counts_to_offsets(batch["n_tokens"].to_numpy())[:-1]
        rare_entries = batch["rare_classes"]
        positions, rare_classes = map(np.asarray, rare_entries.flatten().flatten())
        n_rare = pc.list_value_length(rare_entries).fill_null(0).to_numpy()
        classes[np.repeat(starts, n_rare) + positions] = rare_classes
        sums = np.add.reduceat(steps[np.roll(classes, 1), classes], starts)
        output_cols = [
            name
            for name in batch.schema.names
            if name not in ("classes", "rare_classes")
        ]
        yield pa.record_batch(
            {name: batch[name] for name in output_cols} | {"steps": sums}
        )


def _log_sum(pseudocount: float) -> Column:
    # Sum as decimals so the result does not depend on aggregation order.
    return F.sum(F.log10(1 + F.col("n") / pseudocount).cast("decimal(18,15)")).cast(
        "double"
    )


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    smoothing: float = 1.0,
    unigram_weight: float = 0.2,
) -> DataFrame:
    """Return the ``doc_id`` and the log10 probability of the full text for each input row.

    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``.
    - ``base_score``: a baseline from a unigram model with add-one smoothing.
    - ``score``: from the class model. Within a class, each word and the unknown word get a
      pseudocount of ``smoothing``. Transitions are interpolated with the class unigram
      distribution, weighted by ``unigram_weight``.
    - ``perplexity``: ``10 ** (-score / n_tokens)``.

    Null or empty text is a single end token. Rows with duplicate or null ids are scored separately.
    A model fitted on empty input treats every token as unknown. Other columns are ignored, and
    empty input yields empty output.
    """
    class_tokens = model.transitions.sum(axis=1)
    unknown_probs = smoothing / (class_tokens + smoothing * (model.class_words + 1))
    # Score each token as its class's unknown word first, then adjust upward for its actual count.
    steps = np.log10(
        transition_probabilities(model.transitions, unigram_weight) * unknown_probs
    )
    compute_sums = partial(
        _compute_local_sums,
        lexicon=model.lexicon,
        classes=model.classes,
        smoothing=smoothing,
    )
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, "
        "n_common bigint, classes binary, emitted double, added_one double, "
        "rare array<struct<place: bigint, word: string>>"
    )
    with temporary_settings(docs.sparkSession, _ARROW_BATCH_CONF):
        sums = docs.select("doc_id", "text").mapInArrow(compute_sums, schema)
        local_sums = materialize(
            sums.withColumn("row_no", F.monotonically_increasing_id())
        )
    # All hot keys are in the lexicon, so this join is not skewed.
    rare_sums = (
        local_sums.select("row_no", F.inline("rare"))
        .join(model.vocabulary, "word")
        .repartition("row_no")
        .groupBy("row_no")
        .agg(
            F.count("*").alias("rare_known"),
            _log_sum(smoothing).alias("rare_emitted"),
            _log_sum(1.0).alias("rare_added_one"),
            F.collect_list(F.struct("place", "word_class")).alias("rare_classes"),
        )
    )
    joined = local_sums.drop("rare").join(rare_sums, "row_no", "left")
    add_transitions = partial(
        _add_transition_scores, steps=steps, class_type=model.classes.dtype
    )
    scored_schema = (
        joined.drop("classes", "rare_classes").withColumn("steps", F.lit(0.0)).schema
    )
    train_tokens = int(class_tokens.sum())
    n_words = int(model.class_words.sum())
    n_tokens = F.col("n_tokens")
    log_total = float(np.log10(train_tokens + n_words + 1))
    base_score = F.col("added_one") + F.col("rare_added_one") - n_tokens * log_total
    score = F.col("steps") + F.col("emitted") + F.col("rare_emitted")
    return (
        joined.mapInArrow(add_transitions, scored_schema)
        .fillna(0, ["rare_known", "rare_emitted", "rare_added_one"])
        .select(
            "doc_id",
            n_tokens,
            (F.col("n_common") + F.col("rare_known")).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / n_tokens).alias("perplexity"),
        )
    )
