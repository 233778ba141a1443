"""Predefined corpus jobs. Each applies one operator to a full source table and summarizes the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm import curriculum, quality, quality_ranker
from monthwise.llm.chat_layouts import collect_turns
from monthwise.llm.chat_template import ChatTemplate, format_chats
from monthwise.llm.class_lm import fit_class_model, score_texts
from monthwise.llm.credentials import CREDENTIAL_PARTS, scan_credentials
from monthwise.llm.decontamination import find_leaks, flag_contaminated
from monthwise.llm.expressions import null_to_empty
from monthwise.llm.jaccard_join import near_duplicate_groups
from monthwise.llm.lexical_index import build_index
from monthwise.llm.lexical_search import search
from monthwise.llm.line_dedup import dedup_lines
from monthwise.llm.prefix_trie import (
    NODE_KEY,
    PrefixTrie,
    build_trie,
    compute_ending_digests,
)
from monthwise.llm.revisits import resolve_revisits
from monthwise.llm.tables import read_corpus
from monthwise.llm.url_filter import ALLOW, BLOCK, filter_urls
from monthwise.llm.warc import read_warc
from monthwise.runtime.folders import Workspace

# Each rule is (action, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Source weights start equal and shift linearly during training; the overall ratio is 5:2:1.
SOURCE_SCHEDULES = ((2, 5, 8), (2, 2, 2), (2, 1, 0))
MIX_BUDGET_SHARE, MIX_MAX_EPOCHS = 1.5, 2

# The number of folds for each model, and the fold held out for evaluation.
LANGUAGE_MODEL_FOLDS = 7
RANKER_FOLDS = 4
HELD_OUT_FOLD = 2


def _sha256(text: Column | str) -> Column:
    return F.sha2(null_to_empty(text), 256)


def _is_held_out(n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's original and dropped line counts and a digest of its deduplicated text."""
    deduped = dedup_lines(read_corpus(spark, source).select("doc_id", "text"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def compute_chat_digests(
    chats: DataFrame, *extra_cols: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each row's ``turns``, then parse the result and hash its turns and masked text.

    Null turns produce null digests. ``extra_cols`` are passed through as the last columns.
    """
    formatted = F.col("formatted")
    parsed = format_chats(chats, template).select(
        "conv_id",
        *extra_cols,
        F.length(formatted).cast("long").alias("formatted_chars"),
        template.parse(formatted).alias("turns"),
        F.array_join(template.masked_texts(formatted, F.col("loss_spans")), "").alias(
            "masked"
        ),
    )
    newline = F.lit("\n")
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    return parsed.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
        *extra_cols,
    )


def conversation_digests(spark: SparkSession, source: str) -> DataFrame:
    """Format every stored conversation as training text and return its round-trip digests."""
    return compute_chat_digests(
        collect_turns(read_corpus(spark, source, "conversations"))
    )


def resolved_revisits(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every not-modified revisit in the source's ``warc`` folder to the content it references."""
    return resolve_revisits(read_warc(spark, f"{source}/warc"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and top match."""
    docs = read_corpus(spark, source)
    benchmark = read_corpus(spark, source, "benchmark")
    top_leak = F.get("leaks", 0)
    return flag_contaminated(docs, find_leaks(docs, benchmark)).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        top_leak["item_id"].alias("item_id"),
        F.coalesce(top_leak["overlap"], F.lit(0.0)).alias("overlap"),
        F.coalesce(top_leak["cosine"], F.lit(0.0)).alias("cosine"),
        F.coalesce(top_leak["answered"], F.lit(False)).alias("answered"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a class bigram model trained on all but the held-out fold."""
    docs = read_corpus(spark, source)
    held_out = _is_held_out(LANGUAGE_MODEL_FOLDS)
    scores = score_texts(docs, fit_class_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("action", "host", "path")
    )
    verdicts = filter_urls(read_corpus(spark, source, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def fit_quality(spark: SparkSession, docs: DataFrame, source: str) -> list[float]:
    """Fit the log ratios of trusted documents to all documents, using the source's labels."""
    labels = read_corpus(spark, source, "labels")
    return quality.fit_log_ratios(docs, quality.select_trusted_documents(docs, labels))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    docs = read_corpus(spark, source).select("doc_id", "text")
    return quality.evaluate_quality(docs, fit_quality(spark, docs, source)).drop("text")


def credential_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document counts by kind and a digest of high-confidence credentials, plus all spans found."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_span(finding: Column) -> Column:
        return F.concat_ws(":", finding["kind"], finding["start"], finding["end"])

    strong_kinds = [part.kind for part in CREDENTIAL_PARTS if not part.weak]
    return scan_credentials(read_corpus(spark, source)).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        _sha256(
            F.array_join(F.transform(filter_findings(*strong_kinds), format_span), ",")
        ).alias("base_sha256"),
        F.array_join(F.transform("findings", format_span), ",").alias("spans"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's shingle count and the first document in its near-duplicate group."""
    return near_duplicate_groups(read_corpus(spark, source))


def curriculum_order(docs: DataFrame) -> DataFrame:
    """Compute the training order using this module's source schedules, budget and epoch limit."""
    scheduler = curriculum.round_robin_scheduler(SOURCE_SCHEDULES)
    plan = curriculum.plan_mix(docs, scheduler, MIX_BUDGET_SHARE, MIX_MAX_EPOCHS)
    return curriculum.training_order(plan)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's source target, words contributed to the mix and first training position."""
    return (
        curriculum_order(read_corpus(spark, source))
        .groupBy("row_key", "copy", "size", "source_size", "target")
        .agg(
            F.count("position").alias("readings"),
            F.min("position").alias("first_position"),
        )
        .select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("readings") * F.col("size")).alias("taken"),
            "row_key.source",
            "first_position",
        )
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a pairwise ranker and flag whether it meets the corpus threshold.

    Labels in the held-out fold are excluded from both the training pairs and threshold selection.
    """
    docs = read_corpus(spark, source)
    held_out = _is_held_out(RANKER_FOLDS)
    labels = read_corpus(spark, source, "labels").filter(~held_out)
    ranker = quality_ranker.fit_ranker(
        docs, quality_ranker.build_preference_pairs(labels)
    )
    scored_docs = quality_ranker.score_documents(docs, ranker)
    threshold = quality_ranker.find_strength_threshold(scored_docs, labels=labels)
    score = quality_ranker.pass_score(F.col("strength"), threshold)
    return scored_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= quality_ranker.PASS_THRESHOLD).cast("int").alias("predicted"),
        "strength",
    )


def benchmark_search(spark: SparkSession, source: str) -> DataFrame:
    """Index all documents and return the top ten BM25 matches for each benchmark item."""
    with Workspace() as workspace:
        index = workspace.store(build_index(read_corpus(spark, source)))
        return search(index, read_corpus(spark, source, "benchmark"))


def summarize_trie(trie: PrefixTrie) -> DataFrame:
    """Return each node's statistics, with a digest of the conversations that end there."""
    nodes_with_digests = trie.nodes.drop("turn_ref").join(
        compute_ending_digests(trie), list(NODE_KEY), "left"
    )
    return nodes_with_digests.withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    )


def conversation_trie(spark: SparkSession, source: str) -> DataFrame:
    """Summarize shared conversation prefixes and how much text deduplicating them saves."""
    return summarize_trie(build_trie(read_corpus(spark, source, "conversations")))
