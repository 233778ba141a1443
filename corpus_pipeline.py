"""Five-stage pipeline that turns raw documents into an ordered training mix.

Each stage's output is written to Parquet before the next stage reads it. A stage takes the session,
the previous stage's output, and the source, which also provides ``labels`` and ``benchmark``.

Run it as ``spark-submit corpus_pipeline.py SOURCE OUTPUT``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.curriculum import build_mixed_corpus
from monthwise.llm.decontamination import drop_contaminated, find_leaks
from monthwise.llm.jaccard_join import drop_near_duplicates
from monthwise.llm.line_dedup import find_overtrimmed_docs, strip_repeated_lines
from monthwise.llm.quality import QualityRules, filter_by_quality
from monthwise.llm.queries import curriculum_order, fit_quality
from monthwise.llm.rows import exclude_keys
from monthwise.llm.tables import read_corpus
from monthwise.runtime.folders import Workspace, materialize
from monthwise.runtime.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by the quality classifier.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together. Without labels,
    only the length and repetition rules apply.
    """
    return filter_by_quality(docs, fit_quality(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each shared line only in the first document containing it, and recompute ``n_chars``.

    No rows are dropped, even if their text becomes empty; null text stays null. Rows that tie for
    the first id all keep the line.
    """
    deduped_df = strip_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of exact and near duplicates.

    The previous stage removed the lines that duplicates share, so both the current and the original
    texts are compared. Documents that line deduplication left too short for the quality rules are
    also dropped. Other texts without words never count as duplicates and are kept. Identical rows
    collapse to one, and ties between rows with the same id are broken by hash.
    """
    original_df = read_corpus(spark, sf_dir)
    too_short_df = find_overtrimmed_docs(docs, original_df, QualityRules().min_words)
    return exclude_keys(drop_near_duplicates(docs, originals=original_df), too_short_df)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere, verbatim or paraphrased.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and epoch in training order, with size, epoch, time and position.

    Texts without words are excluded. Null counts as its own source, and duplicate rows count as
    separate documents. Ties in time are broken by id. The four new columns overwrite any existing
    columns with the same names.
    """
    return build_mixed_corpus(docs, curriculum_order(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
]


def _run_all_stages(
    spark: SparkSession, sf_dir: str, workspace: Workspace
) -> DataFrame:
    """Run all stages and return the final result without materializing it.

    Each intermediate table is released once the next one has been written.
    """
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (_, mix_stage) = STAGES
    for _, stage in filter_stages:
        filtered_df = workspace.store(stage(spark, docs, sf_dir))
        workspace.release(docs)
        docs = filtered_df
    return mix_stage(spark, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the source's ``documents``.

    Extra columns pass through, but the mix overwrites ``size``, ``epoch``, ``time`` and
    ``position``. No stage truncates long texts, and an empty table produces an empty mix.
    """
    with Workspace() as workspace:
        return materialize(_run_all_stages(spark, sf_dir, workspace))


def main(argv: Sequence[str] | None = None) -> None:
    """Write a source's training mix to a new folder, as Parquet files in training order."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source", help="folder of <table>.parquet, or catalog:<namespace>"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args(argv)
    spark = build_session()
    with Workspace() as workspace:
        _run_all_stages(spark, args.source, workspace).write.parquet(args.output)


if __name__ == "__main__":
    main()
