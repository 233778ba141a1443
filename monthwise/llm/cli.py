"""CLI for corpus jobs that persist reusable results: ``python -m monthwise.llm <command> ...``.

Inputs are Parquet files or directories. Output paths must not already exist.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from monthwise.llm import quality_ranker
from monthwise.llm.lexical_index import build_index
from monthwise.llm.lexical_search import search
from monthwise.llm.prefix_trie import build_trie, with_turns
from monthwise.runtime.session import build_session


def _fit_ranker(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a quality ranker on preference pairs or on labels, and save it as a small file."""
    judgements = spark.read.parquet(args.pairs or args.labels)
    pairs = (
        judgements if args.pairs else quality_ranker.build_preference_pairs(judgements)
    )
    ranker = quality_ranker.fit_ranker(spark.read.parquet(args.documents), pairs)
    quality_ranker.save_ranker(spark, ranker, args.output)


def _filter_by_ranker(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the lowest-scoring fraction of documents using a saved ranker, and write the rest."""
    docs = spark.read.parquet(args.documents)
    ranker = quality_ranker.load_ranker(spark, args.model)
    quality_ranker.drop_lowest_scoring(docs, ranker, args.drop_share).write.parquet(
        args.output
    )


def _run_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the lexical index of the documents."""
    build_index(spark.read.parquet(args.documents)).write.parquet(args.output)


def _run_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search an index and write the top documents for each query (columns: item_id, text)."""
    index = spark.read.parquet(args.index)
    queries = spark.read.parquet(args.queries)
    search(index, queries, args.top).write.parquet(args.output)


def _run_trie(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a prefix trie that deduplicates shared turns, and each conversation's end node."""
    turns = spark.read.parquet(args.turns)
    trie = build_trie(
        turns, spark.read.parquet(args.branches) if args.branches else None
    )
    with_turns(trie, turns).write.parquet(f"{args.output}/nodes")
    trie.endings.write.parquet(f"{args.output}/endings")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="monthwise.llm", description="Corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path in (*inputs, "output"):
            subparser.add_argument(path)
        return subparser

    fit_parser = add_command("fit-ranker", _fit_ranker, "documents")
    judgement_group = fit_parser.add_mutually_exclusive_group(required=True)
    judgement_group.add_argument("--pairs", help="table of the ids winner and loser")
    judgement_group.add_argument(
        "--labels", help="table of doc_id, and quality as 0 or 1"
    )
    filter_parser = add_command(
        "keep-strongest", _filter_by_ranker, "documents", "model"
    )
    filter_parser.add_argument(
        "--drop-share", type=float, required=True, help="from 0 to 1"
    )
    add_command("index", _run_index, "documents")
    add_command("search", _run_search, "index", "queries").add_argument(
        "--top", type=int, default=10
    )
    trie_parser = add_command("trie", _run_trie, "turns")
    trie_parser.add_argument(
        "--branches", help="table of conv_id, base_conv_id and head_turns"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.run(build_session(), args)
