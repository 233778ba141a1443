"""Cheaply merge clusters of similar sets before an exhaustive search of the posting lists.

A cluster (the ``clan`` column) is a group of sets known to be connected by similarity edges. One
edge between two clusters merges them, so in a dense graph a few well-chosen comparisons replace an
all-pairs comparison. Each set is compared with a few of its neighbours in the posting lists, and
this repeats while it reduces the work enough. No matches are lost: the exhaustive search still
covers every posting list that spans multiple clusters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.rows import skew_join
from monthwise.operators.components import connected_components
from monthwise.operators.joins import lookup
from monthwise.runtime.folders import Workspace

# Tuning parameters that affect performance but not results: neighbours compared per set per pass,
# postings per sort bucket within a list, and the pairs-per-posting ratio at which passes stop.
_NEIGHBOURS_TRIED = 3
_STRETCH = 50_000
_EASY_PAIRS = 8


@dataclass(frozen=True)
class CrossClusterPostings:
    """The ``postings`` of lists that span multiple clusters, with their estimated search cost.

    Each posting carries its list's largest cluster (``largest_clan``) and length (``listed``).
    ``n_pairs`` sums, over all lists, the number of sets outside the largest cluster times the
    list length.
    """

    postings: DataFrame
    n_postings: int
    n_pairs: float


def find_cross_cluster_postings(
    postings: DataFrame, workspace: Workspace
) -> CrossClusterPostings:
    """Filter out each ``shingle`` whose postings all belong to the same cluster."""
    list_size = F.sum("count")
    list_stats = workspace.store(
        postings.groupBy("shingle", "clan")
        .count()
        .groupBy("shingle")
        .agg(
            F.max_by("clan", "count").alias("largest_clan"),
            list_size.alias("listed"),
            ((list_size - F.max("count")) * list_size.cast("double")).alias("pairs"),
        )
        .filter(F.col("pairs") > 0)
    )
    n_postings, n_pairs = list_stats.agg(F.sum("listed"), F.sum("pairs")).first()
    filtered = workspace.store(
        skew_join(postings, list_stats.drop("pairs"), ["shingle"], "listed", "set_id")
    )
    workspace.release(list_stats)
    return CrossClusterPostings(filtered, n_postings or 0, n_pairs or 0.0)


def neighbours(postings: DataFrame, seed: int) -> DataFrame:
    """Return a few candidate pairs per set: ``set_id``, ``clan``, ``other_set_id``, ``other_clan``.

    Sets of the same size with a shingle at the same position tend to be similar, so each posting
    list is sorted by position and size, with long lists salted into buckets. Each set is paired
    with its most frequent immediate predecessors, at most one from each other cluster.
    """
    set_hash = F.xxhash64(F.lit(seed), "set_id")
    salt = F.pmod(set_hash, F.ceil(F.col("listed") / _STRETCH))
    list_window = Window.partitionBy("shingle", salt).orderBy("reach", "size", set_hash)
    lag_cols = [
        F.lag(name).over(list_window).alias(f"other_{name}")
        for name in ("set_id", "clan")
    ]
    rank_window = Window.partitionBy("set_id").orderBy(F.desc("best"))
    return (
        postings.select("set_id", "clan", *lag_cols)
        .filter(F.col("clan") != F.col("other_clan"))
        .repartition("set_id")
        .groupBy("set_id", "clan", "other_clan", "other_set_id")
        .count()
        .groupBy("set_id", "clan", "other_clan")
        .agg(F.max(F.struct("count", "other_set_id")).alias("best"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= _NEIGHBOURS_TRIED)
        .select("set_id", "clan", "best.other_set_id", "other_clan")
    )


def _relabel_clusters(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(df, components.toDF("clan", "merged_into"), ["clan"], "left")
    return joined.withColumn("clan", F.coalesce("merged_into", "clan")).drop(
        "merged_into"
    )


def merge_clusters(
    members: DataFrame,
    postings: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Return the members with their merged ``clan``, and the remaining cross-cluster postings.

    ``verify_pairs`` filters the candidates from ``neighbours`` to true matches. Passes continue
    while the lists are expensive to search and each pass at least halves the pair count, so the
    number of passes is logarithmic in the worst case.
    """
    remaining = find_cross_cluster_postings(postings, workspace)
    n_passes = 0
    while remaining.n_pairs > _EASY_PAIRS * remaining.n_postings:
        edges = verify_pairs(neighbours(remaining.postings, n_passes)).select(
            "clan", "other_clan"
        )
        edges = workspace.store(edges.toDF("a", "b"))
        if edges.isEmpty():
            break
        components = connected_components(edges)
        previous = remaining
        members = workspace.store(_relabel_clusters(members, components))
        remaining = find_cross_cluster_postings(
            _relabel_clusters(
                previous.postings.drop("largest_clan", "listed"), components
            ),
            workspace,
        )
        workspace.release(edges, previous.postings)
        if 2 * remaining.n_pairs > previous.n_pairs:
            break
        n_passes += 1
    return members, remaining.postings
