"""Prefix trie over conversations, used to store or compute each shared prefix only once.

Every stored turn gets a fingerprint of the conversation prefix that ends with it. A branched
conversation is never expanded to full text: its fingerprints are composed from those of the base's
head and its own suffix, and each of its turns is a *reference* to a stored turn. Prefixes with equal
fingerprints form a node. Texts are looked up by reference only to check for collisions, so no result
relies on a fingerprint alone. The number of Spark steps is independent of the trie's depth.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.batches import Batches
from monthwise.llm.expressions import null_to_empty
from monthwise.llm.fingerprints import FingerprintFamily
from monthwise.operators.joins import lookup
from monthwise.operators.ordering import with_running_totals_by_group_size
from monthwise.operators.presentation import union_tables
from monthwise.runtime.folders import Workspace, materialize
from monthwise.runtime.sizing import broadcast_if_small

log = logging.getLogger(__name__)

NODE_KEY = ("conv_id", "depth")

# Conversations that end at a node are collected in blocks of at most 2**16 consecutive ids.
_BLOCK_BITS = 16
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, plus ``endings``, which maps each ``member`` conversation to its last node.

    A node is keyed by ``conv_id`` (its smallest member) and ``depth``. It has ``parent_conv_id``
    (null for the root), a member count ``n_convs``, ``n_children`` and the ``turn_ref`` of its
    last turn. Over its subtree, including itself, ``n_leaves`` counts the leaf nodes and
    ``saved_tokens`` counts the code points of text saved by prefix sharing.
    """

    nodes: DataFrame
    endings: DataFrame


def _select_turn_texts(turns: DataFrame) -> DataFrame:
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    turn_ref = F.struct(
        "conv_id", "turn", F.xxhash64(role, text).alias("text_hash")
    ).alias("turn_ref")
    return turns.filter(F.col("conv_id").isNotNull()).select(turn_ref, role, text)


def _lookup_turn_texts(turns: DataFrame, refs: DataFrame) -> DataFrame:
    """Return ``role`` and ``text`` for each distinct ``turn_ref`` in the materialized ``refs``."""
    distinct_refs = broadcast_if_small(refs.select("turn_ref").distinct())
    return (
        _select_turn_texts(turns)
        .join(distinct_refs, "turn_ref", "left_semi")
        .distinct()
    )


def _fingerprint_turns(
    turns: DataFrame, prints: FingerprintFamily, workspace: Workspace
) -> DataFrame:
    """Compute each turn's 1-based ``place``, ``prefix`` fingerprint and conversation length ``n_turns``."""
    texts = _select_turn_texts(turns)
    turn_key = F.struct("turn_ref.conv_id", "turn_ref.turn").alias("slot")
    duplicate_keys = workspace.store(
        texts.groupBy(turn_key)
        .count()
        .filter(F.col("count") > 1)
        .select("slot", F.lit(1).alias("tied"))
    )
    # Only turns with a duplicate turn number carry their text, which is needed as a tie-breaker.
    tie_break = F.when(F.col("tied").isNotNull(), F.struct("role", "text")).alias(
        "tie_break"
    )
    hashed_turns = workspace.store(
        lookup(texts.select("*", turn_key), duplicate_keys, ["slot"], "left").select(
            "turn_ref.conv_id",
            "turn_ref",
            tie_break,
            F.length("text").alias("chars"),
            prints.of_item("role", "text").alias("item"),
            F.lit(1).alias("one"),
        )
    )
    offset = F.col("one_before")
    ranked_turns = workspace.store(
        with_running_totals_by_group_size(
            hashed_turns, ["conv_id"], ["turn_ref.turn", "tie_break"], ["one"]
        ).select(
            "conv_id",
            (offset + 1).alias("place"),
            F.col("one_total").alias("n_turns"),
            "turn_ref",
            "chars",
            *[
                prints.shifted(F.col("item"), lane, offset).alias(lane)
                for lane in prints.lanes
            ],
        )
    )
    lane_sums = [F.col(f"{lane}_before") + F.col(lane) for lane in prints.lanes]
    running_totals = with_running_totals_by_group_size(
        ranked_turns, ["conv_id"], ["place"], prints.lanes
    )
    prefix = prints.of(F.col("place"), lane_sums).alias("prefix")
    fingerprinted = workspace.store(
        running_totals.select(
            "conv_id", "place", "n_turns", "turn_ref", "chars", prefix
        )
    )
    workspace.release(duplicate_keys, hashed_turns, ranked_turns)
    return fingerprinted


def _build_splices(
    fingerprinted: DataFrame, branches: DataFrame, prints: FingerprintFamily
) -> DataFrame:
    """Return each conversation's final length and the fingerprints of its base ``head`` and ``replaced`` turns."""
    lengths = fingerprinted.filter(F.col("place") == 1).select("conv_id", "n_turns")
    branch_point = F.greatest(F.col("head_turns").cast("long"), F.lit(0)).alias("cut")
    branch_specs = branches.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.struct(F.col("base_conv_id").alias("base"), branch_point).alias("branch"),
    )
    plans = (
        union_tables([lengths, branch_specs])
        .groupBy("conv_id")
        .agg(F.max("n_turns").alias("own_turns"), F.min("branch").alias("branch"))
        .select("conv_id", "own_turns", "branch.*")
        .fillna(0, ["own_turns", "cut"])
    )
    n_inherited = F.least("cut", F.coalesce("base_turns", F.lit(0)))
    with_base_lengths = lookup(
        plans, lengths.toDF("base", "base_turns"), ["base"], "left"
    )
    prefixes = fingerprinted.select("conv_id", "place", "prefix")
    heads = prefixes.toDF("base", "n_taken", "head")
    return (
        lookup(
            with_base_lengths.withColumn("n_taken", n_inherited),
            heads,
            ["base", "n_taken"],
            "left",
        )
        .join(prefixes.toDF("conv_id", "cut", "replaced"), ["conv_id", "cut"], "left")
        .select(
            "conv_id",
            "base",
            "cut",
            *[
                F.coalesce(name, prints.empty()).alias(name)
                for name in ("head", "replaced")
            ],
            F.expr("n_taken + greatest(own_turns - cut, 0)").alias("final_turns"),
        )
    )


def _to_node_visits(
    df: DataFrame, node: Column, length_col: str, with_turn: bool = True
) -> DataFrame:
    turn_cols = ["turn_ref", "chars"] if with_turn else []
    visits = df.select("conv_id", node.alias("node"), length_col, *turn_cols)
    depth = F.col("node.length")
    return visits.withColumns(
        {"depth": depth, "ends": depth == F.col(length_col)}
    ).drop(length_col)


def _build_paths(
    fingerprinted: DataFrame,
    branches: DataFrame | None,
    prints: FingerprintFamily,
    workspace: Workspace,
) -> DataFrame:
    """Return one row per conversation and ``depth``, with its ``node`` and whether it ``ends`` there."""
    if branches is None:
        roots = _to_node_visits(
            fingerprinted.filter(F.col("place") == 1), prints.empty(), "n_turns", False
        )
        return workspace.store(
            union_tables(
                [roots, _to_node_visits(fingerprinted, F.col("prefix"), "n_turns")]
            )
        )
    splices = workspace.store(_build_splices(fingerprinted, branches, prints))
    positions = F.explode(F.sequence(F.lit(1), F.col("head.length"))).alias("place")
    head_positions = splices.filter("head.length > 0").select(
        "conv_id", "base", "final_turns", positions
    )
    head_turns = lookup(
        head_positions,
        fingerprinted.withColumnRenamed("conv_id", "base"),
        ["base", "place"],
    )
    suffix_turns = (
        lookup(fingerprinted, splices, ["conv_id"])
        .filter(F.col("place") > F.col("cut"))
        .withColumn("suffix", prints.after(F.col("prefix"), F.col("replaced")))
    )
    segments = [
        _to_node_visits(splices, prints.empty(), "final_turns", False),
        _to_node_visits(head_turns, F.col("prefix"), "final_turns"),
        _to_node_visits(
            suffix_turns, prints.concat(F.col("head"), F.col("suffix")), "final_turns"
        ),
    ]
    paths = workspace.store(union_tables(segments))
    workspace.release(splices)
    return paths


def _group_by_node(paths: DataFrame) -> DataFrame:
    """Aggregate paths by ``node``, keying each node by its *owner*, the member with the smallest id."""
    return paths.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.bool_and("ends").cast("int").alias("leaves"),
        ((F.count("*") - 1) * F.max("chars")).alias("saved"),
        (F.min("turn_ref") != F.max("turn_ref")).alias("doubtful"),
    )


def _is_collision_free(
    turns: DataFrame, paths: DataFrame, node_groups: DataFrame, workspace: Workspace
) -> bool:
    """Check that all members of each node share the same prefix, not just the same fingerprint.

    Comparing their last turns is sufficient: if those and the fingerprints are equal, so are the
    fingerprints one turn earlier. Members that reference the same stored turn need no text lookup.
    """
    unverified_nodes = workspace.store(node_groups.filter("doubtful").select("node"))
    refs = workspace.store(
        lookup(paths, unverified_nodes, ["node"]).select("node", "turn_ref").distinct()
    )
    texts = lookup(refs, workspace.store(_lookup_turn_texts(turns, refs)), ["turn_ref"])
    content = F.struct("role", "text")
    collision_flags = texts.groupBy("node").agg(
        (F.min(content) != F.max(content)).alias("collided")
    )
    return collision_flags.filter("collided").count() == 0


def _aggregate_subtrees(
    paths: DataFrame, node_groups: DataFrame, workspace: Workspace
) -> PrefixTrie:
    """Compute subtree totals without traversing the trie.

    A node's subtree consists of the nodes that its members own at its depth or deeper. So take a
    reverse running total over each conversation's owned nodes, then sum over each node's members.
    """
    metric_cols = ["owned", "leaves", "saved"]
    owned_nodes = node_groups.withColumn("owned", F.lit(1)).select(
        *NODE_KEY, *metric_cols
    )
    path_metrics = workspace.store(
        paths.join(owned_nodes, list(NODE_KEY), "left").fillna(0, metric_cols)
    )
    running_totals = with_running_totals_by_group_size(
        path_metrics.withColumn("steps", F.lit(1)),
        ["conv_id"],
        [F.desc("depth")],
        [*metric_cols, "steps"],
    )
    # A conversation that owns a node also owns every deeper node on its path.
    owns_next = ~F.col("ends") & (F.col("owned_before") == F.col("steps_before"))
    subtree_sums = [
        (F.col(name) + F.col(f"{name}_before")).alias(name)
        for name in ("leaves", "saved")
    ]
    visits = workspace.store(
        running_totals.select(
            *NODE_KEY,
            "node",
            "turn_ref",
            "ends",
            "owned",
            owns_next.alias("forks"),
            *subtree_sums,
        )
    )
    workspace.release(path_metrics)

    diverges_from_owner = F.col("forks") & (F.col("owned") == 0)
    exits = visits.filter(F.col("ends") | diverges_from_owner).select(
        "conv_id", "node", "ends"
    )
    node_keys = node_groups.select("node", *NODE_KEY)
    exits = workspace.store(
        lookup(exits.withColumnRenamed("conv_id", "member"), node_keys, ["node"])
    )
    parents = exits.filter(~F.col("ends")).select(
        "member", F.col("depth") + 1, "conv_id"
    )
    nodes = (
        visits.groupBy("node", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.count_if("forks").alias("n_children"),
            F.sum("leaves").alias("n_leaves"),
            F.sum("saved").alias("saved_tokens"),
            F.min_by("turn_ref", "conv_id").alias("turn_ref"),
        )
        .join(parents.toDF(*NODE_KEY, "parent"), list(NODE_KEY), "left")
        .select(
            *NODE_KEY,
            F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias(
                "parent_conv_id"
            ),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            "turn_ref",
        )
    )
    return PrefixTrie(
        materialize(nodes),
        materialize(exits.filter("ends").select("member", *NODE_KEY)),
    )


def build_trie(
    turns: DataFrame,
    branches: DataFrame | None = None,
    prints: FingerprintFamily = FingerprintFamily(),
) -> PrefixTrie:
    """Build a prefix trie from ``turns`` with ``conv_id``, ``turn`` number, ``role`` and ``text``.

    Each node is a distinct prefix of turns, and the root is the empty prefix. A row of ``branches``
    replaces the first ``head_turns`` turns of its ``conv_id`` with the first ``head_turns`` stored
    turns of ``base_conv_id``: all of them if the base is shorter, and none if it is null or unknown.
    A conversation left with no turns ends at the root.

    Turns are ordered by number (nulls first), then role and text; duplicate rows are separate turns.
    A null role or text is treated as empty, and texts are compared in full. Rows with a null
    ``conv_id`` are ignored. If a conversation has several branches, the smallest by base id and
    ``head_turns`` is used; a null or negative ``head_turns`` is treated as 0. Other columns are
    ignored, and empty input produces no nodes. Very long conversations and very common prefixes are
    spread across tasks to limit skew. On a collision, the trie is rebuilt with stronger fingerprints.
    """
    while True:
        with Workspace() as workspace:
            fingerprinted = _fingerprint_turns(turns, prints, workspace)
            paths = _build_paths(fingerprinted, branches, prints, workspace)
            workspace.release(fingerprinted)
            node_groups = workspace.store(_group_by_node(paths))
            if _is_collision_free(turns, paths, node_groups, workspace):
                return _aggregate_subtrees(paths, node_groups, workspace)
        log.warning("fingerprints of %d lanes collided; starting again", prints.n_lanes)
        prints = prints.stronger()


def with_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Join each node to its last turn's ``role`` and ``text``, giving prefix-deduplicated conversations."""
    texts = materialize(_lookup_turn_texts(turns, trie.nodes))
    return lookup(trie.nodes, texts, ["turn_ref"], "left").drop("turn_ref")


def _digest_blocks(batches: Batches) -> Batches:
    def digest_node(node: tuple, blocks: Iterable[tuple]) -> dict:
        hasher = hashlib.sha256()
        for i, block in enumerate(blocks):
            hasher.update(b"," * (i > 0) + block[-1].encode())
        return dict(zip(NODE_KEY, node), ends_sha256=hasher.hexdigest())

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        digest_node(*group) for group in groupby(rows, lambda row: row[: len(NODE_KEY)])
    )
    for chunk in batched(digests, _DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk))


def compute_ending_digests(trie: PrefixTrie) -> DataFrame:
    """For each node where conversations end, compute the SHA-256 of their sorted, comma-joined ids.

    The ids must be integers. They are sorted and serialized in parallel, in blocks of bounded size.
    Only the hashing, which cannot be parallelized, then streams through a node's blocks in order.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("member")).cast("array<string>"), ","
    )
    return (
        trie.endings.groupBy(
            *NODE_KEY, F.shiftright("member", _BLOCK_BITS).alias("block")
        )
        .agg(joined_ids.alias("members"))
        .repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, "block")
        .mapInArrow(_digest_blocks, "conv_id bigint, depth bigint, ends_sha256 string")
    )
