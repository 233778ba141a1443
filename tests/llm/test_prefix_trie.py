"""Test the conversation trie against a trie of explicit prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from monthwise.llm import prefix_trie, queries, queries_sql
from monthwise.llm.fingerprints import FingerprintFamily
from monthwise.llm.prefix_trie import build_trie, with_turns
from monthwise.sources.tables import literal_table
from tests.llm.corpus import connect_database, documents
from tests.support import assert_matches_sql, assert_same_rows, rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRANCHES_SCHEMA = "conv_id bigint, base_conv_id bigint, head_turns int"


def expand_conversations(data, branches=()):
    stored = defaultdict(list)
    normalized = [
        (c, turn is not None, turn or 0, r or "", t or "") for c, turn, r, t in data
    ]
    for conv_id, _, _, role, text in sorted(
        row for row in normalized if row[0] is not None
    ):
        stored[conv_id].append((role, text))
    branched = {
        c: stored.get(base, [])[:n] + stored.get(c, [])[n:] for c, base, n in branches
    }
    return {conv_id: tuple(turns) for conv_id, turns in (stored | branched).items()}


def brute_force_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    parents = {prefix[:-1] for prefix in ids_by_prefix if prefix}
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == prefix
        )
        yield (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            sum(len(node) == len(prefix) + 1 for node in subtree),
            sum(node not in parents for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in subtree
                if node
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def make_edge_case_turns():
    rng = random.Random(3)
    data = [
        (
            conv_id,
            turn,
            rng.choice(["user", "user", None]),
            rng.choice(["hi", "hi", "é😀", None]),
        )
        for conv_id in [*range(-5, 60), 2**62]
        for turn in range(rng.randrange(1, 6))
    ]
    data += [
        (conv_id, turn, "user", "again")
        for conv_id in (70, 71)
        for turn in range(conv_id)
    ]
    data += [
        (72, None, "user", "hi"),
        (72, 0, "b", "a"),
        (72, 0, "a", "z"),
        (72, 0, "a", "b"),
    ]
    data += [
        (73, turn, *message)
        for turn, message in enumerate([("user", "hi"), ("a", "b")])
    ]
    data += [(74, 0, "user", "again")] * 9 + [(75, 0, "use", "rhi"), (76, 0, "", "")]
    data += [
        (conv_id, 0, "user", "x" * 200_000 + suffix)
        for conv_id, suffix in zip((77, 78, 79), "aab")
    ]
    return [*data, (None, 0, "user", "hi")]


def test_fingerprints_obey_concatenation_laws(spark):
    fingerprints = FingerprintFamily(n_lanes=1)
    df = spark.range(1).select(
        *[fingerprints.of_item(F.lit(name)).alias(name) for name in "abc"]
    )
    for name, head, tail in (("ab", "a", "b"), ("ba", "b", "a"), ("bc", "b", "c")):
        df = df.withColumn(name, fingerprints.concat(F.col(head), F.col(tail)))
    df = df.withColumn("abc", fingerprints.concat(F.col("ab"), F.col("c")))
    laws = [
        fingerprints.concat(F.col("a"), F.col("bc")) == F.col("abc"),
        fingerprints.concat(fingerprints.empty(), F.col("ab")) == F.col("ab"),
        fingerprints.after(F.col("abc"), F.col("a")) == F.col("bc"),
        fingerprints.after(F.col("ab"), F.col("ab")) == fingerprints.empty(),
        F.col("ab") != F.col("ba"),
    ]
    assert all(df.select(*laws).first())


@pytest.mark.parametrize("large", [False, True])
def test_trie_matches_brute_force_with_branches_and_edge_cases(
    spark, request, monkeypatch, large
):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(prefix_trie, "_BLOCK_BITS", 2)
    data = make_edge_case_turns()
    rng = random.Random(4)
    branches = [
        (c, rng.choice([0, 0, 7, 71, 999, None]), rng.randrange(6)) for c in range(40)
    ]
    branches += [(70, 3, 20), (500, 72, 3), (501, 999, 2)]
    ignored_branches = [
        (None, 0, 2),
        (50, 0, None),
        (51, 0, -1),
        (500, 73, 1),
        branches[0],
    ]
    turns = documents(spark, data, TURNS_SCHEMA).withColumns(
        {"node": F.lit(0), "depth": F.lit(0)}
    )
    trie = build_trie(
        turns, literal_table(spark, branches + ignored_branches, BRANCHES_SCHEMA)
    )
    expected = brute_force_trie(expand_conversations(data, branches))
    assert_same_rows(queries.summarize_trie(trie).collect(), expected)


def test_detects_fingerprint_collisions_and_round_trips_turns(spark, caplog):
    data = make_edge_case_turns()
    turns = documents(spark, data, TURNS_SCHEMA)
    trie = build_trie(turns, prints=FingerprintFamily(n_lanes=1, prime=101))
    assert "collided" in caplog.text
    assert_same_rows(
        queries.summarize_trie(trie).collect(),
        brute_force_trie(expand_conversations(data)),
    )

    nodes = {(row.conv_id, row.depth): row for row in with_turns(trie, turns).collect()}

    def reconstruct_turns(conv_id, depth):
        node = nodes[conv_id, depth]
        return (
            (*reconstruct_turns(node.parent_conv_id, depth - 1), (node.role, node.text))
            if depth
            else ()
        )

    assert {
        member_id: reconstruct_turns(*node) for member_id, *node in rows(trie.endings)
    } == expand_conversations(data)


def test_empty_input_returns_no_nodes(spark):
    trie = build_trie(
        documents(spark, [], TURNS_SCHEMA), literal_table(spark, [], BRANCHES_SCHEMA)
    )
    assert queries.summarize_trie(trie).count() == 0


def test_query_matches_reference_sql(spark, sample):
    result_df = queries.conversation_trie(spark, sample)
    assert_matches_sql(
        result_df, queries_sql.CONVERSATION_TRIE, connect_database(sample)
    )
