"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from monthwise.llm import clans, jaccard_join, queries, queries_sql
from monthwise.llm import rows as row_joins
from monthwise.llm.batches import hash_words
from monthwise.llm.jaccard_join import near_duplicate_groups, find_similar_pairs
from monthwise.llm.shingles import screen_candidates
from monthwise.runtime.folders import Workspace
from tests.llm.corpus import (
    TextGenerator,
    connect_database,
    documents,
    lower,
    edge_case_documents,
    words,
)
from tests.support import assert_matches_sql, assert_same_rows, rows


def shingles(text, width):
    tokens = words(lower(text))
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def links(sets, percent):
    for (left_id, a), (right_id, b) in combinations(sets, 2):
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b)):
            yield left_id, right_id, len(a & b) / len(a | b)


def make_near_duplicate_texts():
    """Generate copies above and below the threshold, edit chains, and texts sharing a passage."""
    generator, texts = TextGenerator(), []
    for length in (3, 12, 30, 60, 60, 150):
        base = generator.text(length)
        texts += [
            generator.edited(base, generator.draw.randrange(4)) for _ in range(40)
        ]
    for _ in range(60):
        texts.append(generator.edited(texts[-1], 2))
    passage = generator.text(50)
    texts += [
        f"{generator.text(n % 4)} {passage} {generator.text(n // 3)}"
        for n in range(9, 60)
    ]
    return texts + [
        " ".join(generator.draw.choices("ab", k=n % 25)) for n in range(150)
    ]


def test_word_hashes_are_consistent_and_do_not_collide():
    texts = [text for _, text in edge_case_documents()] + [
        "a a\x00 " + "ab" * 4,
        "12345678" * 3 + " b",
    ]
    texts.append(
        "aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb bbbbbbbbaaaaaaaacccccccc"
    )
    hashes, counts = hash_words(pa.array(texts), b" \t\n\x0b\x0c\r")
    tokens = [word for text in texts for word in words(text)]
    assert counts.tolist() == [len(words(text)) for text in texts]
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def brute_force_groups(data):
    sets = [shingles(text, 5) for _, text in data]
    groups = [{n} for n in range(len(data))]
    for left, right, _ in links(enumerate(sets), 75):
        if right not in groups[left]:
            for n in (merged := groups[left] | groups[right]):
                groups[n] = merged
    member_ids = [{data[n][0] for n in group} - {None} for group in groups]
    return [
        (row[0], len(shingle_set), min(ids, default=None))
        for row, shingle_set, ids in zip(data, sets, member_ids)
    ]


def make_overlapping_windows(count):
    """Generate distinct texts from 100-word windows of a 300-word text, so each has many matches."""
    generator = TextGenerator()
    tokens = words(generator.text(300))
    starts = [generator.draw.randrange(201) for _ in range(count)]
    return [
        " ".join([*tokens[start : start + 100], f"end{n}"])
        for n, start in enumerate(starts)
    ]


def test_groups_match_brute_force_with_edge_cases_and_ties(spark, monkeypatch):
    monkeypatch.setattr(row_joins, "HOT_KEYS", 20)
    boundary_texts = ["p q r s t u v", "P q r s t u v w", "p q r s t u v x y"]
    data = [
        *enumerate(boundary_texts + make_near_duplicate_texts()),
        *edge_case_documents(),
    ]
    data += [(None, data[0][1]), (900, data[-6][1] + " and a bit more")]
    expected = brute_force_groups(data)
    assert [row[2] for row in expected[:3]] == [0, 0, 2]
    assert_same_rows(rows(near_duplicate_groups(documents(spark, data))), expected)


def test_groups_match_brute_force_when_posting_lists_and_clusters_are_split(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(jaccard_join, "_PART_SIZE", 3)
    for name, value in {
        "_STRETCH": 4,
        "_EASY_PAIRS": 0,
        "_NEIGHBOURS_TRIED": 1,
    }.items():
        monkeypatch.setattr(clans, name, value)
    data = list(enumerate(make_near_duplicate_texts() + make_overlapping_windows(30)))
    assert_same_rows(
        rows(near_duplicate_groups(documents(spark, data))), brute_force_groups(data)
    )


def test_comparisons_scale_linearly_with_dense_group_size(spark, monkeypatch):
    comparison_counts = []

    def track_pair_count(module, name):
        original = getattr(module, name)

        def counting_wrapper(*args):
            pairs = original(*args)
            comparison_counts[-1] += pairs.count()
            return pairs

        monkeypatch.setattr(module, name, counting_wrapper)

    track_pair_count(jaccard_join, "_leader_trials")
    track_pair_count(clans, "neighbours")
    track_pair_count(jaccard_join, "_candidate_families")
    track_pair_count(jaccard_join, "_member_pairs")
    for count in (500, 2000):
        comparison_counts.append(0)
        groups_df = near_duplicate_groups(
            documents(spark, enumerate(make_overlapping_windows(count)))
        )
        assert rows(groups_df.groupBy("component_id").count()) == [(0, count)]
    assert comparison_counts[1] <= min(5 * comparison_counts[0], 4 * 2000)


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 60)])
def test_derived_similarities_match_brute_force(spark, width, percent):
    data = list(enumerate(make_near_duplicate_texts()))
    first_ids = {shingles(text, width): doc_id for doc_id, text in reversed(data)}
    expected = links(
        sorted((doc_id, shingle_set) for shingle_set, doc_id in first_ids.items()),
        percent,
    )
    actual = rows(find_similar_pairs(documents(spark, data), width, percent))
    assert_same_rows([(*sorted(pair), jaccard) for *pair, jaccard in actual], expected)


def test_screening_marks_sets_with_only_exact_duplicates_as_isolated(spark):
    generator = TextGenerator()
    unique, duplicated, edited = (generator.text(200) for _ in range(3))
    data = [
        (0, unique),
        *[(1, duplicated)] * 4,
        (1, duplicated.replace(" ", "\n")),
        *[(2, edited)] * 3,
    ]
    data += [*[(3, generator.edited(edited, 2))] * 3, (4, None), (4, "")]
    with Workspace() as workspace:
        screened_df = screen_candidates(documents(spark, data), 5, 75, workspace)
        actual = rows(
            screened_df.groupBy("row_key.doc_id").agg(
                F.max("isolated"), F.min("promising")
            )
        )
    assert [isolated for _, isolated, _ in actual] == [True, True, False, False, True]
    assert [promising for *_, promising in actual] == [False, True, True, True, False]


def test_groups_exact_duplicates_when_there_are_no_near_duplicates(spark):
    generator = TextGenerator()
    texts = [generator.text(80), generator.text(3), ""] * 3
    actual = rows(near_duplicate_groups(documents(spark, enumerate(texts))))
    assert [component for *_, component in actual] == [0, 1, 2, 0, 1, 5, 0, 1, 8]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample):
    result_df = queries.near_duplicates(spark, sample)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATES, connect_database(sample))
