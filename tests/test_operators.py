"""Test the skew-safe operators against naive reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from monthwise.operators import joins, presentation, walks
from monthwise.operators.components import connected_components
from monthwise.operators.histograms import describe_histogram
from monthwise.operators.joins import block_join, lookup
from monthwise.operators.ordering import (
    with_running_totals_by_group_size,
    get_top_n_rows,
    with_row_numbers,
    with_rank,
    with_next_values,
)
from monthwise.operators.overlap import intersection_sizes
from monthwise.operators.sessions import views_to_spans, merge_spans
from monthwise.runtime.folders import Workspace
from monthwise.runtime.sizing import is_small
from monthwise.sources.tables import literal_table
from tests.support import physical_plan, rows

SESSION_GAP = timedelta(minutes=30)


@pytest.fixture
def draw():
    return random.Random(5)


@pytest.fixture(params=["small", "large"])
def any_size(request, setting):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_is_small_requires_all_inputs_to_be_small(spark):
    assert is_small(spark.range(10))
    assert not is_small(spark.range(10**9).filter("id = 1"))
    assert not is_small(spark.range(10).join(spark.range(10**9), "id"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_builtin_join(spark, any_size, draw, how):
    keys = [draw.choice([0, 0, None, draw.randrange(40)]) for _ in range(400)]
    left = literal_table(spark, list(enumerate(keys)), "id int, key bigint")
    right = literal_table(
        spark, [(n % 30, n) for n in range(40)] + [(None, 0)], "key int, value int"
    )
    assert rows(lookup(left, right, ["key"], how)) == rows(left.join(right, "key", how))


def test_lookup_spreads_hot_key_across_partitions(spark, as_if_large, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    left = spark.range(4000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    joined_df = lookup(left, spark.range(4000).toDF("key"), ["key"])
    partition_sizes = Counter(
        pid for (pid,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert (
        sum(partition_sizes.values()) == 4000
        and max(partition_sizes.values()) < 4000 / 6
    )


def test_block_join_matches_builtin_join(spark, any_size, draw):
    data = [
        (
            draw.choice([None, n // 3]),
            draw.choice([0, 0, None, draw.randrange(40)]),
            "ab"[n % 2],
        )
        for n in range(100)
    ]
    left = literal_table(spark, data * 2, "owner int, key bigint, kind string")
    values = [(n, kind, n % 3 or None) for n in range(30) for kind in "ab"] + [
        (None, "a", 0)
    ]
    right = literal_table(spark, values, "key int, kind string, value int")
    keys = ["key", "kind"]
    expected_df = left.join(right, keys).select(*left.columns, "value")
    assert rows(block_join(left, right, keys, "owner")) == rows(expected_df)
    assert rows(block_join(left.limit(0), right, keys, "owner")) == []


def test_block_join_spreads_hot_key_and_colocates_related_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    left = spark.range(4000).selectExpr(
        "id div 4 AS owner", "if(id % 2 = 0, 0, id) AS key"
    )
    right = spark.range(4000).selectExpr("id AS key", "-id AS value")
    joined_df = block_join(left, right, ["key"], "owner")
    assert "Broadcast" not in physical_plan(joined_df)
    owner_partitions = rows(joined_df.select("owner", F.spark_partition_id()))
    partition_sizes = Counter(pid for _, pid in owner_partitions)
    assert len(owner_partitions) == 4000 and len(set(owner_partitions)) == 1000
    assert len(partition_sizes) == 20 and max(partition_sizes.values()) < 400


def test_with_rank_matches_window_functions(spark, any_size, draw):
    data = [
        (
            draw.choice(["a", "a", None]),
            f"n{n}" if n else None,
            draw.choice([None, 1, 1, n]),
        )
        for n in range(500)
    ]
    df = literal_table(spark, data, "key string, name string, size bigint")
    order = [F.desc_nulls_last("size"), "name"]
    for keys in ([], ["key"]):
        window = Window.partitionBy(*keys)
        expected_df = df.select(
            "*", F.sum("size").over(window), F.row_number().over(window.orderBy(*order))
        )
        assert rows(with_rank(df, keys, order, totals=["size"])) == rows(expected_df)


def test_with_row_numbers_handles_full_bigint_range(spark, draw):
    positions = {
        draw.randrange(-(2**bits), 2**bits)
        for bits in (4, 18, 42, 63)
        for _ in range(60)
    }
    data = [
        (draw.choice("aab"), draw.random() < 0.3, position, tiebreaker)
        for position in positions | {-(2**63), 2**63 - 1}
        for tiebreaker in range(draw.randrange(1, 4))
    ]
    df = literal_table(
        spark, data, "key string, late boolean, position bigint, place int"
    )
    window = Window.partitionBy("key")
    ordered_window = window.orderBy("late", "position", "place")
    expected_df = df.select(
        "*", F.row_number().over(ordered_window), F.count("*").over(window)
    )
    assert rows(
        with_row_numbers(df, ["key"], "position", "place", section=F.col("late"))
    ) == rows(expected_df)


def test_get_top_n_rows_limits_each_group(spark):
    df = (
        spark.range(3000)
        .withColumn("key", F.least(F.col("id"), F.lit(2)))
        .repartition(7)
    )
    result_df = get_top_n_rows(df, ["key"], [F.desc("id")], 3, F.col("id"))
    assert rows(result_df) == [
        (0, 0, 1),
        (1, 1, 1),
        (2997, 2, 3),
        (2998, 2, 2),
        (2999, 2, 1),
    ]


def test_describe_histogram_returns_exact_statistics(spark, any_size, draw):
    groups = {
        size: [draw.randrange(12) for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 101)
    }
    histogram = [
        (key, v, n)
        for key, values in groups.items()
        for v, n in Counter(values).items()
    ]
    df = literal_table(
        spark, histogram + [(0, None, 0), (4, None, 0)], "key int, value int, n int"
    )
    stat_funcs = (len, sum, min, max, statistics.median_low, statistics.median_high)
    expected = [
        (key, *[func(values) for func in stat_funcs]) for key, values in groups.items()
    ]
    stats_df = describe_histogram(df, ["key"], "value", "n")
    assert rows(stats_df) == [(0, 0, *[None] * 5), *expected]


@pytest.fixture
def timelines(draw):
    epsilon = timedelta(microseconds=1)
    gaps = [
        timedelta(0),
        SESSION_GAP / 7,
        SESSION_GAP / 2,
        SESSION_GAP - epsilon,
        SESSION_GAP,
        SESSION_GAP + epsilon,
        SESSION_GAP * 9,
    ]
    events = []
    for user, event_count in {"busy": 600, "some": 30, "once": 1}.items():
        event_time = datetime(1969, 12, 31, 20)
        for seq in range(event_count):
            event_time += draw.choice(gaps)
            events.append((user, event_time, seq))
    return events


def test_full_and_incremental_sessionization_match_sequential_scan(spark, timelines):
    expected = []
    for user, event_time, _ in timelines:
        if (
            expected
            and expected[-1][0] == user
            and event_time - expected[-1][2] <= SESSION_GAP
        ):
            expected[-1] = (user, expected[-1][1], event_time, expected[-1][3] + 1)
        else:
            expected.append((user, event_time, event_time, 1))
    views_df = literal_table(
        spark, timelines, "user string, moment timestamp_ntz, number int"
    )

    def sessionize(df):
        return merge_spans(
            views_to_spans(df, ["user"], "moment"), ["user"], SESSION_GAP
        )

    partial_sessions_df = sessionize(views_df.filter("number % 3 = 0")).union(
        sessionize(views_df.filter("number % 3 > 0"))
    )
    assert rows(sessionize(views_df)) == sorted(expected)
    assert rows(merge_spans(partial_sessions_df, ["user"], SESSION_GAP)) == sorted(
        expected
    )


def test_with_next_values_crosses_range_boundaries(spark, any_size, timelines):
    timelines += [("stuck clock", datetime(2026, 3, 1), seq) for seq in range(400)]
    expected = [
        (*row, next_row[1:] if next_row[0] == row[0] else None)
        for row, next_row in pairwise([*timelines, (None,)])
    ]
    views_df = literal_table(
        spark, timelines, "user string, moment timestamp_ntz, number int"
    )
    assert rows(with_next_values(views_df, ["user"], ["moment", "number"])) == sorted(
        expected
    )


def test_intersection_sizes_handles_multiword_bitmaps(spark, draw):
    memberships = [(draw.randrange(200), draw.randrange(150)) for _ in range(900)]
    memberships += [(-1, set_id) for set_id in (0, 63, 63, 64, 127, 149)]
    sets = defaultdict(set)
    for member, set_id in memberships:
        sets[set_id].add(member)
    pairs = combinations_with_replacement(sorted(sets), 2)
    expected = [(a, b, len(sets[a] & sets[b])) for a, b in pairs if sets[a] & sets[b]]
    df = literal_table(spark, memberships, "member int, number int")
    assert rows(intersection_sizes(df, "member", "number", 150)) == expected


@pytest.mark.parametrize("chunk_edges", [20, 10**6])
def test_connected_components_finds_chain_star_and_pairs(
    spark, setting, draw, chunk_edges
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    groups = [
        range(1000),
        range(1000, 1500),
        *[range(n, n + 2) for n in range(1500, 1600, 2)],
    ]
    edges = [
        *pairwise(groups[0]),
        *[(1250, n) for n in groups[1]],
        *map(tuple, groups[2:]),
        (-1, -1),
    ]
    draw.shuffle(edges)
    nodes_by_component = defaultdict(list)
    edges_df = literal_table(spark, edges + edges[:50], "a int, b int")
    for node, component in rows(connected_components(edges_df, chunk_edges)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [list(group) for group in groups]


def exact_reach_probabilities(transitions, target):
    states = sorted({state for state, _ in transitions})
    visits = Counter(state for state, _ in transitions.elements())
    matrix = np.eye(len(states))
    for (state, next_state), count in transitions.items():
        if state != target and next_state is not None:
            matrix[states.index(state), states.index(next_state)] -= (
                count / visits[state]
            )
    return dict(
        zip(states, np.linalg.solve(matrix, [state == target for state in states]))
    )


def test_reach_probabilities_match_exact_solution(spark, any_size, draw):
    transitions = Counter(
        {("ping", "pong"): 10**5, ("pong", "ping"): 10**5 - 1, ("pong", "a"): 1}
    )
    transitions.update([("island", "island"), ("island", None)])
    for _ in range(300):
        path = [
            draw.choice([*"aabbcc", "goal", f"tail{draw.randrange(40)}"])
            for _ in range(3)
        ]
        transitions.update(pairwise([*path[: draw.randrange(1, 4)], None]))
    data = [(*transition, count) for transition, count in transitions.items()]
    transitions_df = literal_table(
        spark, data, "state string, next_state string, moves bigint"
    )
    result_df = walks.reach_probabilities(transitions_df, "goal")
    actual = dict(rows(result_df, "state", "reach"))
    assert actual == pytest.approx(
        exact_reach_probabilities(transitions, "goal"), abs=1e-9
    )
    assert (actual["goal"], actual["island"]) == (1, 0)


def make_transition_counts(spark, *paths):
    transitions = Counter(
        pair for path in paths for pair in pairwise([*map(str, path), None])
    )
    data = [(*transition, count) for transition, count in transitions.items()]
    return literal_table(spark, data, "state string, next_state string, moves bigint")


def test_reach_probabilities_propagate_through_long_chain(spark):
    transitions_df = make_transition_counts(spark, [*range(2000), "goal"], range(2000))
    probabilities_df = walks.reach_probabilities(transitions_df, "goal").filter(
        "state != 'goal'"
    )
    assert rows(probabilities_df, "reach") == [(0.5,)] * 2000


@pytest.mark.parametrize("order", ["in a ring", "at random"])
@pytest.mark.parametrize("also_leaves", [False, True])
def test_reach_probabilities_handle_crawler_traffic(spark, draw, order, also_leaves):
    pages = [
        n % 1000 if order == "in a ring" else draw.randrange(1000)
        for n in range(30_000)
    ]
    paths = (
        [pages[:14_500], [*pages[14_500:], "goal"]]
        if also_leaves
        else [[*pages, "goal"]]
    )
    transitions_df = make_transition_counts(spark, *paths)
    expected = exact_reach_probabilities(
        Counter({row[:2]: row[2] for row in rows(transitions_df)}), "goal"
    )
    actual = dict(
        rows(walks.reach_probabilities(transitions_df, "goal"), "state", "reach")
    )
    assert actual == pytest.approx(expected, abs=1e-9)
    assert (min(actual.values()) < 0.6) == also_leaves


@pytest.mark.parametrize("also_leaves", [False, True])
def test_reach_probabilities_converge_quickly_on_bidirectional_chain(
    spark, monkeypatch, also_leaves
):
    store_calls, original_store = [], Workspace.store
    monkeypatch.setattr(
        Workspace, "store", lambda *args: store_calls.append(1) or original_store(*args)
    )
    pagination_path = [*[*range(199), *range(199, 0, -1)] * 50, *range(200), "goal"]
    transitions_df = make_transition_counts(
        spark, pagination_path, *[[1, 0]] * also_leaves
    )
    expected = exact_reach_probabilities(
        Counter({row[:2]: row[2] for row in rows(transitions_df)}), "goal"
    )
    actual = dict(
        rows(walks.reach_probabilities(transitions_df, "goal"), "state", "reach")
    )
    assert actual == pytest.approx(expected, abs=1e-9) and len(store_calls) < 100


def test_reach_probabilities_converge_quickly_with_skipped_pages(spark, monkeypatch):
    store_calls, original_store = [], Workspace.store
    monkeypatch.setattr(
        Workspace, "store", lambda *args: store_calls.append(1) or original_store(*args)
    )
    sequential_path = [*range(199), *range(199, 0, -1)]
    skipping_path = [*range(0, 200, 2), *range(199, 0, -2)]
    transitions_df = make_transition_counts(
        spark, [*(sequential_path + skipping_path) * 50, *range(200), "goal"], [1, 0]
    )
    expected = exact_reach_probabilities(
        Counter({row[:2]: row[2] for row in rows(transitions_df)}), "goal"
    )
    actual = dict(
        rows(walks.reach_probabilities(transitions_df, "goal"), "state", "reach")
    )
    assert actual == pytest.approx(expected, abs=1e-9) and len(store_calls) < 200


def test_format_cells_returns_display_strings(spark):
    data = [
        (1234567, Decimal("-1234.505"), 0.125, ""),
        (0, Decimal("-0.004"), float("nan"), None),
        (None, None, -0.001, "é"),
    ]
    df = literal_table(
        spark, data, "count bigint, exact decimal(10,3), `a.b` double, name string"
    )
    assert rows(presentation.format_cells(df)) == [
        ("-", "-", "0.00", "é"),
        ("0", "0.00", "-", "-"),
        ("1234567", "-1,234.50", "0.12", ""),
    ]


def test_write_json_lines_preserves_nulls_and_unicode(spark, tmp_path):
    df = literal_table(spark, [('é/😀"\n', None)], "`% of.all` string, size int")
    presentation.write_json_lines(df, str(tmp_path / "out"))
    output = "".join(
        path.read_text("utf-8") for path in (tmp_path / "out").glob("part-*")
    )
    assert output == '{"% of.all":"é/😀\\"\\n","size":null}\n'


def test_to_chart_series_keeps_series_with_leading_null(spark):
    df = literal_table(
        spark, [(1, "a", None, 2), (2, "b", 1.5, 3)], "n int, x string, y double, z int"
    )
    points_df = presentation.to_chart_series(
        df, "bar_grouped", card=F.lit("c"), label="x", point_no="n"
    )
    assert rows(points_df, "series", "value") == [
        ("y", None),
        ("y", 1.5),
        ("z", 2),
        ("z", 3),
    ]
    with pytest.raises(ValueError, match="chart must be"):
        presentation.to_chart_series(
            df, "pie", card=F.lit("c"), label="x", point_no="n"
        )


def test_horizontal_bar_chart_prefers_mean_column(spark):
    schema = "n int, x string, responses int, mean_min double"
    df = literal_table(spark, [(1, "a", 9, 2.5)], schema)
    for chart, expected_series in (
        ("bar_horizontal", "mean_min"),
        ("doughnut", "responses"),
    ):
        points_df = presentation.to_chart_series(
            df, chart, card=F.lit("c"), label="x", point_no="n"
        )
        assert rows(points_df, "series") == [(expected_series,)]


def test_running_totals_handle_skewed_group_sizes(spark, as_if_large):
    data = [(key, 1) for key in [None] * 30 + [7] * 40 + [*range(20), *range(5)]]
    df = literal_table(spark, data, "key int, weight int")
    result_df = with_running_totals_by_group_size(df, ["key"], ["weight"], ["weight"])
    group_sizes = Counter(key for key, _ in data)
    expected = [
        (key, 1, offset, size)
        for key, size in group_sizes.items()
        for offset in range(size)
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
