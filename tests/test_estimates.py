"""Tests that validate sketches, samples and probabilities against exact results."""

import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from monthwise import DateRange, Period
from monthwise.metrics.campaigns import approx_reach, build_daily_reach_sketches
from monthwise.metrics.doubts import sample_mentions
from monthwise.queries import (
    campaigns,
    campaigns_sql,
    clickstream,
    clickstream_sql,
    doubts,
    doubts_sql,
    surveys,
    surveys_sql,
)
from monthwise.sources.tables import read_tables
from tests.support import connect_duckdb, rows


@pytest.fixture(params=["large_sample", "messy"])
def source(request):
    return request.getfixturevalue(request.param)


def index_by_key(records):
    return {tuple(row[:-1]): row[-1] for row in records}


def query_exact_values(source, sql):
    return index_by_key(connect_duckdb(source).sql(sql).fetchall())


def assert_close_counts(estimates, exact_counts):
    estimates = index_by_key(estimates.collect())
    assert estimates.keys() == exact_counts.keys()
    for key, count in exact_counts.items():
        assert estimates[key] >= 1 and abs(estimates[key] - count) <= max(
            2, 0.05 * count
        ), key


def test_approx_reach_per_month_and_overall(spark, source):
    exact_counts = query_exact_values(source, campaigns_sql.EXACT_REACH)
    assert_close_counts(campaigns.approx_campaign_reach(spark, source), exact_counts)


def test_approx_reach_over_custom_date_range(spark, source):
    sql = f"""
        SELECT country, channel, stage, count(DISTINCT user_id) FROM ({campaigns_sql.STAGE_EVENTS})
        WHERE event_date BETWEEN '2026-01-30' AND '2026-03-08' GROUP BY ALL"""
    sketches = build_daily_reach_sketches(
        *read_tables(spark, source, "message_events", "campaigns")
    )
    date_range = DateRange(date(2026, 1, 30), date(2026, 3, 8))
    assert_close_counts(
        approx_reach(sketches, date_range), query_exact_values(source, sql)
    )


def test_approx_rolling_visitors(spark, source):
    exact_counts = query_exact_values(source, clickstream_sql.EXACT_ROLLING_VISITORS)
    assert_close_counts(
        clickstream.approx_rolling_visitors(spark, source), exact_counts
    )


def assert_frequent_paths(spark, source):
    views = query_exact_values(source, clickstream_sql.EXACT_PATH_VIEWS)
    monthly_totals = defaultdict(int)
    for (month, _), count in views.items():
        monthly_totals[month] += count
    actual = clickstream.approx_frequent_paths(spark, source).collect()
    frequent_keys = {
        key for key, count in views.items() if count * 200 >= monthly_totals[key[0]]
    }
    assert frequent_keys and frequent_keys <= {row[:2] for row in actual}
    for month, path, estimate, total in actual:
        assert total == monthly_totals[month] and views[month, path] * 250 >= total
        assert abs(estimate - views[month, path]) * 1000 <= total


def test_approx_frequent_paths(spark, source):
    assert_frequent_paths(spark, source)


def test_approx_frequent_paths_when_cardinality_exceeds_sketch_size(
    spark, sample, tmp_path
):
    # Fifty paths have exactly 0.5% of the views, fifty have just under 0.4%, and the rest one each.
    path_expr = """CASE WHEN id < 100000 THEN 'in' || id % 50 WHEN id < 179950 THEN 'out' || id % 50
              ELSE string(id) END"""
    tracks = spark.range(400_000).selectExpr(
        "DATE '2026-03-01' AS ds", f"{path_expr} AS path"
    )
    (sample_df,) = read_tables(spark, sample, "page_tracks")
    tracks.repartition(6).to(sample_df.schema).write.parquet(
        f"{tmp_path}/page_tracks.parquet"
    )
    assert_frequent_paths(spark, str(tmp_path))


def test_approx_quantiles_are_within_rank_tolerance(spark, source):
    durations = query_exact_values(source, surveys_sql.SORTED_DURATIONS)
    actual = surveys.approx_response_time_quantiles(spark, source).collect()
    assert {row[:2] for row in actual} == durations.keys()
    for survey, month, size, *estimates in actual:
        values = durations[survey, month]
        assert size == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(abs(rank - quantile * size) <= 0.01 * size + 1 for rank in ranks)


def test_mention_sample_is_unbiased_and_deterministic(spark, source):
    population = defaultdict(set)
    sampled_ids = defaultdict(list)
    for row in connect_duckdb(source).sql(doubts_sql.NUMBERED_MENTIONS).fetchall():
        population[row[0]].add(row)
    sample = rows(doubts.mention_sample(spark, source))
    for row in sample:
        assert row[:-1] in population[row[0]] and row[-1] == len(population[row[0]])
        sampled_ids[row[0]].append(row[1])
    for survey, mentions in population.items():
        size = len(mentions)
        assert (
            len(sampled_ids[survey]) == len(set(sampled_ids[survey])) == min(300, size)
        )
        assert abs(statistics.mean(sampled_ids[survey]) - (size + 1) / 2) <= 0.08 * size

    responses, specs = surveys.survey_tables(spark, source)
    assert (
        rows(sample_mentions(responses.repartition(5), specs, Period(2026, 3)))
        == sample
    )
    samples = [
        rows(sample_mentions(responses, specs, Period(2026, 3), 5, seed))
        for seed in (1, 2)
    ]
    assert samples[0] != samples[1]


def test_reach_probability_equals_mean_over_successors(spark, source):
    successors = defaultdict(list)
    for (path, next_path), count in query_exact_values(
        source, clickstream_sql.PAGE_MOVES
    ).items():
        successors[path] += [next_path] * count
    actual = clickstream.target_reach_probability(spark, source).collect()
    prob_by_path = {path: probability for path, _, probability in actual} | {None: 0}
    assert {path for path, _, _ in actual} == successors.keys()
    for path, views, probability in actual:
        expected = (
            1
            if path == "/pricing"
            else statistics.fmean(map(prob_by_path.get, successors[path]))
        )
        assert views == len(successors[path])
        assert probability == pytest.approx(expected, rel=1e-10, abs=0)
