"""Test funnel, backlog, revenue and load metrics on edge cases against plain Python references."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from monthwise import DateRange, Period
from monthwise.metrics.backlog import backlog_ages, ticket_backlog
from monthwise.metrics.business import revenue_bridge
from monthwise.metrics.clickstream import ordered_funnel
from monthwise.metrics.journeys import Step, journey_funnel, journey_times
from monthwise.metrics.loads import publish_readiness, volume_alerts
from monthwise.operators.chains import find_shortest_chains
from monthwise.sources.tables import literal_table, read_table
from tests.support import assert_same_rows, physical_plan, rows, table

MARCH = Period(2026, 3)
NOON = datetime(2026, 3, 8, 12)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
TICK = timedelta.resolution


def reference_shortest_chains(views, paths):
    """Return the shortest duration in microseconds per user and step, by brute force over all starts."""
    shortest = {}
    for user, start in {
        (user, ts) for user, ts, path in views if ts and path == paths[0]
    }:
        reached_at = start - TICK
        for step_no, step_path in enumerate(paths, start=1):
            timestamps = [
                ts for uid, ts, path in views if ts and (uid, path) == (user, step_path)
            ]
            if (
                reached_at := min(
                    (ts for ts in timestamps if ts > reached_at), default=None
                )
            ) is None:
                break
            micros = (reached_at - start) // TICK
            shortest[user, step_no] = min(micros, shortest.get((user, step_no), micros))
    return shortest


@pytest.mark.parametrize("slot", [TICK, 7 * MINUTE, 400 * DAY])
def test_shortest_chains_are_independent_of_bucket_size_on_skewed_data(spark, slot):
    rng, paths = random.Random(6), "abacd"
    views = [
        (rng.choice([0] * 20 + [*range(40)]), NOON + rng.randrange(90) * MINUTE, path)
        for path in rng.choices([*"aabbccd", "x", None], k=900)
    ]
    views += [*views[:50], (1, None, "a"), (2, datetime(1970, 1, 1), "a")]
    events = literal_table(spark, views, "user int, at timestamp_ntz, path string")
    actual = find_shortest_chains(
        events, ["user"], "at", [F.col("path") == p for p in paths], slot
    )
    assert "Join" not in physical_plan(actual)
    assert rows(actual) == sorted(
        (*key, n) for key, n in reference_shortest_chains(views, paths).items()
    )


def test_funnel_window_is_inclusive_and_steps_are_strictly_ordered(spark):
    journeys = {
        "just in time": [("/a", NOON), ("/b", NOON + DAY)],
        "too late": [("/a", NOON), ("/b", NOON + DAY + TICK)],
        "started again": [
            ("/a", NOON),
            ("/a", NOON + 2 * DAY),
            ("/b", NOON + 2 * DAY + MINUTE),
        ],
        "at once": [("/a", NOON), ("/b", NOON)],
        "backwards": [("/b", NOON), ("/a", NOON + MINUTE), ("/B", NOON + DAY)],
        None: [("/a", NOON), ("/b", NOON + MINUTE)],
    }
    views = [
        {"usr": {"user_id": user}, "path": path, "tracked_at": ts}
        for user, journey in journeys.items()
        for path, ts in journey
    ]
    tracks = table(spark, "page_tracks", views * 2, ds=NOON.date())
    assert rows(ordered_funnel(tracks, MARCH.days, ["/a", "/b", "/c"], DAY)) == [
        (1, "/a", 5, 100.0, 0.0),
        (2, "/b", 2, 40.0, (86_400 + 60) / 2),
        (3, "/c", 0, 0.0, None),
    ]


JOURNEY_STEPS = (
    Step("a", "page_tracks", "path = 'a'"),
    Step("p", "payment_transactions", "amount > 0"),
    Step("a", "page_tracks", "path = 'a'"),
)


def make_journey_tables(spark, events):
    """Build source tables from events: ``p`` is a payment, ``r`` a refund, and the rest are page views."""
    amounts = {"p": Decimal(1), "r": Decimal(-1)}
    views = []
    payments = []
    for user, ts, event_type in events:
        if event_type in amounts:
            payments.append(
                {"user_id": user, "created_at": ts, "amount": amounts[event_type]}
            )
        else:
            views.append(
                {"usr": {"user_id": user}, "tracked_at": ts, "path": event_type}
            )
    records_by_table = {"page_tracks": views, "payment_transactions": payments}
    return {
        name: table(spark, name, records) for name, records in records_by_table.items()
    }


@pytest.mark.parametrize("allowance", [6 * DAY, 70 * DAY])
def test_journeys_are_attributed_to_their_start_month(spark, allowance):
    rng = random.Random(8)
    days = DateRange(date(2026, 1, 10), date(2026, 3, 20))
    users = ["busy"] * 15 + [None, *map(str, range(25))]
    events = [
        (rng.choice(users), NOON + rng.randrange(-70, 60) * DAY, event_type)
        for event_type in rng.choices([*"aaappr", "x", None], k=700)
    ]
    events += [*events[:40], ("1", None, "a")]
    expected = {}
    for user, start, event_type in events:
        if (
            user
            and start
            and event_type == "a"
            and days.start <= start.date() <= days.end
        ):
            later_events = [
                (ts, kind)
                for uid, ts, kind in events
                if uid == user and ts and ts > start
            ]
            chains = reference_shortest_chains(
                [(user, start, "s"), *[(user, *e) for e in later_events]], "spa"
            )
            for (_, step_no), micros in chains.items():
                key = start.date().replace(day=1), user, step_no
                if micros <= allowance // TICK:
                    expected[key] = min(micros, expected.get(key, micros))
    actual = journey_times(
        make_journey_tables(spark, events), JOURNEY_STEPS, days, allowance
    )
    assert "Join" not in physical_plan(actual)
    assert rows(actual) == sorted((*key, micros) for key, micros in expected.items())


def test_journey_can_complete_after_the_date_range_ends(spark):
    month_end = datetime(2026, 4, 1) - TICK
    events = [
        ("in time", month_end, "a"),
        ("in time", month_end + DAY, "p"),
        ("april", month_end + TICK, "a"),
    ]
    events += [("too late", month_end, "a"), ("too late", month_end + DAY + TICK, "p")]
    actual = journey_funnel(
        make_journey_tables(spark, events), JOURNEY_STEPS, MARCH.whole_months(2), DAY
    )
    assert rows(actual) == [
        *[
            ("2026-02", n, step.name, 0, None, None, None)
            for n, step in enumerate(JOURNEY_STEPS, 1)
        ],
        ("2026-03", 1, "a", 2, 100.0, None, 0.0),
        ("2026-03", 2, "p", 1, 50.0, 50.0, 86_400.0),
        ("2026-03", 3, "a", 0, 0.0, 0.0, None),
    ]
    with pytest.raises(ValueError, match="message_events"):
        Step("opened", "message_events")


@pytest.mark.parametrize("borders", [(), (1, 2, 10)])
def test_age_buckets_count_each_open_ticket_once(spark, borders):
    days = DateRange(date(2026, 3, 1), date(2026, 3, 20))
    days_open_by_hours = {
        None: math.inf,
        math.nan: math.inf,
        -3.0: 0,
        11.0: 0,
        12.0: 1,
        36.0: 2,
        300.0: 13,
    }
    timestamps = [
        datetime(1999, 1, 1),
        *[NOON + n * DAY for n in (-20, -9, -8, -7, 0, 0, 12, 13)],
    ]
    tickets = [
        {"reason": reason, "created_at": created_at, "resolution_time_hours": hours}
        for reason in (None, "fees")
        for created_at in [None, *timestamps]
        for hours in days_open_by_hours
    ]
    records = [
        row | {"ticket_id": n, "loaded_at": NOON} for n, row in enumerate(tickets)
    ]
    expected = Counter()
    for day in (days.start + n * DAY for n in range(20)):
        for reason, created_at, hours in (ticket.values() for ticket in tickets):
            if (
                created_at
                and 0
                <= (age := (day - created_at.date()).days)
                < days_open_by_hours[hours]
            ):
                expected[
                    day,
                    reason,
                    max(min_age for min_age in (0, *borders) if min_age <= age),
                ] += 1
    tickets_df = table(spark, "support_tickets", records * 2)
    actual = rows(
        backlog_ages(tickets_df, days, borders),
        "day",
        "reason",
        "min_age_days",
        "backlog",
    )
    assert_same_rows(actual, [(*key, count) for key, count in expected.items()])
    with pytest.raises(ValueError, match="rising"):
        backlog_ages(tickets_df, days, (0, 3))


def test_daily_backlog_reconciles_with_opened_and_resolved_counts(spark):
    rng = random.Random(7)
    days = DateRange(date(2026, 3, 1), date(2026, 3, 20))
    durations = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -3.0,
        0.0,
        12.0,
        60.0,
        1e300,
        300.0,
    ]
    durations += [12 - 0.5 / 3600, 12 - 0.6 / 3600]
    timestamps = [
        None,
        datetime(1999, 1, 1),
        *[NOON + n * DAY for n in range(-15, 16, 3)],
    ]
    tickets = [
        {
            "reason": reason,
            "created_at": rng.choice(timestamps),
            "resolution_time_hours": hours,
        }
        for reason, reason_durations in (
            ("busy", durations * 9),
            (None, durations),
            ("", [12.0, 60.0]),
        )
        for hours in reason_durations
    ]
    current = [
        row | {"ticket_id": n, "loaded_at": NOON} for n, row in enumerate(tickets)
    ]
    outdated = [
        row | {"reason": "outdated", "loaded_at": NOON - DAY} for row in current[::4]
    ]
    actual = ticket_backlog(
        table(spark, "support_tickets", current * 2 + outdated), days
    ).collect()

    def get_resolution_date(created_at, hours):
        if hours is None or not math.isfinite(hours) or hours > 1e6:
            return date.max
        return (
            created_at + timedelta(seconds=math.floor(max(hours, 0) * 3600 + 0.5))
        ).date()

    expected = []
    for day in (days.start + n * DAY for n in range(20)):
        active_by_reason = defaultdict(list)
        for reason, created_at, hours in (ticket.values() for ticket in tickets):
            if created_at and created_at.date() <= day <= get_resolution_date(
                created_at, hours
            ):
                active_by_reason[reason].append(
                    (day - created_at.date(), get_resolution_date(created_at, hours))
                )
        for reason, active in active_by_reason.items():
            ages = [age.days for age, resolved_on in active if resolved_on > day]
            mean_age = statistics.fmean(ages) if ages else None
            opened = sum(not age for age, _ in active)
            expected.append(
                (day, reason, opened, len(active) - len(ages), len(ages), mean_age)
            )
    assert_same_rows(actual, expected)

    backlog = Counter({(row.day, row.reason): row.backlog for row in actual})
    for row in filter(lambda row: row.day > days.start, actual):
        assert (
            row.backlog
            == backlog[row.day - DAY, row.reason] + row.opened - row.resolved
        )


def test_revenue_movements_sum_to_month_over_month_change(spark, messy):
    payments = read_table(spark, messy, "payment_transactions")
    payments = payments.filter(~F.month("created_at").eqNullSafe(12))
    revenue = defaultdict(dict)
    for row in payments.dropna(subset="created_at").collect():
        month_revenue = revenue[Period.of(row.created_at)]
        month_revenue[row.user_id] = month_revenue.get(row.user_id, Decimal(0)) + (
            row.amount or 0
        )

    def classify_movement(user, month, current, previous):
        if user is None or current is None:
            return "lost" if user is not None else "anonymous"
        if previous is None:
            return (
                "returned"
                if any(user in revenue[m] for m in revenue if m < month)
                else "new"
            )
        return (
            "grew" if current > previous else "shrank" if current < previous else "flat"
        )

    totals = defaultdict(lambda: (0, 0, 0))
    changes = {}
    for month, month_revenue in revenue.items():
        prev_revenue = revenue.get(month.previous, {})
        changes[month.key] = sum(month_revenue.values()) - sum(prev_revenue.values())
        for user in month_revenue | prev_revenue:
            key = month.key, classify_movement(
                user, month, month_revenue.get(user), prev_revenue.get(user)
            )
            increments = (
                user is not None,
                month_revenue.get(user, 0),
                prev_revenue.get(user, 0),
            )
            totals[key] = tuple(map(sum, zip(totals[key], increments)))
    actual = rows(revenue_bridge(payments))
    assert actual == sorted(
        (*key, *total, total[1] - total[2]) for key, total in totals.items()
    )
    assert {
        month: sum(row[-1] for row in actual if row[0] == month) for month in changes
    } == changes


def make_delayed_scores(spark, counts):
    """Build the NPS responses table from row counts keyed by month and load delay in days."""
    records = [
        {"response_date": datetime(*month, 1), "loaded_at": month_end + delay * DAY}
        for (month, delay), count in counts.items()
        for month_end in [datetime.combine(Period(*month).end, datetime.max.time())]
        * count
    ]
    return {"nps_responses": table(spark, "nps_responses", records)}


@pytest.mark.parametrize(
    ("january", "waits"),
    [
        ({-20: 1, 2: 989, 9: 9, 30: 1}, (2, 9)),
        ({2: 989, 9: 9, 30: 2}, (9, 30)),
        ({-3: 999, 60: 1}, (0, 0)),
        ({0: 990, 46: 10}, (0, 45)),
        ({}, (45, 45)),
    ],
)
def test_wait_days_are_exact_at_completeness_thresholds(spark, january, waits):
    counts = {((2026, 1), delay): n for delay, n in january.items()} | {
        ((2026, 3), 5): 500
    }
    readiness = publish_readiness(make_delayed_scores(spark, counts), date(2026, 4, 18))
    assert set(rows(readiness, "first_wait", "rerun_wait")) == {waits}


def test_publish_readiness_waits_for_the_slowest_source(spark):
    counts = {
        ((2026, 1), 3): 990,
        ((2026, 1), 34): 10,
        ((2026, 2), 4): 2,
        ((2026, 3), 3): 1,
    }
    counts |= {((2026, 3), 4): 7, ((2026, 4), -28): 1}
    on_time = [
        {"created_at": ts, "loaded_at": ts} for ts in (datetime(2026, 1, 9), NOON)
    ]
    tables = make_delayed_scores(spark, counts) | {
        "support_tickets": table(spark, "support_tickets", on_time)
    }
    assert rows(publish_readiness(tables, date(2026, 4, 3))) == [
        ("nps_responses", "2026-01", 1000, 990, 3, 34, "final"),
        ("nps_responses", "2026-02", 2, 0, 3, 34, "final"),
        ("nps_responses", "2026-03", 1, 1, 3, 34, "publish"),
        ("nps_responses", "2026-04", 1, 1, 3, 34, "wait"),
        ("support_tickets", "2026-01", 1, 1, 0, 0, "final"),
        ("support_tickets", "2026-03", 1, 1, 0, 0, "publish"),
    ]
    with pytest.raises(ValueError, match="shares"):
        publish_readiness(tables, date(2026, 4, 3), first_share=99)


def test_volume_anomalies_raise_alerts_without_skewing_the_baseline(spark):
    weekly_counts = [64] * 8 + [0, 96, 97, 31, 32, 0]
    records = [
        {"created_at": NOON + 7 * n * DAY}
        for n, k in enumerate(weekly_counts)
        for _ in range(k)
    ]
    days = DateRange(NOON.date() + 56 * DAY, NOON.date() + 91 * DAY)
    actual = volume_alerts(
        {"support_tickets": table(spark, "support_tickets", records)}, days
    )
    alerts = [alert for _, alert in rows(actual, "day", "alert")]
    # By the last week, the baseline includes an empty day and the spread has grown to 47.
    assert (
        alerts[::7] == ["missing", "ok", "high", "low", "ok", "ok"]
        and alerts.count("ok") == 33
    )
