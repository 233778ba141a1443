from datetime import date

import pytest

from monthwise import DateRange, Period


@pytest.mark.parametrize("month", [0, 13, -1])
def test_rejects_out_of_range_month(month):
    with pytest.raises(ValueError, match="between 1 and 12"):
        Period(2026, month)


@pytest.mark.parametrize("text", ["2026-3", "26-03", "2026-03\n", "2026/03", "2026-13"])
def test_parse_rejects_malformed_key(text):
    with pytest.raises(ValueError):
        Period.parse(text)


def test_previous_handles_year_boundary_and_leap_day():
    assert Period(2026, 1).previous.days == DateRange(
        date(2025, 12, 1), date(2025, 12, 31)
    )
    assert Period.parse("2024-03").previous.end == date(2024, 2, 29)


@pytest.mark.parametrize(
    "key, start",
    [
        ("2026-03", date(2025, 10, 31)),
        ("2026-02", date(2025, 9, 28)),
        ("2026-07", date(2026, 2, 28)),
    ],
)
def test_trailing_and_whole_month_windows(key, start):
    period = Period.parse(key)
    assert period.trailing_months(6) == DateRange(start, period.end)
    assert period.whole_months(6) == DateRange(start.replace(day=1), period.end)


def test_through_requires_ascending_range():
    assert [p.key for p in Period(2025, 12).through(Period(2026, 1))] == [
        "2025-12",
        "2026-01",
    ]
    with pytest.raises(ValueError, match="before the first"):
        Period(2026, 1).through(Period(2025, 12))
