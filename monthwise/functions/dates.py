"""Month keys and labels, and parsing of timestamps entered in spreadsheets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from monthwise.functions.columns import as_column
from monthwise.period import DateRange

# Spanish month names, as displayed in the report.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

_YEAR_FIRST = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"
_DAY_FIRST = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4})( \d\d:\d\d:\d\d)\z"


def month_start(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month. Cheaper than :func:`month_key` as a grouping key."""
    return F.trunc(timestamp, "month")


def month_key(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_name(key: Column | str, *, short: bool = False) -> Column:
    """Format ``2026-03`` as ``Marzo`` or ``mar``. An unknown month number is returned as is."""
    month_number = F.substring(key, -2, 2)
    names = [name[:3].lower() if short else name for name in MONTH_NAMES]
    return F.coalesce(
        F.get(F.lit(names), month_number.try_cast("int") - 1), month_number
    )


def month_label(key: Column | str) -> Column:
    """Format ``2026-03`` as ``Marzo 2026``."""
    return F.concat(month_name(key), F.lit(" "), F.substring_index(key, "-", 1))


def previous_month_value(value_col: str, window: WindowSpec) -> Column:
    """Return the previous calendar month's value, over a window ordered by ``month``.

    The result is null if that month has no row, even when an earlier month does.
    """
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    return F.when(is_consecutive, F.lag(value_col).over(window))


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` or ``dd/MM/yyyy HH:mm:ss``; return null if invalid.

    The result is a ``timestamp_ntz``, so it does not depend on the session time zone.
    """
    text = as_column(text)
    year_first = F.when(text.rlike(_YEAR_FIRST), text).when(
        text.rlike(_DAY_FIRST), F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1$4")
    )
    return year_first.try_cast("timestamp_ntz")


def may_be_in_months(text: Column | str, date_range: DateRange) -> Column:
    """Cheaply prefilter by month, keeping any text :func:`parse_timestamp` places in the range."""
    months = date_range.months
    year_first = F.substring(text, 1, 7).isin([month.key for month in months])
    day_first = F.substring(text, 4, 7).isin(
        [f"{m.month:02d}/{m.year:04d}" for m in months]
    )
    return year_first | day_first


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    elapsed = F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a ``timestamp_ntz``."""
    elapsed = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.call_function("div", elapsed, F.lit(width))
