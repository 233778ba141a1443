"""Load monitoring: monthly data completeness and daily volume anomalies."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import month_key, month_start
from monthwise.functions.numbers import to_wide_decimal
from monthwise.metrics.audits import AUDITED_COLUMNS
from monthwise.operators.presentation import union_tables
from monthwise.period import DateRange
from monthwise.sources.tables import literal_table

# The event-time column of each loaded table.
DATE_COLUMN_BY_TABLE = {
    table: time_col for table, (_, time_col, _) in AUDITED_COLUMNS.items()
}

# Completeness thresholds: the share of a month's rows needed to first publish it and to finalize it.
FIRST_SHARE, FINAL_SHARE = 0.99, 0.999

# Days after month end at which a month is considered settled (fully loaded).
SETTLED_DAYS = 45

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def _load_delay_quantile(share: float, settled_days: int) -> Column:
    """Return the delay if a source had loaded ``share`` of its pooled rows by then.

    The result defaults to, and is capped at, ``settled_days``. Its minimum per source is the
    quantile. The comparison uses exact arithmetic.
    """
    fraction = Fraction(str(share))
    source_window = Window.partitionBy("source")
    pooled = F.col("pooled")
    loaded = F.sum(pooled).over(source_window.orderBy("delay"))
    total = F.sum(pooled).over(source_window)
    meets_share = (
        to_wide_decimal(loaded) * fraction.denominator
        >= to_wide_decimal(total) * fraction.numerator
    )
    return F.least(F.when(meets_share, F.col("delay")), F.lit(settled_days))


def publish_readiness(
    tables: Mapping[str, DataFrame],
    as_of: date,
    first_share: float = FIRST_SHARE,
    final_share: float = FINAL_SHARE,
    settled_days: int = SETTLED_DAYS,
) -> DataFrame:
    """Return a ``wait``, ``publish`` or ``final`` decision per source and month at the end of ``as_of``.

    ``first_wait`` and ``rerun_wait`` are the days after month end that a source needs to load each
    share of its rows, estimated from its settled months. Both are capped at ``settled_days``, which
    is also the default when no month has settled. The slowest source determines the decision. Rows
    with a null date or loaded after ``as_of`` are ignored. Each table is scanned once and aggregated
    to a few dozen counts per month.
    """
    if not 0 < first_share <= final_share <= 1:
        raise ValueError(
            "the shares must be above 0, at most 1, and not fall from first to final"
        )

    def get_load_delays(name: str, df: DataFrame) -> DataFrame:
        event_time = F.col(DATE_COLUMN_BY_TABLE[name])
        delay = F.greatest(F.datediff("loaded_at", F.last_day(event_time)), F.lit(0))
        return df.filter(
            event_time.isNotNull() & (F.col("loaded_at") < as_of + timedelta(1))
        ).select(
            F.lit(name).alias("source"),
            month_start(event_time).alias("month"),
            F.least(delay, F.lit(settled_days + 1)).alias("delay"),
        )

    age_days = F.datediff(F.lit(as_of), F.last_day("month"))
    count = F.col("count")
    shares = {"first_wait": first_share, "rerun_wait": final_share}
    source_window = Window.partitionBy("source")
    global_window = Window.partitionBy()
    on_time_count = F.when(F.col("delay") <= F.col("first_wait"), count).otherwise(0)
    decision = (
        F.when(age_days >= F.max("rerun_wait").over(global_window), "final")
        .when(age_days >= F.max("first_wait").over(global_window), "publish")
        .otherwise("wait")
    )
    return (
        union_tables([get_load_delays(name, df) for name, df in tables.items()])
        .groupBy("source", "month", "delay")
        .count()
        .withColumn("pooled", F.when(age_days >= settled_days, count))
        .withColumns(
            {
                name: _load_delay_quantile(share, settled_days)
                for name, share in shares.items()
            }
        )
        .withColumns({name: F.min(name).over(source_window) for name in shares})
        .groupBy("source", "month", *shares)
        .agg(
            F.sum(count).alias("row_count"), F.sum(on_time_count).alias("rows_in_time")
        )
        .withColumn("decision", decision)
        .withColumn("month", month_key("month"))
        .select("source", "month", "row_count", "rows_in_time", *shares, "decision")
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2


def volume_alerts(
    tables: Mapping[str, DataFrame],
    days: DateRange,
    weeks: int = 8,
    threshold: float = 4.0,
) -> DataFrame:
    """Compare each source's daily row count with the same weekday in the preceding ``weeks``.

    ``expected`` is the median of those counts, so one outlier does not distort later baselines.
    ``spread`` is their scaled MAD, floored at the largest of 1, the Poisson noise and an eighth of
    ``expected``. A day is ``missing`` if it has no rows but every baseline day had some. Otherwise it
    is ``low`` or ``high`` if it deviates by more than ``threshold`` times ``spread``. Rows with a null
    date are ignored, and later days do not affect a day's result.
    """
    scan_range = days.widened(before=7 * weeks)
    spark = next(iter(tables.values())).sparkSession

    def select_dates(name: str, df: DataFrame) -> DataFrame:
        day = F.to_date(DATE_COLUMN_BY_TABLE[name]).alias("day")
        return df.filter(scan_range.contains(DATE_COLUMN_BY_TABLE[name])).select(
            F.lit(name).alias("source"), day
        )

    daily_counts = (
        union_tables([select_dates(*item) for item in tables.items()])
        .groupBy("source", "day")
        .count()
    )
    date_spine = literal_table(
        spark, [(name,) for name in tables], "source string"
    ).withColumn(
        "day", F.explode(F.sequence(F.lit(scan_range.start), F.lit(scan_range.end)))
    )
    baseline_window = (
        Window.partitionBy("source", F.weekday("day"))
        .orderBy("day")
        .rowsBetween(-weeks, -1)
    )
    count = F.col("row_count")
    expected = F.col("expected")
    score = F.col("score")
    mad = _median(F.transform("history", lambda x: F.abs(x - expected)), weeks)
    spread = F.greatest(
        F.lit(1.0), expected / 8, F.sqrt(expected), _MAD_SCALE_FACTOR * mad
    )
    alert = (
        F.when((count == 0) & (F.array_min("history") > 0), "missing")
        .when(score < -threshold, "low")
        .when(score > threshold, "high")
        .otherwise("ok")
    )
    return (
        date_spine.join(daily_counts, ["source", "day"], "left")
        .withColumn("row_count", F.coalesce("count", F.lit(0)))
        .withColumn("history", F.collect_list(count).over(baseline_window))
        .filter(days.contains("day"))
        .withColumn("expected", _median(F.col("history"), weeks))
        .withColumn("spread", spread)
        .withColumn("score", (count - expected) / F.col("spread"))
        .select("source", "day", count, expected, "spread", score, alert.alias("alert"))
    )
