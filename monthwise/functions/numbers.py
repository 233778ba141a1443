"""Exactly rounded ratios and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.columns import as_column

_WIDE_DECIMAL = "decimal(38,6)"
_MAX_SCALE = 4
_DECIMAL_NUMERAL = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def exact_quotient(
    numerator: Column | str,
    denominator: Column | str,
    scale: int,
    *,
    factor: int = 1,
    half_even: bool = False,
) -> Column:
    """Compute ``factor * numerator / denominator`` as a decimal rounded to ``scale`` places.

    Ties round away from zero, or to even with ``half_even``. A zero or null denominator gives null.
    Floating-point division can round ties the wrong way, so the quotient is computed as an integer
    number of half units in the last place, plus a quarter unit if there is a remainder.
    """
    if not 0 <= scale <= _MAX_SCALE:
        raise ValueError(f"scale must be between 0 and {_MAX_SCALE}, not {scale}")
    dividend = as_column(numerator).cast(_WIDE_DECIMAL) * (2 * factor * 10**scale)
    divisor = as_column(denominator).cast(_WIDE_DECIMAL)
    remainder = F.try_mod(dividend, divisor)
    half_units = F.try_divide(dividend - remainder, divisor)
    quarter_units = half_units * 2 + (F.signum(remainder) * F.signum(divisor)).cast(
        "int"
    )
    return (F.bround if half_even else F.round)(quarter_units / (4 * 10**scale), scale)


def ratio(
    numerator: Column | str,
    denominator: Column | str,
    scale: int = 1,
    *,
    factor: int = 1,
    half_even: bool = False,
) -> Column:
    """Return :func:`exact_quotient` as a double."""
    quotient = exact_quotient(
        numerator, denominator, scale, factor=factor, half_even=half_even
    )
    return quotient.cast("double")


def percent(
    part: Column | str, total: Column | str, scale: int = 1, *, half_even: bool = False
) -> Column:
    """Return ``part`` as an exactly rounded percentage of ``total``; null for a 0 or null total."""
    return ratio(part, total, scale, factor=100, half_even=half_even)


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a 64-bit integer to decimal so that multiplying two of them cannot overflow."""
    return as_column(count).cast("decimal(19,0)")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string as a double, or return null. A plain cast would accept ``45d``."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_NUMERAL), text.try_cast("double"))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the given bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
