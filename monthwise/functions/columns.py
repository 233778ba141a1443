"""Helpers for referencing columns and avoiding repeated evaluation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def verbatim(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, however often downstream steps reference it.

    Catalyst inlines a projected expression into every filter on it, which repeats expensive
    parsing. A generator acts as an optimization barrier. Like any generator, the result must be
    selected on its own and not nested in another expression.
    """
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once per row. Can be nested in any expression.

    Otherwise Spark re-evaluates it for every element in an array function that references it.
    """
    return F.transform(F.array(expr), lambda value: body(value))[0]
