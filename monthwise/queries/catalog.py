"""Registry of runnable queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from monthwise.queries import (
    analysis,
    audits,
    business,
    campaigns,
    clickstream,
    doubts,
    experience,
    exports,
    reports,
    service,
    streams,
    surveys,
)

_MODULES = (
    reports,
    business,
    experience,
    campaigns,
    clickstream,
    surveys,
    doubts,
    exports,
    service,
    analysis,
    audits,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in the query modules that return a DataFrame."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and member.__annotations__["return"] == "DataFrame"
    }
