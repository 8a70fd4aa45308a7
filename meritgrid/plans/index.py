"""Discover the named queries for the CLI and the tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meritgrid.plans import (
    coverage,
    fleet,
    impact,
    loads,
    marts,
    models,
    profiles,
    publishing,
    reports,
    scenarios,
    streams,
)

_MODULES = (
    reports,
    loads,
    marts,
    coverage,
    impact,
    profiles,
    scenarios,
    fleet,
    models,
    publishing,
    streams,
)


class Query(NamedTuple):
    """A query function and its reference SQL, if the result can be expressed in SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def discover_queries() -> dict[str, Query]:
    """Return the plan modules' public functions that require only ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query(function)
    }
