"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "loading",
    "auditing",
    "history",
    "conversion",
    "dashboard",
    "diagnosis",
    "journeys",
    "live",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"clicksieve.plans.{area}.queries") for area in AREAS
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
