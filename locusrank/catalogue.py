"""Query registry. Each query takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("operators", "jobs", "audits", "analysis", "graph", "learning", "streaming")


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: query
        for module in (
            import_module(f"locusrank.{package}.queries") for package in PACKAGES
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
