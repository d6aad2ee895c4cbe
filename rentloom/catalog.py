"""Discovery of named queries: public functions taking ``(spark, location)`` in the batch and streaming packages."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentloom import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all queries keyed by name and ordered by their defining module."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            queries |= get_module_queries(importlib.import_module(module_info.name))
    return queries


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "location"]
    }
