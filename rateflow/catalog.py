"""Catalog of built-in queries for the CLI."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from rateflow import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the modules of `rateflow.queries`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(
        queries.__path__, prefix=f"{queries.__name__}."
    ):
        if not module_info.ispkg:
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    queries_by_name[name] = function
    return queries_by_name
