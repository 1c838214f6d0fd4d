"""Query discovery: finds the public ``(spark, data_dir)`` functions in the query modules."""

import importlib
import inspect
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("jobs", "models", "plans", "sources")
_QUERY_MODULES = ("queries", "steps")


@cache
def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    queries: dict[str, Query] = {}
    root = Path(__file__).parent
    for path in sorted(root.rglob("*.py")):
        parts = path.relative_to(root).with_suffix("").parts
        if parts[0] in _PACKAGES and parts[-1] in _QUERY_MODULES:
            module_name = ".".join([__package__, *parts])
            for name, member in vars(importlib.import_module(module_name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_name
                    and not name.startswith("_")
                ):
                    if queries.setdefault(name, member) is not member:
                        raise RuntimeError(f"two queries are called {name}")
    return queries
