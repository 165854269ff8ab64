"""Discovery of the built-in queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill import jobs, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    packages = [
        entry.name for entry in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    ]
    packages.append(streaming.__name__)
    modules = [importlib.import_module(f"{name}.queries") for name in packages]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
