"""Look up the built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from watchfloor import queries


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package under ``watchfloor.queries``, keyed by name."""
    queries_by_name = {}
    for package in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if package.ispkg:
            members = inspect.getmembers(
                importlib.import_module(package.name), inspect.isfunction
            )
            for name, function in members:
                if function.__module__ == package.name and not name.startswith("_"):
                    queries_by_name[name] = function
    return queries_by_name
