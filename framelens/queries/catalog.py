"""Discover the named queries in this package."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from framelens import queries

Query = Callable[..., DataFrame]


def named_queries() -> dict[str, Query]:
    """Return every public function in this package that takes a ``data_dir``, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        queries_by_name |= {
            name: f
            for name, f in functions
            if name[0] != "_" and _has_parameter(f, "data_dir")
        }
    return dict(sorted(queries_by_name.items()))


def stores_results(query: Query) -> bool:
    """Return whether a query takes an ``output_dir``, meaning that it writes its own datasets."""
    return _has_parameter(query, "output_dir")


def _has_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters
