"""Catalog of built-in queries: every public function that takes `spark` and `data_dir`."""

import importlib
import importlib.util
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tagtide import models, plans, streaming

Query = Callable[..., DataFrame]


def queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (streaming, plans, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_duckdb_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL from the query's companion `_sql` module, if any."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)
