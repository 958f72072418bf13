"""Query discovery and reference SQL lookup."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from aeromart import plans

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def all_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions in ``plans`` subpackages."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        if module.__package__ != plans.__name__:
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_query(function):
                    queries[name] = function
    return queries


def load_reference_sql(query: Query) -> str | None:
    """Load the DuckDB reference SQL from ``<query name>.sql`` next to the query's module.

    The SQL refers to input tables by name. Returns None if there is no such file, as is the case
    for estimates, models and queries that run stored rules.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
