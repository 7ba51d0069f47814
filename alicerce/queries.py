"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "series",
    "proposals",
    "portfolio",
    "amendments",
    "models",
    "streaming",
)


def get_all_queries() -> dict[str, Query]:
    """Return the queries exported by each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"alicerce.{package}.queries") for package in _PACKAGES]
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }
