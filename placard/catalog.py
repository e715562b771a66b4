"""Registry of built-in queries: the ``run_NAME`` functions in each package's ``queries`` module."""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "ingest",
    "grades",
    "dashboard",
    "history",
    "quality",
    "locations",
    "visits",
    "maps",
    "streaming",
    "sketches",
    "models",
)
_QUERY_PREFIX = "run_"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries by name. Each takes a session and an input directory; other parameters are optional."""
    return {
        name.removeprefix(_QUERY_PREFIX): query
        for package in QUERY_PACKAGES
        for name, query in vars(import_module(f"placard.{package}.queries")).items()
        if name.startswith(_QUERY_PREFIX)
    }
