"""Discover the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans import (
    evaluation,
    extraction,
    features,
    preparation,
    scoring,
    streams,
    taxonomy,
    training,
)

_QUERY_MODULES = (
    extraction,
    preparation,
    taxonomy,
    features,
    training,
    scoring,
    evaluation,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
