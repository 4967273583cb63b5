"""Look up built-in queries by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakegate.queries import (
    drops,
    duplicates,
    gold,
    layers,
    models,
    monitoring,
    quality,
    streams,
    upkeep,
    validation,
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            drops,
            validation,
            duplicates,
            gold,
            layers,
            quality,
            monitoring,
            models,
            streams,
            upkeep,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
