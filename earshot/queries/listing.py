"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from earshot.queries import (
    discovery,
    enrichment,
    genres,
    listening,
    quality,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every function in the query modules whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in (
            enrichment,
            genres,
            warehouse,
            quality,
            listening,
            streams,
            discovery,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
