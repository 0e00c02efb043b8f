"""Expressions that keep query plans small and avoid redundant computation."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a list or mapping to a single literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type)


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Catalyst otherwise inlines the expression into every predicate that it pushes down.
    Filters on other columns are still pushed down.
    """
    return explode(array(value))
