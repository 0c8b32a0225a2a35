"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadmill.plans import (
    analytics,
    changes,
    cleaning,
    delivery,
    extraction,
    messages,
    models,
    monitoring,
    scoring,
    storage,
    streams,
)

_MODULES = (
    extraction,
    cleaning,
    messages,
    changes,
    scoring,
    streams,
    storage,
    monitoring,
    delivery,
    analytics,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
