"""Registry of the library's built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wirelake.models import queries as models
from wirelake.plans import queries as plans
from wirelake.reports import queries as reports
from wirelake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions in `modules`, defaulting to each package's `queries` module."""
    return {
        name: function
        for module in modules or (plans, reports, streaming, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
