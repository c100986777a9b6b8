"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlake.queries import (
    analytics,
    audits,
    governance,
    layers,
    learning,
    maintenance,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    layers,
    audits,
    maintenance,
    governance,
    analytics,
    learning,
    streams,
    steps,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
