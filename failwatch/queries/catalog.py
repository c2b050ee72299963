"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from failwatch.queries import (
    counterparties,
    feed,
    forecasts,
    health,
    jobs,
    notices,
    portfolio,
    predictions,
    quality,
    root_causes,
)

_QUERY_MODULES = (
    jobs,
    quality,
    health,
    portfolio,
    counterparties,
    root_causes,
    notices,
    feed,
    forecasts,
    predictions,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
