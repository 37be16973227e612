"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fillscope.queries import (
    arrival,
    benchmarks,
    conditions,
    costs,
    estimates,
    live,
    market,
    measures,
    models,
    post_trade,
    quality,
    reports,
    store,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    reports,
    measures,
    conditions,
    arrival,
    post_trade,
    benchmarks,
    costs,
    market,
    quality,
    store,
    live,
    estimates,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
