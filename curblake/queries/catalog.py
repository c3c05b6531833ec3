"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curblake.queries import (
    arrivals,
    backlog,
    estimates,
    fleet,
    gold,
    ingest,
    networks,
    predictions,
    quality,
    reports,
    silver,
    source,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    source,
    ingest,
    backlog,
    silver,
    gold,
    reports,
    quality,
    arrivals,
    storage,
    fleet,
    networks,
    estimates,
    predictions,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
