"""Registry of queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from contactloom.queries import (
    loads,
    matching,
    profiles,
    reads,
    streams,
    upkeep,
    writes,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (loads, profiles, writes, reads, upkeep, streams, matching)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
