"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from saltsieve.plans import (
    audience,
    counting,
    dedup,
    event_time,
    filters,
    live,
    messages,
    partials,
    publishing,
    readers,
    recovery,
    skew,
    stream_dedup,
)

_MODULES = (
    counting,
    partials,
    skew,
    event_time,
    audience,
    dedup,
    stream_dedup,
    filters,
    messages,
    readers,
    recovery,
    publishing,
    live,
)

# A query is any public function with a ``data_dir`` parameter.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
