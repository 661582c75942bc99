"""Registry of predefined queries, keyed by name for the CLI."""

from __future__ import annotations

from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from timepoint.plans import (
    audit,
    corrections,
    coverage,
    crowding,
    ingest,
    journeys,
    learning,
    network,
    service,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    audit,
    warehouse,
    crowding,
    service,
    coverage,
    network,
    journeys,
    corrections,
    streams,
    learning,
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if not name.startswith("_")
        and getattr(member, "__module__", None) == module.__name__
    }


QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in discover_queries(module).items()
}
