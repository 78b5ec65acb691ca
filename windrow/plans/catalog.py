"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from windrow.plans.consumers import queries as consumers
from windrow.plans.counts import queries as counts
from windrow.plans.edits import queries as edits
from windrow.plans.ingest import queries as ingest
from windrow.plans.lateness import queries as lateness
from windrow.plans.parsing import queries as parsing
from windrow.plans.traffic import queries as traffic

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (counts, consumers, ingest, parsing, lateness, traffic, edits)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
