"""Named queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that write tables also take an `output_dir`, which defaults to a temporary directory under
`spark.checkpoint.dir`. Progress and diagnostics are logged to the `marginlens` logger.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marginlens.plans import (
    attribution,
    audiences,
    budget,
    campaigns,
    channels,
    facts,
    incremental,
    ingest,
    merchandise,
    quality,
)

_TOPICS = (
    ingest,
    facts,
    quality,
    channels,
    campaigns,
    audiences,
    merchandise,
    attribution,
    budget,
    incremental,
)


def get_query_catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
