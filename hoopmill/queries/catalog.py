"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hoopmill.queries import (
    awards,
    games,
    ingestion,
    playoffs,
    publishing,
    quality,
    shooting,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name, in pipeline order."""
    return {
        name: function
        for module in (
            ingestion,
            games,
            shooting,
            playoffs,
            awards,
            quality,
            publishing,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
