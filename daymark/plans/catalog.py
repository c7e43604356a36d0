"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from daymark.plans import (
    attributes,
    calendars,
    enrichment,
    finance,
    loads,
    models,
    postings,
    work,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            attributes,
            enrichment,
            postings,
            finance,
            work,
            calendars,
            loads,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
