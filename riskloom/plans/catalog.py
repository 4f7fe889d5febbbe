"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.plans import (
    evaluation,
    features,
    files,
    forms,
    quality,
    quantization,
    sampling,
    scoring,
    streams,
    training,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = (
        quality,
        files,
        sampling,
        features,
        training,
        evaluation,
        scoring,
        forms,
        quantization,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
