"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetvitals.plans import (
    alerts,
    bundles,
    recovery,
    reports,
    sessions,
    storage,
    streams,
    verdicts,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        reports,
        bundles,
        alerts,
        sessions,
        storage,
        recovery,
        verdicts,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
