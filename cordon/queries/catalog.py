"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cordon.queries import (
    demand,
    estimates,
    fraud,
    impact,
    inputs,
    live,
    models,
    quality,
    reports,
    revenue,
    runs,
    traffic,
    trips,
    upkeep,
)

AUDIT_MODULES = (runs, inputs, trips, reports)
OPERATIONS_MODULES = (upkeep, quality, live)
ANALYSIS_MODULES = (fraud, revenue, impact, demand, traffic, estimates, models)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in AUDIT_MODULES + OPERATIONS_MODULES + ANALYSIS_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
