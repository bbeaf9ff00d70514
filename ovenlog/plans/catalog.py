"""Plan lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ovenlog.plans import (
    dashboard,
    deliveries,
    examples,
    loads,
    models,
    quality,
    reports,
    streams,
    uploads,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the plan modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (
            uploads,
            loads,
            dashboard,
            examples,
            reports,
            quality,
            deliveries,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
