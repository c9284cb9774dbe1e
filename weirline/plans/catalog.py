"""Look up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weirline.plans import analytics, audits, collection, models, steps, streams, upkeep

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    return {
        name: function
        for module in (collection, steps, audits, upkeep, analytics, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def writes_tables(plan: Plan) -> bool:
    """Return whether a plan writes output, as indicated by a ``folder`` parameter."""
    return "folder" in inspect.signature(plan).parameters
