"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from buswake.plans import (
    analyses,
    cleaning,
    feeds,
    learning,
    loads,
    maps,
    quality,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (feeds, quality, cleaning, loads, maps, analyses, learning, streams)


def discover_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules, keyed by name, in definition order."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
