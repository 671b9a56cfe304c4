"""Registry of the predefined query plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dustline.plans import (
    analysis,
    estimates,
    exchange,
    loads,
    quality,
    stations,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules by name, in definition order."""
    return {
        name: member
        for module in (loads, exchange, analysis, quality, stations, streams, estimates)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
