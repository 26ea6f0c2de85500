"""Registry of plans, keyed by function name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from envtally.plans import (
    audience,
    dashboard,
    estimates,
    health,
    loads,
    packages,
    parsing,
    streams,
    upkeep,
    usage,
)

_PLAN_MODULES = (
    parsing,
    loads,
    upkeep,
    usage,
    dashboard,
    health,
    packages,
    audience,
    streams,
    estimates,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in _PLAN_MODULES
    for name, plan in getmembers(module, isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
