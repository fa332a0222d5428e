"""Catalog for looking up plans by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from tidewake.plans import (
    audits,
    bronze,
    customers,
    estimates,
    gold,
    history,
    models,
    reports,
    silver,
    streams,
    topics,
    warehouse,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    topics,
    bronze,
    silver,
    history,
    gold,
    warehouse,
    reports,
    audits,
    streams,
    estimates,
    customers,
    models,
)


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
