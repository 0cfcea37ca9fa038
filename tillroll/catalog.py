"""Job registry for the command-line interface."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "tillroll.plans.reports",
    "tillroll.plans.loading",
    "tillroll.plans.audits",
    "tillroll.plans.sales",
    "tillroll.plans.products",
    "tillroll.plans.baskets",
    "tillroll.plans.estimates",
    "tillroll.plans.models",
    "tillroll.streaming",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``jobs`` module's public functions by name. Each takes ``(spark, data_dir)``."""
    modules = (import_module(f"{package}.jobs") for package in _JOB_PACKAGES)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
