"""Discover the built-in jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from palaver import plans

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the public functions of each subpackage's ``jobs`` module, keyed by name."""
    packages = (
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{package}.jobs")
        for package in packages
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
