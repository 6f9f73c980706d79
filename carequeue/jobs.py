"""Batch job registry. A job is a public function that takes ``(spark, source, ...)`` and returns a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "plans",
    "deliveries",
    "reports",
    "audits",
    "linkage",
    "models",
    "sources",
    "steps",
)


@cache
def all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    jobs = {}
    for package in (import_module(f"carequeue.{name}") for name in _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and parameters(function)[
                    :2
                ] == ["spark", "source"]:
                    if inspect.signature(function).return_annotation == "DataFrame":
                        jobs[name] = function
    return jobs


def parameters(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)
