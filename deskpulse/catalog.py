"""Registry of jobs and their equivalent SQL queries."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = ("deskpulse.plans", "deskpulse.streaming", "deskpulse.models")

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions in the job packages that take ``(spark, data_dir, ...)``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in JOB_PACKAGES
        for module_info in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        )
    ]
    return discover_jobs(*modules)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member, module)
    }


def get_equivalent_sql(name: str) -> str:
    """Return a job's equivalent DuckDB query, which reads views named after the input tables.

    The queries live in the ``sql`` folder next to each job. They favour readability over scalability,
    and the tests compare job output against them. ``{{other}}`` includes another file as a subquery.
    """
    return _INCLUDE.sub(
        lambda match: f"(\n{get_equivalent_sql(match[1])})", _load_sql_files()[name]
    )


def list_jobs_with_sql() -> list[str]:
    """Return the names of the jobs that have an equivalent SQL query."""
    return [name for name in jobs() if name in _load_sql_files()]


def _is_job(member: object, module: ModuleType) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


@cache
def _load_sql_files() -> dict[str, str]:
    files = (
        file
        for package in JOB_PACKAGES
        for file in resources.files(package).joinpath("sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
