"""Job discovery and the reference SQL used to validate job results."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

get_jobs = ("moodline.plans", "moodline.streaming", "moodline.learning")


def jobs() -> dict[str, Job]:
    """Return all public functions with positional parameters ``(spark, data_dir)``, by name."""
    registry = {}
    for package in map(importlib.import_module, get_jobs):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_job = inspect.getfullargspec(function).args == ["spark", "data_dir"]
                if is_job and not name.startswith("_"):
                    registry[name] = function
    return dict(sorted(registry.items()))


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference query for a job, or None if it has none.

    Queries are stored in the ``sql`` directory next to their jobs and refer to archive tables by
    name. They are written for clarity, not speed. A ``{name}`` placeholder is expanded to the
    query with that name.
    """
    for package in get_jobs:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"(?<=\s)\{([a-z_]+)\}",
                lambda match: f"({get_reference_sql(match[1])})",
                sql,
            )
    return None
