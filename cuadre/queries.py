"""Registry of the jobs that run on a snapshot directory, and the reference SQL for their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "streaming",
    "reports",
    "audits",
    "sketches",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"cuadre.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the DuckDB statements in each package's ``sql`` directory, keyed by file name.

    They are reference implementations written for clarity rather than scale, and the tests compare the
    Spark jobs against them. A ``{{name}}`` placeholder expands to the statement of that name as a subquery.
    """
    sql_dirs = [resources.files("cuadre") / package / "sql" for package in _PACKAGES]
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }

    def render_template(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_template(match[1])})",
            templates[name],
        )

    return {name: render_template(name) for name in templates}
