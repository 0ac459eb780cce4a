"""Discovers jobs and queries by function signature, so new ones need no registration."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from deskmill import plans, streaming
from deskmill.running import Report

QUERY_PARAMS = ["spark", "data_dir"]
JOB_PARAMS = {"landing", "warehouse"}


def _iter_public_functions() -> Iterator[Callable]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    yield function


def get_positional_params(function: Callable) -> list[str]:
    """Return the names of a function's positional parameters."""
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        function.__name__: function
        for function in _iter_public_functions()
        if get_positional_params(function) == QUERY_PARAMS
    }


def jobs() -> dict[str, Callable[..., Report]]:
    """Find all functions that take a landing zone or a warehouse, plus keyword options, and return a ``Report``."""
    return {
        function.__name__: function
        for function in _iter_public_functions()
        if inspect.signature(function).return_annotation is Report
        and set(get_positional_params(function)) <= JOB_PARAMS
    }


def load_sql_statements(package: ModuleType) -> dict[str, str]:
    """Load the DuckDB SQL files under a package, keyed by query name.

    A ``{{name}}`` placeholder is expanded to a subquery containing the named query from ``plans``.
    """

    def read_sql_files(module: ModuleType) -> dict[str, str]:
        paths = sorted(Path(module.__file__).parent.rglob("*.sql"))
        return {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def expand_refs(sql: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{expand_refs(sql_by_name[match[1]])})",
            sql,
        )

    sql_by_name = read_sql_files(plans)
    return {name: expand_refs(sql) for name, sql in read_sql_files(package).items()}
