"""Look up jobs and their reference SQL queries by name."""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by function name."""
    packages = (
        info.name for info in pkgutil.iter_modules([str(_PLANS_DIR)]) if info.ispkg
    )
    modules = [import_module(f"{__package__}.{package}.jobs") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL query."""
    return sorted(set(_find_sql_files()) & set(get_all_jobs()))


def build_sql_statement(name: str) -> str:
    """Build a self-contained DuckDB query over the source tables for the named result.

    A file's ``-- uses:`` directive lists its dependencies, which are included as CTEs.
    """
    paths = _find_sql_files()
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in sql_by_name:
            sql = paths[cte_name].read_text(encoding="utf-8").strip()
            for line in _USES_DIRECTIVE.findall(sql):
                for dependency in line.split(","):
                    add_cte(dependency.strip())
            sql_by_name[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PLANS_DIR.glob("*/*.sql")}
