"""Discover named queries and load their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "intake",
    "warehouse",
    "static_data",
    "regions",
    "deliveries",
    "commerce",
    "monitoring",
    "streams",
    "learning",
    "steps",
)
_SQL_DIR = resources.files("waybill.plans") / "sql"


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = [
        import_module(f"waybill.plans.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_shared_views(statement: str) -> str:
    """Prepend the ``sql/shared`` views a statement uses, directly or transitively, as CTEs."""
    view_files = {
        file.name.removesuffix(".sql"): file for file in (_SQL_DIR / "shared").iterdir()
    }
    required_views: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in view_files and name not in required_views:
                view_sql = view_files[name].read_text(encoding="utf-8")
                collect_dependencies(view_sql)
                required_views[name] = view_sql

    collect_dependencies(statement)
    if not required_views:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})" for name, view_sql in required_views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_query_sql(name: str) -> str:
    """Load the DuckDB SQL that reproduces the named query's rows from the marketplace tables."""
    return with_shared_views((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
