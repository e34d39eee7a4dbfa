"""Registry of named queries and their independent reference SQL implementations."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_JOB_PACKAGES = (
    "analysis",
    "audits",
    "graph",
    "learning",
    "lexicon",
    "plans",
    "sketches",
    "streaming",
    "trends",
)
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a ``(spark, data_dir)`` function under its own name for use from the CLI."""
    _queries[function.__name__] = function
    return function


def get_all_queries() -> dict[str, Query]:
    """Import the job modules and return all registered word-pair queries, sorted by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.iter_modules([str(_PACKAGE_DIR / package)]):
            importlib.import_module(f"{__package__}.{package}.{module.name}")
    return dict(sorted(_queries.items()))


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has a reference ``.sql`` file that defines its expected result."""
    return name in _find_sql_files()


def build_query_sql(name: str) -> str:
    """Build a single DuckDB statement that computes the query's result from the input tables.

    A ``.sql`` file declares its dependencies in a ``-- uses:`` line; they become common table
    expressions. A ``{{name}}`` placeholder expands to the expression in the file of that name.
    """
    ctes: dict[str, str] = {}

    def read_sql(stem: str) -> str:
        return _find_sql_files()[stem].read_text(encoding="utf-8")

    def add_cte(cte_name: str) -> None:
        sql = re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{read_sql(match[1])})",
            read_sql(cte_name),
        )
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
