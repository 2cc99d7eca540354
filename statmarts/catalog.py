"""Registry of named queries and their reference SQL.

A query is a function that takes a SparkSession and a source location. If its result can be expressed
in plain SQL, a DuckDB reference query is stored next to its module as ``sql/<function name>.sql``,
and the tests compare the two results. In these files, ``${name}`` expands to another query's SQL.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.queries",
    "marts.queries",
    "reports.queries",
    "quality.queries",
    "maintenance.queries",
    "analytics.queries",
    "network.queries",
    "models.queries",
    "streaming.queries",
    "extracts.rows",
    "extracts.totals",
    "extracts.rankings",
    "extracts.figures",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    modules = [
        importlib.import_module(f"{__package__}.{name}") for name in _QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL over the source tables, or ``None`` if it has none."""
    sql_file = resources.files(query.__module__) / "sql" / f"{query.__name__}.sql"
    return (
        expand_query_references(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_query_references(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named query's reference SQL as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"({get_reference_sql(get_all_queries()[match[1]])})",
        sql,
    )
