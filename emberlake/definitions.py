"""Reference implementations of the jobs as plain DuckDB SQL over the input tables.

The queries are in the ``sql`` directory of each job's package. They use brute force for clarity
and assume the default settings. The tests compare the Spark jobs' output against them.

A query can reference another query's result as a table. Writing ``{{name}}`` instead inlines that
query, re-evaluating it in a scope where a name such as ``bronze_events`` may refer to different rows.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_INLINE_REFERENCE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def defined_results() -> dict[str, str]:
    """Return the SQL of every reference query, keyed by result name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def resolve_dependencies(name: str) -> dict[str, str]:
    """Return the queries needed for a result in topological order, ending with its own."""
    sql, dependencies = defined_results()[name], {}
    for table in _TABLE_REFERENCE_PATTERN.findall(sql):
        if table in defined_results():
            dependencies |= resolve_dependencies(table)
    return dependencies | {
        name: _INLINE_REFERENCE_PATTERN.sub(
            lambda match: f"({build_standalone_sql(match[1])})", sql
        )
    }


def build_standalone_sql(name: str) -> str:
    """Build a self-contained query for a result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
