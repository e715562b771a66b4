"""Loader for the ``.sql`` files stored alongside the queries.

Each file is a plain DuckDB SQL reference implementation of the query with the same name, not written for scale.
Tests compare the Spark results against them. A ``-- uses: a, b as c`` directive includes other files as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(reference: str) -> dict[str, str]:
    """Return the SQL for ``reference`` and its transitive dependencies, keyed by CTE name in dependency order."""
    name, _, alias = reference.strip().partition(" as ")
    ctes: dict[str, str] = {}
    for directive in _USES_PATTERN.findall(_load_statements()[name]):
        for dependency in directive.split(","):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {alias or name: _load_statements()[name]}


def has_sql_definition(name: str) -> bool:
    return name in _load_statements()


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement for the query ``name`` that depends only on the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statement})"
        for cte_name, statement in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
