"""Load the SQL reference queries stored next to the jobs."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_reference_query(name: str) -> bool:
    """Return whether the named job has a SQL reference query."""
    return name in _SQL_FILES


def build_reference_query(name: str, **overrides: str) -> str:
    """Build a self-contained DuckDB query over the input tables.

    A SQL file declares its dependencies in lines like ``-- uses: a, b as c``. Each becomes a common
    table expression (CTE); ``b as c`` substitutes ``b`` for the table or query ``c``. With
    ``(b) as c``, the dependencies of ``b`` are scoped to its own CTE. Each keyword argument
    supplies SQL that overrides the dependency of the same name.
    """
    ctes = dict(overrides)
    query = _resolve_dependencies(name, ctes)
    cte_sql = ",\n".join(f"{alias} AS (\n{cte})" for alias, cte in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> str:
    """Return the named file's SQL, after recursively adding its dependencies to ``ctes``."""
    query = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.*)$", query, re.MULTILINE):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" as ")
            if (alias or dependency) not in ctes:
                is_isolated = dependency.startswith("(")
                cte = (
                    build_reference_query(dependency[1:-1])
                    if is_isolated
                    else _resolve_dependencies(dependency, ctes)
                )
                ctes[alias or dependency] = cte
    return query
