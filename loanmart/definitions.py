"""Reference SQL definitions of the queries, written in DuckDB SQL over the raw tables.

Each definition is in the ``sql`` directory next to its query's code. They favor clarity over
scalability, and the tests compare the Spark jobs' results against them. A definition declares its
dependencies with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_definitions() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_definition(name: str) -> bool:
    return name in _load_definitions()


def sql_definition(name: str) -> str:
    """Return the named definition as a self-contained SQL statement."""
    return with_definitions(_load_definitions()[name])


def with_definitions(statement: str) -> str:
    """Prepend the definitions a statement depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_definitions()[name]})"
        for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    direct_deps = [
        name.strip()
        for line in _USES_PATTERN.findall(statement)
        for name in line.split(",")
    ]
    ordered_deps = (
        dep
        for name in direct_deps
        for dep in [*_resolve_dependencies(_load_definitions()[name]), name]
    )
    return list(dict.fromkeys(ordered_deps))
