"""Reference DuckDB SQL for each query, stored in a ``sql`` directory next to the query's code.

The definitions favor clarity over scalability and share no code with the Spark jobs, so tests can compare the two
independently. A definition references input tables and other definitions by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_definitions() -> list[str]:
    """Return the names of all definitions."""
    return list(_load_sql_files())


def build_definition_sql(name: str) -> str:
    """Build a self-contained statement for the named definition that depends only on the input tables."""
    return inline_dependencies(f"SELECT * FROM {name}")


def inline_dependencies(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs, in topological order."""
    graph: dict[str, list[str]] = {}
    pending = _find_dependencies(statement)
    while pending:
        name = pending.pop()
        graph[name] = _find_dependencies(_load_sql_files()[name])
        pending += [dependency for dependency in graph[name] if dependency not in graph]
    ctes = [
        f"{name} AS (\n{_load_sql_files()[name]})"
        for name in TopologicalSorter(graph).static_order()
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{statement}\n)"])
        + "\nSELECT * FROM result"
    )


def _find_dependencies(statement: str) -> list[str]:
    return [
        name
        for name in dict.fromkeys(re.findall(r"\b(?:FROM|JOIN) (\w+)", statement))
        if name in _load_sql_files()
    ]
