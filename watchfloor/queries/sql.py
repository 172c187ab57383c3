"""Load the SQL definitions stored alongside the queries and assemble complete statements.

A definition can reference another by name, which adds it as a CTE. It can also use ``{name}`` to
inline the other as a subquery, which then sees any tables redefined by the enclosing statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every ``.sql`` file, keyed by file stem."""
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def statement(name: str) -> str:
    """Return the complete SQL statement for a definition, including its dependencies."""
    return prepend_ctes(definitions()[name])


def prepend_ctes(sql: str) -> str:
    """Prepend the definitions that a statement depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS ({_inline_subqueries(definitions()[name])})"
        for name in _resolve_dependencies(sql)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM ({_inline_subqueries(sql)})"
        if ctes
        else _inline_subqueries(sql)
    )


def _resolve_dependencies(sql: str) -> list[str]:
    dependencies = []
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if name in definitions():
            dependencies += [*_resolve_dependencies(definitions()[name]), name]
    return list(dict.fromkeys(dependencies))


def _inline_subqueries(sql: str) -> str:
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"({statement(match[1])})", sql)
