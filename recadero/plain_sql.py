"""Reference implementations of the jobs in plain DuckDB SQL.

Each package has a ``sql`` folder with one file per result. The queries read the operational tables
by their original names and favor clarity over speed. Tests compare the Spark jobs against them.
A ``-- uses: a, b`` line makes the results of other files available as CTEs of the same names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    return sorted(_files())


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies expanded."""
    return expand_dependencies(_read_sql_file(name))


def expand_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
        ):
            if name not in ctes:
                collect_dependencies(_read_sql_file(name))
                ctes[name] = f"{name} AS (\n{_read_sql_file(name)})"

    collect_dependencies(sql)
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"


def _read_sql_file(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")
