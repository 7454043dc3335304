"""Reference implementations of the queries in DuckDB SQL, used to cross-check their results.

Each SQL form is a file in the ``sql`` folder next to its query. A ``-- uses: a, b`` line makes the
forms ``a`` and ``b`` available to it as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_form(name: str) -> bool:
    """Return whether a SQL form with this name exists."""
    return name in _SQL_FILES


def build_sql_form(name: str) -> str:
    """Build a self-contained SQL statement that expects the input tables under their own names."""
    sql_by_name: dict[str, str] = {}
    _collect_with_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_with_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    """Add a form and its dependencies to ``sql_by_name``, dependencies first."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_with_dependencies(dependency, sql_by_name)
    sql_by_name.setdefault(name, sql)
