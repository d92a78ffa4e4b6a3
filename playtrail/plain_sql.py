"""Reference implementations of each job in plain DuckDB SQL over the raw tables.

The files are in the ``sql`` directory next to each job's code. They favour readability over performance, and
the tests compare every job against them. ``${name}`` in a file expands to the contents of ``name.sql``, and
``${name argument}`` also substitutes the argument for ``$1`` in the included SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+) ?([^{}]*)\}")


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def render_plain_sql(name: str, argument: str = "") -> str:
    """Render a self-contained SQL statement that reads the raw tables through views of the same names."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").replace("$1", argument)
    while _PLACEHOLDER_PATTERN.search(sql):
        sql = _PLACEHOLDER_PATTERN.sub(
            lambda match: "\n" + render_plain_sql(*match.groups()), sql
        )
    return sql
