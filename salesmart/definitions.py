"""Reference SQL definitions of the queries, used to cross-check their results in DuckDB.

Each definition is a file in the ``sql`` folder of the package that implements the query. It reads
the tables as views of the same name, and a ``{other}`` placeholder includes another file as a
subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def sql_definition(name: str) -> str:
    """Return the SQL for a definition, with includes expanded recursively."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{sql_definition(match[1])})", sql)


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES
