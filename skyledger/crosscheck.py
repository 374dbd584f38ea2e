"""DuckDB reference queries for cross-checking job results on small datasets.

Each query is stored in the ``sql`` folder next to its job's module. The queries are deliberately
naive, including all-pairs joins, and share no logic with the jobs. They omit load timestamps.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    """Load ``{name}.sql`` and expand its includes."""
    for package in files(__package__).iterdir():
        if (sql_file := package / "sql" / f"{name}.sql").is_file():
            return expand_includes(sql_file.read_text(encoding="utf-8"))
    raise KeyError(name)


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named query as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])}\n)", sql)
