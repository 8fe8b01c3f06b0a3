"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements in ``sql/`` favour readability over performance; the tests compare the Spark
results against them. ``{name}`` in a statement is a placeholder for the result of ``sql/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{([a-z][a-z_]*)\}")


def load_definition(name: str) -> str:
    """Load ``sql/<name>.sql`` with all includes expanded."""
    return expand_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def has_definition(name: str) -> bool:
    """Return whether the query has a SQL definition; estimates and models cannot have one."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def expand_includes(sql: str) -> str:
    """Replace each ``{name}`` placeholder with that definition as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_definition(match[1])})", sql)
