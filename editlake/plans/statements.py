"""Independent reference queries for the plans, in DuckDB SQL. Tests compare each plan's output with its query's."""

import re
from importlib import resources

_SQL_DIR = resources.files("editlake.plans") / "sql"


def has_statement(name: str) -> bool:
    """Return whether the plan ``name`` has a reference SQL query."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the reference query for ``name``. It reads from views named after the tables in a data directory."""
    return expand_placeholders((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
