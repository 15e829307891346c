"""Reference implementations of the queries in plain DuckDB SQL.

The statements favor obvious correctness over speed, and the tests compare the Spark jobs against
them. Each is stored in the ``sql`` folder of its query's package. ``${name}`` is a placeholder for a
shared fragment from ``operators/sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql_definition(package: str, name: str) -> str:
    """Load a subpackage's SQL statement with fragments expanded. It expects views named after the input tables."""
    template = (
        files(f"pitwall.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: load_sql_definition("operators", match[1]),
        template,
    ).strip()


def list_sql_definitions(package: str) -> list[str]:
    """Return the sorted names of a subpackage's SQL statements."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(f"pitwall.{package}").joinpath("sql").iterdir()
    )
