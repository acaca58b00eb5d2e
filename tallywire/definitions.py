"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each definition is a ``.sql`` file next to the code it describes. It is written for clarity rather
than scale, and the tests compare the Spark job's output against it. A definition can reference
another by name, like a view.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load the named definition as a single statement over the input tables."""
    return prepend_ctes(_find_sql_files()[name].read_text(encoding="utf-8"))


def prepend_ctes(statement: str) -> str:
    """Prepend a CTE for each definition that ``statement`` references, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if has_sql_definition(name) and name not in ctes:
                body = _find_sql_files()[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(statement)
    if not ctes:
        return statement
    prefix = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {prefix}\nSELECT * FROM (\n{statement}\n)"
