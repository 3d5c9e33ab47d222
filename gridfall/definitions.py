"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

Each package stores them in its `sql` folder, one file per result. They are written for clarity, not
speed, and the tests validate the Spark jobs against them. A definition may select from another by
name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_standalone_query(statement: str) -> str:
    """Prepend referenced definitions as CTEs so that a SELECT depends only on the feed tables."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in definitions() and name not in ctes:
                collect_dependencies(definitions()[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{definitions()[name]})"

    collect_dependencies(statement)
    return "WITH " + ",\n".join(ctes.values()) + "\n" + statement if ctes else statement


def build_definition_sql(name: str) -> str:
    """Build a standalone query that computes the named result from the feed tables."""
    if name not in definitions():
        raise KeyError(f"{name} has no SQL definition")
    return build_standalone_query(f"SELECT * FROM {name}")
