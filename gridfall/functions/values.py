"""Column expression helpers for strings and counts."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_expressions(**expressions: str) -> dict[str, Column]:
    """Parse Spark SQL expressions into columns, preserving their keys."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def sums(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.expr(f"sum({name}) AS {name}") for name in column_names]


def map_lookup(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up `key` in a small Python mapping of literals or columns, returning null if absent."""
    if not mapping:
        return F.lit(None)
    entries = (F.lit(part) for entry in mapping.items() for part in entry)
    return F.try_element_at(F.create_map(*entries), key)


def normalize_contact(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters in an address or number, returning null if empty."""
    return F.nullif(
        F.translate(F.trim(text), ascii_uppercase, ascii_lowercase), F.lit("")
    )


def percent_sql(count: str, total: str) -> str:
    """Build SQL for a percentage rounded half up to two decimals, using exact integer division."""
    basis_points = (
        f"(20000 * CAST({count} AS DECIMAL(30, 0)) + {total}) DIV (2 * {total})"
    )
    return f"CAST(({basis_points}) * 0.01BD AS DECIMAL(5, 2))"


def percent(count: str, total: str) -> Column:
    """Return `percent_sql` of two count columns as a Column."""
    return F.expr(percent_sql(count, total))


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds for a proportion, without continuity correction."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes * ((trials - successes) / trials) + z * z / 4)
    return (
        F.when(successes == 0, 0.0).otherwise((centre - margin) / (trials + z * z)),
        F.when(successes == trials, 1.0).otherwise(
            (centre + margin) / (trials + z * z)
        ),
    )
