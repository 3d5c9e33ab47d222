"""Data quality rules for raw moves, as expressions over their five string fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

GRID_WIDTH = 4
PLAYERS_PER_GAME = 2
NUMERIC_FIELDS = ("move_number", "grid_column")
# Allowed values of `result`, which is empty until the last move of a game.
RESULTS = ("", "win", "draw")

# SQL predicate for moves that end a game. Never evaluates to null.
IS_CONCLUDING = "(result IS NOT NULL AND result IN ('win', 'draw'))"
# SQL expression that encodes a valid move's result as an integer from 0 (null) to 3.
RESULT_CODE = (
    "CASE result WHEN '' THEN 1 WHEN 'win' THEN 2 WHEN 'draw' THEN 3 ELSE 0 END"
)


def _all_digits_sql(column_name: str) -> str:
    return f"trim(LEADING '0123456789' FROM {column_name}) = ''"


def _parse_int_sql(column_name: str) -> str:
    return f"if({_all_digits_sql(column_name)}, try_cast({column_name} AS INT), NULL)"


# Violation predicate for each rule. Predicates are never null, and null fields pass validation.
VALIDATION_RULES = {
    "bad_move_numbers": f"move_number IS NOT NULL AND {_parse_int_sql('move_number')} IS NULL",
    "bad_columns": f"grid_column IS NOT NULL AND {_parse_int_sql('grid_column')} IS NULL",
    "off_grid_columns": f"({_parse_int_sql('grid_column')} > {GRID_WIDTH}) IS TRUE",
    "bad_results": f"(result NOT IN {RESULTS}) IS TRUE",
}


def is_all_digits(column_name: str) -> Column:
    """Check whether a string column contains only ASCII digits. True for the empty string."""
    return F.expr(_all_digits_sql(column_name))


def parse_int(column_name: str) -> Column:
    """Parse ASCII digits as an int. Return null for other input, including signs and spaces."""
    return F.expr(_parse_int_sql(column_name))


def cast_numeric_fields() -> dict[str, Column]:
    """Return `withColumns` expressions that cast a raw move's numeric fields to int."""
    return {name: parse_int(name) for name in NUMERIC_FIELDS}


def rule_violations() -> dict[str, Column]:
    """Return a boolean violation flag for each validation rule, keyed by rule name."""
    return {name: F.expr(condition) for name, condition in VALIDATION_RULES.items()}


def is_invalid_move() -> Column:
    """Check whether a raw move violates any validation rule."""
    return F.expr(" OR ".join(VALIDATION_RULES.values()))


def has_uncastable_number() -> Column:
    """Check whether any numeric field is empty or is a digit string that overflows an int."""
    cases = (
        f"{_all_digits_sql(name)} AND {_parse_int_sql(name)} IS NULL"
        for name in NUMERIC_FIELDS
    )
    return F.expr(f"({' OR '.join(cases)}) IS TRUE")


def is_concluding() -> Column:
    return F.expr(IS_CONCLUDING)
