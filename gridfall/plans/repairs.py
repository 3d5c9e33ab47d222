"""Report invalid values in quarantined data and repair the rejects that can be fixed safely."""

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gridfall.functions import exact_json
from gridfall.functions.documents import has_key, members, extract_variant
from gridfall.functions.moves import NUMERIC_FIELDS, VALIDATION_RULES
from gridfall.operators.gate import (
    flag_game_validity,
    get_valid_moves,
    split_moves_by_validity,
)
from gridfall.operators.lineage import save_table, with_columns_evaluated_once
from gridfall.operators.records import (
    CONTACT_KEYS,
    PROFILE_KEY,
    contact_columns,
    flag_record_validity,
    split_records_by_validity,
    explode_pages,
)
from gridfall.registry import job
from gridfall.schemas import TIMESTAMP_COLUMN
from gridfall.session import ship_package
from gridfall.sources.tables import read_table

# The field that each rule validates.
_RULE_FIELDS = {
    "bad_move_numbers": "move_number",
    "bad_columns": "grid_column",
    "off_grid_columns": "grid_column",
    "bad_results": "result",
}
_NON_ASCII_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x10000))))
_ASCII_EQUIVALENTS = "".join(
    str(unicodedata.decimal(digit)) for digit in _NON_ASCII_DIGITS
)
_REPAIRED_FIELDS = ("found_under", "details", *CONTACT_KEYS)


def list_violations(staged_moves: DataFrame) -> DataFrame:
    """List invalid values per rule, with row and game counts and first and last seen timestamps."""
    checks = ", ".join(
        f"'{rule}', {VALIDATION_RULES[rule]}, {field}"
        for rule, field in _RULE_FIELDS.items()
    )
    unpivot_rules = f"stack({len(VALIDATION_RULES)}, {checks}) AS (rule, broken, value)"
    return (
        staged_moves.selectExpr("game_id", TIMESTAMP_COLUMN, unpivot_rules)
        .where("broken")
        .groupBy("rule", "value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("game_id").alias("game_count"),
            F.min(TIMESTAMP_COLUMN).alias("first_seen_at"),
            F.max(TIMESTAMP_COLUMN).alias("last_seen_at"),
        )
    )


def normalize_move_fields(moves: DataFrame) -> DataFrame:
    """Fix unambiguous formatting errors in raw moves.

    Trims surrounding spaces and quotes, lowercases results, strips a leading plus sign and an
    all-zero fractional part from numbers, and converts digits to ASCII. Ids are left unchanged.
    """

    def trim_field(name: str) -> Column:
        return F.btrim(name, F.lit(' "'))

    def normalize_number(name: str) -> Column:
        digits = F.translate(trim_field(name), _NON_ASCII_DIGITS, _ASCII_EQUIVALENTS)
        return F.regexp_replace(digits, r"\A\+|\.0+\z", "")

    numeric_columns = {name: normalize_number(name) for name in NUMERIC_FIELDS}
    return moves.withColumns(
        {**numeric_columns, "result": F.lower(trim_field("result"))}
    )


def repair_envelopes(rejected_records: DataFrame) -> DataFrame:
    """Unwrap rejected records that contain exactly one profile under an unexpected key.

    A profile is an object with a nationality or email key, either directly under a top-level key or
    in an envelope under that key. The output has that key in `found_under`, the profile as JSON
    text in `details`, and the contact columns. Records with `verbatim` text are parsed from that
    text to avoid losing numeric precision.
    """

    def to_candidate(member: Column) -> Column:
        unwrapped = F.coalesce(
            extract_variant(member["value"], PROFILE_KEY), member["value"]
        )
        return F.struct(member["key"].alias("found_under"), unwrapped.alias("details"))

    def is_profile(candidate: Column) -> Column:
        return F.greatest(
            *(has_key(candidate["details"], key) for key in CONTACT_KEYS.values())
        )

    candidates = F.transform(F.map_entries(members(F.col("details"))), to_candidate)
    variant_profiles = (
        with_columns_evaluated_once(
            rejected_records, profiles=F.filter(candidates, is_profile)
        )
        .where((F.size("profiles") == 1) & F.isnull("verbatim"))
        .select("player_id", F.inline("profiles"), TIMESTAMP_COLUMN)
        .withColumns({**contact_columns(), "details": F.to_json("details")})
    )
    json_records = rejected_records.where(F.isnotnull("verbatim")).select(
        "player_id", "verbatim.json", TIMESTAMP_COLUMN
    )
    lossless_profiles = _with_lossless_profiles(json_records).where(
        F.size("profiles") == 1
    )
    return variant_profiles.unionByName(
        lossless_profiles.select("player_id", F.inline("profiles"), TIMESTAMP_COLUMN)
    )


def _with_lossless_profiles(records: DataFrame) -> DataFrame:
    ship_package(records.sparkSession)
    fields = ", ".join(f"{name}: string" for name in _REPAIRED_FIELDS)
    profiles_type = DataType.fromDDL(f"array<struct<{fields}>>")

    def append_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = [
                list(_parse_profiles_losslessly(text))
                for text in batch["json"].to_pylist()
            ]
            yield batch.append_column(
                "profiles", pa.array(profiles, to_arrow_type(profiles_type))
            )

    return records.mapInArrow(
        append_profiles, records.schema.toNullable().add("profiles", profiles_type)
    )


def _parse_profiles_losslessly(record_json: str) -> Iterator[tuple]:
    """Yield the `_REPAIRED_FIELDS` values for each profile in a record's JSON text."""
    for top_level_key, value in (exact_json.members(record_json) or {}).items():
        details = (exact_json.members(value) or {}).get(PROFILE_KEY, value)
        profile = exact_json.members(details) or {}
        if any(key in profile for key in CONTACT_KEYS.values()):
            contacts = (profile.get(key, "null") for key in CONTACT_KEYS.values())
            yield top_level_key, details, *map(exact_json.as_text, contacts)


@job
def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that cause games to be rejected, so the clients sending them can be fixed."""
    return list_violations(read_table(spark, data_dir, "game_moves"))


@job
def repair_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed moves of rejected games that pass validation after normalization."""
    staged_moves = read_table(spark, data_dir, "game_moves").where(
        F.isnotnull("game_id")
    )
    _, rejected_moves = split_moves_by_validity(flag_game_validity(staged_moves))
    return get_valid_moves(
        save_table(normalize_move_fields(rejected_moves), "mended_moves")
    )


@job
def repair_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover profiles from records that were rejected only for using the wrong top-level key."""
    records = explode_pages(read_table(spark, data_dir, "player_blobs"))
    _, rejected_records = split_records_by_validity(flag_record_validity(records))
    return repair_envelopes(rejected_records)
