"""Parse pages of player records, validate them and extract profiles without a shuffle.

A record's `details` is a variant. Variants round high-precision numbers and have size and depth
limits, so records from pages that exceed these limits also populate `verbatim` with their exact
`json` and top-level `keys`. `verbatim` is null for all other records.
"""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gridfall.functions import exact_json
from gridfall.functions.documents import (
    exceeds_variant_limits,
    has_key,
    allow_duplicate_json_keys,
    format_sorted_keys,
    extract_variant,
    extract_as_text,
    parse_strict_json,
)
from gridfall.operators.lineage import with_columns_evaluated_once
from gridfall.schemas import QUALITY_FLAG_COLUMN, VERBATIM_TYPE
from gridfall.session import ship_package

log = logging.getLogger(__name__)

# A record is an envelope with the player's id and the profile under these two keys.
ID_KEY = "id"
PROFILE_KEY = "data"
# Maps report column names to profile keys.
CONTACT_KEYS = {"nationality": "nat", "email_address": "email"}

_LOSSLESS_PAGE_SCHEMA = (
    "struct<is_json: boolean, stand_ins: array<string>,"
    f" records: array<struct<id: string, envelope: {VERBATIM_TYPE}, profile: {VERBATIM_TYPE}>>>"
)


class InvalidPageCounter:
    """Counts the pages that are not JSON arrays while `explode_pages` runs."""

    def __init__(self):
        self._observation = Observation()

    def attach(self, parsed_pages: DataFrame) -> DataFrame:
        return parsed_pages.observe(
            self._observation, F.count_if(F.isnull("elements")).alias("pages")
        )

    def warn(self) -> None:
        """Log a warning if any pages were invalid. Call after the records have been written."""
        if invalid_count := self._observation.get["pages"]:
            log.warning(
                "%d player pages are no JSON arrays and give no records", invalid_count
            )


def parse_pages(pages: DataFrame, body_col: str) -> DataFrame:
    """Add `is_json` and, for arrays, the variant `elements` and their `exact` text where needed.

    Only pages that exceed variant limits leave the JVM to be parsed in Python.
    """
    allow_duplicate_json_keys(pages.sparkSession)
    exceeds_limits = exceeds_variant_limits(F.col(body_col))
    parsed_pages = with_columns_evaluated_once(
        pages.where(~exceeds_limits), _page=parse_strict_json(F.col(body_col))
    )
    native_pages = parsed_pages.selectExpr(
        "* EXCEPT (_page)",
        "_page IS NOT NULL AS is_json",
        "try_variant_get(_page, '$', 'array<variant>') AS elements",
    )
    fallback_pages = _with_lossless_page(
        pages.where(exceeds_limits), body_col
    ).selectExpr(
        "* EXCEPT (_page)",
        "_page.is_json",
        "transform(_page.stand_ins, text -> parse_json(text)) AS elements",
        "_page.records AS exact",
    )
    return native_pages.unionByName(fallback_pages, allowMissingColumns=True)


def count_records(pages: DataFrame, body_col: str) -> DataFrame:
    """Add `is_json` and `record_count`, which is null if the page is not a JSON array."""
    pages_with_counts = parse_pages(pages, body_col).withColumn(
        "record_count", F.array_size("elements")
    )
    return pages_with_counts.drop("elements", "exact")


def explode_pages(
    pages: DataFrame,
    body_col: str = "player_blob",
    counter: InvalidPageCounter | None = None,
) -> DataFrame:
    """Explode each page's JSON array into one row per element, dropping non-array pages.

    Keeps the page's other columns and adds `place` (the array index), `player_id`, `details`,
    `verbatim` and `verbatim_profile` (used by `split_records_by_validity`).
    """
    parsed_pages = parse_pages(pages, body_col).drop(body_col)
    parsed_pages = counter.attach(parsed_pages) if counter else parsed_pages
    # An inner explode would make Spark duplicate the parsing in an inferred empty-array filter.
    records = parsed_pages.select(
        "*", F.posexplode_outer("elements").alias("place", "details")
    )
    lossless_record = F.get("exact", "place")
    record_cols = {
        "player_id": F.coalesce(
            lossless_record["id"], extract_as_text("details", ID_KEY)
        ),
        "verbatim": lossless_record["envelope"],
        "verbatim_profile": lossless_record["profile"],
    }
    return (
        records.where(F.isnotnull("place"))
        .withColumns(record_cols)
        .drop("elements", "exact")
    )


def flag_record_validity(records: DataFrame) -> DataFrame:
    """Flag records as valid if they contain a profile. No other field is checked, even the id."""
    has_profile = has_key("details", PROFILE_KEY) | F.isnotnull("verbatim_profile")
    return records.withColumn(QUALITY_FLAG_COLUMN, has_profile)


def split_records_by_validity(
    flagged_records: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Split flagged records into unwrapped valid profiles and unmodified rejected records."""
    profile_cols = {
        "details": extract_variant("details", PROFILE_KEY),
        "verbatim": F.col("verbatim_profile"),
    }
    valid = flagged_records.where(QUALITY_FLAG_COLUMN).withColumns(profile_cols)
    rejected = flagged_records.where(~F.col(QUALITY_FLAG_COLUMN))
    return valid.drop(QUALITY_FLAG_COLUMN, "verbatim_profile"), rejected.drop(
        QUALITY_FLAG_COLUMN, "verbatim_profile"
    )


def details_as_json() -> Column:
    """Serialize a record's `details` to JSON losslessly."""
    return F.coalesce("verbatim.json", F.to_json("details")).alias("details")


def detail_keys() -> Column:
    """Return the keys of a record's `details`, formatted as by `format_sorted_keys`."""
    verbatim_keys = F.array_join("verbatim.keys", ",")
    return F.coalesce(verbatim_keys, format_sorted_keys(F.col("details"))).alias(
        "detail_keys"
    )


def contact_columns() -> dict[str, Column]:
    """Extract the nationality and email address from the unwrapped profile in `details`."""
    return {name: extract_as_text("details", key) for name, key in CONTACT_KEYS.items()}


def extract_valid_profiles(
    pages: DataFrame, body_col: str = "player_blob"
) -> DataFrame:
    """Return the unwrapped profiles of valid records in `pages`, with their contact columns."""
    valid_profiles, _ = split_records_by_validity(
        flag_record_validity(explode_pages(pages, body_col))
    )
    return valid_profiles.withColumns(contact_columns())


def nationalities(profiles: DataFrame) -> DataFrame:
    """Return distinct (player_id, nationality) for non-null ids, keeping null nationalities."""
    return (
        profiles.where(F.isnotnull("player_id"))
        .select("player_id", "nationality")
        .distinct()
    )


def _with_lossless_page(pages: DataFrame, body_col: str) -> DataFrame:
    ship_package(pages.sparkSession)
    page_type = DataType.fromDDL(_LOSSLESS_PAGE_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch[body_col].cast(pa.large_binary()).to_pylist()
            parsed_pages = [
                _parse_page_losslessly(body.decode(errors="replace")) for body in bodies
            ]
            yield batch.append_column(
                "_page", pa.array(parsed_pages, to_arrow_type(page_type))
            )

    return pages.mapInArrow(
        parse_batches, pages.schema.toNullable().add("_page", page_type)
    )


def _parse_page_losslessly(text: str) -> dict:
    try:
        elements = exact_json.elements(text)
    except ValueError:
        return {"is_json": False}
    return {
        "is_json": True,
        "stand_ins": elements and list(map(exact_json.stand_in, elements)),
        "records": elements and list(map(_parse_record_losslessly, elements)),
    }


def _parse_record_losslessly(element: str) -> dict:
    def to_verbatim_struct(json_text: str) -> dict:
        keys = exact_json.members(json_text)
        return {"json": json_text, "keys": None if keys is None else sorted(keys)}

    envelope = exact_json.members(element) or {}
    return {
        "id": exact_json.as_text(envelope.get(ID_KEY, "null")),
        "envelope": to_verbatim_struct(element),
        "profile": (
            to_verbatim_struct(envelope[PROFILE_KEY])
            if PROFILE_KEY in envelope
            else None
        ),
    }
