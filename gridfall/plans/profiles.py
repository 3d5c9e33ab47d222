"""Player profile reports: schema discovery, duplicates and reconciliation with the game feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.clock import parse_strict_timestamp
from gridfall.functions.documents import json_type, members, extract_as_text
from gridfall.functions.values import alias_columns
from gridfall.operators.lineage import (
    save_with_metrics,
    save_table,
    with_columns_evaluated_once,
)
from gridfall.operators.records import flag_record_validity, explode_pages
from gridfall.plans.reporting import player_game, read_profiles
from gridfall.registry import job
from gridfall.schemas import QUALITY_FLAG_COLUMN
from gridfall.sources.tables import read_table

# Columns of the flattened player table, mapped to their JSON paths in a profile.
TEXT_PATHS = {
    "first_name": "name.first",
    "last_name": "name.last",
    "gender": "gender",
    "city": "location.city",
    "postcode": "location.postcode",
    "username": "login.username",
}
TIME_PATHS = {"born_at": "dob", "registered_at": "registered"}

_LEVELS_PER_PASS = 5
_PENDING_OBJECTS_TYPE = "array<struct<path: string, value: variant>>"


def flatten(profiles: DataFrame) -> DataFrame:
    """Flatten profiles into typed columns. Missing fields and invalid dates become null."""
    text_columns = {
        name: extract_as_text("details", path) for name, path in TEXT_PATHS.items()
    }
    time_columns = {
        name: parse_strict_timestamp(extract_as_text("details", path))
        for name, path in TIME_PATHS.items()
    }
    return profiles.select(
        "player_id",
        "nationality",
        "email_address",
        *alias_columns(text_columns | time_columns)
    )


def find_duplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Return players with multiple profiles and count their distinct versions.

    Variants serialize with sorted keys and no whitespace, so equal documents have equal hashes and
    only the hash needs to be shuffled.
    """
    return (
        profiles.where(F.isnotnull("player_id"))
        .groupBy("player_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct(F.sha2(F.to_json("details"), 256)).alias("version_count"),
            F.count_distinct("nationality").alias("nationality_count"),
            F.count_distinct("email_address").alias("email_count"),
        )
        .where(F.col("record_count") > 1)
    )


def reconcile_players(game_players: DataFrame, flagged_records: DataFrame) -> DataFrame:
    """Return players who have games but no valid profile, or a valid profile but no games."""
    record_kind = F.when(F.col(QUALITY_FLAG_COLUMN), "profile_count").otherwise(
        "rejected_count"
    )
    occurrences = game_players.select(
        "player_id", F.lit("game_count").alias("kind")
    ).unionByName(flagged_records.select("player_id", record_kind.alias("kind")))
    kinds = ("game_count", "profile_count", "rejected_count")
    has_no_games = F.col("game_count") == 0
    status = (
        F.when(has_no_games, "no_games")
        .when(F.col("rejected_count") > 0, "profile_rejected")
        .otherwise("no_profile")
    )
    return (
        occurrences.where(F.isnotnull("player_id"))
        .groupBy("player_id")
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds))
        .where(has_no_games != (F.col("profile_count") == 0))
        .select("player_id", status.alias("status"), *kinds)
    )


def count_key_paths(records: DataFrame) -> DataFrame:
    """Count records per key path and JSON type, at any depth, without descending into arrays.

    Each row holds one record's `found` paths and `pending` objects, so identical paths are
    deduplicated without a shuffle. Records with the same structure are then counted together. Each
    pass expands a fixed number of levels, and only more deeply nested structures need another pass.
    """
    root = F.struct(
        F.lit(None).cast("string").alias("path"), F.col("details").alias("value")
    )
    structures = records.select(
        F.array()
        .cast("array<struct<key_path: string, json_type: string>>")
        .alias("found"),
        F.array(root).alias("pending"),
        F.lit(1).alias("records"),
    )
    all_completed = None
    while True:
        for _ in range(_LEVELS_PER_PASS):
            structures = _expand_pending_objects(structures)
        pending_json = F.when(F.size("pending") > 0, F.to_json("pending")).alias(
            "deeper"
        )
        counts = structures.groupBy("found", pending_json).agg(
            F.sum("records").alias("records")
        )
        counts, metrics = save_with_metrics(counts, "shapes", count=F.count("deeper"))
        completed = counts.where(F.isnull("deeper"))
        all_completed = (
            completed if all_completed is None else all_completed.unionByName(completed)
        )
        if not metrics["count"]:
            break
        pending = F.parse_json("deeper").cast(_PENDING_OBJECTS_TYPE).alias("pending")
        structures = counts.where(F.isnotnull("deeper")).select(
            "found", pending, "records"
        )

    paths = all_completed.select(F.inline(F.array_distinct("found")), "records")
    return paths.groupBy("key_path", "json_type").agg(
        F.sum("records").alias("record_count")
    )


def _expand_pending_objects(structures: DataFrame) -> DataFrame:
    """Expand pending objects by one level, recording member paths and queuing nested objects."""

    def get_children(parent: Column) -> Column:
        return F.transform(
            F.map_entries(members(parent["value"])),
            lambda member: F.struct(
                F.concat_ws(".", parent["path"], member["key"]).alias("path"),
                member["value"].alias("value"),
                json_type(member["value"]).alias("type"),
            ),
        )

    children = F.flatten(F.array_compact(F.transform("pending", get_children)))
    nested_objects = F.filter("level", lambda member: member["type"] == "object")
    paths = F.transform(
        "level",
        lambda m: F.struct(m["path"].alias("key_path"), m["type"].alias("json_type")),
    )
    return with_columns_evaluated_once(structures, level=children).select(
        F.concat("found", paths).alias("found"),
        F.transform(nested_objects, lambda member: member.dropFields("type")).alias(
            "pending"
        ),
        "records",
    )


@job
def flatten_profiles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flatten the nested profile documents and save them as a player dimension table."""
    return save_table(flatten(read_profiles(spark, data_dir)), "flat_players", folder)


@job
def repeated_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate player ids that cause join fan-out, distinguishing copies from conflicts."""
    return find_duplicate_profiles(read_profiles(spark, data_dir))


@job
def unmatched_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two feeds to find players who lack either a valid profile or a valid game."""
    records = flag_record_validity(
        explode_pages(read_table(spark, data_dir, "player_blobs"))
    )
    return reconcile_players(player_game(spark, data_dir), records)


@job
def profile_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the schema of all staged records, valid or not, to expose schema drift."""
    return count_key_paths(explode_pages(read_table(spark, data_dir, "player_blobs")))
