"""Readers for pages of player records, from JSON files and paginated API responses.

The API provides no page count. Each realm is read from page 0 up to the first page without data
(the stop page). Any later pages are stale and ignored.
"""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.values import sums
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_with_metrics, save_table
from gridfall.operators.records import count_records
from gridfall.registry import job
from gridfall.session import bind_to_session, clone_session
from gridfall.sources.tables import read_table

log = logging.getLogger(__name__)

END_OF_PAGES = "[]"
FIRST_ERROR_STATUS = 400
REALM_KEY = ("realm_id",)
INVALID_STATES = ("invalid_json", "not_array")

# Spark's default file open cost is 4 MB, which would limit each task to 32 pages.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "32k"}


def with_page_state(responses: DataFrame) -> DataFrame:
    """Add `state` ('http_error', 'end', 'unreadable', 'data') and `record_count` to responses."""
    state = (
        F.when(F.col("http_status") >= FIRST_ERROR_STATUS, "http_error")
        .when(F.col("body") == END_OF_PAGES, "end")
        .when(F.isnull("record_count"), "unreadable")
        .otherwise("data")
    )
    return count_records(responses, "body").drop("is_json").withColumn("state", state)


def stopping_pages(responses: DataFrame, keys: Sequence[str] = REALM_KEY) -> DataFrame:
    """Return each realm's first page without data as `stop_page` and `state` (possibly 'missing').

    Each response emits its own page with its state, plus page 0 and the next page as candidates.
    The lowest candidate without data is the stop page, which avoids sorting or iterating a realm.
    """
    candidate_pages = F.expr(
        "stack(3, page_number, state, try_add(page_number, 1), NULL, 0L, NULL)"
        " AS (stop_page, state)"
    )
    return (
        with_page_state(responses)
        .select(*keys, candidate_pages)
        .where(F.col("stop_page") >= 0)
        .groupBy(*keys, "stop_page")
        .agg(F.coalesce(F.max("state"), F.lit("missing")).alias("state"))
        .where(F.col("state") != "data")
        .groupBy(*keys)
        .agg(
            F.min("stop_page").alias("stop_page"),
            F.min_by("state", "stop_page").alias("state"),
        )
    )


def get_pages_before_stop(
    responses: DataFrame, stop_pages: DataFrame, keys: Sequence[str] = REALM_KEY
) -> DataFrame:
    """Return the responses before each realm's stop page, all of which contain data."""
    joined = lookup_join(responses, stop_pages.select(*keys, "stop_page"), keys)
    return joined.where(F.col("page_number").between(0, F.col("stop_page") - 1)).drop(
        "stop_page"
    )


def get_requested_pages(
    responses: DataFrame, keys: Sequence[str] = REALM_KEY
) -> DataFrame:
    """Return each realm's pages up to and including its stop page, with their states."""
    stop_pages = stopping_pages(responses, keys)
    data_pages = with_page_state(get_pages_before_stop(responses, stop_pages, keys))
    return data_pages.select(
        *keys, "page_number", "state", "record_count", "body"
    ).unionByName(
        stop_pages.withColumnRenamed("stop_page", "page_number"),
        allowMissingColumns=True,
    )


def read_page_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read single-page JSON files into `source_file`, `record_count` and `body` columns.

    `record_count` is null if a file is not a JSON array. Pages are small and parsing takes several
    scans, so the files are read eagerly, many per task, into an intermediate Parquet table.
    """
    files = clone_session(spark, _SMALL_FILE_SETTINGS).read.text(paths, wholetext=True)
    raw_pages = files.selectExpr("_metadata.file_path AS source_file", "value AS body")
    pages = save_table(bind_to_session(spark, raw_pages), "pages")
    return count_records(pages, "body").select("source_file", "record_count", "body")


def classify_stored_pages(staged: DataFrame, responses: DataFrame) -> DataFrame:
    """Union staged pages with successful API responses, adding `source` and `state` columns.

    The state is one of `INVALID_STATES`, 'empty' or 'data'. Only invalid pages keep their `body`.
    """
    successful_responses = responses.where(F.col("http_status") < FIRST_ERROR_STATUS)
    pages = staged.selectExpr(
        "'staged' AS source", "* EXCEPT (player_blob)", "player_blob AS body"
    )
    pages = pages.unionByName(
        successful_responses.withColumn("source", F.lit("service")), True
    )
    state = (
        F.when(~F.col("is_json"), "invalid_json")
        .when(F.isnull("record_count"), "not_array")
        .when(F.col("record_count") == 0, "empty")
        .otherwise("data")
    )
    invalid_body = F.when(F.isnull("record_count"), F.col("body"))
    classified = count_records(pages, "body").withColumns(
        {"state": state, "body": invalid_body}
    )
    return classified.drop("is_json")


@job
def read_paged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded pages of each load and realm, up to the first empty or failed page."""
    return get_requested_pages(
        read_table(spark, data_dir, "player_pages"), ("load_id", "realm_id")
    )


@job
def quarantine_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count stored player pages by source and state, and quarantine invalid pages for repair.

    The result has a row for every source and state, even if its counts are zero. Invalid pages are
    written in full, with their origin, to the `quarantined_pages` table.
    """
    feeds = (
        read_table(spark, data_dir, name) for name in ("player_blobs", "player_pages")
    )
    is_invalid = F.col("state").isin(*INVALID_STATES)
    pages, metrics = save_with_metrics(
        classify_stored_pages(*feeds), "pages", bad=F.count_if(is_invalid)
    )
    save_table(
        pages.where(is_invalid).drop("record_count"), "quarantined_pages", folder
    )
    if metrics["bad"]:
        log.warning("Quarantined %d player pages", metrics["bad"])

    groups = product(("staged", "service"), (*INVALID_STATES, "empty", "data"))
    zeros = spark.sql(
        "VALUES "
        + ", ".join(f"('{source}', '{state}', 0, 0)" for source, state in groups)
    )
    counts = pages.selectExpr(
        "source", "state", "1 AS page_count", "record_count"
    ).union(zeros)
    totals = counts.groupBy("source", "state").agg(*sums("page_count", "record_count"))
    return totals.withColumn("warning", is_invalid & (F.col("page_count") > 0))
