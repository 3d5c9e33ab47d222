"""Read the input data for each load from a source location.

A location may contain a `{load_id}` placeholder, which is replaced with each load's id. A location
ending in `.parquet` is an archive of all loads' downloads, with the schema of the move_lines or
player_pages table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from http.client import HTTPException
from urllib.error import HTTPError

from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.clock import timestamp_ntz_literal
from gridfall.functions.values import alias_columns, map_lookup
from gridfall.operators.lineage import save_table
from gridfall.operators.stored import create_empty_df
from gridfall.schemas import (
    FEED_SCHEMAS,
    MOVE_FIELDS,
    RAW_MOVE_SCHEMA,
    TIMESTAMP_COLUMN,
)
from gridfall.sources.download import download_move_file
from gridfall.sources.move_files import (
    malformed_line_message,
    parse_archived_lines,
    read_move_files,
)
from gridfall.sources.pages import (
    get_pages_before_stop,
    read_page_files,
    stopping_pages,
)
from gridfall.sources.service import NO_RESPONSE_STATUS, Fetch, download_pages, http_get
from gridfall.warehouse.journal import Load, SourceOutage, with_load_id

LOAD_GAME_KEY = ("load_id", "game_id")
LOAD_REALM_KEY = ("load_id", "realm_id")
EMPTY_DELIVERY_MESSAGE = "nothing was delivered"

_HTTP_PREFIXES = ("http://", "https://")


@dataclass(frozen=True)
class Delivery:
    """Input for a set of loads: `rows` tagged with `load_id`, and failure reasons by load id."""

    rows: DataFrame
    failures: dict[int, str]


class LoadMetricsObserver:
    """Collects per-load metrics for a small number of loads while their rows are written."""

    def __init__(
        self, loads: Sequence[Load], fault: Column | None = None, **conditions: Column
    ):
        """`fault` is a row's load failure reason, or null; `conditions` are predicates to count."""
        self._observation = Observation()
        self._measures = {}
        for load in loads:
            in_load = F.col("load_id") == load.load_id
            metrics = {
                name: F.count_if(in_load & condition)
                for name, condition in conditions.items()
            }
            metrics["fault"] = F.min(F.when(in_load, fault).cast("string"))
            self._measures[str(load.load_id)] = F.struct(*alias_columns(metrics))

    def attach(self, df: DataFrame) -> DataFrame:
        return (
            df.observe(self._observation, *alias_columns(self._measures))
            if self._measures
            else df
        )

    def readings(self) -> dict:
        """Return a row of metrics per load id. Call after writing the observed DataFrame."""
        metrics = self._observation.get if self._measures else {}
        return {int(load_id): row for load_id, row in metrics.items()}

    def failures(self) -> dict[int, str]:
        return {
            load_id: row.fault for load_id, row in self.readings().items() if row.fault
        }


def filter_by_loads(df: DataFrame, loads: Sequence[Load]) -> DataFrame:
    return df.where(F.col("load_id").isin([load.load_id for load in loads]))


def with_load_timestamp(df: DataFrame, loads: Sequence[Load]) -> DataFrame:
    """Set each row's timestamp to the start time of its load."""
    timestamps = {
        load.load_id: timestamp_ntz_literal(load.started_at) for load in loads
    }
    return df.withColumn(
        TIMESTAMP_COLUMN, map_lookup(F.col("load_id"), timestamps).cast("timestamp_ntz")
    )


def read_move_delivery(
    spark: SparkSession, location: str, loads: Sequence[Load]
) -> Delivery:
    """Read the five move fields and `malformed_line` from CSV files, a CSV URL or an archive.

    Malformed lines are not reported as failures here, since a `LoadMetricsObserver` can detect
    them without an extra scan.
    """
    if location.endswith(".parquet"):
        archive_df, errors = _read_archive(spark, location, "move_lines", loads)
        lines_df = parse_archived_lines(archive_df)
        errors |= {
            row.load_id: None
            for row in archive_df.select("load_id").distinct().collect()
        }
    else:
        reader = (
            download_move_file
            if location.startswith(_HTTP_PREFIXES)
            else read_move_files
        )
        dfs_by_load, errors = _read_files(partial(reader, spark), location, loads)
        lines_df = _union_loads(
            spark, dfs_by_load, f"{RAW_MOVE_SCHEMA}, malformed_line string"
        )
    moves_df = lines_df.select("load_id", *MOVE_FIELDS, "malformed_line")
    return Delivery(moves_df, _get_failure_reasons(loads, errors))


def find_malformed_loads(lines_df: DataFrame) -> dict[int, str]:
    """Return one malformed-line message per affected load id. This requires a separate scan."""
    malformed_df = lines_df.where(F.isnotnull("malformed_line"))
    return dict(
        malformed_df.groupBy("load_id").agg(F.min(malformed_line_message())).collect()
    )


def read_page_delivery(
    spark: SparkSession,
    location: str | Sequence[str],
    loads: Sequence[Load],
    fetch: Fetch = http_get,
) -> Delivery:
    """Read the pages of complete loads as `player_blob`, with a `page` column as the sort key.

    `location` is a paginated API URL, a list of such URLs (one per realm), an archive, or JSON
    files of one page each. A load fails if any realm stops before its final empty page.
    """
    if not isinstance(location, str):
        dfs_by_load = {
            load.load_id: download_pages(
                spark, [_resolve_load_location(url, load) for url in location], fetch
            )
            for load in loads
        }
        responses_df = _union_loads(spark, dfs_by_load, FEED_SCHEMAS["player_pages"])
        pages_df, errors_df = _resolve_pagination(responses_df)
        outages = _find_unreachable_realms(responses_df, errors_df)
    elif location.startswith(_HTTP_PREFIXES):
        return read_page_delivery(spark, [location], loads, fetch)
    elif location.endswith(".parquet"):
        responses_df, outages = _read_archive(spark, location, "player_pages", loads)
        pages_df, errors_df = _resolve_pagination(responses_df)
    else:
        dfs_by_load, outages = _read_files(
            partial(read_page_files, spark), location, loads
        )
        files_df = _union_loads(
            spark, dfs_by_load, "source_file string, record_count int, body string"
        )
        error_message = F.when(
            F.isnull("record_count"), F.format_string("%s is unreadable", "source_file")
        )
        pages_df = files_df.withColumnRenamed("source_file", "page")
        errors_df = files_df.withColumn("fault", error_message)

    reasons = dict(errors_df.groupBy("load_id").agg(F.min("fault")).collect())
    failures = _get_failure_reasons(
        loads,
        reasons | {load_id: reason for load_id, reason in outages.items() if reason},
    )
    complete_df = filter_by_loads(
        pages_df, [load for load in loads if load.load_id not in failures]
    )
    return Delivery(
        complete_df.selectExpr("load_id", "page", "body AS player_blob"), failures
    )


def _resolve_pagination(responses_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the data pages and one row per realm, with `fault` set if pagination ended early."""
    stop_pages_df = save_table(
        stopping_pages(responses_df, LOAD_REALM_KEY), "stopping_pages"
    )
    pages_df = get_pages_before_stop(responses_df, stop_pages_df, LOAD_REALM_KEY)
    error_message = F.format_string(
        "realm %d stops at page %d: %s", "realm_id", "stop_page", "state"
    )
    return (
        pages_df.withColumn("page", F.struct("realm_id", "page_number")),
        stop_pages_df.withColumn(
            "fault", F.when(F.col("state") != "end", error_message)
        ),
    )


def _find_unreachable_realms(
    responses_df: DataFrame, stop_pages_df: DataFrame
) -> dict[int, str]:
    """Return outages by load id for realms that stopped at a request with no response."""
    no_response_df = responses_df.where(F.col("http_status") == NO_RESPONSE_STATUS)
    candidate_stops_df = no_response_df.withColumnRenamed("page_number", "stop_page")
    grouped_outages = candidate_stops_df.join(
        stop_pages_df, [*LOAD_REALM_KEY, "stop_page"]
    ).groupBy("load_id")
    return {
        load_id: SourceOutage(reason)
        for load_id, reason in grouped_outages.agg(F.min("body")).collect()
    }


def _get_failure_reasons(
    loads: Sequence[Load], errors: dict[int, str | None]
) -> dict[int, str]:
    reasons = {
        load.load_id: errors.get(load.load_id, EMPTY_DELIVERY_MESSAGE) for load in loads
    }
    return {load_id: reason for load_id, reason in reasons.items() if reason}


def _resolve_load_location(location: str, load: Load) -> str:
    return location.replace("{load_id}", str(load.load_id))


def _read_archive(
    spark: SparkSession, location: str, table: str, loads: Sequence[Load]
) -> tuple[DataFrame, dict[int, str | None]]:
    """Read the loads' archived rows. A missing archive yields no rows and an outage per load."""
    try:
        return (
            filter_by_loads(
                spark.read.schema(FEED_SCHEMAS[table]).parquet(location), loads
            ),
            {},
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    outages = {load.load_id: SourceOutage(f"{location} is absent") for load in loads}
    return create_empty_df(spark, FEED_SCHEMAS[table]), outages


def _read_files(
    reader: Callable[[str], DataFrame], location: str, loads: Sequence[Load]
) -> tuple[dict[int, DataFrame], dict[int, str | None]]:
    """Read each load's files and return the DataFrames and download errors by load id.

    The error is None for a successful read. Loads without files are omitted from both results.
    """
    dfs_by_load, errors = {}, {}
    for load in loads:
        try:
            df = reader(_resolve_load_location(location, load))
        except HTTPError as error:
            errors[load.load_id] = str(error)
        except (OSError, HTTPException) as error:
            errors[load.load_id] = SourceOutage(str(error) or repr(error))
        except PythonException as error:
            # The download is the only Python code that runs in a reader's tasks.
            errors[load.load_id] = SourceOutage(str(error).strip().splitlines()[-1])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            if df.inputFiles():
                dfs_by_load[load.load_id], errors[load.load_id] = df, None
    return dfs_by_load, errors


def _union_loads(
    spark: SparkSession, dfs_by_load: dict[int, DataFrame], schema: str
) -> DataFrame:
    inputs = (dfs_by_load or {None: create_empty_df(spark, schema)}).items()
    return reduce(
        DataFrame.unionByName, (with_load_id(df, load_id) for load_id, df in inputs)
    )
