"""Parallel download of player pages from a paginated API."""

import time
from collections.abc import Callable, Iterator, Sequence
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.operators.stored import BatchTable
from gridfall.schemas import API_RESPONSE_SCHEMA
from gridfall.session import ship_package
from gridfall.sources.pages import with_page_state
from gridfall.storage import WorkFolder

# Takes a URL and returns the response status and body. Runs on the executors.
Fetch = Callable[[str], tuple[int, str]]

NO_RESPONSE_STATUS = 599
PAGES_PER_TASK = 64
_RETRYABLE_STATUSES = (429, 500, 502, 503, 504, NO_RESPONSE_STATUS)


def http_get(url: str, attempts: int = 3, pause: float = 1.0) -> tuple[int, str]:
    """GET a URL, following redirects and retrying transient errors with quadratic backoff.

    Errors are returned as a status instead of raised, since the request may be past the last page.
    """
    for attempt in range(attempts):
        time.sleep(pause * attempt**2)
        try:
            with urlopen(url, timeout=60) as response:
                return response.status or 200, response.read().decode("utf-8-sig")
        except HTTPError as error:
            status, body = error.code, str(error)
        except (OSError, HTTPException, UnicodeDecodeError) as error:
            status, body = NO_RESPONSE_STATUS, str(error)
        if status not in _RETRYABLE_STATUSES:
            break
    return status, body


def download_pages(
    spark: SparkSession,
    urls: Sequence[str],
    fetch: Fetch = http_get,
    first_wave: int = 32,
    max_pages: int = 100_000_000,
) -> DataFrame:
    """Request `url?page=0, 1, ...` for each realm until it returns a page without data.

    `realm_id` is the index in `urls`. Executors fetch pages in batches of `first_wave` or half the
    pages read so far, whichever is larger, which bounds the requests wasted past the last page.
    Each batch is written to shared storage, so downstream steps never call the API again. Raises
    `RuntimeError` if a realm hasn't ended after `max_pages`, as it likely ignores the page number.
    """

    def fetch_pages(request_batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in request_batches:
            statuses, bodies = zip(*map(fetch, batch.pop("url")))
            yield batch.assign(http_status=statuses, body=bodies)

    ship_package(spark)
    responses = BatchTable(
        spark, WorkFolder(spark, "answers").path, API_RESPONSE_SCHEMA
    )
    pending_urls = dict(enumerate(urls))
    start = 0
    while pending_urls:
        if start >= max_pages:
            raise RuntimeError(
                f"No end after {start} pages: {', '.join(pending_urls.values())}"
            )
        stop = min(start + max(first_wave, start // 2), max_pages)
        requests = _build_requests(spark, pending_urls, start, stop)
        pages = with_page_state(
            responses.write(
                start, requests.mapInPandas(fetch_pages, API_RESPONSE_SCHEMA)
            )
        )
        for row in (
            pages.where(F.col("state") != "data")
            .select("realm_id")
            .distinct()
            .collect()
        ):
            del pending_urls[row.realm_id]
        start = stop
    return responses.read()


def _build_requests(
    spark: SparkSession, urls: dict[int, str], start: int, stop: int
) -> DataFrame:
    """Build one request per realm and page, in partitions small enough to retry cheaply."""
    realms = (
        F.struct(
            F.lit(realm_id).cast("bigint").alias("realm_id"),
            F.lit(url + ("&page=" if "?" in url else "?page=")).alias("url"),
        )
        for realm_id, url in urls.items()
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        (stop - start) * len(urls) // PAGES_PER_TASK,
    )
    return (
        spark.range(start, stop, numPartitions=min(num_tasks, stop - start))
        .select(F.inline(F.array(*realms)), F.col("id").alias("page_number"))
        .withColumn("url", F.concat("url", F.col("page_number").cast("string")))
    )
