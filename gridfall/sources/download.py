"""Parallel download of a large move file using HTTP range requests on the executors."""

import math
import re
from collections.abc import Callable, Iterator
from http.client import HTTPResponse
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.operators.lineage import save_table
from gridfall.sources.move_files import parse_lines

PART_BYTES = 128 << 20
_CHUNK_BYTES = 4 << 20
_PARTIAL_CONTENT = 206
_TIMEOUT_SECONDS = 60


def download_move_file(
    spark: SparkSession,
    url: str,
    part_bytes: int = PART_BYTES,
    open_url: Callable[..., HTTPResponse] = urlopen,
) -> DataFrame:
    """Download and parse the file at `url`, saving it to shared storage to avoid refetching.

    Each part skips its first line (the header, or a line owned by the previous part) and reads
    through the end of the line in which the next part starts. If the server doesn't support range
    requests, one task streams the file and parsing is still parallelized. Raises `OSError` if the
    file can't be opened. Tasks fail if the file is truncated or changes during the download.
    """
    probe = Request(url, headers={"Range": "bytes=0-0"})
    with open_url(probe, timeout=_TIMEOUT_SECONDS) as response:
        range_match = re.fullmatch(
            r"bytes 0-0/(\d+)", response.headers.get("Content-Range", "")
        )
        size = int(
            range_match[1] if range_match else response.headers.get("Content-Length", 0)
        )
        etag = response.headers.get("ETag")
    num_parts = math.ceil(size / part_bytes) if range_match else 1

    def read_part(start: int) -> Iterator[bytes]:
        end = start + part_bytes if num_parts > 1 else math.inf
        request = Request(url, headers={"Range": f"bytes={start}-"})
        with open_url(request, timeout=_TIMEOUT_SECONDS) as stream:
            if (
                stream.headers.get("ETag") != etag
                or start
                and stream.status != _PARTIAL_CONTENT
            ):
                raise OSError(f"{url} changed during the download")
            offset = start + len(stream.readline())
            while offset <= end:
                chunk = stream.read(min(_CHUNK_BYTES, end - offset)) + stream.readline()
                if not chunk and offset < size:
                    raise OSError(f"{url} broke off after {offset} of {size} bytes")
                if not chunk:
                    return
                offset += len(chunk)
                yield chunk

    def fetch_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch["id"].to_pylist()):
            yield from (
                pa.record_batch({"lines": [text]})
                for text in read_part(part * part_bytes)
            )

    chunks = spark.range(num_parts, numPartitions=num_parts).mapInArrow(
        fetch_parts, "lines binary"
    )
    if num_parts == 1 and not 0 < size <= part_bytes:
        chunks = chunks.repartition(spark.sparkContext.defaultParallelism)
    lines = chunks.select(
        F.explode(F.split(F.col("lines").cast("string"), "\n")).alias("line")
    )
    return save_table(parse_lines(lines), "downloaded_moves")
