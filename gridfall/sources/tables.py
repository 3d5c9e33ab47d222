"""Batch and streaming readers for feed tables, stored as NAME.parquet in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from gridfall.schemas import FEED_SCHEMAS

# Maximum bytes per micro-batch when an order-independent stream processes a backlog.
BATCH_BYTES = 16 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed table with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Read a feed table as a file stream, oldest file first.

    `options` are passed to the file source, except those set to None. Use `maxBytesPerTrigger` or
    `maxFilesPerTrigger` to limit the micro-batch size.
    """
    # The file source only accepts folders and glob patterns, but a table may be a single file.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader_options = {
        option: value for option, value in options.items() if value is not None
    }
    return (
        spark.readStream.schema(FEED_SCHEMAS[name])
        .options(**reader_options)
        .parquet(pattern)
    )
