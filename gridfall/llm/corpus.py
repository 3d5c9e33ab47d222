"""Helpers to read and sample a corpus and apply vectorised Python functions to its texts.

Operators select only their documented columns, so extra columns of any name are safely ignored.
Null text is treated as an empty string.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridfall.session import ship_package
from gridfall.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Intermediate arrays are about 30x the size of the input text, so process it in small chunks.
CHUNK_BYTES = 1 << 19
# Bytes of text to pre-aggregate in Python before returning the counts to Spark.
BUCKET_TEXT_BYTES = 1 << 24
_ROW_BYTES = 64


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cleaned with `sanitize_text`."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def row_key() -> Column:
    """Build a non-null composite key that distinguishes documents with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(sanitize_text()).alias("text_hash"))


def wrap_with_row_key(documents: DataFrame) -> DataFrame:
    """Add `key` and nest all columns in `row` to avoid name collisions. Unwrap with `row.*`."""
    return documents.select(F.struct("*").alias("row"), row_key().alias("key"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the `doc_id` string's CRC-32 modulo `num_folds` is `fold`; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic training sample: the `max_rows` rows with the lowest `doc_id` hash."""
    normalized_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    oversample_rate = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(normalized_hash <= oversample_rate)
        .orderBy(normalized_hash, *df.columns)
        .limit(max_rows)
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_rows` labelled ids via a broadcast join.

    Labels other than 0 and 1, or with a null id, are ignored. Conflicting labels resolve to 1.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).where(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    sample = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), max_rows
    )
    return select_texts(documents).join(F.broadcast(sample), "doc_id")


def bucket_count(texts: DataFrame) -> int:
    """Return a bucket count such that each aggregates at most `BUCKET_TEXT_BYTES` of text."""
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    return (
        total_bytes or 0
    ) // BUCKET_TEXT_BYTES + texts.sparkSession.sparkContext.defaultParallelism


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about `chunk_bytes` bytes each, without splitting individual texts."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    chunk_starts = np.flatnonzero(
        np.diff(end_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def map_chunks(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `function` to rows chunked by `text` size. It must return `schema` columns by name."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], chunk_bytes):
                yield pa.RecordBatch.from_pydict(function(batch[chunk]), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `function` to chunks of sanitized text as an Arrow UDF of type `return_type`."""
    ship_package(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(texts[chunk]) for chunk in chunks(texts)])

    return apply(sanitize_text(text))
