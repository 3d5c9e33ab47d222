"""Replicate rows by a count column, avoiding skew from very large counts."""

from pyspark.sql import DataFrame

COPIES_PER_SLICE = 100_000


def replicate_rows_sql(
    counted: str, key: str, slice_size: int = COPIES_PER_SLICE
) -> str:
    """Return SQL that replicates each row of the relation `counted` by its `copies` column.

    `copy_index` is the 0-based index of each copy. Large counts are split into slices, which are
    rebalanced by `key` and start offset before exploding, so no task generates all copies of a row.
    """
    return f"""
        SELECT * EXCEPT (copies, slice_start)
        FROM (
            SELECT /*+ REBALANCE({key}, slice_start) */ *
            FROM (SELECT * FROM {counted} WHERE copies > 0)
            LATERAL VIEW explode(sequence(0L, copies - 1, {slice_size})) AS slice_start
        )
        LATERAL VIEW explode(sequence(slice_start, least(copies, slice_start + {slice_size}) - 1))
            AS copy_index
    """


def repeat_rows(
    counted: DataFrame, key: str, slice_size: int = COPIES_PER_SLICE
) -> DataFrame:
    """Apply `replicate_rows_sql` to a DataFrame."""
    return counted.sparkSession.sql(
        replicate_rows_sql("{counted}", key, slice_size), counted=counted
    )
