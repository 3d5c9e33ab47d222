"""Distributed sorting and ranking within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfall.operators.lineage import save_table


def with_range_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort by `order_by`, adding the ascending partition id as `chunk`.

    Partition boundaries are sampled, so use the result only once or save it first.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("chunk", F.spark_partition_id())


def with_distributed_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based `row_number` per group, distributing the work across all tasks.

    `group_col` must have a small, fixed set of values. Rows are numbered within each partition,
    then offset by the group's row count in preceding partitions. The offsets are broadcast, as
    their count is at most the number of shuffle partitions plus the number of groups.
    """
    partitioned_df = save_table(
        with_range_partitions(df, [group_col, *order_by]).withColumn(
            "serial", F.monotonically_increasing_id()
        ),
        "sorted_chunks",
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("chunk")
    )
    offsets = (
        partitioned_df.groupBy(group_col, "chunk")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select(
            group_col, "chunk", (cumulative_count - F.col("last_serial")).alias("shift")
        )
    )
    return partitioned_df.join(F.broadcast(offsets), [group_col, "chunk"]).select(
        *df.columns, (F.col("serial") + F.col("shift")).alias(output_col)
    )
