"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` with a `lookup_df` that has few rows per key.

    The join is null-safe; filter null keys from `lookup_df` if they must not match. `how` is
    'inner', 'left', 'semi' or 'anti'.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly
    from a shuffle and no later step relies on the join's partitioning. An equi-join with an
    aggregate on the same keys does not qualify, but a null-safe join gets its own shuffles and does.
    No broadcast hint is set: Spark broadcasts `lookup_df` automatically if it is small enough.
    """
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an 'inner' or 'left' `lookup_join` on a table with one row and `row_count` per key.

    AQE detects skew by size in bytes, so it underestimates heavily duplicated rows that compress
    well. This join broadcasts the lookup entries for up to `MAX_HOT_KEYS` of the hottest keys and
    salts their rows, so they stay evenly distributed during the join for the remaining keys.
    """
    lookup_struct = F.struct(*lookup_df.drop(*join_keys).columns)
    hot_keys = lookup_df.where(F.col("row_count") > HOT_KEY_ROWS).orderBy(
        F.desc("row_count")
    )
    hot_lookup = F.broadcast(
        hot_keys.limit(MAX_HOT_KEYS).select(*join_keys, lookup_struct.alias("_hot"))
    )
    salt = F.expr("if(_hot IS NULL, 0, spark_partition_id())")
    salted = lookup_join(df, hot_lookup, join_keys, "left").withColumn("_salt", salt)
    fallback_lookup = lookup_df.select(
        *join_keys, F.lit(0).alias("_salt"), lookup_struct.alias("_other")
    )
    joined = lookup_join(salted, fallback_lookup, [*join_keys, "_salt"], "left")
    resolved = joined.withColumn("_entry", F.coalesce("_hot", "_other"))
    result = resolved if how == "left" else resolved.where(F.isnotnull("_entry"))
    return result.select(*df.columns, "_entry.*").drop("row_count")
