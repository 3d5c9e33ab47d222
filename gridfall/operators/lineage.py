"""Materialize intermediate results for reuse in ways that tolerate executor loss."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gridfall.functions.values import alias_columns
from gridfall.storage import WorkFolder, resolve_output_folder


def save_table(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write the Parquet table `name` and read it back, truncating the lineage.

    The table is written to `folder`, where it must not already exist, or to a new work folder.
    """
    path = f"{resolve_output_folder(rows.sparkSession, folder, name)}/{name}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_with_metrics(
    rows: DataFrame, name: str, folder: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call `save_table` and compute global aggregate metrics in the same pass."""
    if not metrics:
        return save_table(rows, name, folder), {}
    observation = Observation()
    saved = save_table(rows.observe(observation, *alias_columns(metrics)), name, folder)
    return saved, observation.get


class IterationState:
    """The state table of an iterative job. Only the latest version is retained."""

    def __init__(self, name: str):
        self._name = name
        self._folder: WorkFolder | None = None

    def advance(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Save the next version using `save_with_metrics`, then discard the previous version."""
        previous_folder, self._folder = self._folder, WorkFolder(
            rows.sparkSession, self._name
        )
        result = save_with_metrics(rows, self._name, self._folder.path, **metrics)
        if previous_folder:
            previous_folder.discard()
        return result


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown inlines a projected expression wherever a downstream filter references it.
    Producing the columns with a generator prevents this by acting as an optimization barrier.
    """
    return rows.select("*", F.inline(F.array(F.struct(*alias_columns(columns)))))
