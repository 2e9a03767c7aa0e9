"""Intermediate tables of operators, kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from resettle.sinks.store import work_dir


def written(rows: DataFrame, *partitions: str) -> DataFrame:
    """The rows as a Parquet table in a new folder under ``spark.checkpoint.dir``; what reads it starts there."""
    folder = work_dir(rows.sparkSession)
    rows.write.partitionBy(*partitions).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
