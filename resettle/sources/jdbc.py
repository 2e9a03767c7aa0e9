"""Reading a relational table in parallel key ranges.

``spark.read.jdbc`` splits a numeric, date or timestamp column into ``num_partitions`` ranges
and reads each range in its own task; filters and projections on the result are pushed into
the database's query. When the bounds are not given, they are read first with one small
aggregate query (the minimum and maximum of the column), so the ranges cover the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """Minimum and maximum of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row["lo"], row["hi"]


def partitioned_jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: dict | None = None,
    lower=None,
    upper=None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` over ``num_partitions`` parallel ranges of ``column``."""
    from resettle.sources.owner_scan import check_identifier

    check_identifier(column)
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if lower is None or upper is None:
        lower, upper = key_bounds(spark, url, table, column, props)
    if lower is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=num_partitions, properties=props
    )
