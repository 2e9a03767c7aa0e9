"""Owner-scoped table scans and bound-parameter SQL over the input tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resettle.sources.tables import SCHEMAS, load_table, table_path

_IDENTIFIER = re.compile(r"[A-Za-z0-9_]+")


def check_identifier(name: str) -> str:
    """Return ``name`` if it is made only of ASCII letters, digits and underscores; raise otherwise."""
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"table name {name!r} is not a plain identifier")
    return name


def _decimals_as_double(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def owner_table_scan(spark: SparkSession, root: str, table: str = "invoices", owner: str = "SUR") -> DataFrame:
    """Every stored row of an owner-scoped table for one owner, repeated rows included.

    The name is validated before anything is read, so it can never reach a path or a query
    as anything but a plain identifier. The owner filter is pushed into the Parquet scan.
    """
    check_identifier(table)
    df = load_table(spark, root, table) if table in SCHEMAS else spark.read.parquet(table_path(root, table))
    return _decimals_as_double(df.where(F.col("owner_code") == F.lit(owner)))


def bound_parameter_query(spark: SparkSession, sql_text: str, args: list | dict, views: dict[str, DataFrame]) -> DataFrame:
    """Run ``sql_text`` with bound parameters over the given DataFrames registered as temporary views.

    ``args`` binds ``?`` markers by position (a list) or ``:name`` markers by name (a dict);
    values are never pasted into the text, so they cannot change the query's shape.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(check_identifier(name))
    return spark.sql(sql_text, args=args)
