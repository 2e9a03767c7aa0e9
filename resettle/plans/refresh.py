"""Upkeep of the stored monthly re-settlement: a late invoice load rewrites only the months it touches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.operators.dims import PAIR
from resettle.params import Scope
from resettle.plans import settlement
from resettle.plans.billing import issued_measures
from resettle.sinks.store import rewrite_partitions
from resettle.sources.tables import Tables

#: The stored table has one folder for each owner and month.
PARTITIONS = ["owner_code", "month"]
STORED = (
    "owner_code string, tender string, generator string, block string, group_id long, month date, billed_source string, "
    "billed double, definitive_source string, definitive double, difference double, updated_at timestamp_ntz"
)


def store_monthly(tables: Tables, path: str, scope: Scope, updated_at: dt.datetime) -> None:
    """Write the whole monthly re-settlement of ``scope`` as a new table under ``path``."""
    rows = settlement.resettlement_monthly(tables, scope)
    stamped = rows.withColumn("updated_at", F.lit(updated_at).cast("timestamp_ntz"))
    stamped.repartition(*PARTITIONS).write.partitionBy(*PARTITIONS).parquet(path)


def refresh_monthly(tables: Tables, load: DataFrame, path: str, scope: Scope, updated_at: dt.datetime) -> DataFrame:
    """Bring the table under ``path`` up to date after ``load`` and return it.

    ``load`` holds the invoice lines that arrived, ``tables`` the invoices with them. The pair-months that the
    load bills are summed anew from the invoices of those months, since a load may repeat stored lines, and
    get the time ``updated_at``. Their definitive side stays as stored: invoices don't change it. Files of
    other months and owners aren't touched. The same load again changes nothing.
    """
    spark = tables.spark
    # What the load touches has at most one row for each pair and month, and the window's months bound the list.
    touched = issued_measures(tables.with_table("invoices", load), scope).select(*PAIR, F.col("accrual_month").alias("month")).distinct()
    touched = touched.checkpoint()
    months = [row["month"] for row in touched.select("month").distinct().collect()]
    stored = spark.read.schema(STORED).parquet(path)
    columns = [column.split()[0] for column in STORED.split(", ")]
    if months:
        old = stored.where((F.col("owner_code") == scope.owner) & F.col("month").isin(months))
        invoices = tables["invoices"].where(F.col("accrual_month").isin(months))
        issued = issued_measures(tables.with_table("invoices", invoices), scope)
        sums = settlement.issued_monthly(issued).join(touched, settlement.PAIR_MONTH, "left_semi")
        billed = sums.select(*settlement.PAIR_MONTH, (F.col("billed_energy_amount") + F.col("billed_power_amount")).alias("_billed"))
        known = F.col("_billed").isNotNull()
        new = old.join(billed, settlement.PAIR_MONTH, "left").withColumns({
            "billed_source": F.when(known, F.lit(settlement.ISSUED_SOURCE)).otherwise(F.col("billed_source")),
            "billed": F.coalesce("_billed", "billed"),
            "difference": F.when(known, F.col("definitive") - F.col("_billed")).otherwise(F.col("difference")),
            "updated_at": F.when(known, F.lit(updated_at).cast("timestamp_ntz")).otherwise(F.col("updated_at")),
        })
        rewrite_partitions(spark, new.select(*columns), path, PARTITIONS)
    return spark.read.schema(STORED).parquet(path).select(*columns)
