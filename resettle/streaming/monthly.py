"""Monthly billed and definitive sums kept current while facts arrive as streams.

Invoice lines (in load order) and regulator statement headers (in creation order) are read
with Structured Streaming from a folder of Parquet files with their declared schemas. Every
lookup is a stream-static join against the dimension tables (and, for statements, the stored
busbar lines), so each micro-batch is assigned to groups and contracts exactly as the batch
extracts do. The running sums per pair and month are stateful aggregations whose state is
bounded by pairs x months; late facts, even years late, update their month and are never
dropped, because the aggregation key is the accrual month, not the arrival time.

Invoice copies (a line loaded twice) are dropped on the line number, whenever and in whatever order
they arrive. That state holds every line number seen; for long streams keep it in the RocksDB state
store, on the executors' disks. Each micro-batch rewrites the complete result
table, so a restart from the checkpoint (which holds offsets and state) never counts a fact
twice and the result table always equals the sums over everything processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.functions.money import exact_sum, zero_if_null
from resettle.operators.dims import CONTRACT_KEY, PAIR
from resettle.params import Scope
from resettle.plans.billing import _issued_rows
from resettle.plans.extracts import v1_rows
from resettle.sources.tables import SCHEMAS, Tables


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None, pattern: str | None = None
) -> DataFrame:
    """Stream ``table`` from ``folder`` with its declared schema, in arrival order.

    ``pattern`` (default ``<table>*.parquet``) matches single files and folders of part files alike.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern or f'{table}*.parquet'}")


def billed_monthly_stream(tables: Tables, invoices: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Streaming sums of issued energy and power per pair and accrual month."""
    rows = _issued_rows(tables, scope, invoices.dropDuplicates(["line_num"]))
    return rows.groupBy(*PAIR, F.col("accrual_month").alias("month")).agg(
        exact_sum(zero_if_null("energy")).alias("energy_kwh"),
        exact_sum(zero_if_null("energy_amount")).alias("energy_amount"),
        exact_sum(zero_if_null("power")).alias("power_kw"),
        exact_sum(zero_if_null("power_amount")).alias("power_amount"),
        F.count(F.lit(1)).alias("lines"),
    )


def definitive_monthly_stream(tables: Tables, headers: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Streaming sums of format-1 definitive energy, power and adjusted amounts per pair and month."""
    rows = v1_rows(tables, scope, headers)
    return rows.groupBy(*PAIR, "month").agg(
        exact_sum(zero_if_null("energy")).alias("energy"),
        exact_sum(zero_if_null("total_energy_adj")).alias("energy_amount"),
        exact_sum(zero_if_null("power")).alias("power"),
        exact_sum(zero_if_null("total_power_adj")).alias("power_amount"),
        F.count(F.lit(1)).alias("lines"),
    )


def run_to_table(sums: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Run a streaming aggregation, rewriting the complete result at ``target`` after every micro-batch.

    With ``available_now`` the query processes everything present and stops; otherwise it keeps
    running and the caller manages it. Returns the ``StreamingQuery``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_result(spark: SparkSession, sums: DataFrame, target: str) -> DataFrame:
    return spark.read.schema(sums.schema).parquet(target).select(*CONTRACT_KEY, "group_id", "month", *sums.columns[6:])
