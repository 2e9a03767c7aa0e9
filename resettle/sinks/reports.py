"""Fan-out of results into one report bundle per pair.

A bundle is a set of named sections; each section is one Parquet dataset partitioned by the
pair columns, so every pair's rows for that section land in their own folder and all pairs are
written by the same parallel job. The rows are computed once, into a copy that is removed afterwards.
From there they are dealt to tasks by range of pair and report order: a pair holding a large share of
the rows is split over several tasks and files, small pairs get a single file, and reading a pair's
files in name order gives its report order. The written rows are counted into a manifest of every
pair and section, zero included, so empty pairs are reported rather than skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from resettle.operators.dims import PAIR
from resettle.sinks.store import staged


def write_section(df: DataFrame, path: str, order_by: list[str] | None = None, bounded: bool = False) -> DataFrame:
    """Write ``df`` partitioned by pair, in ``order_by`` order (nulls first); return per-pair row counts.

    ``bounded`` says each pair has few rows (one per month, say), so a pair's rows go to one task.
    """
    order = [*PAIR, *[F.col(c).asc_nulls_first() for c in order_by or []]]
    if bounded:
        _write(df.repartition(*PAIR).sortWithinPartitions(*order), path)
    else:
        with staged(df, path) as copy:
            # The hash parts rows that are equal in the report order, so they need not share a task.
            order.append(F.xxhash64(*df.columns))
            _write(copy.repartitionByRange(*order).sortWithinPartitions(*order), path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return written.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("rows"))


def _write(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").partitionBy(*PAIR).parquet(path)


def numbered_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a written section with their ``position`` in the pair's report, from 1 on without gaps.

    The position comes from the files: their name order, and the place of the row in its file.
    """
    rows = spark.read.schema(schema).parquet(path).select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy(*PAIR, "_file").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*PAIR).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(*PAIR, "_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    numbered = rows.join(files, [*PAIR, "_file"]).withColumn("position", F.col("_before") + F.col("_row") + 1)
    return numbered.select(*schema.names, "position")


def write_manifest(counts: dict[str, DataFrame], grid: DataFrame, path: str) -> DataFrame:
    """Manifest of every pair of ``grid`` and every section, from per-pair section row counts."""
    parts = [c.withColumn("section", F.lit(name)) for name, c in counts.items()]
    all_counts = parts[0]
    for c in parts[1:]:
        all_counts = all_counts.unionByName(c)
    names = F.array(*[F.lit(n) for n in counts])
    manifest = grid.select(*PAIR, F.explode(names).alias("section")).join(all_counts, [*PAIR, "section"], "left").select(
        *PAIR, "section", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    manifest.write.mode("overwrite").parquet(f"{path}/_manifest")
    return manifest.sparkSession.read.parquet(f"{path}/_manifest")
