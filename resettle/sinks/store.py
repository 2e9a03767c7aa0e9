"""Stored tables: replace rows by key, merge a later load by key, append with new ids.

Stored tables are Parquet folders. Replacements are partition-scoped: a table is partitioned
by ``owner_code`` and only the owners present in the new rows are rewritten (dynamic partition
overwrite), so other owners' files are never touched. Because a Spark job may not overwrite a
folder it also reads, the merged rows are first written to a staging folder made for this run
beside the target, then copied over the target partitions, and the staging folder is removed.
Every write goes through Spark's commit protocol, so lost executors only retry tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def work_dir(spark: SparkSession) -> str:
    """A new folder for this run under the shared checkpoint folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return f"{root.rstrip('/')}/resettle-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same call."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def _staging(path: str) -> str:
    return f"{path.rstrip('/')}.__staging-{uuid.uuid4().hex}"


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


@contextmanager
def staged(rows: DataFrame, path: str, *partitions: str) -> Iterator[DataFrame]:
    """The rows as a table written beside ``path``, removed after use.

    If what uses it fails, the staged rows stay: they may then be the only whole copy.
    """
    spark, staging = rows.sparkSession, _staging(path)
    rows.write.partitionBy(*partitions).parquet(staging)
    yield spark.read.schema(rows.schema).parquet(staging).select(*rows.columns)
    _remove_own(spark, staging)


def rewrite_partitions(spark: SparkSession, rows: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace the partitions of the table at ``path`` that ``rows`` has; all other files stay as they are.

    ``rows`` may be computed from the table itself.
    """
    with staged(rows, path, *partitions) as copy:
        copy.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def replace_by_key(
    spark: SparkSession, path: str, new_rows: DataFrame, keys: list[str], partition_col: str = "owner_code"
) -> DataFrame:
    """Store ``new_rows`` so that each key's earlier row, whatever else it holds, is replaced.

    Rows of keys not in ``new_rows`` stay, and partitions (owners) not in ``new_rows`` are not
    rewritten. Running the same replacement twice leaves the table as after the first.
    Returns the stored table read back.
    """
    columns = new_rows.columns
    old = read_stored(spark, path, new_rows.schema)
    if old is None:
        merged = new_rows
    else:
        owners = new_rows.select(partition_col).distinct()
        kept = (
            old.select(*columns)
            .join(owners, partition_col, "left_semi")
            .join(new_rows.select(*keys), keys, "left_anti")
        )
        merged = kept.unionByName(new_rows)
    rewrite_partitions(spark, merged, path, [partition_col])
    return spark.read.schema(new_rows.schema).parquet(path).select(*columns)


def merge_latest(stored: DataFrame, load: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` present in either input: the load's row if it has one, else the stored row.

    Copies repeated within one input are identical and count once. The two inputs meet in a
    single aggregation on the key (one shuffle, with partial aggregation map-side), which picks
    the row of the later input; a merge of the same load again gives the same table.
    """
    cols = stored.columns
    both = stored.select(*cols, F.lit(0).alias("_src")).unionByName(load.select(*cols, F.lit(1).alias("_src")))
    picked = both.groupBy(key).agg(F.max_by(F.struct(*[c for c in cols if c != key]), "_src").alias("_row"))
    return picked.select(key, "_row.*").select(*cols)


def replace_table(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Replace the stored table at ``path`` with ``rows``, which may be computed from that table."""
    with staged(rows, path) as copy:
        copy.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def append_with_ids(
    spark: SparkSession, path: str, batch: DataFrame, id_col: str, order_by: list[str], columns: list[str],
    stored_columns: list[str] | None = None,
) -> DataFrame:
    """Append ``batch`` to the stored table with new ids; return the batch rows with their ids.

    New ids are distinct, greater than every stored id, and increase in ``order_by`` order
    (equal order keys, such as repeated rows, each get their own id). The batch is
    range-partitioned on the order and checkpointed so that partition membership is fixed;
    per-partition counts (one number per partition) give each partition its id offset, and
    row numbers within a partition finish the job, so no single task sees the whole batch.
    ``columns`` are returned; ``stored_columns`` (default: the same) are appended to the table.
    """
    stored = read_stored(spark, path)
    start = 0
    if stored is not None:
        start = stored.agg(F.max(id_col)).first()[0] or 0
    parts = max(1, spark.sparkContext.defaultParallelism)
    ranged = batch.repartitionByRange(parts, *order_by).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_part").count().orderBy("_part").collect()
    offsets, running = [], 0
    for r in counts:
        offsets.append((r["_part"], running))
        running += r["count"]
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    within = Window.partitionBy("_part").orderBy(*order_by)
    with_ids = (
        ranged.join(F.broadcast(offset_df), "_part")
        .withColumn(id_col, F.lit(start) + F.col("_offset") + F.row_number().over(within))
        .select(*columns)
    )
    with_ids = with_ids.checkpoint()
    with_ids.select(*(stored_columns or columns)).write.mode("append").parquet(path)
    return with_ids
