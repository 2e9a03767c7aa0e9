"""Jump consistent hashing: stable keys to shards without a ring table.

Appending a shard moves only the rows that the new shard takes over.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.functions import pandas_udf

#: Rows of one shard that are numbered together in a task.
ROWS_PER_BUCKET = 100_000
#: Repeated rows that one counted row unfolds to at a time.
COPIES_PER_CHUNK = 50_000
MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key, by the published jump consistent hash."""
    keys = keys.astype(np.uint64, copy=True)
    shard = np.zeros(len(keys), dtype=np.int64)
    active = np.arange(len(keys))
    jump = np.zeros(len(keys), dtype=np.int64)
    while len(active):
        shard[active] = jump[active]
        keys[active] = keys[active] * MULTIPLIER + np.uint64(1)
        step = float(1 << 31) / ((keys[active] >> np.uint64(33)).astype(np.float64) + 1.0)
        jump[active] = ((shard[active] + 1) * step).astype(np.int64)
        active = active[jump[active] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a long key in ``0 .. shards - 1``; a null key counts as the key 0."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @pandas_udf("int")
    def assign(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(dtype=np.int64).view(np.uint64), shards).astype(np.int32))

    return assign(F.coalesce(key.cast("long"), F.lit(0).cast("long")))


def number_in_shards(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each shard.

    Rows are numbered by their own values, so a task that runs again gives the same numbers. Equal
    rows are counted before the shuffle and unfolded afterwards; no task sorts a whole shard.
    """
    keys = rows.columns
    distinct = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    buckets = max(1, rows.count() // ROWS_PER_BUCKET)
    distinct = distinct.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    sizes = distinct.groupBy(shard, "_bucket").agg(F.sum("_copies").alias("_size"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(shard, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(shard, "_bucket").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    first = distinct.withColumn("_first", F.coalesce(F.sum("_copies").over(within), F.lit(0))).join(offsets, [shard, "_bucket"])
    first = first.withColumn("_first", F.col("_first") + F.col("_offset"))
    last = F.col("_first") + F.col("_copies") - 1
    chunks = first.withColumn("_from", F.explode(F.sequence("_first", last, F.lit(COPIES_PER_CHUNK).cast("long"))))
    upto = F.least(F.col("_from") + COPIES_PER_CHUNK - 1, last)
    return chunks.select(*keys, F.explode(F.sequence("_from", upto)).alias(slot))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every document, with its shard if one more shard were appended.

    ``size`` is the UTF-8 length of the text plus 8 bytes of record header. Null texts count as
    empty, null ids as 0; repeated rows each get a slot of their own; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = rows.withColumn("shard", shard_of(F.col("doc_id"), shards)).withColumn("grown_shard", shard_of(F.col("doc_id"), shards + 1))
    return number_in_shards(rows).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int, rows_per_file: int = 1_000_000) -> None:
    """Write whole documents as Parquet, one folder for each shard, in files of bounded row count."""
    placed = docs.withColumn("shard", shard_of(F.col("doc_id"), shards))
    placed.write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(path)
