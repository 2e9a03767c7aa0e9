"""Connected components of a distributed edge list."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, functions as F


def saved(rows: DataFrame) -> DataFrame:
    """The rows as a checkpoint in the shared folder, so lost executors cost no recomputation."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(rows.sparkSession.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return rows.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges (a, b)`` with the smallest node of its component, as ``(node, component)``.

    Alternates two steps until nothing changes: larger neighbours move to a node's smallest
    neighbour, then smaller ones do. Each ends in a star around the component's smallest node, and
    edges never grow in number.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        around = edges.union(edges.select("b", "a")).toDF("node", "other")
        smallest = around.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
        large = around.join(smallest, "node").where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = saved(small.where("a <> b").distinct())
        was, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == was:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
