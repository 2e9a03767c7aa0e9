"""Helpers for operators that run Python over Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

#: Texts handled together in a Python worker hold at most this many bytes, one long text apart.
SLICE_BYTES = 4_000_000


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text read as empty; other columns never reach the workers."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def small_slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in slices whose texts stay under ``limit`` bytes."""
    for batch in batches:
        lengths = pc.binary_length(batch.column("text")).fill_null(0)
        start = size = 0
        for row, length in enumerate(lengths.to_pylist()):
            if size + length > limit and row > start:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if batch.num_rows > start:
            yield batch.slice(start)
