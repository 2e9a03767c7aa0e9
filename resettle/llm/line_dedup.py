"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Documents arrive in batches. Each batch becomes a run: the hashes of its lines in sorted order, with the
number of its documents that have them. Lines that the runs already know to be common are dropped from
a batch first, by a merge anti-join. Once a level holds ``FANOUT`` runs they are compacted into one on the next
level, so a later batch meets few runs however many came before it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from resettle.llm.batches import small_slices
from resettle.llm.tables import written

#: Documents that must share a line for it to be removed.
MIN_DOCUMENTS = 10
#: Characters that a line needs, blanks at its ends apart.
MIN_CHARACTERS = 1
#: Runs of one level that are compacted together.
FANOUT = 4
#: Batches that a table given at once is dealt into.
BATCHES = 4
BLANKS = b" \t\n\v\f\r"


class LineRuns:
    """Sorted runs of line hashes by level; each run is a written table ``(line, documents)``."""

    def __init__(self, min_documents: int = MIN_DOCUMENTS):
        self.min_documents = min_documents
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``(line, documents)``, in which a line may occur repeatedly."""
        for run in self.runs():
            common = run.where(F.col("documents") >= self.min_documents).select("line")
            lines = lines.join(common, "line", "left_anti")
        self._place(self._merged([lines]), 0)

    def _merged(self, parts: list[DataFrame]) -> DataFrame:
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.union(part)
        rows = rows.groupBy("line").agg(F.sum("documents").alias("documents"))
        return written(rows.sortWithinPartitions("line"))

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._place(self._merged(full), level + 1)

    def common(self) -> DataFrame:
        """Hashes of the lines that enough documents of all batches together have."""
        runs = self.runs()
        merged = runs[0] if len(runs) == 1 else self._merged(runs)
        return merged.where(F.col("documents") >= self.min_documents).select("line")


def line_hashes(text: bytes, min_characters: int) -> list[bytes | None]:
    """Hash of every line without regard to the case of A to Z and blanks at its ends; None for shorter ones."""
    keys = [line.strip(BLANKS) for line in text.lower().split(b"\n")]
    # A character takes up to four bytes, so only lines of few bytes need to be counted.
    return [
        xxhash.xxh3_128_digest(k) if len(k) >= 4 * min_characters or len(k.decode(errors="replace")) >= min_characters else None
        for k in keys
    ]


def common_lines(docs: DataFrame, min_documents: int, min_characters: int) -> DataFrame:
    """Hashes of the lines that at least ``min_documents`` rows have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(small_slices(batches), TaskContext.get().partitionId()):
            found: Counter[bytes] = Counter()
            for text in batch.column("text").to_pylist():
                found.update(set(line_hashes(text, min_characters)))
            del found[None]
            columns = [pa.array(found, pa.binary()), pa.array(found.values(), pa.int64()), pa.array([number % BATCHES] * len(found), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["line", "documents", "batch"])

    lines = written(docs.select("text").mapInArrow(count, "line binary, documents long, batch int"), "batch")
    runs = LineRuns(min_documents)
    for number in range(BATCHES):
        runs.add(lines.where(F.col("batch") == number).select("line", "documents"))
    return runs.common()


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """Every document without the lines that many documents share: ``doc_id, text, n_lines, n_dropped``.

    Lines are equal without regard to the case of A to Z and blanks at their ends. A line found in at least
    ``min_documents`` rows is removed wherever it occurs; the others stay as they are. ``n_lines`` counts
    the lines before. A null text is read as empty, which is one empty line. A line repeated in one document
    counts once, repeated rows count each, and an empty table gives no rows.
    """
    # A row's key only has to gather its own lines: rows that share one have none but common lines removed.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))

    def list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            lines = [set(line_hashes(text, min_characters)) - {None} for text in batch.column("text").to_pylist()]
            sizes = pa.array([len(x) for x in lines])
            owners = pa.array([r for r, n in zip(batch.column("row").to_pylist(), sizes.to_pylist()) for _ in range(n)], pa.int64())
            yield pa.RecordBatch.from_arrays([owners, pa.array([x for xs in lines for x in xs], pa.binary())], ["row", "line"])

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            texts, totals, dropped = [], [], []
            for text, common in zip(batch.column("text").to_pylist(), batch.column("common").to_pylist()):
                lines = text.split(b"\n")
                totals.append(len(lines))
                if common:
                    gone = set(common)
                    lines = [line for line, key in zip(lines, line_hashes(text, min_characters)) if key not in gone]
                texts.append(b"\n".join(lines))
                dropped.append(totals[-1] - len(lines))
            columns = [batch.column("doc_id"), pa.array(texts, pa.binary()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])

    common = common_lines(rows, min_documents, min_characters)
    found = rows.select("row", "text").mapInArrow(list_lines, "row long, line binary").join(common, "line", "left_semi")
    found = found.groupBy("row").agg(F.collect_set("line").alias("common"))
    kept = rows.join(found, "row", "left").select("doc_id", "text", "common")
    kept = kept.mapInArrow(rebuild, "doc_id long, text binary, n_lines long, n_dropped long")
    return kept.withColumn("text", F.col("text").cast("string"))
