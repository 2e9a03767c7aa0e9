"""Loading regulator statements from a folder of spreadsheet files, as a Spark job.

The folder is read with the binary-file source (``*.xlsx``, not recursive), so files are spread
over tasks; each task parses its files with ``resettle.sinks.xlsx``. A statement sheet holds one
row per busbar line with its statement's header fields and a ``statement`` key that groups the
lines of one statement within the file. A file that cannot be opened, lacks the sheet or lacks
a required column becomes one error row; the other files load.

Loading appends each statement as a header with a new id (greater than every stored id,
increasing in file and statement order) and its lines with new ids and totals derived from
quantity x price. A statement with a cell that can't be read, or with rows that disagree on its header,
is kept out whole; its rows and those without a statement key go to a table of rejected rows.
"""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resettle.sinks.store import append_with_ids
from resettle.sinks.xlsx import sheet_rows
from resettle.sources.intake import check_statements
from resettle.sources.tables import SCHEMAS

STATEMENT_SHEET = "statements"
#: Rows of a sheet that are held as Python values at once.
BATCH_ROWS = 5000
HEADER_FIELDS = [f.name for f in SCHEMAS["efact_headers"].fields if f.name != "header_id"]
LINE_FIELDS = ["busbar_name", "energy", "power", "price_energy", "price_power"]
FIELDS = ["statement", *HEADER_FIELDS, *LINE_FIELDS]
PARSED_SCHEMA = "file string, row_num long, error string, " + ", ".join(f"{c} string" for c in FIELDS)


def _text(v):
    if v is None:
        return None
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def _parsed(path: str, content: bytes, sheet: str) -> list[pa.RecordBatch]:
    """The statement rows of one file in batches, which take far less memory than its sheet."""
    rows = sheet_rows(content, sheet)
    first = next(rows, None)
    if first is None:
        raise ValueError("the sheet is empty")
    header = [str(h) if h is not None else "" for h in first]
    missing = [c for c in FIELDS if c not in header]
    if missing:
        raise ValueError(f"missing columns {missing}")
    idx = [header.index(c) for c in FIELDS]
    lines = ([path, n, None, *(_text(row[i]) if i < len(row) else None for i in idx)] for n, row in enumerate(rows, start=1))
    return [_batch(some) for some in iter(lambda: list(islice(lines, BATCH_ROWS)), [])]


def _batch(rows: list[list]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), *[pa.string()] * (len(FIELDS) + 1)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["file", "row_num", "error", *FIELDS])


def _parse_files(sheet: str):
    def parse(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                # A file counts as a whole: its rows go on only when all of them could be read.
                try:
                    parsed = _parsed(path.as_py(), content.as_py(), sheet)
                except Exception as exc:
                    parsed = [_batch([[path.as_py(), 0, f"{type(exc).__name__}: {exc}", *([None] * len(FIELDS))]])]
                yield from parsed

    return parse


def read_statement_workbooks(spark: SparkSession, folder: str, sheet: str = STATEMENT_SHEET) -> DataFrame:
    """One row per statement line found in the folder's workbooks, cells as text; bad files as error rows."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")
    return files.mapInArrow(_parse_files(sheet), PARSED_SCHEMA)


def load_statement_workbooks(spark: SparkSession, folder: str, headers_path: str, lines_path: str, rejected_path: str) -> DataFrame:
    """Load every workbook in ``folder``: append headers, lines and rejected rows; return one report row per file."""
    parsed = read_statement_workbooks(spark, folder).checkpoint()
    types = {"statement": T.StringType()} | {name: SCHEMAS["efact_headers"][name].dataType for name in HEADER_FIELDS} | {name: SCHEMAS["efact_lines"][name].dataType for name in LINE_FIELDS}
    rows = parsed.where(F.col("error").isNull()).drop("error")
    checked = check_statements(rows, "statement", types, ["month"], HEADER_FIELDS, ("file",)).checkpoint()
    rejected = checked.where("NOT stored").drop("typed", "stored")
    rejected.write.mode("append").parquet(rejected_path)
    good = checked.where("stored").select("file", "row_num", "typed.*")
    batch = good.select("file", "statement", *HEADER_FIELDS).dropDuplicates(["file", "statement"])
    header_cols = [f.name for f in SCHEMAS["efact_headers"].fields]
    headers = append_with_ids(
        spark, headers_path, batch, "header_id", ["file", "statement"], ["file", "statement", *header_cols], header_cols
    )
    line_batch = good.join(headers.select("file", "statement", "header_id"), ["file", "statement"]).select(
        "file", "row_num", "header_id", *LINE_FIELDS,
        (F.col("energy") * F.col("price_energy")).cast("decimal(24,4)").alias("total_energy"),
        (F.col("power") * F.col("price_power")).cast("decimal(24,4)").alias("total_power"),
    )
    line_cols = [f.name for f in SCHEMAS["efact_lines"].fields]
    lines = append_with_ids(spark, lines_path, line_batch, "line_id", ["file", "row_num"], ["file", *line_cols], line_cols)
    per_file = (
        parsed.groupBy("file")
        .agg(F.max("error").alias("error"), F.count_if(F.col("error").isNull()).alias("rows"))
        .join(headers.groupBy("file").agg(F.count(F.lit(1)).alias("headers")), "file", "left")
        .join(lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines")), "file", "left")
        .join(rejected.groupBy("file").agg(F.count(F.lit(1)).alias("rejected")), "file", "left")
    )
    return per_file.select(
        "file", F.when(F.col("error").isNull(), F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        F.coalesce("headers", F.lit(0)).cast("bigint").alias("headers"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"), "error",
    )
