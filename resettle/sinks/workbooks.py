"""Values-only workbooks as a Spark job: one per pair and one per distributor group.

Each sheet's rows are turned into text-or-number cells by Spark expressions and grouped by
workbook; one task per workbook assembles it with ``resettle.sinks.xlsx`` (``applyInPandas``),
and the result is a DataFrame of ``(file_name, content)`` rows that is written like any other
table. Only bounded sheets go into workbooks -- the readme, the monthly statement, interest and
withdrawals of a pair, and the month-by-contract summary of a group -- so a workbook never holds
more than months x contracts rows; unbounded detail (invoice and statement lines) is in the
per-pair report bundles instead.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resettle.sinks.xlsx import write_workbook

WORKBOOK_SCHEMA = "file_name string, kind string, content binary, sheets int, rows long"
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def sheet_rows(df: DataFrame, file_col: str, kind: str, sheet, sheet_order: int, order_by: list[str], exclude=()) -> DataFrame:
    """Rows of one sheet per workbook: ``(file_name, kind, sheet, sheet_order, header, cells, order)``.

    Every column of ``df`` but ``file_col`` and ``exclude`` becomes a cell; ``cells`` is a JSON
    array per row with numbers kept as numbers, so the workbook keeps numeric cells.
    """
    fields = [f for f in df.schema.fields if f.name != file_col and f.name not in exclude]
    header = json.dumps([f.name for f in fields], ensure_ascii=False)
    values = [
        F.col(f.name).cast("double") if isinstance(f.dataType, _NUMERIC) else F.col(f.name).cast("string")
        for f in fields
    ]
    cells = F.to_json(F.array(*[F.to_json(F.array(v)) for v in values]))
    return df.select(
        F.col(file_col).alias("file_name"), F.lit(kind).alias("kind"), sheet.alias("sheet"),
        F.lit(sheet_order).alias("sheet_order"), F.lit(header).alias("header"), cells.alias("cells"),
        F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in order_by]).alias("order"),
    )


def _assemble(pdf: pd.DataFrame) -> pd.DataFrame:
    sheets = []
    total = 0
    for (order, sheet), part in pdf.sort_values(["sheet_order", "sheet", "order"]).groupby(["sheet_order", "sheet"], sort=True):
        rows = [json.loads(part["header"].iloc[0])]
        for cells in part["cells"]:
            rows.append([json.loads(c)[0] for c in json.loads(cells)])
        total += len(rows) - 1
        sheets.append((sheet, rows))
    content = write_workbook(sheets)
    return pd.DataFrame(
        {"file_name": [pdf["file_name"].iloc[0]], "kind": [pdf["kind"].iloc[0]], "content": [content],
         "sheets": [len(sheets)], "rows": [total]}
    )


def build_workbooks(rows: DataFrame) -> DataFrame:
    """One workbook per ``file_name`` from the union of ``sheet_rows`` frames."""
    return rows.groupBy("file_name").applyInPandas(_assemble, WORKBOOK_SCHEMA)
