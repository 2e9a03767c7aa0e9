"""Checks of delivered regulator statements whose cells are still text.

A statement is the rows that share a key. It is stored whole or not at all: one cell that can't be
read, or rows that disagree on what they have in common, keep all of it out. Every fault is named by its
column, and rejected rows keep their original texts, so that they can be mended and delivered again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resettle.sources.tables import PRICE, QTY

HEADER_FAULT = "header"


def filled(column: str) -> Column:
    """The cell's text without blanks around it; null for an empty cell."""
    return F.nullif(F.trim(F.col(column)), F.lit(""))


def read_cell(column: str, kind: T.DataType) -> Column:
    """The cell as a value, null if it is empty or none of that kind. Dates are ``yyyyMMdd`` or ``yyyy-MM-dd``."""
    text = filled(column)
    if isinstance(kind, T.StringType):
        return F.col(column)
    if isinstance(kind, T.DateType):
        plain = F.when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))
        return plain.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))
    return text.try_cast(kind)


def check_statements(
    rows: DataFrame, key: str, cells: dict[str, T.DataType], needed: list[str], header: list[str], within: tuple[str, ...] = ()
) -> DataFrame:
    """The rows with their cells as ``typed``, their ``faults`` in column order, and whether they are to be ``stored``.

    ``cells`` names the cells to read and their types, the ``key`` among them; ``needed`` are those that may not be
    empty, as the key, and ``header`` those in which all rows of a statement must agree. Keys count within equal
    values of the columns ``within``.
    """
    values = {c: read_cell(c, kind) for c, kind in cells.items()}
    own = []
    for c, value in values.items():
        unread = filled(c).isNotNull() & value.isNull()
        own.append(F.when(unread | filled(c).isNull() if c in (key, *needed) else unread, c))
    typed = F.struct(*[v.alias(c) for c, v in values.items()])
    known = F.when(filled(key).isNotNull(), values[key])
    checked = rows.withColumns({"typed": typed, "_own": F.array_compact(F.array(*own)), "_key": known})

    def differ(c: str) -> Column:
        # A missing text is a value of its own; a cell that can't be read is a fault already.
        value = F.col(f"typed.{c}")
        value = F.struct(value) if cells[c] == T.StringType() else value
        return F.coalesce(F.min(value) != F.max(value), F.lit(False))

    disagree = F.lit(False)
    for c in header:
        disagree |= differ(c)
    # Rows without a key belong to no statement, so they take no part in the join.
    keyed = checked.where("_key IS NOT NULL")
    statements = keyed.groupBy(*within, "_key").agg(disagree.alias("_disagree"), (F.max(F.size("_own")) > 0).alias("_faulty"))
    judged = keyed.join(statements, [*within, "_key"])
    lost = checked.where("_key IS NULL").withColumns({"_disagree": F.lit(False), "_faulty": F.lit(True)})
    faults = F.when(F.col("_disagree"), F.array_append("_own", F.lit(HEADER_FAULT))).otherwise(F.col("_own"))
    columns = [*rows.columns, "typed", faults.alias("faults"), (~F.col("_disagree") & ~F.col("_faulty")).alias("stored")]
    return judged.select(*columns).unionByName(lost.select(*columns))


DELIVERED = {
    "key": T.LongType(), "month": T.DateType(), "contract_code": T.StringType(), "point": T.StringType(), "busbar_name": T.StringType(),
    "energy": QTY, "price_energy": PRICE, "power": QTY, "price_power": PRICE,
}
STATEMENT = ["contract_code", "point", "month"]
LINE = ["busbar_name", "energy", "price_energy", "power", "price_power"]


def statement_intake(delivered: DataFrame, folder: str) -> DataFrame:
    """Load ``delivered`` lines (``line_id`` and the text cells ``DELIVERED``) under ``folder``; report every line.

    Accepted statements become the typed tables ``headers`` and ``lines``; ``rejected`` holds the other rows as
    delivered, with their faults.
    """
    spark = delivered.sparkSession
    checked = check_statements(delivered, "key", DELIVERED, ["month"], STATEMENT)
    checked.write.parquet(f"{folder}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{folder}/checked")
    accepted = checked.where("stored").select("line_id", "typed.*").withColumnRenamed("key", "header_id")
    accepted.select("header_id", *STATEMENT).distinct().write.parquet(f"{folder}/headers")
    accepted.select("line_id", "header_id", *LINE).write.parquet(f"{folder}/lines")
    checked.where("NOT stored").select("line_id", *DELIVERED, "faults").write.parquet(f"{folder}/rejected")
    return checked.select("line_id", F.col("typed.key").alias("header_id"), "typed.month", F.col("typed.energy").cast("double").alias("energy"), "faults", "stored")
