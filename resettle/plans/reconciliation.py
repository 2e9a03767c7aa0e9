"""Invoices against the accounting ledger, and repair of invoice lines that reach no pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.functions.text import norm
from resettle.operators.dims import broadcast_if
from resettle.sources.tables import SCHEMAS, Tables

DOCUMENT = ["owner_code", "folio"]


def ledger_reconciliation(invoices: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every issued document beside its ledger entries, with what was invoiced and what was posted.

    An invoice line loaded twice counts once. Ledger entries count each, since a document posted twice is
    a fault to find. Entries are whole pesos, so a document is ``balanced`` within 1 peso for each of its
    entries; otherwise it is ``different``, ``not_posted``, or an entry has ``no_invoice``. Rows without a
    document number take no part. Each side is summed by document before the two meet.
    """
    lines = invoices.where("folio IS NOT NULL").select(*DOCUMENT, "line_num", "amount").distinct()
    issued = lines.groupBy(*DOCUMENT).agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("invoiced"))
    entries = ledger.where("folio IS NOT NULL").groupBy(*DOCUMENT)
    posted = entries.agg(F.count(F.lit(1)).alias("entries"), F.sum("total_doc").alias("posted"))
    both = issued.join(posted, DOCUMENT, "full").na.fill(0, ["lines", "entries"])
    none = F.lit(0).cast("decimal(34,4)")
    both = both.withColumns({c: F.coalesce(c, none) for c in ("invoiced", "posted")})
    difference = F.col("posted") - F.col("invoiced")
    status = (
        F.when(F.col("entries") == 0, "not_posted").when(F.col("lines") == 0, "no_invoice")
        .when(F.abs(difference) <= F.col("entries"), "balanced").otherwise("different")
    )
    return both.select(
        *DOCUMENT, "lines", "entries", F.col("invoiced").cast("double").alias("invoiced"),
        F.col("posted").cast("double").alias("posted"), difference.cast("double").alias("difference"), status.alias("status"),
    )


def _single(mappings: DataFrame, kind: str, column: str, key: str) -> DataFrame:
    """The value that each text of a kind stands for, where its rows name exactly one."""
    rows = mappings.where((F.col("text_kind") == kind) & F.col(column).isNotNull())
    values = rows.groupBy(norm("text").alias(key)).agg(F.min(column).alias(f"mapped_{column}"), F.max(column).alias("_other"))
    return values.where(F.col(f"mapped_{column}") == F.col("_other")).drop("_other")


REPAIR_FLAGS = ["month_filled", "group_filled"]


def _gaps(tables: Tables) -> tuple[DataFrame, Column]:
    """All invoice lines with ``_known`` group ids marked, and the condition that a line has a gap."""
    groups = tables["dist_groups"].select("group_id", F.lit(True).alias("_known")).distinct()
    lines = tables["invoices"].join(broadcast_if(groups, tables.small("dist_groups")), "group_id", "left")
    return lines, F.col("accrual_month").isNull() | F.col("_known").isNull()


def fill_invoice_gaps(tables: Tables, mappings: DataFrame) -> DataFrame:
    """Lines without an accrual month or a usable group, with what their memo and contract name stand for.

    A group is usable when the group table has it. A text that stands for several values, or none, fills
    nothing, and the line keeps what was stored. ``month_filled`` and ``group_filled`` tell which values are new.
    """
    lines, gap = _gaps(tables)
    groups = tables["dist_groups"].select("group_id").distinct()
    names = mappings.join(broadcast_if(groups, tables.small("dist_groups")), "group_id", "left_semi")
    found = (
        lines.where(gap).withColumns({"_memo": norm("memo"), "_name": norm("contract_name")})
        .join(_single(mappings, "memo", "month", "_memo"), "_memo", "left")
        .join(_single(names, "contract_name", "group_id", "_name"), "_name", "left")
    )
    month_filled = F.col("accrual_month").isNull() & F.col("mapped_month").isNotNull()
    group_filled = F.col("_known").isNull() & F.col("mapped_group_id").isNotNull()
    values = {"accrual_month": F.coalesce("accrual_month", "mapped_month"), "group_id": F.when(group_filled, F.col("mapped_group_id")).otherwise(F.col("group_id"))}
    return found.select(
        *[values.get(c, F.col(c)).alias(c) for c in SCHEMAS["invoices"].names],
        month_filled.alias("month_filled"), group_filled.alias("group_filled"),
        (F.col("_known").isNotNull() | group_filled).alias("usable"),
    )


def repair_invoices(tables: Tables, mappings: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the whole invoice table with its gaps filled under ``folder``; return it and the lines that had gaps.

    Complete lines never leave their task: only lines with gaps are joined to the mappings.
    """
    spark = tables.spark
    filled = fill_invoice_gaps(tables, mappings)
    filled.write.parquet(f"{folder}/gaps")
    filled = spark.read.schema(filled.schema).parquet(f"{folder}/gaps")
    columns = SCHEMAS["invoices"].names
    lines, gap = _gaps(tables)
    lines.where(~gap).select(*columns).unionByName(filled.select(*columns)).write.parquet(f"{folder}/invoices")
    return spark.read.schema(SCHEMAS["invoices"]).parquet(f"{folder}/invoices"), filled


def invoice_gap_repair(filled: DataFrame) -> DataFrame:
    """One row for each line that had a gap: its month and group now, and whether it is complete."""
    group = F.when(F.col("usable"), F.col("group_id"))
    return filled.select(
        "line_num", "owner_code", "accrual_month", group.alias("group_id"), *REPAIR_FLAGS,
        (F.col("accrual_month").isNotNull() & F.col("usable")).alias("complete"), F.col("amount").cast("double").alias("amount"),
    ).distinct()
