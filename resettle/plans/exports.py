"""Workbook export of the settlement: one workbook per pair and one per distributor group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.functions.dates import date_text
from resettle.operators.dims import PAIR, pair_grid
from resettle.params import Scope, Terms
from resettle.plans import settlement
from resettle.sinks.workbooks import build_workbooks, sheet_rows
from resettle.sources.tables import Tables

STATEMENT_COLUMNS = [
    "month", "billed_source", "billed_energy_kwh", "billed", "definitive_source", "definitive_energy_kwh",
    "definitive", "difference", "days", "rate", "interest", "total",
]


def settlement_workbooks(tables: Tables, scope: Scope = Scope(), terms: Terms = Terms(), extracts=None) -> DataFrame:
    """Workbooks of the run: per pair (readme, statement, interest, withdrawals) and per group.

    The group workbook holds the summary (months x contracts with a total row) and one
    statement sheet per contract, named by the contract's sheet name.
    """
    names = settlement.report_names(tables, scope.owner)
    grid = pair_grid(tables["supply_contracts"], tables["dist_groups"], scope.owner, tables.small("dist_groups"))
    statement = settlement.with_interest(tables, scope, terms, extracts).join(names, PAIR)
    readme = grid.join(names, PAIR).select(
        *PAIR, "group_name", date_text(F.lit(scope.window_from)).alias("window_from"), date_text(F.lit(scope.window_to)).alias("window_to"),
        "pair_file",
    )
    withdrawals = settlement.withdrawals_monthly(tables, scope, extracts).join(names, PAIR)
    summary = settlement.group_summary(tables, scope, terms, extracts)
    summary = summary.join(names.select("group_id", "group_file").distinct(), "group_id").withColumn(
        "_o", F.coalesce(F.col("month").cast("string"), F.lit("9999"))
    )
    parts = [
        sheet_rows(readme, "pair_file", "pair", F.lit("README"), 0, []),
        sheet_rows(statement.select(*STATEMENT_COLUMNS, "pair_file"), "pair_file", "pair", F.lit("Statement"), 1, ["month"]),
        sheet_rows(
            statement.select("month", "difference", "due_date", "pay_date", "days", "rate", "interest", "total", "pair_file"),
            "pair_file", "pair", F.lit("Interest"), 2, ["month"],
        ),
        sheet_rows(
            withdrawals.select("month", *[c for c in withdrawals.columns if c.startswith("energy_")], "pair_file"),
            "pair_file", "pair", F.lit("Withdrawals"), 3, ["month"],
        ),
        sheet_rows(summary, "group_file", "group", F.lit("Summary"), 0, ["_o"], exclude=("_o",)),
        sheet_rows(
            statement.select(*STATEMENT_COLUMNS, "sheet_name", "group_file"), "group_file", "group",
            F.col("sheet_name"), 1, ["month"], exclude=("sheet_name",),
        ),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return build_workbooks(union)
