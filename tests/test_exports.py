"""Exported workbooks hold the settled values, on small made-up tables."""

from __future__ import annotations

from resettle.params import Scope
from resettle.plans import settlement
from resettle.plans.exports import settlement_workbooks
from resettle.sinks.xlsx import read_sheet
from tests.small_tables import M1, M2, base_tables

SCOPE = Scope("NRT", M1, M2)


def test_workbook_cells_equal_the_statement(spark):
    # One contract has no grid alias: it goes by its generator and keeps its column and its sheet.
    tables = base_tables(spark, supply_contracts=[
        ("NRT", "LIC 1", "Gen Uno", "B1", "GEN_UNO", "Gen Uno SpA", "GUno"), ("NRT", "LIC 2", "Gen Dos", "B2", "", None, None),
    ])
    books = {r["file_name"]: bytes(r["content"]) for r in settlement_workbooks(tables, SCOPE).collect()}
    statement = settlement.contract_statement(tables, SCOPE).collect()
    for r in settlement.report_names(tables, "NRT").collect():
        months = sorted((s for s in statement if (s["block"], s["group_id"]) == (r["block"], r["group_id"])), key=lambda s: s["month"])
        assert r["sheet_name"] in ("GUno_B1", "Gen Dos_B2") and len(months) == 2
        for book, sheet in ((r["pair_file"], "Statement"), (r["group_file"], r["sheet_name"])):
            head, *rows = read_sheet(books[book], sheet)
            assert [dict(zip(head, row)) for row in rows] == [{c: str(s[c]) if c == "month" else s[c] for c in head} for s in months]
        readme = dict(zip(*read_sheet(books[r["pair_file"]], "README")))
        assert (readme["window_from"], readme["window_to"]) == ("01-01-2021", "01-02-2021")
    head, *rows = read_sheet(books["1-Grupo Uno.xlsx"], "Summary")
    assert {"GUno_B1", "Gen Dos_B2"} <= set(head) and len(rows) == 3
