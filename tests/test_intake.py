"""Delivered statements and workbooks with faults. All cells, faulty ones included, are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from resettle.sinks.store import work_dir
from resettle.sinks.xlsx import write_workbook
from resettle.sources.intake import DELIVERED, statement_intake
from resettle.sources.workbooks import FIELDS, load_statement_workbooks

M1 = dt.date(2021, 1, 1)


def delivered(line, key, month="20210101", contract="C1", point="P1", energy="1.5", price="2", power=None, power_price=None):
    return (line, key, month, contract, point, "Norte 220", energy, price, power, power_price)


def test_a_statement_is_stored_whole_or_not_at_all(spark):
    rows = [
        delivered(1, "10"), delivered(2, "10", energy=None), delivered(2, "10", energy=None),  # good, a line repeated
        delivered(3, "11"), delivered(4, "11", energy="n/d", power="x"),  # two bad numbers
        delivered(5, "12", month="20210231"), delivered(6, "12"),  # no such day; the valid months agree
        delivered(7, "13", point="P2"), delivered(8, "13"),  # two headers under one key
        delivered(9, None), delivered(10, " ", month=None), delivered(11, "abc"),
        delivered(12, "14", month="20210201"), delivered(13, "14", energy="NaN"),
        delivered(14, "15", month="2021-01-01", contract=None), delivered(15, "15", contract=None),
        delivered(16, "16", contract=None), delivered(17, "16"),
    ]
    schema = "line_id long, " + ", ".join(f"{c} string" for c in DELIVERED)
    folder = work_dir(spark)
    got = {r["line_id"]: (r["header_id"], r["month"], r["energy"], r["faults"], r["stored"]) for r in statement_intake(spark.createDataFrame(rows, schema), folder).collect()}
    assert got == {
        1: (10, M1, 1.5, [], True), 2: (10, M1, None, [], True),
        3: (11, M1, 1.5, [], False), 4: (11, M1, None, ["energy", "power"], False),
        5: (12, None, 1.5, ["month"], False), 6: (12, M1, 1.5, [], False),
        7: (13, M1, 1.5, ["header"], False), 8: (13, M1, 1.5, ["header"], False),
        9: (None, M1, 1.5, ["key"], False), 10: (None, None, 1.5, ["key", "month"], False), 11: (None, M1, 1.5, ["key"], False),
        12: (14, dt.date(2021, 2, 1), 1.5, ["header"], False), 13: (14, M1, None, ["energy", "header"], False),
        14: (15, M1, 1.5, [], True), 15: (15, M1, 1.5, [], True),
        16: (16, M1, 1.5, ["header"], False), 17: (16, M1, 1.5, ["header"], False),
    }
    headers, lines, rejected = (spark.read.parquet(f"{folder}/{name}") for name in ("headers", "lines", "rejected"))
    assert sorted(tuple(r) for r in headers.select("header_id", "point", "month").collect()) == [(10, "P1", M1), (15, "P1", M1)]
    assert sorted((r["line_id"], r["header_id"], r["price_energy"]) for r in lines.collect()) == [(i, h, D(2)) for i, h in ((1, 10), (2, 10), (2, 10), (14, 15), (15, 15))]
    assert {(r["line_id"], r["key"], r["energy"]) for r in rejected.where("line_id IN (4, 10)").collect()} == {(4, "11", "n/d"), (10, " ", "1.5")}
    assert rejected.count() == len(rows) - 5


def test_workbooks_with_faulty_statements(spark):
    def row(statement, **cells):
        good = {c: "x" for c in FIELDS} | {
            "month": "2021-01-01", "year": 2021, "month_num": 1, "energy_kwh": 5, "power_kw": None, "created_at": "2021-02-01 10:00:00",
            "energy": 2, "power": 1, "price_energy": 3, "price_power": 4, "statement": statement,
        }
        return [(good | cells)[c] for c in FIELDS]

    folder = work_dir(spark)
    os.makedirs(f"{folder}/inbox")
    books = {
        "one": [row("a"), row("a", energy=7), row("b", energy="n/d"), row("b"), row(None)],
        "two": [row("a", month="2021-02-30"), row("c"), row("c", point="other"), row("d")],
    }
    for name, rows in books.items():
        with open(f"{folder}/inbox/{name}.xlsx", "wb") as file:
            file.write(write_workbook([("statements", [FIELDS, *rows])]))
    report = load_statement_workbooks(spark, f"{folder}/inbox", f"{folder}/headers", f"{folder}/lines", f"{folder}/rejected")
    got = {os.path.basename(r["file"]): (r["status"], r["headers"], r["lines"], r["rejected"]) for r in report.collect()}
    assert got == {"one.xlsx": ("loaded", 1, 2, 3), "two.xlsx": ("loaded", 1, 1, 3)}
    assert sorted(r["total_energy"] for r in spark.read.parquet(f"{folder}/lines").collect()) == [D(6), D(6), D(21)]
    rejected = {(os.path.basename(r["file"]), r["statement"], r["energy"], tuple(r["faults"])) for r in spark.read.parquet(f"{folder}/rejected").collect()}
    assert ("one.xlsx", "b", "n/d", ("energy",)) in rejected and ("one.xlsx", None, "2", ("statement",)) in rejected
    assert ("two.xlsx", "a", "2", ("month",)) in rejected and ("two.xlsx", "c", "2", ("header",)) in rejected
