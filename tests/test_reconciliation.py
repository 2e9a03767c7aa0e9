"""Ledger reconciliation, repair of invoice gaps and re-issued statements, on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from resettle.plans import reconciliation
from resettle.plans.extracts import efact_v1_extract, reissued_statement_overcount
from resettle.sinks.store import work_dir
from resettle.sources.metering import STORED
from resettle.sources.tables import SCHEMAS
from tests.small_tables import M1, M2, TS, base_tables, make


def invoice(number, folio=1, amount="10.0000", month=M1, group=1, memo="memo", name="name", owner="NRT"):
    return (number, owner, M1, month, TS, folio, "Factura", name, "Energía Base", memo, "s", "D1", "B1", "Gen Uno", "b", "t", "x",
            "VENTA PPA ENERGIA", group, D("1.0000"), D("1.000000"), amount and D(amount))


def entry(number, folio, total, owner="NRT"):
    return (number, owner, "Gen Uno", M1, 1, "B1", "c", M1, "FE", 1, "VENTA PPA ENERGIA", folio, total and D(total))


def test_documents_against_the_ledger(spark):
    invoices = make(spark, "invoices", [
        invoice(1, 1), invoice(1, 1), invoice(2, 1, "5.5000"), invoice(3, 2), invoice(4, None), invoice(5, 3, "0.1000"),
        invoice(6, 5, "-2.0000"), invoice(7, 1, "8.0000", owner="SUR"),
    ])
    # Document 1 is within a peso for each of its two entries; 2 was posted twice; 4 has no invoice.
    ledger = spark.createDataFrame([
        entry(1, 1, "10.0000"), entry(2, 1, "7.0000"), entry(3, 2, "10.0000"), entry(4, 2, "10.0000"), entry(5, 4, None),
        entry(6, None, "99.0000"), entry(7, 5, None),
    ], STORED["ledger"])
    got = {(r["owner_code"], r["folio"]): tuple(r)[2:] for r in reconciliation.ledger_reconciliation(invoices, ledger).collect()}
    assert got == {
        ("NRT", 1): (2, 2, 15.5, 17.0, 1.5, "balanced"),
        ("NRT", 2): (1, 2, 10.0, 20.0, 10.0, "different"),
        ("NRT", 3): (1, 0, 0.1, 0.0, -0.1, "not_posted"),
        ("NRT", 4): (0, 1, 0.0, 0.0, 0.0, "no_invoice"),
        ("NRT", 5): (1, 1, -2.0, 0.0, 2.0, "different"),
        ("SUR", 1): (1, 0, 8.0, 0.0, -8.0, "not_posted"),
    }


def test_gaps_are_filled_from_texts_with_one_meaning(spark):
    mappings = spark.createDataFrame([
        ("memo", "Enero  ", None, M1), ("memo", "enero", None, M1), ("memo", "enero", None, None), ("memo", "both", None, M1), ("memo", "both", None, M2),
        ("contract_name", "Uno", 1, None), ("contract_name", "claimed", 1, None), ("contract_name", "claimed", 2, None),
        ("contract_name", "one left", 2, None), ("contract_name", "one left", 77, None), ("memo", "uno", 2, M2),
    ], STORED["text_mappings"])
    rows = [
        invoice(1), invoice(2, month=None, memo="ENERO "), invoice(3, month=None, memo="both"), invoice(4, month=None, memo=None),
        invoice(5, group=-1, name="UNO "), invoice(6, group=None, name="claimed"), invoice(7, group=77, name="one left", amount=None),
        invoice(8, group=-1, name=None, month=None, memo="uno"), invoice(2, month=None, memo="ENERO "), invoice(9, group=12),
    ]
    tables = base_tables(spark, invoices=rows)
    table, gaps = reconciliation.repair_invoices(tables, mappings, work_dir(spark))
    got = {r["line_num"]: tuple(r)[2:] for r in reconciliation.invoice_gap_repair(gaps).collect()}
    assert got == {
        2: (M1, 1, True, False, True, 10.0), 3: (None, 1, False, False, False, 10.0), 4: (None, 1, False, False, False, 10.0),
        5: (M1, 1, False, True, True, 10.0), 6: (M1, None, False, False, False, 10.0), 7: (M1, 2, False, True, True, None),
        8: (M2, None, True, False, False, 10.0),
    }
    # The stored table keeps every row, complete lines and unmapped values as they were.
    stored = sorted((tuple(r) for r in table.collect()), key=str)
    where = {c: SCHEMAS["invoices"].names.index(c) for c in ("line_num", "accrual_month", "group_id")}
    want = []
    for row in map(list, rows):
        fixed = got.get(row[where["line_num"]])
        if fixed:
            row[where["accrual_month"]] = fixed[0]
            row[where["group_id"]] = fixed[1] if fixed[1] is not None else row[where["group_id"]]
        want.append(tuple(row))
    assert stored == sorted(want, key=str)


def test_the_latest_issue_of_a_statement_counts(spark):
    def header(number, created, point="P1", contract="LIC 1 Bloque B1A"):
        return (number, M1, 2021, 1, "C1", "D1", "Dist Uno", "GEN UNO", "Sup", "C-B1A", point, contract, None, None, "S", created)

    def issue(number, head, energy, power):
        return (number, head, "Barra 220", None, None, None, None, energy and D(energy), power and D(power))

    later = TS + dt.timedelta(days=1)
    tables = base_tables(
        spark,
        # 1 and 2 tie on the time, 3 is older; 4 is another statement; 5 is newer, but has no lines.
        efact_headers=[header(1, later), header(2, later), header(3, TS), header(4, TS, "p1"), header(5, later + dt.timedelta(1))],
        efact_lines=[issue(1, 1, "100.0000", None), issue(2, 2, "200.0000", "10.0000"), issue(3, 3, None, None), issue(4, 4, "1.0000", "1.0000"), issue(5, 2, None, "1.0000")],
    )
    # Block B1 is part of B1A's name, so both contracts count the statements.
    rows = {r["block"]: tuple(r)[5:] for r in reissued_statement_overcount(tables).collect()}
    assert set(rows) == {"B1", "B1A"}
    month, statements, superseded, current, overcount = rows["B1"]
    assert (month, statements, superseded) == (M1, 2, 2)
    assert abs(current - (201 * 1.01 + 12 * 1.02)) < 1e-9 and abs(overcount - 101) < 1e-9
    extract = efact_v1_extract(tables).where("block = 'B1'").collect()
    assert abs(sum((r["total_energy_adj"] or 0) + (r["total_power_adj"] or 0) for r in extract) - current - overcount) < 1e-9
