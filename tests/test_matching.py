"""Contract and group assignment on hand-made rows (names and codes made up for the tests)."""

from __future__ import annotations

import datetime as dt

from resettle.params import Scope
from resettle.plans.billing import issued_billing
from resettle.plans.extracts import efact_low_voltage, efact_v1_extract
from tests.small_tables import M1, M2, base_tables

SCOPE = Scope("NRT", dt.date(2021, 1, 1), dt.date(2021, 3, 1))


def _keys(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_block_prefix_counts_for_both_contracts_in_statements(spark):
    t = base_tables(spark)
    rows = _keys(efact_v1_extract(t, SCOPE), "block", "line_id")
    # Block text "Bloque B1A" contains both B1 and B1A; repeated tag rows add nothing.
    assert rows == [("B1", 100), ("B1A", 100), ("B2", 101)]


def test_null_tag_part_and_excluded_group_drop(spark):
    t = base_tables(spark)
    headers = _keys(efact_low_voltage(t, SCOPE), "header_id")
    # Header 12 has a null distributor name; header 13's tag points to an excluded group.
    assert (12,) not in headers and (13,) not in headers


def test_case_and_trailing_blanks_match(spark):
    t = base_tables(spark)
    rows = efact_v1_extract(t, SCOPE).where("line_id = 101").collect()
    assert [r["generator"] for r in rows] == ["Gen Dos"]


def test_empty_alias_matches_nothing(spark):
    from tests.small_tables import TS, make
    from decimal import Decimal as D

    # Only the alias could match this header; the B2 contract's regulator alias is empty.
    extra = (20, M1, 2021, 1, "C1", "D2", "Dist Dos", "OTRA EMPRESA", "Sup", "C-B2", "P2", "LIC 2 Bloque B2",
             D("1.0000"), D("1.0000"), "S", TS)
    t = base_tables(spark)
    headers = t["efact_headers"].unionByName(make(spark, "efact_headers", [extra]))
    t = t.with_table("efact_headers", headers)
    assert 20 not in [r["header_id"] for r in efact_low_voltage(t, SCOPE).collect()]


def test_missing_factor_gives_null_adjusted_values(spark):
    t = base_tables(spark)
    row = efact_v1_extract(t, SCOPE).where("line_id = 101").first()
    # February has an energy factor but no power factor.
    assert row["total_energy_adj"] == 110.00000000000001 or abs(row["total_energy_adj"] - 110.0) < 1e-9
    assert row["total_power_adj"] is None and row["price_power_adj"] is None


def test_issued_lines_block_equality_copies_and_filters(spark):
    t = base_tables(spark)
    rows = _keys(issued_billing(t, SCOPE), "line_num", "block", "energy", "power")
    # line 1 loaded twice counts once, block "b1 " equals B1 only; line 2 (B1A) is power;
    # line 3 has no folio, line 4 is another class, line 5 has group -1.
    assert rows == [(1, "B1", 10.0, None), (2, "B1A", None, 1.0)]


def test_window_ends_are_kept(spark):
    t = base_tables(spark)
    narrow = Scope("NRT", M1, M2)
    months = {r["month"] for r in efact_v1_extract(t, narrow).collect()}
    assert months == {M1, M2}
