"""SQL statements of the expected results for the default parameters (owner NRT, window 2021-01-01 to 2021-06-01).

Each ``<query>.sql`` file beside this module states what a query returns as plain SQL over
the input tables registered as views under their own names (it is written for DuckDB). Files
that build on the shared inputs continue the ``WITH`` list of ``settlement_inputs.sql``. The
tests run both sides and compare them.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)
_SHARED = "settlement_inputs"
# Queries whose SQL stands alone instead of continuing the shared inputs.
_STANDALONE = {
    "unresolved_statement_tags", "contract_fact_matches", "missing_factor_months", "coded_decode_gaps",
    "invoice_reload_duplicates", "numeric_checks", "blank_text_checks", "owner_table_scan", "efact_line_totals",
    "required_columns_check", "resolve_accrual", "ledger_reconciliation", "invoice_gap_repair",
    "reissued_statement_overcount", "metered_price_revision",
}


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def shared_inputs() -> str:
    """The common ``WITH`` list, for a statement that continues it."""
    return _read(_SHARED)


def available() -> list[str]:
    return sorted(
        f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and f[:-4] != _SHARED
    )


def expected_sql(name: str) -> str:
    """Complete SQL text for query ``name``."""
    body = _read(name)
    if name in _STANDALONE:
        return body
    return _read(_SHARED) + "\n" + body
