"""Issued-invoice extracts: the billed side of the re-settlement, and document-level views.

Invoice lines are the largest input and the most skewed (one distributor holds about a tenth
of them). Every lookup here is a broadcast join against a size-checked dimension table, so the
hot distributor never concentrates in one task; the only shuffles are on ``line_num`` (uniform)
for de-duplication and on pair keys after map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.functions.money import exact_sum, num, zero_if_null
from resettle.functions.text import norm
from resettle.operators.dims import CONTRACT_KEY, PAIR, broadcast_if, distinct_small, owner_contracts
from resettle.operators.matching import EQUALS, assign_contracts, assign_groups_by_id
from resettle.params import Scope
from resettle.sources.tables import Tables

PAIR_OUT = [*CONTRACT_KEY, "group_id", "group_name"]
# Concept classes of the energy and power sales; other classes are not settled.
ENERGY_CLASS = "Energía"
POWER_CLASS = "Potencia"
# Article codes of the energy and power sales in the accounting extract.
ENERGY_ARTICLE = "VENTA PPA ENERGIA"
POWER_ARTICLE = "VENTA PPA POTENCIA"

ISSUED_COLUMNS = [
    *PAIR_OUT, "line_num", "period", "accrual_month", "contract_name", "concept", "concept_class",
    "memo", "loaded_at", "doc_type", "folio", "company", "buyer", "buyer_name", "busbar", "energy",
    "energy_amount", "power", "power_amount", "price",
]


def _owner_invoices(
    tables: Tables, scope: Scope, invoices: DataFrame | None = None, windowed: bool = True
) -> DataFrame:
    """The owner's invoice lines (of the window), with the invoice's own tender and block renamed."""
    inv = (tables["invoices"] if invoices is None else invoices).where(F.col("owner_code") == F.lit(scope.owner))
    if windowed:
        inv = inv.where(F.col("accrual_month").between(F.lit(scope.window_from), F.lit(scope.window_to)))
    return (
        inv.drop("owner_code")
        .withColumnRenamed("tender", "invoice_tender")
        .withColumnRenamed("block", "invoice_block")
    )


def _concept_classes(tables: Tables) -> DataFrame:
    c = distinct_small(tables["concepts"].select(norm("concept").alias("_concept_key"), "concept_class"), tables.small("concepts"))
    return broadcast_if(c, tables.small("concepts"))


def issued_billing(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """Issued energy and power invoice lines per pair, each line once.

    Lines need a folio, an accrual month in the window and an active group. The concept class
    (matched ignoring case and trailing blanks) must be energy or power; quantity and amount go
    to the energy or the power columns by that class, null on the other side. A line counts for
    every contract whose generator name or invoice alias its company contains and whose block
    equals its block.
    """
    # Lines loaded twice are identical copies, so one row per contract and line is a distinct
    # over the row: a hash aggregate (partial map-side) with no sort, unlike first() per column.
    return _issued_rows(tables, scope).select(*ISSUED_COLUMNS).distinct()


def issued_measures(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """The quantities and amounts of ``issued_billing`` alone, each line once.

    Sums need no names or memos, so the shuffle that removes copies moves the line number and four measures.
    """
    columns = [*PAIR, "line_num", "accrual_month", "concept_class", "energy", "energy_amount", "power", "power_amount"]
    return _issued_rows(tables, scope).select(*columns).distinct()


def _issued_rows(
    tables: Tables, scope: Scope, invoices: DataFrame | None = None, require_folio: bool = True, windowed: bool = True
) -> DataFrame:
    """Issued lines assigned to groups and contracts, split into energy and power, copies not removed.

    ``invoices`` replaces the stored table (a stream of invoice lines, for instance); every
    lookup here is a join against a static dimension table, so it works on streams too.
    """
    inv = _owner_invoices(tables, scope, invoices, windowed)
    if require_folio:
        inv = inv.where(F.col("folio").isNotNull())
    inv = (
        inv.withColumn("_concept_key", norm("concept"))
        .join(_concept_classes(tables), "_concept_key", "inner")
        .where(F.col("concept_class").isin(ENERGY_CLASS, POWER_CLASS))
    )
    inv = assign_groups_by_id(inv, tables["dist_groups"], tables.small("dist_groups"))
    ct = owner_contracts(tables["supply_contracts"], scope.owner, tables.small("supply_contracts"))
    inv = assign_contracts(inv, ct, "company", "invoice_block", "gen_invoice_alias", EQUALS, small=tables.small("supply_contracts"))
    is_energy = F.col("concept_class") == F.lit(ENERGY_CLASS)
    is_power = F.col("concept_class") == F.lit(POWER_CLASS)
    return inv.select(
        *PAIR_OUT, "line_num", "period", "accrual_month", "contract_name", "concept",
        "concept_class", "memo", "loaded_at", "doc_type", "folio", "company", "buyer",
        "buyer_name", "busbar",
        F.when(is_energy, num("quantity")).alias("energy"),
        F.when(is_energy, num("amount")).alias("energy_amount"),
        F.when(is_power, num("quantity")).alias("power"),
        F.when(is_power, num("amount")).alias("power_amount"),
        num("price").alias("price"),
    )


def actual_billing(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """Amount invoiced per pair, document and article code (energy and power sales only).

    Lines match contracts through the grid-operator alias. Every stored line is summed,
    lines loaded twice included, as the accounting extract does; a null folio is one document.
    The ledger account is unassigned (-1).
    """
    inv = _owner_invoices(tables, scope).where(F.col("article_code").isin(ENERGY_ARTICLE, POWER_ARTICLE))
    inv = assign_groups_by_id(inv, tables["dist_groups"], tables.small("dist_groups"))
    ct = owner_contracts(tables["supply_contracts"], scope.owner, tables.small("supply_contracts"))
    inv = assign_contracts(inv, ct, "company", "invoice_block", "gen_grid_alias", EQUALS, small=tables.small("supply_contracts"))
    keys = [*PAIR_OUT, "company", "accrual_month", "contract_name", "loaded_at", "doc_type", "article_code", "folio"]
    agg = inv.groupBy(*keys).agg(F.sum("amount").alias("_amount"))
    return agg.select(
        *PAIR_OUT, "company", "accrual_month", "contract_name", "loaded_at", "doc_type",
        F.lit(-1).cast("bigint").alias("ledger_account"), "article_code", "folio",
        num("_amount").alias("amount_clp"),
    )


def issued_document_totals(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """Invoiced energy and power amount per pair and issued document (folio)."""
    ib = issued_billing(tables, scope)
    agg = ib.groupBy(*PAIR, "folio").agg(
        F.min("accrual_month").alias("accrual_month"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum(zero_if_null("energy_amount")).alias("energy_amount"),
        exact_sum(zero_if_null("power_amount")).alias("power_amount"),
    )
    return agg.select(
        *PAIR, "folio", "accrual_month", "lines", "energy_amount", "power_amount",
        (F.col("energy_amount") + F.col("power_amount")).alias("amount"),
    )


def late_invoice_restatement(
    tables: Tables, scope: Scope = Scope(), cutoff: dt.datetime = dt.datetime(2021, 9, 1)
) -> DataFrame:
    """Pair-months whose billed amount changed through lines loaded at or after ``cutoff``."""
    ib = issued_billing(tables, scope)
    amount = zero_if_null("energy_amount") + zero_if_null("power_amount")
    early = F.col("loaded_at") < F.lit(cutoff)
    agg = ib.groupBy(*PAIR, F.col("accrual_month").alias("month")).agg(
        exact_sum(F.when(early, amount).otherwise(F.lit(0.0))).alias("billed_at_cutoff"),
        exact_sum(amount).alias("billed_now"),
        F.count_if(~early).alias("late_lines"),
    )
    return agg.where(F.col("late_lines") > 0).select(
        *PAIR, "month", "billed_at_cutoff", "billed_now",
        (F.col("billed_now") - F.col("billed_at_cutoff")).alias("change"), "late_lines",
    )


def invoice_reload_duplicates(tables: Tables) -> DataFrame:
    """Invoice lines stored more than once, whether the copies are identical, and their values."""
    inv = tables["invoices"]
    row = F.struct(*[F.col(c) for c in inv.columns])
    agg = inv.groupBy("line_num").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    # Values come from one stored copy (the smallest), so they belong to the same row.
    return agg.where(F.col("copies") > 1).select(
        "line_num", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        F.col("_lo.owner_code").alias("owner_code"), F.col("_lo.folio").alias("folio"),
        num(F.col("_lo.amount")).alias("amount"),
    )


def resolve_accrual(legacy_invoices: DataFrame, name_groups: DataFrame, memo_months: DataFrame) -> DataFrame:
    """Older invoice lines with the group found from the contract name and the accrual month from the memo.

    ``name_groups`` maps ``contract_name`` to ``group_id``; ``memo_months`` maps the memo text
    to ``accrual_month``. Both are left joins, so an unmapped line keeps a null group or month
    (and later drops as unassigned); a line whose name two groups claim counts for both. The memo map grows with the data, so its join is left to
    Spark's strategy (sort-merge on the memo, or broadcast when AQE measures it small).
    """
    groups = name_groups.select("contract_name", "group_id").distinct()
    months = memo_months.select("memo", "accrual_month").distinct()
    base = legacy_invoices.drop("group_id", "accrual_month")
    resolved = base.join(groups, "contract_name", "left").join(months, "memo", "left")
    return resolved.select(*base.columns, "group_id", "accrual_month")


def issued_billing_legacy(
    tables: Tables, legacy_invoices: DataFrame, name_groups: DataFrame, memo_months: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Issued billing of the older layout: group and month from mapping tables, lines without folio kept.

    As in the older layout's run, every accrual month is read (no window), and lines whose group is
    unmapped or unassigned drop. The rest is the current extract: concept class split,
    contract matching by company and block, one row per contract and line.
    """
    resolved = resolve_accrual(legacy_invoices, name_groups, memo_months)
    rows = _issued_rows(tables, scope, resolved, require_folio=False, windowed=False)
    return rows.select(*ISSUED_COLUMNS).distinct()


LEDGER_COLUMNS = [
    "owner_code", "company", "accrual_month", "group_id", "block", "client_name", "posting_date", "folio_prefix",
    "ledger_account", "article_code", "folio", "total_doc",
]


def actual_billing_legacy(tables: Tables, ledger: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Accounting totals per pair, document and real ledger account (older extract).

    ``ledger`` holds accounting lines (``LEDGER_COLUMNS``). Lines match contracts through the
    regulator alias and block equality, need an active group and the scope's owner, and are
    summed per document and account with no article filter and no window, as the older accounting extract is defined.
    """
    led = ledger.where(F.col("owner_code") == F.lit(scope.owner)).drop("owner_code").withColumnRenamed("block", "ledger_block")
    led = assign_groups_by_id(led, tables["dist_groups"], tables.small("dist_groups"))
    ct = owner_contracts(tables["supply_contracts"], scope.owner, tables.small("supply_contracts"))
    led = assign_contracts(led, ct, "company", "ledger_block", "gen_regulator_alias", EQUALS, small=tables.small("supply_contracts"))
    keys = [*PAIR_OUT, "company", "accrual_month", "client_name", "posting_date", "folio_prefix", "ledger_account", "article_code", "folio"]
    return led.groupBy(*keys).agg(num(F.sum("total_doc")).alias("amount_clp"))
