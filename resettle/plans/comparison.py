"""What every source says about a pair and month, side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.functions.money import SUM_TYPE, zero_if_null
from resettle.functions.text import norm
from resettle.operators.dims import CONTRACT_KEY, PAIR, broadcast_if, distinct_small, owner_contracts
from resettle.operators.matching import EQUALS, assign_contracts, assign_groups_by_id
from resettle.params import Scope
from resettle.plans.billing import issued_measures
from resettle.plans.extracts import v1_rows, efact_low_voltage, later_formats
from resettle.plans.metered import metered_price_revision, pair_readings, price_versions
from resettle.plans.settlement import PAIR_MONTH, pair_month_spine
from resettle.sources.tables import Tables

SOURCES = ["issued", "ledger", "estimated", "efact", "grid_in_force", "grid_revised", "efact_lv_kwh", "grid_lv_kwh"]


def _amount(*columns: str) -> Column:
    total = zero_if_null(columns[0])
    for c in columns[1:]:
        total += zero_if_null(c)
    return total


def ledger_amounts(tables: Tables, ledger: DataFrame, scope: Scope) -> DataFrame:
    """Accounting entries of the window by pair, matched by the regulator's name of the generator."""
    mine = ledger.where((F.col("owner_code") == F.lit(scope.owner)) & F.col("accrual_month").between(F.lit(scope.window_from), F.lit(scope.window_to)))
    mine = assign_groups_by_id(mine.drop("owner_code").withColumnRenamed("block", "entry_block"), tables["dist_groups"], tables.small("dist_groups"))
    small = tables.small("supply_contracts")
    contracts = owner_contracts(tables["supply_contracts"], scope.owner, small)
    return assign_contracts(mine, contracts, "company", "entry_block", "gen_regulator_alias", EQUALS, small=small)


def estimates(tables: Tables, by_busbar: DataFrame, prices: DataFrame, scope: Scope) -> DataFrame:
    """Regulator quantities by pair, month and busbar at the prices in force; each different price counts."""
    small = tables.small("supply_contracts")
    contracts = owner_contracts(tables["supply_contracts"], scope.owner, small)
    names = distinct_small(contracts.select(*CONTRACT_KEY, norm("gen_grid_alias").alias("_generator")), small)
    rows = by_busbar.join(broadcast_if(names, small), CONTRACT_KEY).withColumn("_block", norm("block"))
    priced = prices.where("price_set = 'in_force'").select(
        "month", norm("generator").alias("_generator"), norm("block").alias("_block"), norm("busbar").alias("_busbar"), "price_energy", "price_power"
    )
    rows = rows.join(priced, ["month", "_generator", "_block", "_busbar"])
    parts = [zero_if_null("energy") * zero_if_null("price_energy"), zero_if_null("power") * zero_if_null("price_power")]
    return rows.select(*PAIR_MONTH, (parts[0] + parts[1]).alias("estimated"))


def source_comparison_monthly(tables: Tables, metering: DataFrame, busbar_prices: DataFrame, ledger: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """One row per pair and window month with the figure of every source, 0 without data.

    ``issued`` is invoiced, ``ledger`` posted, ``estimated`` the first-format quantities at the price in force,
    ``efact`` the regulator's definitive amount, ``grid_in_force`` and ``grid_revised`` the metered quantities at
    both price sets; the last two columns hold low-voltage energy. Sources are tagged and summed in one
    aggregation instead of being joined one by one. Readings and statement lines, which two figures need each,
    are read once.
    """
    readings = pair_readings(tables, metering, scope).checkpoint()
    prices = price_versions(busbar_prices, scope)
    measures = ["energy", "power", "total_energy_adj", "total_power_adj"]
    lines = v1_rows(tables, scope).groupBy(*PAIR_MONTH, norm("busbar_name").alias("_busbar"))
    lines = lines.agg(*[F.sum(zero_if_null(c).cast(SUM_TYPE)).alias(c) for c in measures]).checkpoint()
    # Readings split over busbars repeat the meter's own reading.
    split = ("reading_id", "loss_factor", "busbar_hv", "allocated")
    meters = readings.where("measure = 'energy'").drop(*split).distinct()
    revision = metered_price_revision(readings, prices)
    accrual = F.col("accrual_month").alias("month")

    found = {
        "issued": issued_measures(tables, scope).select(*PAIR, accrual, _amount("energy_amount", "power_amount").alias("issued")),
        "ledger": ledger_amounts(tables, ledger, scope).select(*PAIR, accrual, F.col("total_doc").alias("ledger")),
        "estimated": estimates(tables, lines, prices, scope),
        "efact": lines.select(*PAIR_MONTH, "total_energy_adj", "total_power_adj").unionByName(
            later_formats(tables, scope).select(*PAIR_MONTH, *[zero_if_null(c).cast(SUM_TYPE).alias(c) for c in measures[2:]])
        ).select(*PAIR_MONTH, (F.col("total_energy_adj") + F.col("total_power_adj")).alias("efact")),
        "grid_in_force": revision.where("price_set = 'in_force'").select(*PAIR_MONTH, F.col("amount").alias("grid_in_force")),
        "grid_revised": revision.where("price_set = 'revised'").select(*PAIR_MONTH, F.col("amount").alias("grid_revised")),
        "efact_lv_kwh": efact_low_voltage(tables, scope).select(*PAIR_MONTH, F.col("energy_kwh").alias("efact_lv_kwh")),
        "grid_lv_kwh": meters.select(*PAIR_MONTH, (-F.col("reading") * F.col("share")).alias("grid_lv_kwh")),
    }
    tagged = None
    for name, rows in found.items():
        part = rows.select(*PAIR_MONTH, F.lit(name).alias("source"), F.coalesce(F.col(name).cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE)).alias("value"))
        tagged = part if tagged is None else tagged.union(part)
    sums = tagged.groupBy(*PAIR_MONTH).agg(*[F.sum(F.when(F.col("source") == name, F.col("value"))).alias(name) for name in SOURCES])
    return pair_month_spine(tables, scope).join(sums, PAIR_MONTH, "left").select(*PAIR_MONTH, *[zero_if_null(name).alias(name) for name in SOURCES])
