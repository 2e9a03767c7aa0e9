"""Scope operators over the small dimension tables: owner contracts, active groups, pair grid.

The dimension tables (contracts, groups, tags, factors, busbars, concepts) keep their size when
the facts grow. They are still only broadcast after their row count is checked against a bound;
above it, the join is left to Spark's own strategy (sort-merge or AQE's runtime choice).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.params import EXCLUDED_GROUPS, Scope, window_check

PAIR = ["owner_code", "tender", "generator", "block", "group_id"]
CONTRACT_KEY = ["owner_code", "tender", "generator", "block"]
ALIASES = ["gen_regulator_alias", "gen_invoice_alias", "gen_grid_alias"]



def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Mark ``df`` for broadcast when its size bound was checked; otherwise leave the join to Spark."""
    return F.broadcast(df) if small else df


def distinct_small(df: DataFrame, small: bool) -> DataFrame:
    """Distinct rows of a dimension table; when its size was checked, in one partition with no shuffle."""
    return df.coalesce(1).distinct() if small else df.distinct()


def active_groups(groups: DataFrame, excluded=EXCLUDED_GROUPS) -> DataFrame:
    """Distributor groups that take part in re-settlement (all but the excluded ids)."""
    return groups.where(~F.col("group_id").isin(list(excluded))).select("group_id", "group_name")


def owner_contracts(contracts: DataFrame, owner: str | None, small: bool = True) -> DataFrame:
    """Distinct supply contracts of one owner (of every owner for None), chosen by the owner code only.

    ``small`` says the contract table's size was checked (the usual case: contracts are few).
    """
    mine = contracts if owner is None else contracts.where(F.col("owner_code") == F.lit(owner))
    return distinct_small(mine.select(*CONTRACT_KEY, *ALIASES), small)


def client_scope(contracts: DataFrame, owner: str, window_from: dt.date | str, window_to: dt.date | str) -> DataFrame:
    """The owner's contracts with the re-settlement window on every row.

    A window whose start is after its end raises ``ValueError`` (it is an error, not an empty scope).
    """
    start, end = window_check(window_from, window_to)
    return owner_contracts(contracts, owner).select(
        *CONTRACT_KEY, *ALIASES, F.lit(start).alias("window_from"), F.lit(end).alias("window_to")
    )


def pair_grid(
    contracts: DataFrame, groups: DataFrame, owner: str, groups_small: bool = True, contracts_small: bool = True
) -> DataFrame:
    """Every active distributor group with every contract of the owner: the units of output.

    Both sides are dimension tables of fixed size, so the product is bounded by
    contracts x groups and does not grow with the facts.
    """
    ct = owner_contracts(contracts, owner, contracts_small)
    gr = broadcast_if(active_groups(groups), groups_small)
    return ct.crossJoin(gr).select(*CONTRACT_KEY, "group_id", "group_name", *ALIASES)


def pair_months(
    contracts: DataFrame, groups: DataFrame, scope: Scope, groups_small: bool = True, contracts_small: bool = True
) -> DataFrame:
    """pair_grid x every month of the window (first days, both ends included)."""
    from resettle.functions.dates import month_sequence

    grid = pair_grid(contracts, groups, scope.owner, groups_small, contracts_small)
    return grid.select(
        *PAIR, "group_name", "gen_grid_alias",
        F.explode(month_sequence(scope.window_from, scope.window_to)).alias("month"),
    )
