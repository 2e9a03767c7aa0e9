"""Assigning facts to supply contracts and distributor groups.

Contract assignment is a theta join: a fact belongs to every contract whose generator name
(or that source's alias) its name text contains, and whose block its block text contains (or
equals, for invoices). A fact may count for several contracts, e.g. block ``S1`` is contained
in ``S1A``. With the contracts checked to be a small table, the join is a broadcast nested-loop
join that scans the facts once with no shuffle. Above the bound, the distinct name and block
texts of the facts are matched first and the facts join that map back on equality, so the
expensive condition never sees more than the distinct texts.

Group assignment looks a pipe-joined key up in the owner's tag table; a null part, a missing
tag or a group outside the active groups drops the row, and repeated tag rows add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.functions.text import norm, norm_alias
from resettle.operators.dims import CONTRACT_KEY, active_groups, broadcast_if, distinct_small

CONTAINS = "contains"
EQUALS = "equals"


def contract_side(contracts: DataFrame, alias_col: str, keep: list[str]) -> DataFrame:
    """Contracts with the normalised generator, alias (null when empty) and block used to match."""
    return contracts.select(
        *CONTRACT_KEY,
        *[c for c in keep if c not in CONTRACT_KEY],
        norm("generator").alias("_ct_gen"),
        norm_alias(alias_col).alias("_ct_alias"),
        norm("block").alias("_ct_block"),
    )


def match_condition(name: Column, block_text: Column, block_mode: str) -> Column:
    """Join condition between normalised fact texts and the normalised contract columns."""
    gen_ok = name.contains(F.col("_ct_gen")) | (
        F.col("_ct_alias").isNotNull() & name.contains(F.col("_ct_alias"))
    )
    if block_mode == CONTAINS:
        block_ok = block_text.contains(F.col("_ct_block"))
    elif block_mode == EQUALS:
        block_ok = block_text == F.col("_ct_block")
    else:
        raise ValueError(f"unknown block mode {block_mode!r}")
    return gen_ok & block_ok


def assign_contracts(
    facts: DataFrame,
    contracts: DataFrame,
    name_col: str,
    block_col: str,
    alias_col: str,
    block_mode: str = CONTAINS,
    keep: list[str] | None = None,
    small: bool = True,
    owner_col: str | None = None,
) -> DataFrame:
    """Facts joined to every contract they count for, with the contract key columns added.

    ``contracts`` holds the candidate contracts, of one owner unless ``owner_col`` names the facts' own owner. ``keep`` names
    extra contract columns to carry (for example ``gen_grid_alias``). The facts must not already
    have columns named like the contract key. ``small`` says the contracts' size was checked.
    """
    keep = keep or []
    clash = [c for c in CONTRACT_KEY + keep if c in facts.columns]
    if clash:
        raise ValueError(f"facts already have contract columns {clash}; rename them first")
    ct = contract_side(contracts, alias_col, keep)
    out_cols = facts.columns + CONTRACT_KEY + [c for c in keep if c not in CONTRACT_KEY]
    same_owner = F.lit(True) if owner_col is None else F.col(owner_col) == F.col("owner_code")
    if small or facts.isStreaming:
        # Normalise each fact's texts once, not once per contract inside the loop condition. A stream
        # meets the contracts directly whatever their number: its distinct texts would be a second stream.
        normed = facts.withColumn("_f_name", norm(F.col(name_col))).withColumn("_f_block", norm(F.col(block_col)))
        cond = match_condition(F.col("_f_name"), F.col("_f_block"), block_mode)
        return normed.join(broadcast_if(ct, small), cond & same_owner, "inner").select(*out_cols)
    # Many contracts: match the distinct texts first, then join the map back on equality.
    texts = {"_f_name": F.col(name_col), "_f_block": F.col(block_col)} | ({} if owner_col is None else {owner_col: F.col(owner_col)})
    cond = match_condition(norm(F.col("_f_name")), norm(F.col("_f_block")), block_mode)
    text_map = facts.select(*[c.alias(n) for n, c in texts.items()]).distinct().join(ct, cond & same_owner, "inner")
    text_map = text_map.drop("_ct_gen", "_ct_alias", "_ct_block")
    same = facts[name_col].eqNullSafe(text_map["_f_name"]) & facts[block_col].eqNullSafe(text_map["_f_block"])
    if owner_col is not None:
        same &= facts[owner_col] == text_map[owner_col]
    joined = facts.join(text_map, same, "inner")
    return joined.select(*[facts[c] for c in facts.columns], *[text_map[c] for c in out_cols[len(facts.columns):]])


def tag_groups(tags: DataFrame, groups: DataFrame, owner: str | None, kind: str, small: bool = True) -> DataFrame:
    """The owner's tags of one kind with their active group: (tag, group_id, group_name), distinct.

    For every owner (None), ``tag_owner`` names the owner of each tag.
    """
    t = tags.where(F.col("tag_kind") == F.lit(kind))
    mine = [] if owner is not None else [F.col("owner_code").alias("tag_owner")]
    if owner is not None:
        t = t.where(F.col("owner_code") == F.lit(owner))
    t = distinct_small(t.select("tag", "group_id", *mine), small)
    return t.join(active_groups(groups), "group_id", "inner").select("tag", "group_id", "group_name", *(["tag_owner"] if mine else []))


def assign_groups_by_tag(
    facts: DataFrame, tag: Column, tags: DataFrame, groups: DataFrame, owner: str | None, kind: str, small: bool = True
) -> DataFrame:
    """Facts with group_id and group_name found through the pipe-joined ``tag``; unmatched rows drop."""
    tg = broadcast_if(tag_groups(tags, groups, owner, kind, small).withColumnRenamed("tag", "_tag"), small)
    return facts.withColumn("_tag", tag).join(tg, "_tag", "inner").drop("_tag")


def assign_groups_by_id(facts: DataFrame, groups: DataFrame, small: bool = True) -> DataFrame:
    """Facts that carry their own group_id, kept when the group is active, with its name."""
    return facts.join(broadcast_if(active_groups(groups), small), "group_id", "inner")
