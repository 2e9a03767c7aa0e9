"""Diagnostic reports: rows that silently fall out of the settlement, and why.

They read every owner and month unless a parameter says otherwise. Facts are aggregated to
their distinct keys map-side before any shuffle, so the reports cost one pass over each table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resettle.functions.text import pipe_tag
from resettle.operators.dims import CONTRACT_KEY, broadcast_if, distinct_small
from resettle.operators.matching import CONTAINS, EQUALS, contract_side, match_condition
from resettle.functions.text import norm
from resettle.plans.extracts import HEADER_TAG_PARTS, PNP_TAG_PARTS
from resettle.sources.tables import Tables


def unresolved_statement_tags(tables: Tables, owner: str = "NRT") -> DataFrame:
    """Regulator statement tags that find no usable group for ``owner``, with their row counts and months.

    A tag resolves when some tag row of that owner and kind equals it and points to a group that
    exists in the group table. Null tags (a null part) never resolve and form one row per kind.
    """
    facts = tables["efact_headers"].select(
        F.lit("efact").alias("tag_kind"), pipe_tag(*HEADER_TAG_PARTS).alias("tag"), "month"
    ).unionByName(
        tables["efact_pnp"].select(
            F.lit("pnp").alias("tag_kind"), pipe_tag(*PNP_TAG_PARTS).alias("tag"), F.col("efact_date").alias("month")
        )
    )
    resolved = (
        tables["group_tags"].where(F.col("owner_code") == F.lit(owner))
        .join(tables["dist_groups"].select("group_id"), "group_id", "left_semi")
        .select("tag_kind", "tag")
    )
    small = tables.small("group_tags") and tables.small("dist_groups")
    resolved = distinct_small(resolved, small)
    unresolved = facts.join(broadcast_if(resolved, small), ["tag_kind", "tag"], "left_anti")
    return unresolved.groupBy("tag_kind", "tag").agg(
        F.count(F.lit(1)).alias("rows"), F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )


def contract_fact_matches(tables: Tables) -> DataFrame:
    """Which contracts each distinct generator and block text of each source counts for.

    Regulator sources (headers, second format, dictionary of the third) match any owner's
    contracts by containment and the regulator alias; invoices match their own owner's
    contracts by block equality and the invoice alias. Texts are grouped (with their row counts)
    before matching, so the theta join only sees distinct texts.
    """
    sources = [
        ("headers", tables["efact_headers"], "gx", "contract"),
        ("pnp", tables["efact_pnp"], "gx", "contract_code"),
        ("coded", tables["efact_dictionary"], "generator", "contract_code"),
    ]
    small = tables.small("supply_contracts")
    contracts = distinct_small(tables["supply_contracts"], small)
    parts = []
    for source, df, name, block in sources:
        texts = df.groupBy(F.col(name).alias("name_text"), F.col(block).alias("block_text")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        ct = broadcast_if(contract_side(contracts, "gen_regulator_alias", []), small)
        cond = match_condition(norm(F.col("name_text")), norm(F.col("block_text")), CONTAINS)
        parts.append(texts.join(ct, cond, "inner").select(F.lit(source).alias("source"), "name_text", "block_text", *CONTRACT_KEY, "rows"))
    inv = tables["invoices"].groupBy(
        F.col("owner_code").alias("_text_owner"), F.col("company").alias("name_text"), F.col("block").alias("block_text")
    ).agg(F.count(F.lit(1)).alias("rows"))
    ct = broadcast_if(contract_side(contracts, "gen_invoice_alias", []), small)
    cond = match_condition(norm(F.col("name_text")), norm(F.col("block_text")), EQUALS) & (
        F.col("_text_owner") == F.col("owner_code")
    )
    parts.append(inv.join(ct, cond, "inner").select(F.lit("invoices").alias("source"), "name_text", "block_text", *CONTRACT_KEY, "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    per_text = Window.partitionBy("source", "name_text", "block_text")
    return out.withColumn("contracts_matched", F.count(F.lit(1)).over(per_text))


def missing_factor_months(tables: Tables) -> DataFrame:
    """Months with regulator statements but no adjustment factor (missing row or null factor)."""
    counts = (
        tables["efact_headers"].groupBy("month").agg(F.count(F.lit(1)).alias("header_rows"))
        .join(
            tables["efact_pnp"].groupBy(F.col("efact_date").alias("month")).agg(F.count(F.lit(1)).alias("pnp_rows")),
            "month", "full",
        )
        .join(
            tables["efact_coded"].groupBy(F.col("efact_date").alias("month")).agg(F.count(F.lit(1)).alias("coded_rows")),
            "month", "full",
        )
    )
    factors = broadcast_if(
        tables["month_factors"].select("month", "factor_energy", "factor_power", F.lit(True).alias("_has_row")),
        tables.small("month_factors"),
    )
    j = counts.join(factors, "month", "left")
    no_energy = F.col("_has_row").isNull() | F.col("factor_energy").isNull()
    no_power = F.col("_has_row").isNull() | F.col("factor_power").isNull()
    return j.where(no_energy | no_power).select(
        "month", no_energy.alias("no_energy_factor"), no_power.alias("no_power_factor"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("header_rows", "pnp_rows", "coded_rows")],
    )


CODED_KEY = ["efact_id", "efact_date", "distributor_id", "generator_id", "contract_code_id", "point_id"]


def coded_decode_gaps(tables: Tables) -> DataFrame:
    """Third-format keys the dictionary cannot decode, or whose rows carry unknown busbar ids."""
    busbars = broadcast_if(tables["busbars"].select("busbar_id", F.lit(True).alias("_known")), tables.small("busbars"))
    per_key = tables["efact_coded"].join(busbars, "busbar_id", "left").groupBy(*CODED_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_known").isNull()).alias("unknown_busbar_rows")
    )
    dict_keys = (
        tables["efact_dictionary"].select(*[c if c != "efact_date" else F.col("dict_date").alias("efact_date") for c in CODED_KEY])
        .distinct()
        .withColumn("_decodes", F.lit(True))
    )
    j = per_key.join(dict_keys, CODED_KEY, "left")
    undecoded = F.col("_decodes").isNull()
    return j.where(undecoded | (F.col("unknown_busbar_rows") > 0)).select(
        *CODED_KEY, undecoded.alias("undecoded"), "rows", F.col("unknown_busbar_rows").cast("bigint").alias("unknown_busbar_rows")
    )
