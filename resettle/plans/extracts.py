"""Regulator statement extracts: the definitive side of the re-settlement.

The regulator publishes statements in three formats. Each extract scopes its rows to the
owner's window, assigns them to distributor groups and supply contracts, and prices them with
the month's adjustment factors, for every pair at once:

* format 1 -- statement headers with their busbar lines (``efact_v1_extract``);
* format 2 -- definitive rows in USD, converted to CLP (``efact_pnp_extract``);
* format 3 -- id-coded definitive rows decoded through a dictionary (``efact_coded_extract``).

``efact_unified`` puts the three in one layout and ``efact_low_voltage`` reads the quantities at
the withdrawal point. Window filters reach the Parquet scans; contract, group, factor and busbar
lookups are broadcast joins against size-checked dimension tables, so the only shuffles are the
header-to-line join, the dictionary decode and the de-duplication the layouts require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.functions.money import SUM_TYPE, adjust, num, unit_price, usd_mwh_to_clp_kwh, usd_to_clp, zero_if_null
from resettle.functions.text import norm, pipe_tag
from resettle.operators.dims import CONTRACT_KEY, PAIR, broadcast_if, owner_contracts
from resettle.operators.matching import CONTAINS, assign_contracts, assign_groups_by_id, assign_groups_by_tag
from resettle.params import EVERYTHING, Scope
from resettle.sources.tables import Tables

PAIR_OUT = [*CONTRACT_KEY, "group_id", "group_name"]
MEASURES = [
    "energy", "power", "price_energy", "price_energy_adj", "total_energy", "total_energy_adj",
    "price_power", "price_power_adj", "total_power", "total_power_adj",
]
HEADER_TAG_PARTS = ["dx", "dist_name", "gx", "supplier_name", "contract_code", "contract"]
PNP_TAG_PARTS = ["dx", "dist_name", "gx", "contract_code"]
DEFINITIVE = "itd"


def _in_window(col: str, scope: Scope):
    return F.col(col).between(F.lit(scope.window_from), F.lit(scope.window_to))


def _tags_small(tables: Tables) -> bool:
    return tables.small("group_tags") and tables.small("dist_groups")


def _factors(tables: Tables, date_col: str) -> DataFrame:
    f = tables["month_factors"].select(
        F.col("month").alias(date_col), "factor_energy", "factor_power"
    )
    return broadcast_if(f, tables.small("month_factors"))


def scoped_headers(tables: Tables, scope: Scope, headers: DataFrame | None = None) -> DataFrame:
    """Format-1 headers of the window with their group and every contract they count for.

    ``headers`` replaces the stored header table (a stream of headers, for instance).
    """
    h = (tables["efact_headers"] if headers is None else headers).where(_in_window("month", scope))
    h = assign_groups_by_tag(h, pipe_tag(*HEADER_TAG_PARTS), tables["group_tags"], tables["dist_groups"], scope.owner, "efact", _tags_small(tables))
    ct = owner_contracts(tables["supply_contracts"], scope.owner, tables.small("supply_contracts"))
    return assign_contracts(h, ct, "gx", "contract", "gen_regulator_alias", CONTAINS, small=tables.small("supply_contracts"))


V1_COLUMNS = [
    *PAIR_OUT, "header_id", "month", "gx", "contract_code", "point", "contract", "line_id",
    "busbar_name", *MEASURES,
]


def efact_v1_extract(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """Format-1 statements with their busbar lines, one row per contract, group and line.

    Headers without lines and lines without headers drop (inner join on ``header_id``).
    ``*_adj`` columns are the value times that month's energy or power factor; a missing
    factor or value gives null.
    """
    return v1_rows(tables, scope).select(*V1_COLUMNS)


# Fields in which two issues of one statement agree.
STATEMENT_KEY = ["month", "dx", "dist_name", "gx", "supplier_name", "contract_code", "point", "contract"]


def reissued_statement_overcount(tables: Tables, scope: Scope = EVERYTHING) -> DataFrame:
    """Definitive amount per pair and month with every format-1 statement counted once, and what re-issues add.

    Headers that agree in ``STATEMENT_KEY`` as stored are issues of one statement. The latest of those with
    rows for the pair is current, on equal times the one with the largest id. ``current_amount`` and
    ``overcount`` together are what the extract sums to; a null total counts 0.
    """
    rows = v1_rows(tables, scope, keep=("dist_name", "supplier_name", "created_at"))
    amount = (zero_if_null("total_energy_adj") + zero_if_null("total_power_adj")).cast(SUM_TYPE)
    issues = rows.groupBy(*PAIR, *STATEMENT_KEY, "created_at", "header_id").agg(F.sum(amount).alias("amount"))
    # A null name or code is a value like any other here: groupBy puts nulls together.
    statements = issues.groupBy(*PAIR, *STATEMENT_KEY).agg(
        F.max_by("amount", F.struct("created_at", "header_id")).alias("current"),
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("issues"),
    )
    return statements.groupBy(*PAIR, "month").agg(
        F.count(F.lit(1)).alias("statements"),
        F.sum(F.col("issues") - 1).alias("superseded"),
        F.sum("current").cast("double").alias("current_amount"),
        F.sum(F.col("amount") - F.col("current")).cast("double").alias("overcount"),
    )


def scoped_pnp(tables: Tables, scope: Scope) -> DataFrame:
    """Definitive format-2 rows of the window with their group and contracts (not de-duplicated)."""
    p = tables["efact_pnp"].where(_in_window("efact_date", scope)).where(norm("pnp_type") == F.lit(DEFINITIVE))
    p = assign_groups_by_tag(p, pipe_tag(*PNP_TAG_PARTS), tables["group_tags"], tables["dist_groups"], scope.owner, "pnp", _tags_small(tables))
    ct = owner_contracts(tables["supply_contracts"], scope.owner, tables.small("supply_contracts"))
    return assign_contracts(p, ct, "gx", "contract_code", "gen_regulator_alias", CONTAINS, small=tables.small("supply_contracts"))


def _pnp_rows(tables: Tables, scope: Scope) -> DataFrame:
    p = scoped_pnp(tables, scope).join(_factors(tables, "efact_date"), "efact_date", "left")
    fe, fp = F.col("factor_energy"), F.col("factor_power")
    price_energy = usd_mwh_to_clp_kwh(F.col("pe_usd_mwh"), F.col("usd_rate"))
    price_power = usd_to_clp(F.col("pp_usd_kw"), F.col("usd_rate"))
    return p.select(
        *PAIR_OUT, "efact_date", "dx", "gx", "contract_code", "point", "zonal_system",
        "national_busbar",
        num("energy").alias("energy_kwh"),
        num("power").alias("power_kw"),
        num("energy_pc").alias("energy"),
        num("power_pc").alias("power"),
        price_energy.alias("price_energy"),
        (price_energy * num(fe)).alias("price_energy_adj"),
        num("energy_rec_clp").alias("total_energy"),
        adjust(F.col("energy_rec_clp"), fe).alias("total_energy_adj"),
        price_power.alias("price_power"),
        (price_power * num(fp)).alias("price_power_adj"),
        num("power_rec_clp").alias("total_power"),
        adjust(F.col("power_rec_clp"), fp).alias("total_power_adj"),
    )


def efact_pnp_extract(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """Format-2 definitive rows converted to CLP, each distinct output row once.

    Energy price = USD/MWh x rate / 1000, power price = USD/kW x rate; totals are read, not
    recomputed. Rows delivered twice collapse into one.
    """
    return _pnp_rows(tables, scope).distinct()


def scoped_coded(tables: Tables, scope: Scope) -> DataFrame:
    """Definitive format-3 rows of the window decoded through the dictionary, with group and contracts.

    Contract matching runs on the dictionary side before the decode join, so only dictionary
    entries of the owner's contracts reach the shuffle. A key listed twice matches twice.
    """
    c = tables["efact_coded"].where(_in_window("efact_date", scope)).where(norm("pnp_version") == F.lit(DEFINITIVE))
    d = tables["efact_dictionary"].where(_in_window("dict_date", scope)).select(
        "efact_id", F.col("dict_date").alias("efact_date"), "distributor_id", "generator_id",
        "contract_code_id", "point_id", "distributor",
        F.col("generator").alias("gen_text"), "contract_code", "point",
        num("energy").alias("energy_kwh"), num("power").alias("power_kw"),
    )
    ct = owner_contracts(tables["supply_contracts"], scope.owner, tables.small("supply_contracts"))
    d = assign_contracts(d, ct, "gen_text", "contract_code", "gen_regulator_alias", CONTAINS, small=tables.small("supply_contracts"))
    keys = ["efact_id", "efact_date", "distributor_id", "generator_id", "contract_code_id", "point_id"]
    j = c.join(d, keys, "inner")
    return assign_groups_by_id(j, tables["dist_groups"], tables.small("dist_groups"))


def _coded_rows(tables: Tables, scope: Scope) -> DataFrame:
    busbars = broadcast_if(tables["busbars"].select("busbar_id", "busbar_name"), tables.small("busbars"))
    j = (
        scoped_coded(tables, scope)
        .join(busbars, "busbar_id", "left")
        .join(_factors(tables, "efact_date"), "efact_date", "left")
    )
    fe, fp = F.col("factor_energy"), F.col("factor_power")
    price_power = usd_to_clp(F.col("prec_usd"), F.col("usd_rate"))
    return j.select(
        *PAIR_OUT, "efact_id", "efact_date", "distributor", "gen_text", "contract_code", "point",
        "zonal_system_id", "busbar_id", "busbar_name", "energy_kwh", "power_kw",
        num("epc").alias("energy"),
        num("ppc").alias("power"),
        unit_price(F.col("erec_usd"), F.col("usd_rate"), F.col("epc")).alias("price_energy"),
        (usd_mwh_to_clp_kwh(F.col("erec_usd"), F.col("usd_rate")) * num(fe)).alias("price_energy_adj"),
        num("erec_clp").alias("total_energy"),
        adjust(F.col("erec_clp"), fe).alias("total_energy_adj"),
        price_power.alias("price_power"),
        (price_power * num(fp)).alias("price_power_adj"),
        num("prec_clp").alias("total_power"),
        adjust(F.col("prec_clp"), fp).alias("total_power_adj"),
    )


def efact_coded_extract(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """Format-3 definitive rows, decoded, priced and adjusted; each distinct output row once.

    Energy price = USD amount x rate / quantity when the quantity is positive, else 0. The
    adjusted energy price is the USD amount x rate / 1000 x factor, as the regulator format
    defines it. The group comes from the row itself.
    """
    return _coded_rows(tables, scope).distinct()


UNIFIED_COLUMNS = [
    *PAIR_OUT, "format", "header_id", "line_id", "month", "dx", "gx", "contract_code", "point",
    "busbar_name", *MEASURES,
]


def efact_unified(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """The three formats in one layout, each distinct row once.

    Format-1 rows are already unique per contract, group and line, so only formats 2 and 3 go
    through the de-duplicating shuffle, and they go through it once, after projection.
    """
    f1 = v1_rows(tables, scope).select(
        *PAIR_OUT, F.lit(1).alias("format"), "header_id", "line_id", "month", "dx", "gx",
        "contract_code", "point", "busbar_name", *MEASURES,
    )
    return f1.unionByName(later_formats(tables, scope))


def later_formats(tables: Tables, scope: Scope) -> DataFrame:
    """The second and third format in the common layout, each distinct row once."""
    f2 = _pnp_rows(tables, scope).select(
        *PAIR_OUT, F.lit(2).alias("format"), F.lit(None).cast("bigint").alias("header_id"),
        F.lit(None).cast("bigint").alias("line_id"), F.col("efact_date").alias("month"), "dx", "gx",
        "contract_code", "point", F.col("national_busbar").alias("busbar_name"), *MEASURES,
    )
    f3 = _coded_rows(tables, scope).select(
        *PAIR_OUT, F.lit(3).alias("format"), F.lit(-1).cast("bigint").alias("header_id"),
        F.col("busbar_id").alias("line_id"), F.col("efact_date").alias("month"),
        F.col("distributor").alias("dx"), F.col("gen_text").alias("gx"), "contract_code", "point",
        "busbar_name", *MEASURES,
    )
    return f2.unionByName(f3).distinct()


def v1_rows(tables: Tables, scope: Scope, headers: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Format-1 header-line rows with prices adjusted, plus the header's ``dx`` and its columns in ``keep``.

    The window-filtered header scan meets the lines first: with that shape Spark can prune the
    large line scan by a runtime bloom filter built from the headers of the window before the
    shuffle. Group and contract assignment then run map-side on the joined rows.
    """
    h = (tables["efact_headers"] if headers is None else headers).where(_in_window("month", scope)).select(
        "header_id", "month", *HEADER_TAG_PARTS, "point", *[c for c in keep if c not in HEADER_TAG_PARTS]
    )
    lines = tables["efact_lines"].select(
        "header_id", "line_id", "busbar_name", "energy", "power", "price_energy", "price_power",
        "total_energy", "total_power",
    )
    j = h.join(lines, "header_id", "inner")
    j = assign_groups_by_tag(j, pipe_tag(*HEADER_TAG_PARTS), tables["group_tags"], tables["dist_groups"], scope.owner, "efact", _tags_small(tables))
    ct = owner_contracts(tables["supply_contracts"], scope.owner, tables.small("supply_contracts"))
    j = assign_contracts(
        j, ct, "gx", "contract", "gen_regulator_alias", CONTAINS, small=tables.small("supply_contracts"),
        owner_col="tag_owner" if scope.owner is None else None,
    )
    j = j.join(_factors(tables, "month"), "month", "left")
    fe, fp = F.col("factor_energy"), F.col("factor_power")
    return j.select(
        *PAIR_OUT, "header_id", "month", "dx", "gx", "contract_code", "point", "contract", "line_id",
        "busbar_name",
        num("energy").alias("energy"),
        num("power").alias("power"),
        num("price_energy").alias("price_energy"),
        adjust(F.col("price_energy"), fe).alias("price_energy_adj"),
        num("total_energy").alias("total_energy"),
        adjust(F.col("total_energy"), fe).alias("total_energy_adj"),
        num("price_power").alias("price_power"),
        adjust(F.col("price_power"), fp).alias("price_power_adj"),
        num("total_power").alias("total_power"),
        adjust(F.col("total_power"), fp).alias("total_power_adj"),
        *keep,
    )


LOW_VOLTAGE_COLUMNS = [
    *PAIR_OUT, "header_id", "month", "code", "dx", "dist_name", "gx", "supplier_name",
    "contract_code", "point", "contract", "energy_kwh", "power_kw", "system",
]


def efact_low_voltage(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """Quantities at the withdrawal point from formats 1 and 2 (format 3 has none), distinct rows.

    Format-1 headers count with or without lines; re-issued headers keep their own id.
    """
    f1 = scoped_headers(tables, scope).select(
        *PAIR_OUT, "header_id", "month", "code", "dx", "dist_name", "gx", "supplier_name",
        "contract_code", "point", "contract", num("energy_kwh").alias("energy_kwh"),
        num("power_kw").alias("power_kw"), "system",
    )
    f2 = scoped_pnp(tables, scope).select(
        *PAIR_OUT, F.lit(None).cast("bigint").alias("header_id"), F.col("efact_date").alias("month"),
        F.col("point").alias("code"), "dx", "dist_name", "gx", F.col("gx").alias("supplier_name"),
        "contract_code", "point", F.lit(None).cast("string").alias("contract"),
        num("energy").alias("energy_kwh"), num("power").alias("power_kw"),
        F.col("zonal_system").alias("system"),
    )
    return f1.unionByName(f2).distinct()
