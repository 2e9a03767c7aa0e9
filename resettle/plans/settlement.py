"""Monthly settlement: measures, source choice, re-settlement, interest, totals and summaries.

Everything starts from the pair-month spine (contracts x active groups x window months), so a
pair without data still has every month, with zeros. The extracts are reduced to one row per
pair and month by partial (map-side) aggregation before they meet the spine; after that every
frame is bounded by the spine's size and the remaining joins are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.functions.dates import due_date, interest_days, interest_rate, months_between_inclusive
from resettle.functions.money import exact_sum, zero_if_null
from resettle.operators.dims import CONTRACT_KEY, PAIR, owner_contracts, pair_grid, pair_months
from resettle.params import Scope, Terms
from resettle.plans.billing import ENERGY_CLASS, POWER_CLASS, issued_measures
from resettle.plans.extracts import efact_low_voltage, efact_unified
from resettle.sources.tables import Tables

PAIR_MONTH = [*PAIR, "month"]


class Extracts:
    """The extracts a settlement reads, built from the tables on first use.

    A run that has already materialised an extract (for instance by writing the report
    sections) passes it in, so the settlement reads it instead of recomputing it.
    """

    def __init__(self, tables: Tables, scope: Scope, issued: DataFrame | None = None,
                 unified: DataFrame | None = None, low_voltage: DataFrame | None = None,
                 definitive_monthly: DataFrame | None = None, estimated: DataFrame | None = None):
        self.tables, self.scope = tables, scope
        # The billed estimate (regulator quantities at the price in force), used where no
        # invoice was issued; absent unless a price table is available.
        self.estimated = estimated
        self._issued, self._unified, self._low = issued, unified, low_voltage
        # Monthly definitive sums from another source (metering) in place of the regulator's.
        self.definitive_monthly = definitive_monthly

    @property
    def issued(self) -> DataFrame:
        """Measures of the issued lines; a passed-in extract may have further columns."""
        if self._issued is None:
            self._issued = issued_measures(self.tables, self.scope)
        return self._issued

    @property
    def unified(self) -> DataFrame:
        if self._unified is None:
            self._unified = efact_unified(self.tables, self.scope)
        return self._unified

    @property
    def low_voltage(self) -> DataFrame:
        if self._low is None:
            self._low = efact_low_voltage(self.tables, self.scope)
        return self._low


def _ex(tables: Tables, scope: Scope, extracts: Extracts | None) -> Extracts:
    return extracts if extracts is not None else Extracts(tables, scope)


ISSUED_SOURCE = "FACT_EMITIDA"
ESTIMATED_SOURCE = "FACT_EST_EFACT"
DEFINITIVE_SOURCE = "EFACT_CNE"
NO_DATA = "SIN_DATA"


def pair_month_spine(tables: Tables, scope: Scope) -> DataFrame:
    return pair_months(tables["supply_contracts"], tables["dist_groups"], scope, tables.small("dist_groups"), tables.small("supply_contracts"))


def issued_monthly(issued: DataFrame) -> DataFrame:
    """Billed quantities, amounts and rows per pair and month of issued lines."""
    return issued.groupBy(*PAIR, F.col("accrual_month").alias("month")).agg(
        exact_sum(zero_if_null("energy")).alias("billed_energy_kwh"),
        exact_sum(zero_if_null("energy_amount")).alias("billed_energy_amount"),
        exact_sum(zero_if_null("power")).alias("billed_power_kw"),
        exact_sum(zero_if_null("power_amount")).alias("billed_power_amount"),
        F.count(F.lit(1)).alias("issued_rows"),
    )


def _definitive_monthly(ex: Extracts) -> DataFrame:
    if ex.definitive_monthly is not None:
        return ex.definitive_monthly
    return ex.unified.groupBy(*PAIR_MONTH).agg(
        exact_sum(zero_if_null("energy")).alias("definitive_energy_kwh"),
        exact_sum(zero_if_null("total_energy_adj")).alias("definitive_energy_amount"),
        exact_sum(zero_if_null("power")).alias("definitive_power_kw"),
        exact_sum(zero_if_null("total_power_adj")).alias("definitive_power_amount"),
        F.count(F.lit(1)).alias("definitive_rows"),
    )


MEASURE_COLUMNS = [
    "billed_energy_kwh", "billed_energy_amount", "billed_power_kw", "billed_power_amount",
    "definitive_energy_kwh", "definitive_energy_amount", "definitive_power_kw", "definitive_power_amount",
]


def _estimated_monthly(ex: Extracts) -> DataFrame:
    return ex.estimated.groupBy(*PAIR_MONTH).agg(
        exact_sum(zero_if_null("total_energy_adj")).alias("estimated_energy_amount"),
        exact_sum(zero_if_null("total_power_adj")).alias("estimated_power_amount"),
        F.count(F.lit(1)).alias("estimated_rows"),
    )


def _measures_wide(tables: Tables, scope: Scope, extracts: Extracts | None = None) -> DataFrame:
    """Spine with every monthly measure and row count, zeros where a month has no rows."""
    ex = _ex(tables, scope, extracts)
    m = (
        pair_month_spine(tables, scope)
        .join(issued_monthly(ex.issued), PAIR_MONTH, "left")
        .join(_definitive_monthly(ex), PAIR_MONTH, "left")
    )
    estimate_cols = []
    if ex.estimated is not None:
        m = m.join(_estimated_monthly(ex), PAIR_MONTH, "left")
        estimate_cols = [
            zero_if_null("estimated_energy_amount").alias("estimated_energy_amount"),
            zero_if_null("estimated_power_amount").alias("estimated_power_amount"),
            F.coalesce("estimated_rows", F.lit(0)).cast("bigint").alias("estimated_rows"),
        ]
    return m.select(
        *PAIR_MONTH, "group_name", "gen_grid_alias",
        *[zero_if_null(c).alias(c) for c in MEASURE_COLUMNS],
        F.coalesce("issued_rows", F.lit(0)).cast("bigint").alias("issued_rows"),
        F.coalesce("definitive_rows", F.lit(0)).cast("bigint").alias("definitive_rows"),
        *estimate_cols,
    )


def monthly_measures(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """Billed and definitive energy, power and amounts per pair and month, zero without data."""
    return _measures_wide(tables, scope).select(*PAIR_MONTH, *MEASURE_COLUMNS, "issued_rows", "definitive_rows")


def coverage_map(tables: Tables, scope: Scope = Scope(), extracts: Extracts | None = None) -> DataFrame:
    """Per pair and month, 1 when issued invoices (or definitive data, or an estimate) exist, else 0.

    The estimate flag is present only when the extracts carry an estimate.
    """
    m = _measures_wide(tables, scope, extracts)
    flags = [
        (F.col("issued_rows") > 0).cast("int").alias("issued"),
        (F.col("definitive_rows") > 0).cast("int").alias("definitive"),
    ]
    if "estimated_rows" in m.columns:
        flags.append((F.col("estimated_rows") > 0).cast("int").alias("estimated"))
    return m.select(*PAIR_MONTH, *flags)


def _with_sources(m: DataFrame) -> DataFrame:
    """Billed side: issued invoices, else the estimate (when carried), else no data."""
    billed_src = F.when(F.col("issued_rows") > 0, F.lit(ISSUED_SOURCE))
    if "estimated_rows" in m.columns:
        billed_src = billed_src.when(F.col("estimated_rows") > 0, F.lit(ESTIMATED_SOURCE))
    billed_src = billed_src.otherwise(F.lit(NO_DATA))
    definitive_src = F.when(F.col("definitive_rows") > 0, F.lit(DEFINITIVE_SOURCE)).otherwise(F.lit(NO_DATA))
    return m.withColumn("billed_source", billed_src).withColumn("definitive_source", definitive_src)


def choose_source(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """Name of the source feeding each side: issued invoices, else no data; regulator data, else no data."""
    return _with_sources(_measures_wide(tables, scope)).select(*PAIR_MONTH, "billed_source", "definitive_source")


def _resettled(tables: Tables, scope: Scope, extracts: Extracts | None = None) -> DataFrame:
    m = _with_sources(_measures_wide(tables, scope, extracts))
    billed = F.when(
        F.col("billed_source") == F.lit(ISSUED_SOURCE),
        F.col("billed_energy_amount") + F.col("billed_power_amount"),
    )
    if "estimated_rows" in m.columns:
        billed = billed.when(
            F.col("billed_source") == F.lit(ESTIMATED_SOURCE),
            F.col("estimated_energy_amount") + F.col("estimated_power_amount"),
        )
    billed = billed.otherwise(F.lit(0.0))
    definitive = F.when(
        F.col("definitive_source") == F.lit(DEFINITIVE_SOURCE),
        F.col("definitive_energy_amount") + F.col("definitive_power_amount"),
    ).otherwise(F.lit(0.0))
    return m.withColumn("billed", billed).withColumn("definitive", definitive).withColumn(
        "difference", F.col("definitive") - F.col("billed")
    )


def resettlement_monthly(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """Definitive amount minus billed amount per pair and month; positive means the distributor owes."""
    return _resettled(tables, scope).select(
        *PAIR_MONTH, "billed_source", "billed", "definitive_source", "definitive", "difference"
    )


def with_interest(tables: Tables, scope: Scope, terms: Terms, extracts: Extracts | None = None) -> DataFrame:
    """The pair-month spine with measures, sources, re-settlement, interest and total."""
    r = _resettled(tables, scope, extracts)
    due = due_date(F.col("month"))
    pay = F.lit(terms.pay_date)
    rate = interest_rate(due, pay, terms.rates)
    return (
        r.withColumn("due_date", due)
        .withColumn("pay_date", pay)
        .withColumn("days", interest_days(due, pay).cast("int"))
        .withColumn("rate", rate)
        .withColumn("interest", F.col("difference") * F.col("rate"))
        .withColumn("total", F.col("difference") + F.col("interest"))
    )


def resettlement_interest(tables: Tables, scope: Scope = Scope(), terms: Terms = Terms()) -> DataFrame:
    """Simple interest on each monthly re-settlement from its due date to the payment date."""
    return with_interest(tables, scope, terms).select(
        *PAIR_MONTH, "difference", "due_date", "pay_date", "days", "rate", "interest", "total"
    )


def contract_statement(tables: Tables, scope: Scope = Scope(), terms: Terms = Terms()) -> DataFrame:
    """The monthly statement of each pair: both sides, their sources, difference, interest and total."""
    return with_interest(tables, scope, terms).select(
        *PAIR_MONTH, "billed_source", "billed_energy_kwh", "billed", "definitive_source",
        "definitive_energy_kwh", "definitive", "difference", "days", "rate", "interest", "total",
    )


TOTALS_COLUMNS = [
    "owner_code", "tender", "generator", "distributor", "block", "group_id", "resettlement_efact",
    "resettlement_grid", "difference", "window_from", "window_to", "created_at",
]


def resettlement_totals(
    tables: Tables, scope: Scope = Scope(), terms: Terms = Terms(), extracts: Extracts | None = None
) -> DataFrame:
    """One row per pair: the window's total re-settlement against regulator data.

    This run settles against regulator data alone: the grid operator's figure is 0. ``legacy_resettlement``
    settles against metering too.
    """
    per_pair = with_interest(tables, scope, terms, extracts).groupBy(*PAIR, "group_name").agg(
        exact_sum("total").alias("resettlement_efact")
    )
    return per_pair.select(
        *CONTRACT_KEY[:3], F.col("group_name").alias("distributor"), "block", "group_id",
        zero_if_null("resettlement_efact").alias("resettlement_efact"),
        F.lit(0.0).alias("resettlement_grid"),
        (zero_if_null("resettlement_efact") - F.lit(0.0)).alias("difference"),
        F.lit(scope.window_from).alias("window_from"),
        F.lit(scope.window_to).alias("window_to"),
        F.lit(terms.run_ts).cast("timestamp_ntz").alias("created_at"),
    ).select(*TOTALS_COLUMNS)


def contract_labels(tables: Tables, owner: str) -> DataFrame:
    """Sheet name of each of the owner's contracts: grid alias + '_' + block, plus '_' + tender on a clash.

    A contract without a grid alias goes by its generator.
    """
    ct = owner_contracts(tables["supply_contracts"], owner, tables.small("supply_contracts")).select(
        *CONTRACT_KEY, F.concat(F.coalesce("gen_grid_alias", "generator"), F.lit("_"), "block").alias("_base")
    )
    clashes = ct.groupBy("_base").agg(F.count(F.lit(1)).alias("_n"))
    return ct.join(clashes, "_base", "left").select(
        *CONTRACT_KEY,
        F.when(F.col("_n") > 1, F.concat("_base", F.lit("_"), "tender")).otherwise(F.col("_base")).alias("sheet_name"),
    )


def group_summary(
    tables: Tables, scope: Scope = Scope(), terms: Terms = Terms(), extracts: Extracts | None = None
) -> DataFrame:
    """Per group, a month-by-contract matrix of monthly totals with a total row (month null).

    The contract labels become column names, so they are read from the owner's contracts (a
    small dimension table) when the plan is built; the matrix itself is a conditional
    aggregation, one pass over the monthly totals with no pivot pre-scan.
    """
    labels_df = contract_labels(tables, scope.owner)
    rows = labels_df.orderBy(*CONTRACT_KEY).collect()
    labels = list(dict.fromkeys(r["sheet_name"] for r in rows if r["sheet_name"] is not None))
    totals = with_interest(tables, scope, terms, extracts).join(labels_df, CONTRACT_KEY, "inner")
    cells = [
        F.coalesce(exact_sum(F.when(F.col("sheet_name") == F.lit(lbl), F.col("total"))), F.lit(0.0)).alias(lbl)
        for lbl in labels
    ]
    monthly = totals.groupBy("group_id", "group_name", "month").agg(*cells)
    total_row = monthly.groupBy("group_id", "group_name").agg(
        *[exact_sum(lbl).alias(lbl) for lbl in labels]
    )
    return monthly.select(
        "group_id", "group_name", "month", F.lit(False).alias("is_total"), *labels
    ).unionByName(
        total_row.select(
            "group_id", "group_name", F.lit(None).cast("date").alias("month"),
            F.lit(True).alias("is_total"), *labels,
        )
    )


def withdrawals_monthly(tables: Tables, scope: Scope = Scope(), extracts: Extracts | None = None) -> DataFrame:
    """Energy withdrawn per pair and month as seen by each source; grid-operator metering is 0."""
    ex = _ex(tables, scope, extracts)
    issued = ex.issued.groupBy(*PAIR, F.col("accrual_month").alias("month")).agg(
        exact_sum(zero_if_null("energy")).alias("energy_issued_kwh")
    )
    hv = ex.unified.groupBy(*PAIR_MONTH).agg(
        exact_sum(zero_if_null("energy")).alias("energy_efact_hv_kwh")
    )
    lv = ex.low_voltage.groupBy(*PAIR_MONTH).agg(
        exact_sum(zero_if_null("energy_kwh")).alias("energy_efact_lv_kwh")
    )
    w = pair_month_spine(tables, scope).join(issued, PAIR_MONTH, "left").join(hv, PAIR_MONTH, "left").join(lv, PAIR_MONTH, "left")
    return w.select(
        *PAIR_MONTH,
        zero_if_null("energy_issued_kwh").alias("energy_issued_kwh"),
        zero_if_null("energy_efact_hv_kwh").alias("energy_efact_hv_kwh"),
        zero_if_null("energy_efact_lv_kwh").alias("energy_efact_lv_kwh"),
        F.lit(0.0).alias("energy_grid_hv_kwh"),
        F.lit(0.0).alias("energy_grid_lv_kwh"),
    )


WITHDRAWAL_ENERGY = [
    "energy_issued_kwh", "energy_efact_hv_kwh", "energy_efact_lv_kwh", "energy_grid_hv_kwh", "energy_grid_lv_kwh",
]
WITHDRAWAL_TOTALS_COLUMNS = [
    "owner_code", "tender", "generator", "distributor", "block", "group_id", *WITHDRAWAL_ENERGY,
    "window_from", "window_to", "created_at",
]


def withdrawal_totals(
    tables: Tables, scope: Scope = Scope(), terms: Terms = Terms(), extracts: Extracts | None = None
) -> DataFrame:
    """One row per pair with the window's withdrawn energy from the five sources."""
    grid = pair_grid(tables["supply_contracts"], tables["dist_groups"], scope.owner, tables.small("dist_groups"), tables.small("supply_contracts")).select(*PAIR, "group_name")
    sums = withdrawals_monthly(tables, scope, extracts).groupBy(*PAIR).agg(*[exact_sum(c).alias(c) for c in WITHDRAWAL_ENERGY])
    return grid.join(sums, PAIR, "left").select(
        "owner_code", "tender", "generator", F.col("group_name").alias("distributor"), "block", "group_id",
        *[zero_if_null(c).alias(c) for c in WITHDRAWAL_ENERGY],
        F.lit(scope.window_from).alias("window_from"),
        F.lit(scope.window_to).alias("window_to"),
        F.lit(terms.run_ts).cast("timestamp_ntz").alias("created_at"),
    )


def zero_month_alerts(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """Pairs with window months whose definitive amount is zero, and how many such months."""
    r = _resettled(tables, scope)
    n_months = months_between_inclusive(scope.window_from, scope.window_to)
    agg = r.groupBy(*PAIR).agg(F.count_if(F.col("definitive") == F.lit(0.0)).alias("zero_months"))
    return agg.where(F.col("zero_months") > 0).select(
        *PAIR, "zero_months", F.lit(n_months).cast("bigint").alias("window_months")
    )


SECTIONS = ("issued", "issued_energy", "issued_power", "definitive", "low_voltage")


def empty_pairs(tables: Tables, scope: Scope = Scope(), extracts: Extracts | None = None) -> DataFrame:
    """Per pair, the report sections with no rows in the window (pairs with every section filled are absent)."""
    ex = _ex(tables, scope, extracts)
    issued = ex.issued.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("issued"),
        F.count_if(F.col("concept_class") == F.lit(ENERGY_CLASS)).alias("issued_energy"),
        F.count_if(F.col("concept_class") == F.lit(POWER_CLASS)).alias("issued_power"),
    )
    definitive = ex.unified.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("definitive"))
    low = ex.low_voltage.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("low_voltage"))
    grid = pair_grid(tables["supply_contracts"], tables["dist_groups"], scope.owner, tables.small("dist_groups"), tables.small("supply_contracts")).select(*PAIR)
    counts = grid.join(issued, PAIR, "left").join(definitive, PAIR, "left").join(low, PAIR, "left")
    empty = F.array(*[F.when(F.coalesce(F.col(s), F.lit(0)) == 0, F.lit(s)) for s in SECTIONS])
    return counts.select(*PAIR, F.explode(F.array_compact(empty)).alias("section"))


def report_names(tables: Tables, owner: str = "NRT") -> DataFrame:
    """File names of each pair's report and its group's report, and the contract's sheet name."""
    grid = pair_grid(tables["supply_contracts"], tables["dist_groups"], owner, tables.small("dist_groups"), tables.small("supply_contracts"))
    gid = F.col("group_id").cast("string")
    return grid.join(contract_labels(tables, owner), CONTRACT_KEY, "left").select(
        *PAIR,
        F.concat(
            "tender", F.lit(" "), "generator", F.lit(" "), "block", F.lit(" "), gid, F.lit("-"),
            "group_name", F.lit(".xlsx"),
        ).alias("pair_file"),
        F.concat(gid, F.lit("-"), "group_name", F.lit(".xlsx")).alias("group_file"),
        "sheet_name",
    )
