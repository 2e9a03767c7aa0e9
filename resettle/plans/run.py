"""The end-to-end re-settlement run for one owner and window.

1. Validate the window, then load all twelve inputs with their declared schemas (a missing
   column stops the run before anything is written).
2. Write the extract sections of every pair's report bundle. Reading them back gives the
   settlement its extracts as written tables: each extract is computed once, and the lineage
   of everything downstream starts at those files.
3. Settle every pair monthly with interest, write the statement sections, the withdrawal
   section and one consolidated summary per distributor group.
4. Store both summary tables, replacing each pair's earlier row whatever its window, and
   leaving other pairs and owners untouched.

The number of Spark jobs is fixed; it does not grow with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.operators.dims import PAIR, pair_grid
from resettle.params import Scope, Terms, window_check
from resettle.plans import settlement
from resettle.plans.billing import ENERGY_CLASS, POWER_CLASS, issued_billing
from resettle.plans.extracts import efact_low_voltage, efact_unified
from resettle.sinks.reports import numbered_rows, write_manifest, write_section
from resettle.sinks.store import replace_by_key
from resettle.sources.tables import Tables

TOTALS_TABLE = "resettlement_totals"
WITHDRAWALS_TABLE = "withdrawal_totals"


@dataclass
class RunResult:
    totals: DataFrame
    withdrawals: DataFrame
    manifest: DataFrame | None
    reports_path: str | None


def _read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _placeholder(grid: DataFrame) -> DataFrame:
    """A section without any rows: the pair columns and a month."""
    return grid.select(*PAIR, F.lit(None).cast("date").alias("month")).where(F.lit(False))


SECTIONS = (
    "issued", "definitive", "definitive_low_voltage", "issued_energy", "issued_power", "readme", "statement",
    "interest", "withdrawals", "grid_energy", "grid_power", "grid_energy_low_voltage", "grid_estimate", "no_data",
)

# Sections from grid-operator metering and busbar prices.
METERED_SECTIONS = ("grid_energy", "grid_power", "grid_energy_low_voltage", "grid_estimate")

# Order of the rows of each section within a pair's bundle (ascending, nulls first).
SECTION_ORDER = {
    "issued": ["period", "contract_name", "busbar", "folio", "line_num"],
    "issued_energy": ["period", "contract_name", "busbar", "folio", "line_num"],
    "issued_power": ["period", "contract_name", "busbar", "folio", "line_num"],
    "definitive": ["month", "contract_code", "point", "busbar_name", "format", "line_id"],
    "definitive_low_voltage": ["month", "contract_code", "point", "header_id"],
    "grid_energy": ["month", "shift", "meter_key", "point", "busbar_hv"],
    "grid_power": ["month", "shift", "busbar_lv", "busbar_hv"],
    "grid_energy_low_voltage": ["month", "shift", "meter_key", "point"],
    "grid_estimate": ["month", "contract_code", "point", "busbar_name", "line_id"],
    "readme": [],
}


# Independent section writes submitted at once; each is a separate Spark job.
CONCURRENT_WRITES = 4


def _concurrently(calls: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent write jobs from a few driver threads, so their tasks and commits overlap."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = {name: pool.submit(call) for name, call in calls.items()}
        return {name: f.result() for name, f in futures.items()}


def write_reports(
    spark: SparkSession, tables: Tables, scope: Scope, terms: Terms, path: str, metering: dict[str, DataFrame] | None = None
) -> tuple[settlement.Extracts, DataFrame]:
    """Write one bundle of fourteen sections per pair under ``path/pairs`` and one summary per group.

    ``metering`` holds the rows of the sections in ``METERED_SECTIONS``; those it lacks are written empty.
    Returns the extracts read back from the written sections (for the settlement to reuse) and
    the manifest of every pair and section with its row count, empty pairs included.
    """
    grid = pair_grid(tables["supply_contracts"], tables["dist_groups"], scope.owner, tables.small("dist_groups"))
    pairs = f"{path}/pairs"
    counts: dict[str, DataFrame] = {}

    def section(name: str, df: DataFrame, bounded: bool = False) -> Callable[[], DataFrame]:
        def write() -> DataFrame:
            order = [c for c in SECTION_ORDER.get(name, ["month"]) if c in df.columns]
            counts[name] = write_section(df, f"{pairs}/{name}", order, bounded)
            return _read_back(spark, df, f"{pairs}/{name}")

        return write

    # Each extract is computed once; everything after reads the written sections.
    extracts = _concurrently({
        "issued": section("issued", issued_billing(tables, scope)),
        "definitive": section("definitive", efact_unified(tables, scope)),
        "definitive_low_voltage": section("definitive_low_voltage", efact_low_voltage(tables, scope)),
    })
    issued = extracts["issued"]
    ex = settlement.Extracts(
        tables, scope, issued=issued, unified=extracts["definitive"], low_voltage=extracts["definitive_low_voltage"]
    )
    # The statement sections have one row per pair and month.
    statement = settlement.with_interest(tables, scope, terms, ex).select(
        *PAIR, "month", "billed_source", "billed_energy_kwh", "billed", "definitive_source",
        "definitive_energy_kwh", "definitive", "difference", "due_date", "pay_date", "days", "rate",
        "interest", "total",
    )
    written = _concurrently({
        "statement": section("statement", statement, bounded=True),
        "issued_energy": section("issued_energy", issued.where(F.col("concept_class") == F.lit(ENERGY_CLASS))),
        "issued_power": section("issued_power", issued.where(F.col("concept_class") == F.lit(POWER_CLASS))),
        "readme": section("readme", grid.select(
            *PAIR, "group_name", "gen_regulator_alias", "gen_invoice_alias", "gen_grid_alias",
            F.lit(scope.window_from).alias("window_from"), F.lit(scope.window_to).alias("window_to"),
        ), bounded=True),
        "withdrawals": section("withdrawals", settlement.withdrawals_monthly(tables, scope, ex), bounded=True),
    })
    later = {
        "interest": section("interest", written["statement"].select(
            *PAIR, "month", "difference", "due_date", "pay_date", "days", "rate", "interest", "total"
        ), bounded=True),
    }
    for name in METERED_SECTIONS:
        given = (metering or {}).get(name)
        later[name] = section(name, _placeholder(grid), bounded=True) if given is None else section(name, given)
    later["no_data"] = section("no_data", _placeholder(grid), bounded=True)
    later["_groups"] = lambda: settlement.group_summary(tables, scope, terms, ex).write.mode("overwrite").partitionBy(
        "group_id"
    ).parquet(f"{path}/groups")
    _concurrently(later)
    manifest = write_manifest({n: counts[n] for n in SECTIONS}, grid, pairs)
    return ex, manifest


def report_row_order(tables: Tables, scope: Scope, path: str) -> DataFrame:
    """Write the regulator and invoice sections of every pair under ``path``; list their rows by position.

    The positions hold across all files of a pair, as their readers see them.
    """
    sections = {
        "EFACT_CNE": (efact_unified(tables, scope), ["month", "contract_code", "point", "busbar_name"]),
        "FACT_EMITIDA": (issued_billing(tables, scope), ["period", "contract_name", None, "busbar"]),
    }
    listed = []
    for name, (rows, order) in sections.items():
        write_section(rows, f"{path}/{name}", [c for c in order if c])
        keys = [(F.col(c) if c else F.lit(None).cast("string")) for c in order]
        numbered = numbered_rows(tables.spark, f"{path}/{name}", rows.schema)
        listed.append(numbered.select(
            *PAIR, F.lit(name).alias("section"), "position",
            *[k.alias(f"sort_{c}") for k, c in zip(keys, ("date", "name", "point", "busbar"))],
        ))
    return listed[0].union(listed[1])


def resettle(
    spark: SparkSession,
    root: str,
    store: str,
    scope: Scope = Scope(),
    terms: Terms = Terms(),
    reports: bool = True,
) -> RunResult:
    """Run the re-settlement for ``scope`` over the tables under ``root``, storing under ``store``."""
    window_check(scope.window_from, scope.window_to)
    tables = Tables(spark, root).load_all()
    ex = settlement.Extracts(tables, scope)
    manifest = None
    reports_path = None
    if reports:
        reports_path = (
            f"{store}/reports/owner={scope.owner}/window={scope.window_from:%Y%m%d}-{scope.window_to:%Y%m%d}"
        )
        ex, manifest = write_reports(spark, tables, scope, terms, reports_path)
    totals = settlement.resettlement_totals(tables, scope, terms, ex)
    withdrawals = settlement.withdrawal_totals(tables, scope, terms, ex)
    # The two stored tables are independent; they are replaced at the same time.
    stored = _concurrently({
        TOTALS_TABLE: lambda: replace_by_key(spark, f"{store}/{TOTALS_TABLE}", totals, PAIR),
        WITHDRAWALS_TABLE: lambda: replace_by_key(spark, f"{store}/{WITHDRAWALS_TABLE}", withdrawals, PAIR),
    })
    return RunResult(stored[TOTALS_TABLE], stored[WITHDRAWALS_TABLE], manifest, reports_path)


def efact_resettlement_run(
    spark: SparkSession, root: str, store: str, scope: Scope = Scope(), terms: Terms = Terms(), reports: bool = True
) -> DataFrame:
    """Run, then return the stored re-settlement summary restricted to the run's owner."""
    result = resettle(spark, root, store, scope, terms, reports)
    return result.totals.where(F.col("owner_code") == F.lit(scope.owner))
