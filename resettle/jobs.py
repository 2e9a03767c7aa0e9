"""Job entry points: every query with its default parameters, as a function of (spark, root).

``root`` is the folder holding the input tables as ``<name>.parquet``. Each function builds a
lazy DataFrame; nothing runs until the caller acts on it. Parameters other than the defaults
are available through the functions in ``resettle.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.operators import dims
from resettle.params import Scope, Terms
from resettle.plans import billing, comparison, diagnostics, extracts, loading, metered, quality, reconciliation, run, settlement
from resettle.sinks import store
from resettle.sources import metering, owner_scan
from resettle.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def efact_v1_extract(spark: SparkSession, root: str) -> DataFrame:
    return extracts.efact_v1_extract(_tables(spark, root))


def efact_pnp_extract(spark: SparkSession, root: str) -> DataFrame:
    return extracts.efact_pnp_extract(_tables(spark, root))


def efact_coded_extract(spark: SparkSession, root: str) -> DataFrame:
    return extracts.efact_coded_extract(_tables(spark, root))


def efact_unified(spark: SparkSession, root: str) -> DataFrame:
    return extracts.efact_unified(_tables(spark, root))


def efact_low_voltage(spark: SparkSession, root: str) -> DataFrame:
    return extracts.efact_low_voltage(_tables(spark, root))


def issued_billing(spark: SparkSession, root: str) -> DataFrame:
    return billing.issued_billing(_tables(spark, root))


def actual_billing(spark: SparkSession, root: str) -> DataFrame:
    return billing.actual_billing(_tables(spark, root))


def issued_document_totals(spark: SparkSession, root: str) -> DataFrame:
    return billing.issued_document_totals(_tables(spark, root))


def late_invoice_restatement(spark: SparkSession, root: str) -> DataFrame:
    return billing.late_invoice_restatement(_tables(spark, root))


def invoice_reload_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return billing.invoice_reload_duplicates(_tables(spark, root))


def monthly_measures(spark: SparkSession, root: str) -> DataFrame:
    return settlement.monthly_measures(_tables(spark, root))


def coverage_map(spark: SparkSession, root: str) -> DataFrame:
    return settlement.coverage_map(_tables(spark, root))


def choose_source(spark: SparkSession, root: str) -> DataFrame:
    return settlement.choose_source(_tables(spark, root))


def resettlement_monthly(spark: SparkSession, root: str) -> DataFrame:
    return settlement.resettlement_monthly(_tables(spark, root))


def resettlement_interest(spark: SparkSession, root: str) -> DataFrame:
    return settlement.resettlement_interest(_tables(spark, root))


def resettlement_totals(spark: SparkSession, root: str) -> DataFrame:
    return settlement.resettlement_totals(_tables(spark, root))


def contract_statement(spark: SparkSession, root: str) -> DataFrame:
    return settlement.contract_statement(_tables(spark, root))


def group_summary(spark: SparkSession, root: str) -> DataFrame:
    return settlement.group_summary(_tables(spark, root))


def withdrawals_monthly(spark: SparkSession, root: str) -> DataFrame:
    return settlement.withdrawals_monthly(_tables(spark, root))


def withdrawal_totals(spark: SparkSession, root: str) -> DataFrame:
    return settlement.withdrawal_totals(_tables(spark, root))


def zero_month_alerts(spark: SparkSession, root: str) -> DataFrame:
    return settlement.zero_month_alerts(_tables(spark, root))


def empty_pairs(spark: SparkSession, root: str) -> DataFrame:
    return settlement.empty_pairs(_tables(spark, root))


def report_names(spark: SparkSession, root: str) -> DataFrame:
    return settlement.report_names(_tables(spark, root))


def pair_grid(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return dims.pair_grid(t["supply_contracts"], t["dist_groups"], Scope().owner, t.small("dist_groups"))


def client_scope(spark: SparkSession, root: str) -> DataFrame:
    s = Scope()
    return dims.client_scope(_tables(spark, root)["supply_contracts"], s.owner, s.window_from, s.window_to)


def active_groups(spark: SparkSession, root: str) -> DataFrame:
    return dims.active_groups(_tables(spark, root)["dist_groups"])


def required_columns_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.required_columns_check(spark, root)


def numeric_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.numeric_checks(_tables(spark, root))


def blank_text_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.blank_text_checks(_tables(spark, root))


def unresolved_statement_tags(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.unresolved_statement_tags(_tables(spark, root))


def contract_fact_matches(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.contract_fact_matches(_tables(spark, root))


def missing_factor_months(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.missing_factor_months(_tables(spark, root))


def coded_decode_gaps(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.coded_decode_gaps(_tables(spark, root))


def owner_table_scan(spark: SparkSession, root: str) -> DataFrame:
    return owner_scan.owner_table_scan(spark, root, "invoices", "SUR")


def bound_parameter_query(spark: SparkSession, root: str) -> DataFrame:
    """Issued energy and power per owner and accrual month, with owner and window bound as values."""
    t = _tables(spark, root)
    s = Scope()
    text = (
        "SELECT owner_code, accrual_month, count(*) AS lines, sum(CAST(amount AS DOUBLE)) AS amount "
        "FROM invoices WHERE owner_code = ? AND accrual_month BETWEEN ? AND ? AND folio IS NOT NULL "
        "GROUP BY owner_code, accrual_month"
    )
    return owner_scan.bound_parameter_query(spark, text, [s.owner, s.window_from, s.window_to], {"invoices": t["invoices"]})


def efact_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines with derived totals, appended to a stored line table of this run and read back."""
    derived = loading.line_totals(_tables(spark, root)["efact_lines"])
    target = f"{store.work_dir(spark)}/efact_lines"
    derived.write.mode("append").parquet(target)
    return spark.read.schema(derived.schema).parquet(target)


def efact_resettlement_run(spark: SparkSession, root: str) -> DataFrame:
    """The full run into a new store under the session's checkpoint folder."""
    return run.efact_resettlement_run(spark, root, store.work_dir(spark))


def billed_stream_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines streamed from ``root`` into running monthly billed sums; the final table."""
    from resettle.streaming import monthly

    t = _tables(spark, root)
    work = store.work_dir(spark)
    sums = monthly.billed_monthly_stream(t, monthly.read_stream(spark, root, "invoices"))
    monthly.run_to_table(sums, f"{work}/billed_monthly", f"{work}/billed_monthly_checkpoint")
    return monthly.read_result(spark, sums, f"{work}/billed_monthly")


def definitive_stream_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Statement headers streamed from ``root`` into running monthly definitive sums; the final table."""
    from resettle.streaming import monthly

    t = _tables(spark, root)
    work = store.work_dir(spark)
    sums = monthly.definitive_monthly_stream(t, monthly.read_stream(spark, root, "efact_headers"))
    monthly.run_to_table(sums, f"{work}/definitive_monthly", f"{work}/definitive_monthly_checkpoint")
    return monthly.read_result(spark, sums, f"{work}/definitive_monthly")


def pair_report_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Write every pair's fourteen-section bundle, metering included, under a new folder; return the manifest."""
    metering_rows = {
        "grid_energy": metered_energy_priced(spark, root), "grid_power": metered_power_priced(spark, root),
        "grid_energy_low_voltage": metered_low_voltage(spark, root), "grid_estimate": estimated_billing(spark, root),
    }
    _, manifest = run.write_reports(spark, _tables(spark, root), Scope(), Terms(), f"{store.work_dir(spark)}/reports", metering_rows)
    return manifest


def report_row_order(spark: SparkSession, root: str) -> DataFrame:
    return run.report_row_order(_tables(spark, root), Scope(), f"{store.work_dir(spark)}/reports")


def group_workbook_export(spark: SparkSession, root: str) -> DataFrame:
    """Build every pair and group workbook, store them as a table of files, return their index."""
    from resettle.plans import exports

    target = f"{store.work_dir(spark)}/workbooks"
    exports.settlement_workbooks(_tables(spark, root)).write.parquet(target)
    stored = spark.read.parquet(target)
    return stored.select("file_name", "kind", "sheets", "rows", F.length("content").alias("bytes"))


def _prices(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The owner's prices in force and revised prices."""
    stored = metering.load_stored(spark, root, "busbar_prices")
    return metering.busbar_prices(stored, Scope().owner, "in_force"), metering.busbar_prices(stored, Scope().owner, "revised")


def _meters(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The owner's energy and power readings."""
    stored = metering.load_stored(spark, root, "metering")
    return metering.meter_energy(stored, Scope().owner), metering.meter_power(stored, Scope().owner)


def _text_maps(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Groups by contract name and accrual months by memo."""
    stored = metering.load_stored(spark, root, "text_mappings")
    return metering.name_groups(stored), metering.memo_months(stored)


def dual_price_join(spark: SparkSession, root: str) -> DataFrame:
    rows = metered.scoped_meters(_tables(spark, root), _meters(spark, root)[0], Scope())
    return metered.dual_price_join(rows, *_prices(spark, root), "company", "meter_block")


def metered_energy_priced(spark: SparkSession, root: str) -> DataFrame:
    return metered.metered_energy_priced(_tables(spark, root), _meters(spark, root)[0], *_prices(spark, root))


def metered_power_priced(spark: SparkSession, root: str) -> DataFrame:
    return metered.metered_power_priced(_tables(spark, root), _meters(spark, root)[1], *_prices(spark, root))


def metered_price_revision(spark: SparkSession, root: str) -> DataFrame:
    readings = metered.pair_readings(_tables(spark, root), metering.load_stored(spark, root, "metering"), Scope())
    return metered.metered_price_revision(readings, metered.price_versions(metering.load_stored(spark, root, "busbar_prices"), Scope()))


def source_comparison_monthly(spark: SparkSession, root: str) -> DataFrame:
    stored = {name: metering.load_stored(spark, root, name) for name in ("metering", "busbar_prices", "ledger")}
    return comparison.source_comparison_monthly(_tables(spark, root), **stored)


def metered_low_voltage(spark: SparkSession, root: str) -> DataFrame:
    return metered.metered_low_voltage(_tables(spark, root), _meters(spark, root)[0])


def resettlement_metered(spark: SparkSession, root: str) -> DataFrame:
    return metered.resettlement_metered(_tables(spark, root), *_meters(spark, root), *_prices(spark, root))


def contract_price_join(spark: SparkSession, root: str) -> DataFrame:
    """First-format lines of the owner's pairs with the price in force."""
    t = _tables(spark, root)
    aliases = t["supply_contracts"].select(*dims.CONTRACT_KEY, "gen_grid_alias").distinct()
    lines = extracts.efact_v1_extract(t, Scope()).join(dims.broadcast_if(aliases, t.small("supply_contracts")), dims.CONTRACT_KEY, "left")
    return metered.contract_price_join(lines, _prices(spark, root)[0])


def estimated_billing(spark: SparkSession, root: str) -> DataFrame:
    return metered.estimated_billing(_tables(spark, root), _prices(spark, root)[0])


def resolve_accrual(spark: SparkSession, root: str) -> DataFrame:
    return billing.resolve_accrual(_tables(spark, root)["invoices"], *_text_maps(spark, root))


def issued_billing_legacy(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return billing.issued_billing_legacy(t, t["invoices"], *_text_maps(spark, root))


def actual_billing_legacy(spark: SparkSession, root: str) -> DataFrame:
    return billing.actual_billing_legacy(_tables(spark, root), metering.ledger_entries(metering.load_stored(spark, root, "ledger")))


def legacy_resettlement_run(spark: SparkSession, root: str) -> DataFrame:
    """The older run's totals per pair, stored under the session's checkpoint folder and read back."""
    totals = metered.legacy_resettlement(
        _tables(spark, root), issued_billing_legacy(spark, root), *_meters(spark, root), *_prices(spark, root)
    )
    return store.replace_by_key(spark, f"{store.work_dir(spark)}/legacy_totals", totals, dims.PAIR)


def reissued_statement_overcount(spark: SparkSession, root: str) -> DataFrame:
    return extracts.reissued_statement_overcount(_tables(spark, root))


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.ledger_reconciliation(_tables(spark, root)["invoices"], metering.load_stored(spark, root, "ledger"))


def invoice_gap_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair the invoice table into a new folder under the session's checkpoint folder; list the lines that had gaps."""
    mappings = metering.load_stored(spark, root, "text_mappings")
    return reconciliation.invoice_gap_repair(reconciliation.repair_invoices(_tables(spark, root), mappings, store.work_dir(spark))[1])
