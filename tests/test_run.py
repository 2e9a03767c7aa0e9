"""The full run: stored tables equal the settlement, a second run changes nothing, bundles cover every pair."""

from __future__ import annotations

from pyspark.sql import functions as F

from resettle.params import Scope
from resettle.plans import run, settlement
from resettle.sinks import store
from resettle.sources.tables import Tables
from tests.conftest import data_dir


def test_run_stores_totals_and_is_repeatable(spark):
    root = data_dir("sf0.001")
    work = store.work_dir(spark)
    first = run.resettle(spark, root, work)
    totals = sorted(first.totals.collect())
    expected = sorted(settlement.resettlement_totals(Tables(spark, root)).collect())
    assert [tuple(r) for r in totals] == [tuple(r) for r in expected]
    manifest = first.manifest.collect()
    assert len(manifest) == len(expected) * len(run.SECTIONS)
    assert {r["section"] for r in manifest} == set(run.SECTIONS)
    withdrawals = sorted(first.withdrawals.collect())
    again = run.resettle(spark, root, work, reports=False)
    assert sorted(again.totals.collect()) == totals
    assert sorted(again.withdrawals.collect()) == withdrawals


def test_bad_window_stops_before_writing(spark):
    import datetime as dt

    import pytest

    work = store.work_dir(spark)
    with pytest.raises(ValueError):
        run.resettle(spark, data_dir("sf0.001"), work, Scope("NRT", dt.date(2021, 6, 1), dt.date(2021, 1, 1)))
    assert not store.path_exists(spark, work)


def test_energy_and_power_slices_add_up(spark):
    from resettle.plans.billing import issued_billing

    ib = issued_billing(Tables(spark, data_dir("sf0.01")))
    whole = ib.count()
    energy = ib.where(F.col("concept_class") == "Energía").count()
    power = ib.where(F.col("concept_class") == "Potencia").count()
    assert whole == energy + power and energy > 0 and power > 0


def test_bundle_files_are_sorted_within_pairs(spark):
    import os

    work = store.work_dir(spark)
    result = run.resettle(spark, data_dir("sf0.001"), work)
    issued = f"{result.reports_path}/pairs/issued"
    local = issued[len("file:"):] if issued.startswith("file:") else issued
    checked = 0
    order = ["period", "contract_name", "busbar", "folio", "line_num"]
    for folder, _, files in os.walk(local):
        names = sorted(os.path.join(folder, f) for f in files if f.endswith(".parquet"))
        # The order holds across all files of a pair, nulls first.
        keys = [[(r[c] is not None, r[c]) if r[c] is not None else (False,) for c in order] for f in names for r in spark.read.parquet(f).select(*order).toArrow().to_pylist()]
        assert keys == sorted(keys)
        checked += len(names)
    assert checked > 0


def test_bundles_hold_the_metered_rows_of_every_pair(spark):
    from resettle import jobs
    from resettle.operators.dims import PAIR

    root = data_dir("sf0.001")
    listed = {(r["section"], *[r[c] for c in PAIR]): r["rows"] for r in jobs.pair_report_bundles(spark, root).collect()}
    sections = {
        "grid_energy": jobs.metered_energy_priced, "grid_power": jobs.metered_power_priced,
        "grid_energy_low_voltage": jobs.metered_low_voltage, "grid_estimate": jobs.estimated_billing,
    }
    for name, job in sections.items():
        expected = {(name, *[r[c] for c in PAIR]): r["count"] for r in job(spark, root).groupBy(*PAIR).count().collect()}
        assert expected and expected == {k: n for k, n in listed.items() if k[0] == name and n}
