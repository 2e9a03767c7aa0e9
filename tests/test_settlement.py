"""Settlement arithmetic on hand-made rows and invariants between the settlement outputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from resettle.functions.dates import due_date, interest_days, interest_rate
from resettle.params import RatePeriod, Scope, Terms
from resettle.plans import settlement
from tests.small_tables import base_tables

SCOPE = Scope("NRT", dt.date(2021, 1, 1), dt.date(2021, 3, 1))


def test_ninety_days_at_six_percent(spark):
    rates = (RatePeriod(dt.date(2019, 1, 1), dt.date(2030, 1, 1), 0.06),)
    df = spark.createDataFrame([(dt.date(2021, 1, 31), dt.date(2021, 5, 1), 1200.0, 1000.0)], "due date, pay date, d double, b double")
    diff = F.col("d") - F.col("b")
    rate = interest_rate(F.col("due"), F.col("pay"), rates)
    r = df.select(interest_days(F.col("due"), F.col("pay")).alias("days"), diff.alias("diff"), (diff * rate).alias("interest")).first()
    assert r["days"] == 90 and r["diff"] == 200.0 and abs(r["interest"] - 3.0) < 1e-12


def test_rate_spans_periods_and_due_after_pay_gives_zero(spark):
    rates = (RatePeriod(dt.date(2019, 1, 1), dt.date(2021, 7, 1), 0.06), RatePeriod(dt.date(2021, 7, 1), dt.date(2030, 1, 1), 0.072))
    df = spark.createDataFrame([(dt.date(2021, 6, 1), dt.date(2021, 8, 1)), (dt.date(2022, 8, 1), dt.date(2022, 6, 30))], "due date, pay date")
    got = [r[0] for r in df.select(interest_rate(F.col("due"), F.col("pay"), rates)).collect()]
    assert abs(got[0] - (0.06 * 30 + 0.072 * 31) / 360) < 1e-15 and got[1] == 0.0


def test_due_date_is_end_of_next_month(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2020, 12, 1),)], "m date")
    assert [r[0] for r in df.select(due_date(F.col("m"))).collect()] == [dt.date(2021, 2, 28), dt.date(2021, 1, 31)]


def test_every_pair_has_every_month_and_empty_pairs_are_zero(spark):
    t = base_tables(spark)
    m = settlement.monthly_measures(t, SCOPE)
    assert m.count() == 3 * 2 * 3
    zero = m.where("group_id = 2 AND generator = 'Gen Uno'").agg(F.sum("billed_energy_amount"), F.sum("definitive_energy_amount")).first()
    assert tuple(zero) == (0.0, 0.0)


def test_totals_equal_group_summary_total_row_and_statement_sums(spark):
    t = base_tables(spark)
    terms = Terms()
    totals = {(r["block"], r["group_id"]): r["resettlement_efact"] for r in settlement.resettlement_totals(t, SCOPE, terms).collect()}
    stmt = settlement.contract_statement(t, SCOPE, terms).groupBy("block", "group_id").agg(F.sum("total").alias("t")).collect()
    for r in stmt:
        assert abs(totals[(r["block"], r["group_id"])] - r["t"]) < 1e-6
    summary = settlement.group_summary(t, SCOPE, terms).where("is_total").collect()
    labels = {"B1": "GUno_B1", "B1A": "GUno_B1A", "B2": "GDos_B2"}
    for r in summary:
        for block, label in labels.items():
            assert abs(r[label] - totals[(block, r["group_id"])]) < 1e-6


def test_sources_and_difference(spark):
    t = base_tables(spark)
    rows = {(r["block"], r["group_id"], r["month"]): r for r in settlement.resettlement_monthly(t, SCOPE).collect()}
    r = rows[("B1A", 1, dt.date(2021, 1, 1))]
    assert r["billed_source"] == "FACT_EMITIDA" and r["definitive_source"] == "EFACT_CNE"
    assert abs(r["definitive"] - (200 * 1.01 + 30 * 1.02)) < 1e-9 and abs(r["billed"] - 3.0) < 1e-12
    assert abs(r["difference"] - (r["definitive"] - r["billed"])) < 1e-12
    empty = rows[("B2", 1, dt.date(2021, 3, 1))]
    assert empty["billed_source"] == "SIN_DATA" and empty["definitive"] == 0.0


def test_results_do_not_depend_on_partition_count(spark):
    t = base_tables(spark)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = sorted(settlement.resettlement_totals(t, SCOPE).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(settlement.resettlement_totals(t, SCOPE).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_billed_side_falls_back_to_the_estimate(spark):
    t = base_tables(spark)
    cols = "owner_code string, tender string, generator string, block string, group_id long, month date, total_energy_adj double, total_power_adj double"
    # A made-up estimate for a month with no invoice (February) and one with invoices (January).
    est = spark.createDataFrame(
        [("NRT", "LIC 1", "Gen Uno", "B1A", 1, dt.date(2021, 2, 1), 50.0, 5.0), ("NRT", "LIC 1", "Gen Uno", "B1A", 1, dt.date(2021, 1, 1), 9.0, 9.0)],
        cols,
    )
    ex = settlement.Extracts(t, SCOPE, estimated=est)
    rows = {r["month"]: r for r in settlement.with_interest(t, SCOPE, Terms(), ex).where("block = 'B1A' AND group_id = 1").collect()}
    assert rows[dt.date(2021, 1, 1)]["billed_source"] == "FACT_EMITIDA" and rows[dt.date(2021, 1, 1)]["billed"] == 3.0
    assert rows[dt.date(2021, 2, 1)]["billed_source"] == "FACT_EST_EFACT" and rows[dt.date(2021, 2, 1)]["billed"] == 55.0
    assert rows[dt.date(2021, 3, 1)]["billed_source"] == "SIN_DATA"
    cov = {r["month"]: r["estimated"] for r in settlement.coverage_map(t, SCOPE, ex).where("block = 'B1A' AND group_id = 1").collect()}
    assert cov == {dt.date(2021, 1, 1): 1, dt.date(2021, 2, 1): 1, dt.date(2021, 3, 1): 0}


def test_display_dates(spark):
    from resettle.functions.dates import date_text

    df = spark.createDataFrame([(dt.date(2021, 2, 1),)], "m date")
    r = df.select(date_text(F.col("m"), 105).alias("a"), date_text(F.col("m"), 112).alias("b")).first()
    assert (r["a"], r["b"]) == ("01-02-2021", "20210201")


def test_all_pairs_filtered_equals_one_contract_alone(spark):
    from tests.conftest import data_dir
    from resettle.sources.tables import Tables

    tables = Tables(spark, data_dir("sf0.01"))
    everything = {
        (r["group_id"], r["month"]): (r["billed"], r["definitive"])
        for r in settlement.resettlement_monthly(tables, Scope()).where("generator = 'Hidro Quelmén' AND block = 'S2A'").collect()
    }
    one = tables["supply_contracts"].where("generator = 'Hidro Quelmén' AND block = 'S2A'")
    alone = {
        (r["group_id"], r["month"]): (r["billed"], r["definitive"])
        for r in settlement.resettlement_monthly(tables.with_table("supply_contracts", one), Scope()).collect()
    }
    assert everything.keys() == alone.keys() and len(alone) == 27 * 6
    for k, v in everything.items():
        assert v == alone[k]
