"""Streaming monthly sums equal the batch sums, also after a stop and a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from resettle.params import Scope
from resettle.plans.billing import issued_billing
from resettle.sinks import store
from resettle.sources.tables import Tables
from resettle.streaming import monthly
from tests.conftest import data_dir


def _batch_sums(tables, scope):
    ib = issued_billing(tables, scope)
    return ib.groupBy("owner_code", "tender", "generator", "block", "group_id", F.col("accrual_month").alias("month")).agg(
        F.sum(F.coalesce("energy_amount", F.lit(0.0))).alias("energy_amount"), F.count(F.lit(1)).alias("lines")
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_billed_stream_resumes_without_double_counting(spark, folder):
    root = data_dir(folder)
    tables = Tables(spark, root)
    scope = Scope()
    work = store.work_dir(spark)
    source = f"{work}/source"
    invoices = tables["invoices"]
    cut = invoices.agg(F.expr("percentile_approx(loaded_at, 0.5)")).first()[0]
    # Two arrivals in load order; the second also repeats lines already delivered in the first.
    invoices.where(F.col("loaded_at") < F.lit(cut)).write.mode("append").parquet(source)

    def stream():
        return monthly.read_stream(spark, source, "invoices", files_per_batch=1, pattern="*.parquet")

    sums = monthly.billed_monthly_stream(tables, stream(), scope)
    monthly.run_to_table(sums, f"{work}/out", f"{work}/ckpt")
    invoices.where(F.col("loaded_at") >= F.lit(cut)).unionByName(
        invoices.where(F.col("loaded_at") == F.lit(cut))
    ).write.mode("append").parquet(source)
    sums = monthly.billed_monthly_stream(tables, stream(), scope)
    monthly.run_to_table(sums, f"{work}/out", f"{work}/ckpt")
    got = {tuple(r[:6]): (round(r["energy_amount"], 4), r["lines"]) for r in monthly.read_result(spark, sums, f"{work}/out").collect()}
    want = {tuple(r[:6]): (round(r["energy_amount"], 4), r["lines"]) for r in _batch_sums(tables, scope).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_definitive_stream_resumes_without_double_counting(spark, folder):
    from resettle.plans.extracts import efact_v1_extract

    root = data_dir(folder)
    tables = Tables(spark, root)
    scope = Scope()
    work = store.work_dir(spark)
    source = f"{work}/headers"
    headers = tables["efact_headers"]
    cut = headers.agg(F.expr("percentile_approx(created_at, 0.5)")).first()[0]
    headers.where(F.col("created_at") < F.lit(cut)).write.mode("append").parquet(source)

    def stream():
        return monthly.read_stream(spark, source, "efact_headers", files_per_batch=1, pattern="*.parquet")

    sums = monthly.definitive_monthly_stream(tables, stream(), scope)
    monthly.run_to_table(sums, f"{work}/out", f"{work}/ckpt")
    headers.where(F.col("created_at") >= F.lit(cut)).write.mode("append").parquet(source)
    sums = monthly.definitive_monthly_stream(tables, stream(), scope)
    monthly.run_to_table(sums, f"{work}/out", f"{work}/ckpt")
    got = {tuple(r[:6]): (round(r["energy_amount"], 4), r["lines"]) for r in monthly.read_result(spark, sums, f"{work}/out").collect()}
    v1 = efact_v1_extract(tables, scope)
    want_rows = v1.groupBy("owner_code", "tender", "generator", "block", "group_id", "month").agg(
        F.sum(F.coalesce("total_energy_adj", F.lit(0.0))).alias("energy_amount"), F.count(F.lit(1)).alias("lines")
    )
    want = {tuple(r[:6]): (round(r["energy_amount"], 4), r["lines"]) for r in want_rows.collect()}
    assert got == want and len(got) > 0


def test_lines_that_arrive_late_count_and_folders_are_read(spark):
    """The newest lines come first, one file each time, from a table stored as a folder."""
    root = data_dir("sf0.001")
    tables = Tables(spark, root)
    work = store.work_dir(spark)
    invoices = tables["invoices"]
    cut = invoices.agg(F.expr("percentile_approx(loaded_at, 0.5)")).first()[0]
    for part in (F.col("loaded_at") >= F.lit(cut), F.col("loaded_at") < F.lit(cut)):
        invoices.where(part).coalesce(1).write.mode("append").parquet(f"{work}/invoices.parquet")
    sums = monthly.billed_monthly_stream(tables, monthly.read_stream(spark, work, "invoices", files_per_batch=1))
    monthly.run_to_table(sums, f"{work}/out", f"{work}/ckpt")
    got = sum(r["lines"] for r in monthly.read_result(spark, sums, f"{work}/out").collect())
    assert got == sum(r["lines"] for r in _batch_sums(tables, Scope()).collect()) > 0
