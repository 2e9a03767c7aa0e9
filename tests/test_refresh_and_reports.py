"""Refresh of the stored monthly table and the order of report rows, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from resettle.params import Scope
from resettle.plans import refresh, settlement
from resettle.sinks.reports import numbered_rows, write_section
from resettle.sinks.store import work_dir
from tests.small_tables import M1, M2, M3, base_tables, make

BEFORE, AFTER, AGAIN = (dt.datetime(2021, month, 1) for month in (5, 6, 7))
SCOPE = Scope("NRT", M1, M3)


def line(number, month, amount, group=1):
    return (number, "NRT", month, month, BEFORE, 900 + number, "Factura", "LIC 1-B1", "Energía Base", "memo", "Gen Uno SpA", "D1", "B1",
            "Gen Uno", "Dist Uno", "LIC 1", "Barra", "VENTA PPA ENERGIA", group, D("1.0000"), D("1.000000"), D(amount))


def files(path, month):
    return sorted((f, os.stat(f).st_mtime_ns) for f in glob.glob(f"{path}/owner_code=NRT/month={month}/*.parquet"))


def test_a_late_load_rewrites_only_its_months(spark):
    first = base_tables(spark)
    path = f"{work_dir(spark)}/monthly"
    refresh.store_monthly(first, path, SCOPE, BEFORE)
    untouched = {m: files(path, m) for m in (M1, M3)}
    assert all(untouched.values())
    # A new line, a line of a group that takes no part, and a repeated one.
    load = make(spark, "invoices", [line(50, M2, "7.0000"), line(51, M3, "9.0000", 12), line(50, M2, "7.0000")])
    tables = first.with_table("invoices", first["invoices"].union(load))
    got = refresh.refresh_monthly(tables, load, path, SCOPE, AFTER)
    assert {m: files(path, m) for m in (M1, M3)} == untouched
    want = {tuple(r) for r in settlement.resettlement_monthly(tables, SCOPE).collect()}
    assert {tuple(r)[:-1] for r in got.collect()} == want
    changed = got.where(F.col("updated_at") == AFTER).collect()
    assert [(r["block"], r["group_id"], r["month"], r["billed"]) for r in changed] == [("B1", 1, M2, 7.0)]
    # The same load again changes no amount; a load that bills nothing changes nothing at all.
    again = refresh.refresh_monthly(tables, load, path, SCOPE, AGAIN)
    assert {tuple(r)[:-1] for r in again.collect()} == want
    nothing = refresh.refresh_monthly(tables, load.where("group_id = 12"), path, SCOPE, dt.datetime(2022, 1, 1))
    assert nothing.where(F.col("updated_at") > AGAIN).count() == 0


def test_files_in_name_order_give_the_report_order(spark):
    pairs = "owner_code string, tender string, generator string, block string, group_id long, day date, name string, row long"
    days = [None, M1, M2, M3]
    rows = [("NRT", "LIC 1/2", "G", "B", 1 if i % 50 else 2, days[i % 4], None if i % 7 == 0 else "aZÁ"[i % 3], i) for i in range(4000)]
    # Most rows of the large pair are equal in the report order.
    rows += [("NRT", "LIC 1/2", "G", "B", 1, M2, "same", 10_000 + i) for i in range(4000)]
    path = f"{work_dir(spark)}/section"
    df = spark.createDataFrame(rows, pairs).repartition(4)
    # Small partitions stay apart, as large ones do.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = {r["group_id"]: r["rows"] for r in write_section(df, path, ["day", "name"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert counts == {1: 7920, 2: 80}
    folder = glob.glob(f"{path}/owner_code=NRT/*/*/*/group_id=1")[0]
    names = sorted(glob.glob(f"{folder}/*.parquet"))
    assert len(names) > 1
    key = lambda r: (r["day"] is not None, r["day"] or M1, r["name"] is not None, r["name"] or "")
    read = [key(r) for name in names for r in spark.read.parquet(name).select("day", "name").toArrow().to_pylist()]
    assert read == sorted(read)
    numbered = numbered_rows(spark, path, df.schema).where("group_id = 1").orderBy("position").collect()
    assert [r["position"] for r in numbered] == list(range(1, 7921))
    assert [key(r) for r in numbered] == read
    assert not glob.glob(f"{path}.__staging*")
