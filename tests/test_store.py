"""Stored tables: replacement by key, merge by key, append with new ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from resettle.sinks import store


def _rows(spark, rows):
    return spark.createDataFrame(rows, "owner_code string, k long, v double, window_from date")


def test_replace_by_key_replaces_pairs_and_keeps_others(spark):
    path = f"{store.work_dir(spark)}/totals"
    d1, d2 = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    store.replace_by_key(spark, path, _rows(spark, [("SUR", 1, 5.0, d1), ("SUR", 2, 6.0, d1)]), ["owner_code", "k"])
    store.replace_by_key(spark, path, _rows(spark, [("NRT", 1, 1.0, d1), ("NRT", 2, 2.0, d1)]), ["owner_code", "k"])
    after = store.replace_by_key(spark, path, _rows(spark, [("NRT", 2, 20.0, d2), ("NRT", 3, 30.0, d2)]), ["owner_code", "k"]).collect()
    got = sorted((r["owner_code"], r["k"], r["v"], r["window_from"]) for r in after)
    assert got == [("NRT", 1, 1.0, d1), ("NRT", 2, 20.0, d2), ("NRT", 3, 30.0, d2), ("SUR", 1, 5.0, d1), ("SUR", 2, 6.0, d1)]
    again = store.replace_by_key(spark, path, _rows(spark, [("NRT", 2, 20.0, d2), ("NRT", 3, 30.0, d2)]), ["owner_code", "k"])
    assert sorted(again.collect()) == sorted(after)


def test_merge_latest_prefers_load_and_is_repeatable(spark):
    stored = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, v string")
    load = spark.createDataFrame([(2, "B"), (3, "c"), (3, "c")], "k long, v string")
    once = store.merge_latest(stored, load, "k")
    twice = store.merge_latest(once, load, "k")
    assert sorted(once.collect()) == [(1, "a"), (2, "B"), (3, "c")]
    assert sorted(twice.collect()) == sorted(once.collect())


def test_append_with_ids_orders_and_exceeds_stored(spark):
    path = f"{store.work_dir(spark)}/headers"
    spark.createDataFrame([(5, "x"), (9, "y")], "id long, v string").write.parquet(path)
    batch = spark.createDataFrame([(30, "c"), (10, "a"), (20, "b"), (20, "b")], "ord long, v string")
    out = store.append_with_ids(spark, path, batch, "id", ["ord"], ["id", "v"]).collect()
    ids = sorted(r["id"] for r in out)
    assert len(set(ids)) == 4 and min(ids) > 9
    by_value = sorted((r["id"], r["v"]) for r in out)
    assert [v for _, v in by_value] == ["a", "b", "b", "c"]
    stored = spark.read.parquet(path)
    assert stored.count() == 6 and stored.where(F.col("id") > 9).count() == 4


def test_owner_codes_stay_text(spark):
    path = f"{store.work_dir(spark)}/codes"
    day = dt.date(2020, 1, 1)
    store.replace_by_key(spark, path, _rows(spark, [("007", 1, 1.0, day)]), ["owner_code", "k"])
    after = store.replace_by_key(spark, path, _rows(spark, [("007", 2, 2.0, day)]), ["owner_code", "k"])
    assert sorted(r["owner_code"] for r in after.collect()) == ["007", "007"]
