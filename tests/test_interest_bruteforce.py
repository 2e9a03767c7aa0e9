"""Interest rates over piecewise periods equal a day-by-day Python loop on random dates."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from resettle.functions.dates import due_date, interest_days, interest_rate
from resettle.params import RatePeriod


def _loop_rate(due, pay, periods):
    total = 0.0
    day = due
    while day < pay:
        for p in periods:
            if p.valid_from <= day < p.valid_to:
                total += p.annual_rate
        day += dt.timedelta(days=1)
    return total / 360.0


def test_rates_match_a_day_by_day_loop(spark):
    rng = random.Random(11)
    base = dt.date(2019, 1, 1)
    periods = []
    start = base
    for _ in range(4):
        end = start + dt.timedelta(days=rng.randint(60, 500))
        periods.append(RatePeriod(start, end, round(rng.uniform(0.01, 0.12), 4)))
        start = end + dt.timedelta(days=rng.choice([0, 0, 15]))
    rows = []
    for _ in range(60):
        month = dt.date(rng.randint(2019, 2023), rng.randint(1, 12), 1)
        pay = base + dt.timedelta(days=rng.randint(0, 2200))
        rows.append((month, pay))
    df = spark.createDataFrame(rows, "month date, pay date")
    due = due_date(F.col("month"))
    got = df.select(
        "month", "pay", due.alias("due"), interest_days(due, F.col("pay")).alias("days"),
        interest_rate(due, F.col("pay"), periods).alias("rate"),
    ).collect()
    for r in got:
        assert r["days"] == max((r["pay"] - r["due"]).days, 0)
        assert abs(r["rate"] - _loop_rate(r["due"], r["pay"], periods)) < 1e-12
