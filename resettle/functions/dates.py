"""Month spine, due dates and simple interest over piecewise annual rates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from resettle.params import RatePeriod


def month_sequence(window_from: dt.date, window_to: dt.date) -> Column:
    """Array of the first days of every month from ``window_from`` to ``window_to``, ends included."""
    return F.sequence(
        F.lit(window_from.replace(day=1)), F.lit(window_to.replace(day=1)), F.expr("INTERVAL 1 MONTH")
    )


def months_between_inclusive(window_from: dt.date, window_to: dt.date) -> int:
    return (window_to.year - window_from.year) * 12 + window_to.month - window_from.month + 1


def due_date(month: Column) -> Column:
    """A month's re-settlement falls due on the last day of the following month."""
    return F.last_day(F.add_months(month, 1))


def interest_days(due: Column, pay: Column) -> Column:
    return F.greatest(F.datediff(pay, due), F.lit(0))


def interest_rate(due: Column, pay: Column, rates: Iterable[RatePeriod]) -> Column:
    """Sum over rate periods of annual_rate x days shared by [due, pay) and the period, over 360.

    The periods are parameters, so the sum is unrolled into one expression: no join, and the
    whole computation stays inside generated code.
    """
    total: Column = F.lit(0.0)
    for period in rates:
        start = F.greatest(due, F.lit(period.valid_from))
        end = F.least(pay, F.lit(period.valid_to))
        shared = F.greatest(F.datediff(end, start), F.lit(0))
        total = total + F.lit(float(period.annual_rate)) * shared
    return total / F.lit(360.0)


# Display styles of month dates: day-month-year with dashes, and compact year-month-day.
DATE_STYLES = {105: "dd-MM-yyyy", 112: "yyyyMMdd"}


def date_text(c: Column, style: int = 105) -> Column:
    """A date as display text in one of the ``DATE_STYLES`` (for report names and sheets only)."""
    return F.date_format(c, DATE_STYLES[style])
