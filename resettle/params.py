"""Run parameters: the owner and window every query is scoped to, and the interest terms."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

# Distributor groups that exist in the group table but never take part in a re-settlement.
EXCLUDED_GROUPS = (12, 19, 20)


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def window_check(window_from: dt.date | str, window_to: dt.date | str) -> tuple[dt.date, dt.date]:
    """Validate a re-settlement window and return it as dates.

    Both ends must be real dates (``date`` objects, ISO ``yyyy-MM-dd`` or compact ``yyyyMMdd``
    text) and the start may not be after the end. Raises ``ValueError`` otherwise, so a bad
    window stops a run before anything is read or written.
    """

    def parse(value):
        if isinstance(value, (dt.date, dt.datetime)):
            return _as_date(value)
        text = str(value).strip() if value is not None else ""
        if not text:
            raise ValueError("window end is empty")
        for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{8}", "%Y%m%d")):
            if re.fullmatch(pattern, text):
                try:
                    return dt.datetime.strptime(text, fmt).date()
                except ValueError:
                    break
        raise ValueError(f"window end {value!r} is not a date")

    start, end = parse(window_from), parse(window_to)
    if start > end:
        raise ValueError(f"window starts {start} after it ends {end}")
    return start, end


@dataclass(frozen=True)
class Scope:
    """Owner of the contracts and the window of accrual months (first days, both ends included).

    The regulator statements can also be read for every owner at once: ``owner`` is then None.
    """

    owner: str | None = "NRT"
    window_from: dt.date = dt.date(2021, 1, 1)
    window_to: dt.date = dt.date(2021, 6, 1)

    def __post_init__(self):
        start, end = window_check(self.window_from, self.window_to)
        object.__setattr__(self, "window_from", start)
        object.__setattr__(self, "window_to", end)


# Every owner and month: for reports on the data as a whole.
EVERYTHING = Scope(None, dt.date(1000, 1, 1), dt.date(9999, 12, 1))


@dataclass(frozen=True)
class RatePeriod:
    """An annual interest rate that applies on the half-open interval [valid_from, valid_to)."""

    valid_from: dt.date
    valid_to: dt.date
    annual_rate: float


DEFAULT_RATES = (
    RatePeriod(dt.date(2019, 1, 1), dt.date(2021, 7, 1), 0.06),
    RatePeriod(dt.date(2021, 7, 1), dt.date(2030, 1, 1), 0.072),
)


@dataclass(frozen=True)
class Terms:
    """Interest terms: the payment date and the piecewise annual rates (simple interest, 360 days)."""

    pay_date: dt.date = dt.date(2022, 6, 30)
    rates: tuple[RatePeriod, ...] = field(default=DEFAULT_RATES)
    run_ts: dt.datetime = dt.datetime(2022, 7, 1, 0, 0, 0)

    def __post_init__(self):
        object.__setattr__(self, "pay_date", _as_date(self.pay_date))
        for period in self.rates:
            if period.valid_from > period.valid_to:
                raise ValueError(f"rate period {period} ends before it starts")
