"""Money and quantity arithmetic.

Stored amounts are decimals; arithmetic runs on doubles (the layout every extract emits),
which keeps it in generated code and agrees with any other engine to about 1e-15 relative.
A null operand gives a null result and a missing factor is never defaulted to 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def num(c: Column | str) -> Column:
    """A stored quantity, price or amount as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def adjust(value: Column, factor: Column) -> Column:
    """Value times an adjustment factor, index or price."""
    return num(value) * num(factor)


def usd_mwh_to_clp_kwh(price_usd_mwh: Column, usd_rate: Column) -> Column:
    """USD/MWh to CLP/kWh: times the exchange rate, divided by 1000."""
    return num(price_usd_mwh) * num(usd_rate) / F.lit(1000.0)


def usd_to_clp(value_usd: Column, usd_rate: Column) -> Column:
    """USD amount (or USD/kW price) to CLP."""
    return num(value_usd) * num(usd_rate)


def unit_price(amount_usd: Column, usd_rate: Column, quantity: Column) -> Column:
    """amount x rate / quantity when the quantity is positive; 0 otherwise (null quantity too)."""
    return F.when(quantity > 0, num(amount_usd) * num(usd_rate) / num(quantity)).otherwise(F.lit(0.0))


def zero_if_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("double"), F.lit(0.0))


# Type in which quantities and amounts are added: each value is carried to 1e-10 and the sum is
# exact, so a total does not depend on the order in which partial sums meet across tasks and a
# re-run reproduces it bit for bit.
SUM_TYPE = "decimal(38,10)"


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double column, returned as a double (null when all are null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(SUM_TYPE)).cast("double")
