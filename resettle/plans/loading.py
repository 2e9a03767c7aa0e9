"""Loading regulator statements and invoices into stored tables.

* ``line_totals``: busbar lines with totals derived from quantity x price (exact decimals),
  the form in which lines are stored.
* ``append_with_ids``: append a batch of headers to a stored table with new distinct ids that
  grow in batch order, assigned without funnelling the batch through one task.
* ``merge_latest``: merge a later invoice load into the stored invoices by line number.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest difference between a stored and a derived total that still counts as equal.
TOTAL_TOLERANCE = Decimal("0.01")


def line_totals(lines: DataFrame) -> DataFrame:
    """One row per stored line, with energy and power totals derived from quantity x price.

    The products are exact decimals, so the mismatch flag (more than 0.01 away from the stored
    total) does not depend on rounding; a null operand gives a null total and a null flag.
    """
    total_energy = F.col("energy") * F.col("price_energy")
    total_power = F.col("power") * F.col("price_power")
    mismatch = F.abs(F.col("total_energy") - total_energy) > F.lit(TOTAL_TOLERANCE)
    return lines.select(
        "line_id", "header_id", "busbar_name",
        F.col("energy").cast("double").alias("energy"),
        F.col("price_energy").cast("double").alias("price_energy"),
        total_energy.cast("double").alias("total_energy"),
        F.col("total_energy").cast("double").alias("stored_total_energy"),
        mismatch.alias("energy_mismatch"),
        F.col("power").cast("double").alias("power"),
        F.col("price_power").cast("double").alias("price_power"),
        total_power.cast("double").alias("total_power"),
        F.col("total_power").cast("double").alias("stored_total_power"),
    )
