"""Grid-operator metering, busbar prices, the ledger and the text mappings of older invoices.

Four further tables, stored beside the twelve inputs, hold them (``STORED``). The functions here
bring them into the layouts that the metered and older extracts take (``resettle.plans``):

* ``meter_energy``: allocated energy per month, generator, block, distributor, HV busbar and
  shift, with the raw (negative) withdrawal reading and the contract's share of it.
* ``meter_power``: allocated power per month, generator, full block name, distributor, HV
  busbar and shift, with the share.
* ``busbar_prices``: the adjusted price of energy and power per month, generator, block and HV
  busbar, for one price version (in force, or revised); ``busbar`` names the price busbar and
  carries its voltage (only 220 kV rows price metered withdrawals).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resettle.sources.tables import FACTOR, FX, MONEY, PRICE, QTY, _schema, conform, load_table

_S = T.StringType()
_L = T.LongType()
_D = T.DateType()

STORED: dict[str, T.StructType] = {
    "metering": _schema(
        ("reading_id", _L), ("measure", _S), ("owner_code", _S), ("month", _D), ("generator", _S), ("shift", _S),
        ("distributor", _S), ("meter_code", _S), ("point", _S), ("block", _S), ("reading", QTY), ("share", FACTOR),
        ("loss_factor", FACTOR), ("busbar_hv", _S), ("allocated", QTY),
    ),
    "busbar_prices": _schema(
        ("price_id", _L), ("price_set", _S), ("owner_code", _S), ("month", _D), ("generator", _S), ("block", _S),
        ("busbar_hv", _S), ("busbar", _S), ("decree", _S), ("tender_decree", _S), ("offer_usd_mwh", PRICE),
        ("indexation", FACTOR), ("energy_usd_mwh", PRICE), ("power_usd_kw", PRICE), ("usd_rate", FX),
        ("factor_energy", FACTOR), ("factor_power", FACTOR), ("busbar_factor_energy", FACTOR),
        ("busbar_factor_power", FACTOR), ("price_energy", PRICE), ("price_power", PRICE),
    ),
    "ledger": _schema(
        ("entry_id", _L), ("owner_code", _S), ("company", _S), ("accrual_month", _D), ("group_id", _L), ("block", _S),
        ("customer_name", _S), ("posted_on", _D), ("folio_prefix", _S), ("account", _L), ("article_code", _S),
        ("folio", _L), ("total_doc", MONEY),
    ),
    "text_mappings": _schema(("text_kind", _S), ("text", _S), ("group_id", _L), ("month", _D)),
}

METER_ENERGY = _schema(
    ("month", _D), ("company", _S), ("owner", _S), ("shift", _S), ("distributor", _S), ("meter_key", _S),
    ("point", _S), ("point_lv", _S), ("busbar_hv", _S), ("block", _S), ("reading_kwh", QTY),
    ("allocated_kwh", QTY), ("share", FACTOR), ("increment", FACTOR),
)
METER_POWER = _schema(
    ("month", _D), ("company", _S), ("client", _S), ("distributor", _S), ("busbar_lv", _S), ("shift", _S),
    ("block_full", _S), ("busbar_hv", _S), ("consumption_kw", QTY), ("allocated_kw", QTY), ("share", FACTOR),
)
BUSBAR_PRICES = _schema(
    ("month", _D), ("generator", _S), ("block", _S), ("busbar_hv", _S), ("busbar", _S), ("decree", _S),
    ("indexation", FACTOR), ("power_price_usd_kw", PRICE), ("energy_factor", FACTOR), ("power_factor", FACTOR),
    ("energy_price_adj", PRICE), ("power_price_adj", PRICE),
)


def load_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the four ``STORED`` tables with its declared schema."""
    return load_table(spark, root, name, STORED[name])


def meter_energy(metering: DataFrame, owner: str) -> DataFrame:
    """The owner's energy readings, one row for each busbar they are allocated to."""
    rows = metering.where((F.col("measure") == "energy") & (F.col("owner_code") == owner))
    names = {
        "generator": "company", "owner_code": "owner", "meter_code": "meter_key", "reading": "reading_kwh",
        "allocated": "allocated_kwh", "loss_factor": "increment",
    }
    return conform(rows.withColumnsRenamed(names).withColumn("point_lv", F.col("point")), METER_ENERGY)


def meter_power(metering: DataFrame, owner: str) -> DataFrame:
    """The owner's power readings, one row for each busbar."""
    rows = metering.where((F.col("measure") == "power") & (F.col("owner_code") == owner))
    names = {
        "generator": "company", "owner_code": "client", "point": "busbar_lv", "block": "block_full",
        "reading": "consumption_kw", "allocated": "allocated_kw",
    }
    return conform(rows.withColumnsRenamed(names), METER_POWER)


def busbar_prices(prices: DataFrame, owner: str, price_set: str) -> DataFrame:
    """The owner's prices of one set, ``in_force`` or ``revised``; prices repeated under a new id count once."""
    rows = prices.where((F.col("price_set") == price_set) & (F.col("owner_code") == owner))
    names = {
        "power_usd_kw": "power_price_usd_kw", "factor_energy": "energy_factor", "factor_power": "power_factor",
        "price_energy": "energy_price_adj", "price_power": "power_price_adj",
    }
    return conform(rows.withColumnsRenamed(names), BUSBAR_PRICES).distinct()


def ledger_entries(ledger: DataFrame) -> DataFrame:
    """Accounting entries under the names of the accounting extract."""
    return ledger.drop("entry_id").withColumnsRenamed(
        {"customer_name": "client_name", "posted_on": "posting_date", "account": "ledger_account"}
    )


def name_groups(mappings: DataFrame) -> DataFrame:
    """The distributor group that each contract name stands for."""
    return mappings.where("text_kind = 'contract_name'").select(F.col("text").alias("contract_name"), "group_id")


def memo_months(mappings: DataFrame) -> DataFrame:
    """The accrual month that each memo stands for."""
    return mappings.where("text_kind = 'memo'").select(F.col("text").alias("memo"), F.col("month").alias("accrual_month"))
