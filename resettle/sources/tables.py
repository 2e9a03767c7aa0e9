"""Declared schemas of the twelve input tables and a loader that enforces them.

Each table is read from ``<root>/<name>.parquet``. The loader checks that every declared
column is present (by exact, case-sensitive name) and casts to the declared type, so a
renamed or missing column fails at plan time instead of yielding nulls. Reading is lazy:
only the columns a plan uses reach the Parquet scan, and filters are pushed into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampNTZType()
QTY = T.DecimalType(18, 4)
PRICE = T.DecimalType(18, 6)
FX = T.DecimalType(10, 4)
FACTOR = T.DecimalType(9, 6)
MONEY = T.DecimalType(24, 4)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "dist_groups": _schema(("group_id", _L), ("group_name", _S)),
    "supply_contracts": _schema(
        ("owner_code", _S), ("tender", _S), ("generator", _S), ("block", _S),
        ("gen_regulator_alias", _S), ("gen_invoice_alias", _S), ("gen_grid_alias", _S),
    ),
    "group_tags": _schema(("owner_code", _S), ("tag_kind", _S), ("tag", _S), ("group_id", _L)),
    "month_factors": _schema(("month", _D), ("factor_energy", FACTOR), ("factor_power", FACTOR)),
    "concepts": _schema(("concept", _S), ("concept_class", _S)),
    "busbars": _schema(("busbar_id", _L), ("busbar_name", _S)),
    "efact_headers": _schema(
        ("header_id", _L), ("month", _D), ("year", _I), ("month_num", _I), ("code", _S),
        ("dx", _S), ("dist_name", _S), ("gx", _S), ("supplier_name", _S), ("contract_code", _S),
        ("point", _S), ("contract", _S), ("energy_kwh", QTY), ("power_kw", QTY), ("system", _S),
        ("created_at", _TS),
    ),
    "efact_lines": _schema(
        ("line_id", _L), ("header_id", _L), ("busbar_name", _S), ("energy", QTY), ("power", QTY),
        ("price_energy", PRICE), ("price_power", PRICE), ("total_energy", MONEY),
        ("total_power", MONEY),
    ),
    "efact_pnp": _schema(
        ("efact_date", _D), ("pnp_type", _S), ("dx", _S), ("dist_name", _S), ("gx", _S),
        ("contract_code", _S), ("point", _S), ("zonal_system", _S), ("national_busbar", _S),
        ("energy", QTY), ("power", QTY), ("energy_pc", QTY), ("power_pc", QTY),
        ("pe_usd_mwh", PRICE), ("pp_usd_kw", PRICE), ("usd_rate", FX),
        ("energy_rec_clp", MONEY), ("power_rec_clp", MONEY),
    ),
    "efact_dictionary": _schema(
        ("efact_id", _L), ("dict_date", _D), ("distributor_id", _L), ("generator_id", _L),
        ("contract_code_id", _L), ("point_id", _L), ("distributor", _S), ("generator", _S),
        ("contract_code", _S), ("point", _S), ("energy", QTY), ("power", QTY),
    ),
    "efact_coded": _schema(
        ("efact_id", _L), ("efact_date", _D), ("distributor_id", _L), ("generator_id", _L),
        ("contract_code_id", _L), ("point_id", _L), ("zonal_system_id", _L), ("busbar_id", _L),
        ("group_id", _L), ("pnp_version", _S), ("epc", QTY), ("ppc", QTY), ("erec_usd", MONEY),
        ("prec_usd", MONEY), ("erec_clp", MONEY), ("prec_clp", MONEY), ("usd_rate", FX),
    ),
    "invoices": _schema(
        ("line_num", _L), ("owner_code", _S), ("period", _D), ("accrual_month", _D),
        ("loaded_at", _TS), ("folio", _L), ("doc_type", _S), ("contract_name", _S),
        ("concept", _S), ("memo", _S), ("seller", _S), ("buyer", _S), ("block", _S),
        ("company", _S), ("buyer_name", _S), ("tender", _S), ("busbar", _S),
        ("article_code", _S), ("group_id", _L), ("quantity", QTY), ("price", PRICE),
        ("amount", MONEY),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)
# Tables that keep their size when the facts grow. They are broadcast to joins only after
# their row counts are checked (see ``Tables.small``).
DIMENSION_TABLES = ("supply_contracts", "dist_groups", "group_tags", "month_factors", "concepts", "busbars")
# Largest dimension table (in rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


class MissingColumnsError(ValueError):
    """A source table lacks columns the jobs read."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def missing_columns(df: DataFrame, schema: T.StructType) -> list[str]:
    """Declared column names absent from ``df``, case-sensitively, in declared order."""
    present = set(df.columns)
    return [f.name for f in schema.fields if f.name not in present]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Result of checking a table's stored schema against its declared one, per Spark application
# and path: whether it can be read with the declared schema as is (True) or needs casts (False).
_SCHEMA_CHECKS: dict[tuple[str, str], bool] = {}


def load_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one input table with its declared schema; fail if a declared column is missing.

    The stored schema is checked once per application and path. When every declared column is
    stored with its declared type, the table is read with the declared schema directly (no
    footer inference, no cast projection); otherwise the declared columns are cast.
    """
    schema = schema or SCHEMAS[name]
    path = table_path(root, name)
    key = (spark.sparkContext.applicationId, path)
    same_types = _SCHEMA_CHECKS.get(key)
    if same_types is None:
        df = spark.read.parquet(path)
        missing = missing_columns(df, schema)
        if missing:
            raise MissingColumnsError(f"{name} lacks columns {missing}")
        stored = {f.name: f.dataType for f in df.schema.fields}
        same_types = all(stored[f.name] == f.dataType for f in schema.fields)
        _SCHEMA_CHECKS[key] = same_types
        if not same_types:
            return conform(df, schema)
    if same_types:
        return spark.read.schema(schema).parquet(path)
    return conform(spark.read.parquet(path), schema)


# Size checks of dimension tables, per Spark application and input folder. The check only
# chooses a join strategy (broadcast or not), never a result, so it is done once per folder.
_SMALL_CHECKS: dict[tuple[str, str], dict[str, bool]] = {}


class Tables:
    """The input tables under one folder, each loaded on first use."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})
        self._overridden = set(overrides or {})
        self._small: dict[str, bool] | None = None

    def small(self, name: str) -> bool:
        """True when dimension table ``name`` has at most ``BROADCAST_ROW_LIMIT`` rows.

        All dimension tables are checked together in one job on first use, each count stopping
        just past the bound. Filters, projections and de-duplication of a checked table, and its
        joins to unique keys, inherit the bound, so lookups built from it may be broadcast.
        """
        key = (self.spark.sparkContext.applicationId, self.root)
        if self._small is None and not self._cache_overridden():
            self._small = _SMALL_CHECKS.get(key)
        if self._small is None:
            parts = [
                self[n].limit(BROADCAST_ROW_LIMIT + 1).groupBy().count().select(F.lit(n).alias("name"), "count")
                for n in DIMENSION_TABLES
            ]
            union = parts[0]
            for p in parts[1:]:
                union = union.unionByName(p)
            counts = {r["name"]: r["count"] for r in union.collect()}
            self._small = {n: counts.get(n, 0) <= BROADCAST_ROW_LIMIT for n in DIMENSION_TABLES}
            if not self._cache_overridden():
                _SMALL_CHECKS[key] = self._small
        return self._small.get(name, False)

    def _cache_overridden(self) -> bool:
        return bool(self._overridden)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]

    def stored(self, name: str) -> DataFrame:
        """The table as it is stored, for checks that a cast to the declared types would hide."""
        if name in self._overridden:
            return self._cache[name]
        return self.spark.read.parquet(table_path(self.root, name))

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy that uses ``df`` in place of the stored table ``name``."""
        return Tables(self.spark, self.root, {**self._cache, name: df})

    def load_all(self) -> "Tables":
        """Load every table now, so a missing column fails before any work starts."""
        for name in TABLE_NAMES:
            self[name]
        return self
