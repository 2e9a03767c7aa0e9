"""Small hand-made input tables with odd rows, built as DataFrames with the declared schemas.

All names, codes and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from resettle.sources.tables import SCHEMAS, Tables

M1 = dt.date(2021, 1, 1)
M2 = dt.date(2021, 2, 1)
M3 = dt.date(2021, 3, 1)
TS = dt.datetime(2021, 2, 10, 8, 0, 0)


def make(spark: SparkSession, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[name])


def base_tables(spark: SparkSession, **overrides) -> Tables:
    """A tiny set of tables: owner NRT with contracts B1 and B1A of one generator, two groups."""
    data = {
        "supply_contracts": [
            ("NRT", "LIC 1", "Gen Uno", "B1", "GEN_UNO", "Gen Uno SpA", "GUno"),
            ("NRT", "LIC 1", "Gen Uno", "B1A", "GEN_UNO", "Gen Uno SpA", "GUno"),
            ("NRT", "LIC 2", "Gen Dos", "B2", "", None, "GDos"),
        ],
        "dist_groups": [(1, "Grupo Uno"), (2, "Grupo Dos"), (12, "Excluido")],
        "group_tags": [
            ("NRT", "efact", "D1|Dist Uno|GEN UNO|Sup|C-B1A|LIC 1 Bloque B1A", 1),
            ("NRT", "efact", "D1|Dist Uno|GEN UNO|Sup|C-B1A|LIC 1 Bloque B1A", 1),
            ("NRT", "efact", "D2|Dist Dos|gen dos  |Sup|C-B2|LIC 2 Bloque B2", 2),
            ("NRT", "efact", "D3|Dist Tres|GEN UNO|Sup|C-B1|LIC 1 Bloque B1", 12),
            ("NRT", "pnp", "D1|Dist Uno|GEN UNO|C-B1A", 1),
        ],
        "month_factors": [(M1, D("1.010000"), D("1.020000")), (M2, D("1.100000"), None)],
        "concepts": [("Energía Base", "Energía"), ("Potencia Base", "Potencia"), ("Otro", "Otros")],
        "busbars": [(1, "Barra 220"), (2, "Barra 110")],
        "efact_headers": [
            (10, M1, 2021, 1, "C1", "D1", "Dist Uno", "GEN UNO", "Sup", "C-B1A", "P1", "LIC 1 Bloque B1A",
             D("100.0000"), D("10.0000"), "S", TS),
            (11, M2, 2021, 2, "C1", "D2", "Dist Dos", "gen dos  ", "Sup", "C-B2", "P2", "LIC 2 Bloque B2",
             D("50.0000"), D("5.0000"), "S", TS),
            (12, M3, 2021, 3, "C1", "D1", None, "GEN UNO", "Sup", "C-B1A", "P1", "LIC 1 Bloque B1A",
             D("70.0000"), D("7.0000"), "S", TS),
            (13, M1, 2021, 1, "C1", "D3", "Dist Tres", "GEN UNO", "Sup", "C-B1", "P3", "LIC 1 Bloque B1",
             D("30.0000"), D("3.0000"), "S", TS),
        ],
        "efact_lines": [
            (100, 10, "Barra 220", D("100.0000"), D("10.0000"), D("2.000000"), D("3.000000"), D("200.0000"), D("30.0000")),
            (101, 11, "Barra 110", D("50.0000"), D("5.0000"), D("2.000000"), D("3.000000"), D("100.0000"), D("15.0000")),
            (102, 99, "Barra 110", D("1.0000"), D("1.0000"), D("1.000000"), D("1.000000"), D("1.0000"), D("1.0000")),
        ],
        "efact_pnp": [],
        "efact_dictionary": [],
        "efact_coded": [],
        "invoices": [
            (1, "NRT", M1, M1, TS, 500, "Factura", "LIC 1-B1", "Energía Base  ", "memo", "Gen Uno SpA", "D1", "b1 ",
             "GEN UNO SPA", "Dist Uno", "LIC 1", "Barra", "VENTA PPA ENERGIA", 1, D("10.0000"), D("2.000000"), D("20.0000")),
            (1, "NRT", M1, M1, TS, 500, "Factura", "LIC 1-B1", "Energía Base  ", "memo", "Gen Uno SpA", "D1", "b1 ",
             "GEN UNO SPA", "Dist Uno", "LIC 1", "Barra", "VENTA PPA ENERGIA", 1, D("10.0000"), D("2.000000"), D("20.0000")),
            (2, "NRT", M1, M1, TS, 500, "Factura", "LIC 1-B1", "potencia base", "memo", "Gen Uno SpA", "D1", "B1A",
             "Gen Uno", "Dist Uno", "LIC 1", "Barra", "VENTA PPA POTENCIA", 1, D("1.0000"), D("3.000000"), D("3.0000")),
            (3, "NRT", M1, M1, TS, None, "Factura", "LIC 1-B1", "Energía Base", "memo", "Gen Uno SpA", "D1", "B1",
             "Gen Uno", "Dist Uno", "LIC 1", "Barra", "VENTA PPA ENERGIA", 1, D("1.0000"), D("3.000000"), D("3.0000")),
            (4, "NRT", M1, M1, TS, 501, "Factura", "LIC 1-B1", "Otro", "memo", "Gen Uno SpA", "D1", "B1",
             "Gen Uno", "Dist Uno", "LIC 1", "Barra", "OTROS", 1, D("1.0000"), D("3.000000"), D("3.0000")),
            (5, "NRT", M1, M1, TS, 502, "Factura", "LIC 1-B1", "Energía Base", "memo", "Gen Uno SpA", "D1", "B1",
             "Gen Uno", "Dist Uno", "LIC 1", "Barra", "VENTA PPA ENERGIA", -1, D("1.0000"), D("3.000000"), D("3.0000")),
        ],
    }
    data.update(overrides)
    t = Tables(spark, "unused")
    for name, rows in data.items():
        t = t.with_table(name, make(spark, name, rows))
    return t
