"""Data-quality checks on hand-made tables (all values made up for the tests)."""

from __future__ import annotations

import os
import tempfile
from resettle.sources.tables import load_table, MissingColumnsError


def test_loader_fails_on_missing_columns(spark):
    root = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(1,)], "group_id long").write.parquet(os.path.join(root, "dist_groups.parquet"))
    try:
        load_table(spark, root, "dist_groups")
    except MissingColumnsError as e:
        assert "group_name" in str(e)
    else:
        raise AssertionError("a missing column must fail the load")


def test_owner_scan_refuses_non_identifiers(spark):
    from resettle.sources.owner_scan import owner_table_scan

    for bad in ["invoices;drop", "../x", "inv oices", "facturación", ""]:
        try:
            owner_table_scan(spark, "unused", bad, "SUR")
        except ValueError:
            continue
        raise AssertionError(f"{bad!r} must be refused")


def test_bound_parameters_are_values(spark):
    from resettle.sources.owner_scan import bound_parameter_query

    df = spark.createDataFrame([("NRT", 1), ("SUR", 2), ("x' OR '1'='1", 3)], "owner_code string, n int")
    out = bound_parameter_query(spark, "SELECT sum(n) AS s FROM t WHERE owner_code = ?", ["x' OR '1'='1"], {"t": df})
    assert out.first()["s"] == 3
