"""Shared fixtures: a local Spark session, the input folders, and a DuckDB comparison helper.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("resettle-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="resettle-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        return _norm_value(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 2) if isinstance(v, float) else str(v)) for v in row)


def rows_equal(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_df, con, sql: str, columns=None):
    """The Spark result and the SQL result hold the same rows (as multisets), doubles within tolerance."""
    cols = columns or spark_df.columns
    got = [tuple(_norm_value(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert [n.lower() for n in names] == [c.lower() for c in spark_df.columns] or set(cols) <= set(names), (
        f"columns differ: {names} vs {spark_df.columns}"
    )
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm_value(r[i]) for i in idx) for r in res.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
