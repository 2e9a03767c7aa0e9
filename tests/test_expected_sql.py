"""Every query with a SQL statement of its expected result returns the same rows as that SQL, on the sf0.01 tables and on
the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from resettle import jobs
from resettle.plans.expected import available, expected_sql
from tests.conftest import assert_same_rows, duck

NAMES = [n for n in available() if hasattr(jobs, n)]
# The summary's SQL names the matrix columns of the given contracts; other tables have others.
FIXED_COLUMNS = {"group_summary"}


@pytest.fixture(scope="module")
def cons():
    base = os.environ["TEST_DATA_DIR"]
    return {folder: duck(os.path.join(base, folder)) for folder in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_expected_sql(spark, cons, folder, name):
    if folder != "sf0.01" and name in FIXED_COLUMNS:
        pytest.skip("columns are named after the sf0.01 contracts")
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, cons[folder], expected_sql(name))
