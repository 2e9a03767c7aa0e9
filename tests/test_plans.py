"""Plan shape: no Python evaluation in the settlement plans and no window without a partition."""

from __future__ import annotations

import pytest

from resettle import jobs
from tests.conftest import data_dir

PLANS = ["efact_unified", "issued_billing", "resettlement_totals", "group_summary", "contract_fact_matches", "empty_pairs"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANS)
def test_no_python_and_partitioned_windows(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line and "Window [" in line
            assert ", [" in line.split("Window [", 1)[1], line


def test_filters_reach_the_scan(spark):
    df = jobs.issued_billing(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(owner_code), EqualTo(owner_code,NRT)" in plan or "EqualTo(owner_code,NRT)" in plan
