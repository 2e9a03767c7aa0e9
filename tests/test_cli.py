from resettle.__main__ import main
from resettle.sinks import store
from tests.conftest import data_dir


def test_query_command_writes_parquet(spark):
    out = f"{store.work_dir(spark)}/pairs"
    assert main(["query", "pair_grid", "--root", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 216


def test_unknown_query_is_refused(spark):
    assert main(["query", "no_such_query", "--root", data_dir("sf0.001"), "--out", "unused"]) == 2


def test_run_command_stores_summaries(spark):
    work = store.work_dir(spark)
    assert main(["run", "--root", data_dir("sf0.001"), "--store", work, "--no-reports"]) == 0
    assert spark.read.parquet(f"{work}/resettlement_totals").count() == 216
