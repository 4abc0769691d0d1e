"""Physical plans keep the properties the jobs rely on at scale."""

from folders import data_dir
from dimledger.operators import staging
from dimledger.plans import runs
from dimledger.sources.tables import TableFolder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_trims_hot_keys_before_the_shuffle_and_pushes_the_mark(spark):
    tables = TableFolder(spark, str(data_dir() / "sf0.01"))
    text = plan_text(staging.stage_latest(tables.log(), staging.mark_value(tables.history())))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "GreaterThan(ts_db" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_reports_run_without_python_udfs(spark):
    folder = str(data_dir() / "sf0.01")
    for job in (runs.case_only_changes, runs.as_of_join_changes, runs.dimension_invariants, runs.landing_batch_report):
        text = plan_text(job(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
