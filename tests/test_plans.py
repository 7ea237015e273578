"""Physical plans: filters reach the scan, only needed columns are read, and
relational jobs run without Python stages."""

import pytest

from wattspark.plans import changes, forecasting, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_bounds_reach_the_parquet_scan(spark, sf001):
    p = plan(reports.company_benchmarks(spark, sf001, "2022-01-01", "2025-12-31"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(reports.company_totals(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,company:string,kwh:double>" in p


@pytest.mark.parametrize("job", [
    reports.company_benchmarks, reports.usage_history, reports.usage_profile, reports.monthly_totals,
    changes.goal_progress, changes.validate_usage_submissions, forecasting.training_features,
    forecasting.lag_snapshot, forecasting.baseline_forecast,
])
def test_relational_jobs_have_no_python_stage(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert not any(n in p for n in PYTHON_NODES)


def test_date_partitioned_readings_prune_folders(spark, tmp_path):
    import datetime as dt

    from helpers import usage_df
    from wattspark.operators import usage as U
    from wattspark.sources.tables import read_table

    rows = [(i, 1, "A", dt.date(2024, 1, 1) + dt.timedelta(days=i % 20), 1.0, None) for i in range(1, 101)]
    usage_df(spark, rows).write.partitionBy("date").parquet(str(tmp_path / "energy_usage.parquet"))
    usage = read_table(spark, str(tmp_path), "energy_usage")
    df = U.company_benchmarks(usage, dt.date(2024, 1, 5), dt.date(2024, 1, 9))
    p = plan(df)
    assert "PartitionFilters: [isnotnull(date" in p
    assert df.first().records == 25
