"""Reporting operators on the core fixture, and every job that has a SQL
SQL against DuckDB over the same tables."""

import importlib
import os
from datetime import timedelta

import duckdb
import pytest

from helpers import AS_OF, CORE_GOALS, CORE_USAGE, CORE_USERS, D, by_key, goals_df, norm, rows, usage_df, users_df
from wattspark.operators import alerts as A
from wattspark.operators import goals as G
from wattspark.operators import usage as U

TABLES = ["energy_usage", "app_users", "goals", "usage_submissions", "usage_patches", "goal_patches",
          "setting_patches", "sign_ins", "tip_replies"]


@pytest.fixture(scope="module")
def core(spark):
    return usage_df(spark, CORE_USAGE), users_df(spark, CORE_USERS), goals_df(spark, CORE_GOALS)


def test_company_benchmarks_core(core):
    usage, _, _ = core
    got = {(r.user_id, r.company): r for r in U.company_benchmarks(usage).collect()}
    acme = got[(1, "Acme")]
    assert (acme.total_kwh, acme.co2_kg, acme.days, acme.records, acme.avg_daily_kwh, acme.pct_of_total) == (
        105.0, 49.875, 4, 5, 26.25, 65.6)
    assert got[(1, "Borealis")].pct_of_total == 25.0 and got[(1, "acme")].pct_of_total == 9.4
    assert got[(2, "Acme")].pct_of_total == 0.0 and got[(2, "Solar")].co2_kg == -3.8
    assert got[(3, "Acme")].pct_of_total == 100.0
    assert [got[(1, c)].rank for c in ("Acme", "Borealis", "acme")] == [1, 2, 3]


def test_month_to_date_alerts_and_profile(core):
    usage, users, _ = core
    mtd = by_key(U.month_to_date(users, usage, AS_OF), "user_id")
    assert {k: v["month_to_date_kwh"] for k, v in mtd.items()} == {1: 100.0, 2: 0.0, 3: 12.5, 4: 0.0}
    assert [r.user_id for r in A.threshold_alerts(users, usage, AS_OF).collect()] == [1]
    prof = by_key(U.usage_profile(usage, AS_OF), "user_id")
    assert set(prof) == {1, 2, 3}
    assert (prof[1]["total_kwh"], prof[1]["co2_kg"], prof[1]["avg_daily_kwh"], prof[1]["peak_id"]) == (
        150.0, 71.25, 30.0, 4)
    assert prof[2]["avg_daily_kwh"] == 0.0 and prof[2]["peak_id"] == 8
    assert prof[1]["companies"] == ["Acme", "Borealis", "acme"]


def test_goal_progress_core(core):
    usage, _, goals = core
    got = by_key(G.goal_progress(goals, usage), "id")
    assert (got[1]["actual_kwh"], got[1]["actual_co2_kg"], got[1]["kwh_pct"], got[1]["co2_pct"]) == (
        60.0, 28.5, 120.0, 95.0)
    assert (got[2]["actual_kwh"], got[2]["kwh_pct"], got[2]["co2_pct"]) == (85.0, 85.0, None)
    assert (got[3]["kwh_pct"], got[3]["co2_pct"]) == (None, 0.0)
    assert (got[4]["actual_kwh"], got[4]["kwh_pct"]) == (0.0, 0.0)


def test_goal_forecast_adds_the_days_until_the_end_of_the_month(spark):
    usage = usage_df(spark, [
        (1, 1, "A", D(2024, 4, 1), 10.0, None), (2, 1, "A", D(2024, 4, 20), 20.5, None), (3, 1, "A", D(2024, 3, 31), 99.0, None),
        (4, 1, "A", D(2024, 4, 29), 500.0, None), (5, 2, "A", D(2023, 12, 1), 7.0, None), (6, 4, "A", D(2024, 3, 1), 7.0, None),
    ])
    goals = goals_df(spark, [
        (1, 1, "2024-4", 60.0, 100.0), (2, 1, "2024-04", 60.5, 0.0), (3, 2, "2024-04", 5.0, None), (4, 3, "2024-04", None, -1.0),
        (5, 1, "2024-05", 1.0, 1.0), (6, 4, "2024-04", 0.1, None),
    ])
    days = [(u, D(2024, 4, 1) + timedelta(days=i), 3.0) for u in (1, 4) for i in range(60)]
    forecasts = spark.createDataFrame(days, "user_id bigint, date date, kwh double")

    def run(as_of):
        columns = ["actual_kwh", "forecast_kwh", "projected_kwh", "kwh_at_risk", "co2_at_risk"]
        return {r.id: tuple(r[c] for c in columns) for r in G.goal_forecast(goals, usage, forecasts, as_of).collect()}

    assert run(D(2024, 4, 20)) == {
        1: (30.5, 30.0, 60.5, True, False), 2: (30.5, 30.0, 60.5, False, None),
        3: (0.0, None, 0.0, False, None), 4: (0.0, None, 0.0, None, True), 6: (0.0, 30.0, 30.0, True, None),
    }
    assert run(D(2024, 4, 30))[1][:2] == (530.5, 0.0)


def test_history_bounds_are_inclusive_and_positions_follow_dates(core):
    usage, _, _ = core
    h = U.usage_history(usage, "Acme", D(2024, 2, 14), D(2024, 3, 1))
    assert rows(h, "id", "position") == [(2, 1), (3, 2), (4, 3), (5, 4)]


def test_series_summary_pooled_core(core):
    usage, _, _ = core
    s = U.series_summary(usage, []).first()
    assert (s.records, s.days, s.min_y, s.max_y) == (10, 9, -8.0, 45.0)
    assert abs(s.mean_y - 19.166667) < 1e-6


def test_report_totals_cover_users_without_readings(core):
    usage, users, _ = core
    got = by_key(U.report_totals(users, usage, AS_OF), "user_id")
    assert got[4]["total_kwh_text"] == "0.00" and got[1]["total_kwh_text"] == "160.00"
    assert got[1]["total_co2_text"] == "76.00"


def test_one_users_rows_never_change_anothers_results(core, spark):
    usage, _, _ = core
    extra = usage_df(spark, [(99, 2, "Zed", D(2024, 3, 2), 1000.0, None)])
    a = {r.company: r for r in U.company_totals(usage).where("user_id = 1").collect()}
    b = {r.company: r for r in U.company_totals(usage.unionByName(extra)).where("user_id = 1").collect()}
    assert a == b


def test_repartitioning_changes_no_result(core):
    usage, _, _ = core
    assert rows(U.company_benchmarks(usage)) == rows(U.company_benchmarks(usage.repartition(7, "id")))


# ---------------------------------------------------------------------------
# Jobs against their SQL statements at sf0.01


#: Deviations and slopes are compared to eleven digits: both engines add up rounded doubles.
MOMENTS = {"rolling_std_7", "slope", "intercept"}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con
