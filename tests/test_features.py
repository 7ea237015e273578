"""Daily features, holdout rules, closed-form forecasts and metrics."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import AS_OF, CORE_USAGE, CORE_USERS, D, by_key, usage_df, users_df
from wattspark.operators import features as X
from wattspark.operators import forecast as FC
from wattspark.operators import seasonal as S


def daily(spark, values, gaps=False):
    start = dt.date(2024, 1, 1)
    rows = [(1, start + dt.timedelta(days=(3 * i if gaps else i)), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "user_id bigint, ds date, y double")


@pytest.mark.parametrize("gaps", [False, True])
def test_training_features_on_one_to_sixteen(spark, gaps):
    f = {r.y: r for r in X.training_features(daily(spark, range(1, 17), gaps), ["user_id"]).collect()}
    assert (f[1].lag_1, f[1].rolling_mean_7, f[1].rolling_std_7) == (0.0, 0.0, 0.0)
    assert (f[2].lag_1, f[2].rolling_mean_7, f[2].rolling_std_7) == (1.0, 1.0, 0.0)
    assert f[3].rolling_mean_7 == 1.5 and abs(f[3].rolling_std_7 - 0.707107) < 1e-6
    assert (f[8].lag_7, f[8].rolling_mean_7, f[8].rolling_mean_14) == (1.0, 4.0, 4.0)
    assert abs(f[8].rolling_std_7 - 2.160247) < 1e-6
    assert (f[16].lag_1, f[16].lag_7, f[16].lag_14, f[16].rolling_mean_7, f[16].rolling_mean_14) == (
        15.0, 9.0, 2.0, 12.0, 8.5)


def test_features_never_read_the_current_or_later_rows(spark):
    base = daily(spark, [5, 1, 9, 3, 7, 2, 8, 6, 4, 10, 11, 12, 13, 14, 15])
    changed = base.withColumn("y", F.when(F.col("ds") >= "2024-01-10", F.col("y") * 100).otherwise(F.col("y")))
    a = {r.ds: r for r in X.training_features(base, ["user_id"]).collect()}
    b = {r.ds: r for r in X.training_features(changed, ["user_id"]).collect()}
    cut = dt.date(2024, 1, 10)
    for d in a:
        if d <= cut:
            assert [a[d][c] for c in X.LAG_FEATURES] == [b[d][c] for c in X.LAG_FEATURES]


def test_holdout_sizes(spark):
    for n, (res, seas) in {4: (1, 4), 28: (5, 7), 29: (14, 7), 75: (15, 7), 100: (20, 10)}.items():
        s = X.holdout_split(daily(spark, range(n)), ["user_id"])
        assert s.where("test_residual").count() == res and s.where("test_seasonal").count() == seas


def test_lag_snapshot_and_baseline_core(spark):
    usage = usage_df(spark, CORE_USAGE)
    snap = by_key(X.lag_snapshot(usage, ["user_id"]), "user_id")
    assert (snap[1]["lag_1"], snap[1]["lag_7"], snap[1]["lag_14"]) == (15.0, 10.0, 10.0)
    assert abs(snap[1]["rolling_mean_7"] - 22.857143) < 1e-6 and abs(snap[1]["rolling_std_7"] - 13.054048) < 1e-6
    assert (snap[2]["lag_1"], snap[2]["lag_7"], snap[2]["rolling_mean_7"], snap[2]["rolling_std_7"]) == (
        -8.0, 8.0, 0.0, 8.0)
    assert snap[3]["rolling_std_7"] == 0.0
    base = FC.baseline_for_users(users_df(spark, CORE_USERS), usage, 2, AS_OF)
    got = {(r.user_id, r.step): (r.date, r.kwh) for r in base.collect()}
    assert got[(1, 1)] == (D(2024, 4, 3), 0.0) and got[(2, 1)] == (D(2024, 3, 7), 0.0)
    assert got[(3, 2)] == (D(2024, 3, 17), 12.5) and got[(4, 1)] == (D(2024, 3, 16), None)


def test_gap_series_baseline_and_line(spark):
    usage = usage_df(spark, [(1, 1, "A", D(2024, 1, 1), 10.0, None), (2, 1, "A", D(2024, 1, 2), 12.0, None),
                             (3, 1, "A", D(2024, 1, 5), 18.0, None)])
    b = [r.kwh for r in FC.baseline_forecast(usage, ["user_id"], 3).orderBy("step").collect()]
    assert b == [24.0, 30.0, 36.0]
    fit = FC.linear_trend_fit(X.daily_series(usage, ["user_id"]), ["user_id"])
    r = fit.first()
    assert (r.slope, r.intercept) == (2.0, 10.0)
    lin = FC.linear_forecast(fit, ["user_id"], 3).orderBy("step").collect()
    assert [x.kwh for x in lin] == [20.0, 22.0, 24.0] and lin[0].date == D(2024, 1, 6)


@pytest.mark.parametrize("days,expected", [(0, 1), (7, 7), (500, 90), (None, 7)])
def test_horizon_is_clamped(spark, days, expected):
    usage = usage_df(spark, [(1, 1, "A", D(2024, 1, 1), 10.0, None)])
    assert FC.baseline_forecast(usage, ["user_id"], days).count() == expected


def test_metrics_and_lift(spark):
    df = spark.createDataFrame(
        [(10.0, 12.0, 14.0), (20.0, 18.0, 16.0), (30.0, 33.0, 35.0), (40.0, 41.0, 43.0)], "y double, p double, s double")
    r = df.agg(*FC._errors(F.col("y") - F.col("p"), F.col("y"), F.lit(True), "m"),
               F.avg(F.abs(F.col("y") - F.col("s"))).alias("ms")).first()
    assert r.m_mae == 2.0 and abs(r.m_rmse - 2.121320) < 1e-6 and abs(r.m_r2 - 0.964) < 1e-9
    assert (r.ms - r.m_mae) / r.ms * 100 == 50.0


def test_seasonal_model_recovers_weekly_series(spark):
    rows = []
    for i in range(140):
        y = (100 + 0.5 * i) * (1 + 0.2 * math.sin(2 * math.pi * i / 7))
        rows.append((1, dt.date(2024, 1, 1) + dt.timedelta(days=i), y))
    d = spark.createDataFrame(rows, "user_id bigint, ds date, y double")
    coefs = S.fit_seasonal(d, ["user_id"])
    last = d.groupBy("user_id").agg(F.max("ds").alias("last_date"))
    fc = FC.seasonal_forecast(coefs, last, ["user_id"], 14).collect()
    assert len(fc) == 14
    for r in fc:
        i = 139 + r.step
        true = (100 + 0.5 * i) * (1 + 0.2 * math.sin(2 * math.pi * i / 7))
        assert abs(r.kwh / true - 1) < 0.01
        assert 0 <= r.kwh_lower <= r.kwh <= r.kwh_upper


def test_yearly_terms_start_at_365_rows(spark):
    for n, terms in ((364, 0), (365, 20)):
        rows = [(1, dt.date(2022, 1, 1) + dt.timedelta(days=i), 50.0 + (i % 7)) for i in range(n)]
        c = S.fit_seasonal(spark.createDataFrame(rows, "user_id bigint, ds date, y double"), ["user_id"]).first()
        assert len(c.yearly) == terms


def test_double_clip_of_the_ensemble(spark):
    df = spark.createDataFrame([(-5.0, -2.0, 4.0, 3.0), (-5.0, -2.0, 4.0, -3.0)], "lo double, pt double, hi double, c double")

    def adj(c):
        return S.non_negative(S.non_negative(c) + F.col("c"))

    got = [tuple(r) for r in df.select(adj("lo"), adj("pt"), adj("hi")).collect()]
    assert got == [(3.0, 3.0, 7.0), (0.0, 0.0, 1.0)]


def test_non_negative_keeps_null(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (2.0,)], "x double")
    assert [r.v for r in df.select(S.non_negative("x").alias("v")).collect()] == [None, 0.0, 2.0]


def test_seasonal_model_follows_a_trend_break_under_noise(spark):
    import random

    rng = random.Random(5)
    rows = []
    for i in range(200):
        level = 100 + 0.5 * i if i < 100 else 150 + 2.0 * (i - 100)
        y = level * (1 + 0.2 * math.sin(2 * math.pi * i / 7)) * (1 + 0.03 * rng.gauss(0, 1))
        rows.append((1, dt.date(2024, 1, 1) + dt.timedelta(days=i), y))
    d = spark.createDataFrame(rows, "user_id bigint, ds date, y double")
    coefs = S.fit_seasonal(d, ["user_id"])
    last = d.groupBy("user_id").agg(F.max("ds").alias("last_date"))
    for r in FC.seasonal_forecast(coefs, last, ["user_id"], 14).collect():
        i = 199 + r.step
        true = (150 + 2.0 * (i - 100)) * (1 + 0.2 * math.sin(2 * math.pi * i / 7))
        assert abs(r.kwh / true - 1) < 0.05
        assert r.kwh_lower < r.kwh < r.kwh_upper
