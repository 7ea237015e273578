"""Residual trees, ensemble, evaluation, model storage and tier choice."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import D, usage_df
from wattspark.operators import features as X
from wattspark.operators import forecast as FC
from wattspark.operators import seasonal as S
from wattspark.plans import forecasting

TREES = 8


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(3)
    rows, rid = [], 0
    for user, days in ((1, 120), (2, 40), (3, 1)):
        for i in range(days):
            rid += 1
            y = (20 + user * 5 + 0.05 * i) * (1 + 0.3 * math.sin(2 * math.pi * i / 7)) + rng.uniform(-1, 1)
            rows.append((rid, user, "Acme", dt.date(2023, 1, 1) + dt.timedelta(days=i), round(y, 2), None))
    usage = usage_df(spark, rows)
    daily = X.daily_series(usage, ["user_id"])
    coefs = S.fit_seasonal(daily, ["user_id"]).cache()
    frame = FC.series_frame(daily, coefs, ["user_id"]).cache()
    model = FC.fit_residual(frame, ["user_id"], TREES).cache()
    return usage, daily, coefs, frame, model


def test_series_with_one_day_get_no_model(series):
    _, _, coefs, _, _ = series
    assert sorted(r.user_id for r in coefs.collect()) == [1, 2]


def test_residuals_add_up(series):
    _, _, _, frame, _ = series
    for r in frame.collect():
        assert r.yhat >= 0 and abs(r.y - (r.yhat + r.residual)) <= 1e-9 * max(1.0, abs(r.y))


def test_ensemble_laws(series):
    usage, _, coefs, _, model = series
    fc = FC.ensemble_forecast(usage.where("user_id < 3"), coefs, model, ["user_id"], 10).collect()
    assert len(fc) == 20
    for r in fc:
        assert 0 <= r.kwh_lower <= r.kwh <= r.kwh_upper and r.model_type == "ensemble"
        assert round(r.kwh, 4) == r.kwh


def test_holdout_identity_and_evaluation(series):
    _, _, _, frame, model = series
    hp = FC.holdout_predictions(frame, model, ["user_id"]).collect()
    assert {r.user_id for r in hp} == {1, 2}
    for r in hp:
        assert abs(r.ensemble - max(0.0, r.yhat + r.correction)) <= 1e-9
    ev = {r.user_id: r for r in FC.evaluate(frame, model, ["user_id"]).collect()}
    assert (ev[1].n, ev[1].h_seasonal, ev[1].h_residual) == (120, 12, 24)
    assert ev[1].ensemble_mae is not None and ev[2].n == 40 and ev[2].lift_pct is not None


def test_saved_models_predict_the_same(spark, series, tmp_path):
    usage, _, coefs, _, model = series
    FC.save_models(coefs, model, str(tmp_path))
    c2, m2 = FC.load_models(spark, str(tmp_path))
    a = FC.ensemble_forecast(usage.where("user_id < 3"), coefs, model, ["user_id"], 5)
    b = FC.ensemble_forecast(usage.where("user_id < 3"), c2, m2, ["user_id"], 5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_unreadable_models_are_skipped(spark, series, tmp_path):
    usage, _, coefs, _, model = series
    assert FC.load_models(spark, str(tmp_path)) == (None, None)
    folder = FC.save_models(coefs, None, str(tmp_path))
    c2, m2 = FC.load_models(spark, str(tmp_path))
    assert c2 is not None and m2 is None
    import os

    junk = os.path.join(str(tmp_path), "v9999999999999999999", "seasonal")
    os.makedirs(junk)
    with open(os.path.join(junk, "part-0.parquet"), "w") as f:
        f.write("made-up bytes, not a Parquet file")
    spark.createDataFrame([("v9999999999999999999",)], "version STRING").write.mode("append").parquet(
        os.path.join(str(tmp_path), "_versions"))
    c3, m3 = FC.load_models(spark, str(tmp_path))
    assert c3 is None and m3 is None and folder != junk


def test_newer_saves_replace_older_ones_for_readers(spark, series, tmp_path):
    usage, _, coefs, _, model = series
    FC.save_models(coefs, model, str(tmp_path))
    newer = coefs.where("user_id = 1")
    FC.save_models(newer, model, str(tmp_path))
    c, m = FC.load_models(spark, str(tmp_path))
    assert [r.user_id for r in c.collect()] == [1] and m is not None


def test_best_tier_falls_through(spark, series):
    usage, daily, coefs, _, model = series
    tiers = [
        FC.ensemble_forecast(usage.where("user_id < 3"), coefs, model, ["user_id"], 3),
        FC.linear_forecast(FC.linear_trend_fit(daily, ["user_id"]), ["user_id"], 3),
        FC.baseline_forecast(usage, ["user_id"], 3),
    ]
    got = {(r.user_id, r.step): r.model_type for r in FC.best_tier(tiers, ["user_id"]).collect()}
    assert got[(1, 1)] == "ensemble" and got[(2, 3)] == "ensemble" and got[(3, 1)] == "baseline"
    seasonal_only = FC.seasonal_forecast(coefs, X.last_dates(usage, ["user_id"]), ["user_id"], 3)
    got2 = {(r.user_id, r.step): r.model_type for r in FC.best_tier([seasonal_only, tiers[2]], ["user_id"]).collect()}
    assert got2[(1, 1)] == "seasonal" and got2[(3, 1)] == "baseline"


def test_feature_importance_ranks_known_names(series):
    *_, model = series
    top = FC.feature_importance(model, 5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5] and len({r.feature for r in top}) == 5
    assert all(top[i].importance >= top[i + 1].importance >= 0 for i in range(4))
    assert all(r.feature in X.FEATURES for r in top)


def test_one_series_does_not_change_another(spark, series):
    _, _, _, frame, model = series
    changed = frame.withColumn("residual", F.when(F.col("user_id") == 1, F.col("ds").cast("string").substr(9, 2).cast("double")).otherwise(F.col("residual")))
    other = {r.user_id: r for r in FC.fit_residual(changed, ["user_id"], TREES).collect()}
    before = {r.user_id: r for r in model.collect()}
    assert other[2] == before[2] and other[1] != before[1]


def test_held_out_rows_alone_can_be_corrected(series):
    _, _, _, frame, model = series
    whole = {(r.user_id, r.ds): r.correction for r in FC.correction(model, frame, ["user_id"]).collect()}
    some = FC.correction(model, frame, ["user_id"], only="test_residual").collect()
    assert len(some) == len(whole) and {r.test_residual for r in some} == {True, False}
    for r in some:
        assert r.correction == (whole[r.user_id, r.ds] if r.test_residual else None)


def test_linear_holdout_scores(spark):
    rows = [(i + 1, 1, "A", D(2024, 1, 1) + dt.timedelta(days=i), 10.0 + i, None) for i in range(30)]
    s = FC.linear_holdout_scores(X.daily_series(usage_df(spark, rows), ["user_id"]), ["user_id"]).first()
    assert (s.train_rows, s.test_rows) == (16, 14) and s.mae < 1e-9 and s.r2 == pytest.approx(1.0)
    assert F is not None


def test_automatic_training_skips_when_a_model_is_saved(spark, series, tmp_path):
    usage, *_ = series
    folder = str(tmp_path / "models")
    first = forecasting.train_models(spark, usage, ["user_id"], folder, automatic=True)
    again = forecasting.train_models(spark, usage, ["user_id"], folder, automatic=True)
    assert spark.read.parquet(folder + "/_versions").count() == 1
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    with pytest.raises(ValueError):
        forecasting.train_models(spark, usage.where("user_id < 0"), ["user_id"], str(tmp_path / "none"))


def test_forecasts_load_the_models_that_training_saved(spark, series, tmp_path, monkeypatch):
    usage, *_ = series
    usage.write.parquet(str(tmp_path / "energy_usage.parquet"))
    users = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id long")
    forecasting.train_per_user_models(spark, str(tmp_path))
    folder = forecasting.models_folder(spark, str(tmp_path), ["user_id"])

    def refuse(*_):
        raise AssertionError("fitted again")

    monkeypatch.setattr(forecasting, "_fit_and_save", refuse)
    forecast = lambda: {(r.user_id, r.step): r for r in forecasting.tiered_forecast(spark, usage, ["user_id"], folder, 3, users).collect()}
    found = forecast()
    assert {u: found[u, 1].model_type for u in range(1, 5)} == {1: "ensemble", 2: "ensemble", 3: "baseline", 4: "baseline"}
    coefs, models = FC.load_models(spark, folder)
    FC.save_models(coefs, models.where("user_id = 1").withColumn("base", F.col("base") + 100), folder)
    shifted = forecast()
    assert shifted[1, 1].kwh == pytest.approx(found[1, 1].kwh + 100, abs=1e-3)
    assert shifted[2, 1].model_type == "seasonal"


def test_forecasts_follow_a_table_that_changes(spark, series, tmp_path):
    """Only series with new, changed or removed readings are fitted again, and forecasts are those of models trained anew."""
    usage, *_ = series
    columns = usage.columns
    daily = lambda readings: X.daily_series(readings, ["user_id"])
    old, fresh = str(tmp_path / "old"), str(tmp_path / "fresh")
    forecasting.train_models(spark, usage, ["user_id"], old)
    copied = usage.where("user_id = 1").withColumn("id", F.col("id") + 100_000)
    later = usage.where("user_id <> 2").unionByName(copied.withColumn("user_id", F.lit(7).cast("long"))).unionByName(usage.where("user_id = 2").withColumn("date", F.date_add("date", 1)))
    nothing = usage.where("user_id = 1").limit(1).withColumn("kwh", F.lit(0.0)).withColumn("id", F.lit(999_999).cast("long"))
    later = later.unionByName(nothing).select(columns)  # no kWh on an old date: the series stays as it is

    forecast = lambda readings, folder: sorted(map(tuple, forecasting.tiered_forecast(spark, readings, ["user_id"], folder, 3).collect()), key=repr)
    found = forecast(later, old)
    versions = FC.saved_versions(spark, old)
    assert len(versions) == 2 and {r.user_id for r in spark.read.parquet(versions[1] + "/series").collect()} == {2, 7}
    assert {r.user_id for r in spark.read.parquet(versions[1] + "/seasonal").collect()} == {2, 7}
    assert found == forecast(later, fresh) and {r[0] for r in found} >= {1, 2, 7}
    assert forecast(later, old) == found and FC.saved_versions(spark, old) == versions

    short = later.where("user_id <> 7").unionByName(later.where("user_id = 7").orderBy("date", "id").limit(1))
    assert {r[0]: r for r in forecast(short, old)}[7] == {r[0]: r for r in forecast(short, str(tmp_path / "short"))}[7]


def test_linear_holdout_scores_match_numpy(spark, sf001):
    from wattspark.sources.tables import Tables

    daily = X.daily_series(Tables(spark, sf001).energy_usage, ["user_id"])
    series = {}
    for r in daily.collect():
        series.setdefault(r.user_id, []).append((r.ds, r.y))
    got = {r.user_id: r for r in FC.linear_holdout_scores(daily, ["user_id"]).collect()}
    checked = 0
    for user, pts in series.items():
        pts.sort()
        n = len(pts)
        h = max(14, n // 5) if n > 28 else max(1, n // 5)
        x = np.array([(d - pts[0][0]).days for d, _ in pts], dtype=float)
        y = np.array([v for _, v in pts])
        tx, ty = x[: n - h], y[: n - h]
        if len(set(tx)) < 2:
            assert user not in got
            continue
        slope, intercept = np.polyfit(tx, ty, 1)
        p = np.maximum(0.0, intercept + slope * x[n - h:])
        e = y[n - h:] - p
        r = got[user]
        assert (r.train_rows, r.test_rows) == (n - h, h)
        assert r.mae == pytest.approx(np.mean(np.abs(e)), rel=1e-6, abs=1e-6)
        assert r.rmse == pytest.approx(np.sqrt(np.mean(e * e)), rel=1e-6, abs=1e-6)
        checked += 1
    assert checked > 100


def test_a_noisy_line_with_one_break_has_few_trend_changes():
    days = np.arange(400.0)
    noise = np.random.default_rng(1).normal(0, 3, 400)
    fit = S.fit_series(days + 19000, 50 + 0.1 * days + 0.3 * np.maximum(days - 200, 0) + noise)
    changes = np.array(fit["deltas"])
    places = np.array(fit["changepoints"])[changes != 0]
    assert len(changes) == 25 and 1 <= len(places) <= 4
    assert abs(places - 0.5).max() < 0.1


def test_intervals_widen_with_the_distance_and_hold_most_held_out_days(spark):
    rng, rows = np.random.default_rng(7), []
    for series in range(60):
        slope = np.full(360, 0.1)
        for day in np.flatnonzero(rng.random(360) < 5 / 300):
            slope[day:] += rng.laplace(0, 0.3)
        values = 200 + np.cumsum(slope) + rng.normal(0, 4, 360)
        rows += [(series, dt.date(2023, 1, 1) + dt.timedelta(days=i), i, float(y)) for i, y in enumerate(values)]
    daily = spark.createDataFrame(rows, "user_id bigint, ds date, i int, y double")
    coefs = S.fit_seasonal(daily.where("i < 300").select("user_id", "ds", "y"), ["user_id"])
    out = S.predict_seasonal(coefs, daily.where("i >= 300"), ["user_id"]).withColumn("width", F.expr("yhat_upper - yhat_lower"))
    got = out.agg(
        F.avg(F.expr("int(y between yhat_lower and yhat_upper)")).alias("inside"),
        F.avg(F.expr("if(i = 300, width, null)")).alias("near"), F.avg(F.expr("if(i = 359, width, null)")).alias("far"),
    ).first()
    assert 0.65 <= got.inside <= 0.9
    assert got.far > 1.5 * got.near


def test_seasonal_fits_of_small_series_are_dealt_over_all_tasks(spark):
    daily = spark.range(400).selectExpr("id % 40 AS user_id", "date_add(DATE'2024-01-01', int(id / 40)) AS ds", "double(id % 7) AS y")
    fits = S.fit_seasonal(daily, ["user_id"])
    assert fits.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert fits.count() == 40


def test_seasonal_fits_of_many_series_are_those_of_each_alone():
    draw = np.random.default_rng(8)
    series = [(np.arange(n) + 19000, 20 + draw.normal(size=n).cumsum()) for n in (1, 2, 5, 40, 150, 400)]
    series.append((np.arange(30), np.full(30, np.nan)))
    found = S.fit_many(series)
    assert found == [S.fit_series(day, y) for day, y in series]
    assert [f and f["fit_rows"] for f in found] == [None, 2, 5, 40, 150, 400, None]
