"""Feature, model and forecast jobs over the daily series of the readings.

Model-training jobs save their models in the shared folder, under a name made from
the tables' path and the series' keys, and forecasting jobs load them from there. Daily series and fitted coefficients
are checkpointed there as well, which cuts the lineage before the iterative
model fitting.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattspark.operators import features as X
from wattspark.operators import forecast as FC
from wattspark.operators import goals as G
from wattspark.operators import seasonal as S
from wattspark.plans import defaults as P
from wattspark.plans.sql import d, exact_sum, r
from wattspark.session import lasting_folder, shared_folder
from wattspark.sources.tables import Tables

USER = ["user_id"]
SUPPLIER = ["user_id", "company"]
POOLED: list[str] = []

_DAILY_SQL = f"""daily AS (
  SELECT user_id, date AS ds, {exact_sum("kwh")}::VARCHAR::DOUBLE AS y FROM energy_usage GROUP BY user_id, date
)"""


def _daily(spark: SparkSession, tables: str, keys: list[str]) -> DataFrame:
    return X.daily_series(Tables(spark, tables).energy_usage, keys)


# --------------------------------------------------------------------------
# Features


def training_features(spark: SparkSession, tables: str) -> DataFrame:
    """The 13-column feature matrix of every user's daily series."""
    return X.training_features(_daily(spark, tables, USER), USER)


TRAINING_FEATURES_SQL = f"""
WITH {_DAILY_SQL},
w AS (
  SELECT *,
    count(y) OVER p7 AS n7,
    sum(y::DECIMAL(38,10)) OVER p7 AS s7, sum(y::DECIMAL(38,10)) OVER p14 AS s14, count(y) OVER p14 AS n14,
    stddev_samp(y) OVER p7 AS std7,
    lag(y, 1) OVER o AS l1, lag(y, 7) OVER o AS l7, lag(y, 14) OVER o AS l14
  FROM daily
  WINDOW o AS (PARTITION BY user_id ORDER BY ds),
         p7 AS (PARTITION BY user_id ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         p14 AS (PARTITION BY user_id ORDER BY ds ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT user_id, ds, y, (isodow(ds) - 1)::INTEGER AS day_of_week, dayofyear(ds)::INTEGER AS day_of_year,
  month(ds)::INTEGER AS month, quarter(ds)::INTEGER AS quarter,
  (CASE WHEN isodow(ds) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend,
  weekofyear(ds)::INTEGER AS week_of_year, day(ds)::INTEGER AS day_of_month,
  coalesce(l1, 0.0e0) AS lag_1, coalesce(l7, 0.0e0) AS lag_7, coalesce(l14, 0.0e0) AS lag_14,
  CASE WHEN n7 > 0 THEN s7::VARCHAR::DOUBLE / n7 ELSE 0.0e0 END AS rolling_mean_7,
  CASE WHEN n14 > 0 THEN s14::VARCHAR::DOUBLE / n14 ELSE 0.0e0 END AS rolling_mean_14,
  coalesce(std7, 0.0e0) AS rolling_std_7
FROM w
"""


def lag_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast-time lag features of every user with readings."""
    return X.lag_snapshot(Tables(spark, tables).energy_usage, USER)


LAG_SNAPSHOT_SQL = """
WITH k AS (
  SELECT user_id, kwh, row_number() OVER (PARTITION BY user_id ORDER BY date DESC, id DESC) AS rank
  FROM energy_usage
), t AS (SELECT * FROM k WHERE rank <= 14)
SELECT user_id,
  arg_max(kwh, rank) FILTER (WHERE rank = 1) AS lag_1,
  arg_max(kwh, rank) FILTER (WHERE rank <= 7) AS lag_7,
  arg_max(kwh, rank) AS lag_14,
  (sum(kwh::DECIMAL(38,10)) FILTER (WHERE rank <= 7))::VARCHAR::DOUBLE / count(*) FILTER (WHERE rank <= 7)
    AS rolling_mean_7,
  sum(kwh::DECIMAL(38,10))::VARCHAR::DOUBLE / count(*) AS rolling_mean_14,
  stddev_pop(kwh) FILTER (WHERE rank <= 7) AS rolling_std_7
FROM t GROUP BY user_id
"""


def holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    """Test rows of every user's daily series under both holdout rules."""
    s = X.holdout_split(_daily(spark, tables, USER), USER)
    return s.select("user_id", "ds", F.col("row_no").cast("int"), "n", "test_residual", "test_seasonal")


HOLDOUT_SPLIT_SQL = f"""
WITH {_DAILY_SQL},
n AS (SELECT user_id, ds, row_number() OVER (PARTITION BY user_id ORDER BY ds)::INTEGER AS row_no,
             (count(*) OVER (PARTITION BY user_id))::INTEGER AS n FROM daily),
h AS (SELECT *, CASE WHEN n > 28 THEN greatest(14, n // 5) ELSE greatest(1, n // 5) END AS hr,
             least(n, greatest(7, n // 10)) AS hs FROM n)
SELECT user_id, ds, row_no, n, row_no > n - hr AS test_residual, row_no > n - hs AS test_seasonal FROM h
"""


def forecast_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast dates of every user."""
    t = Tables(spark, tables)
    return X.forecast_dates(t.app_users, t.energy_usage, P.FORECAST_DAYS, P.AS_OF)


FORECAST_DATES_SQL = f"""
WITH l AS (SELECT user_id, max(date) AS last_date FROM energy_usage GROUP BY user_id)
SELECT u.id AS user_id, s.step::INTEGER AS step,
       (coalesce(l.last_date, {d(P.AS_OF)}) + s.step::INTEGER) AS date, l.last_date IS NOT NULL AS has_history
FROM app_users u LEFT JOIN l ON l.user_id = u.id CROSS JOIN range(1, {X.clamp_horizon(P.FORECAST_DAYS) + 1}) s(step)
"""


def future_features(spark: SparkSession, tables: str) -> DataFrame:
    """Feature rows of every future forecast date of every user with readings."""
    return X.future_features(Tables(spark, tables).energy_usage, USER, P.FORECAST_DAYS)


FUTURE_FEATURES_SQL = f"""
WITH snap AS ({LAG_SNAPSHOT_SQL}),
l AS (SELECT user_id, max(date) AS last_date FROM energy_usage GROUP BY user_id),
s AS (SELECT l.user_id, st.step::INTEGER AS step, l.last_date + st.step::INTEGER AS date
      FROM l CROSS JOIN range(1, {X.clamp_horizon(P.FORECAST_DAYS) + 1}) st(step))
SELECT s.user_id, s.step, s.date, (isodow(s.date) - 1)::INTEGER AS day_of_week,
  dayofyear(s.date)::INTEGER AS day_of_year, month(s.date)::INTEGER AS month, quarter(s.date)::INTEGER AS quarter,
  (CASE WHEN isodow(s.date) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend,
  weekofyear(s.date)::INTEGER AS week_of_year, day(s.date)::INTEGER AS day_of_month,
  lag_1, lag_7, lag_14, rolling_mean_7, rolling_mean_14, rolling_std_7
FROM s JOIN snap ON snap.user_id = s.user_id
"""


def usage_trend_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Rising, falling or flat label of every user's daily usage."""
    indexed = X.with_day_index(_daily(spark, tables, USER), USER)
    fit = X.least_squares(indexed, USER)
    tol = float(P.TREND_TOLERANCE)
    label = (
        F.when(F.col("slope").isNull(), F.lit(None).cast("string"))
        .when(F.col("slope") > tol, F.lit("rising"))
        .when(F.col("slope") < -tol, F.lit("falling"))
        .otherwise(F.lit("flat"))
    )
    return fit.select("user_id", F.col("n").alias("days"), "slope", label.alias("label"))


_LSQ_SQL = """
x AS (SELECT *, date_diff('day', min(ds) OVER (PARTITION BY user_id), ds) AS x FROM {src}),
f AS (
  SELECT user_id, count(*) AS n, sum(x)::DOUBLE AS sx, CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
         sum(y::DECIMAL(38,10))::VARCHAR::DOUBLE AS sy_exact, min(ds) AS first_date, max(ds) AS last_date
  FROM x GROUP BY user_id
)"""


USAGE_TREND_LABELS_SQL = f"""
WITH {_DAILY_SQL}, {_LSQ_SQL.format(src="daily")}
SELECT user_id, n AS days, slope,
  CASE WHEN slope IS NULL THEN NULL WHEN slope > {P.TREND_TOLERANCE!r}e0 THEN 'rising'
       WHEN slope < -{P.TREND_TOLERANCE!r}e0 THEN 'falling' ELSE 'flat' END AS label
FROM f
"""


def linear_trend_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Straight-line trend of every user's daily energy."""
    return FC.linear_trend_fit(_daily(spark, tables, USER), USER)


LINEAR_TREND_FIT_SQL = f"""
WITH {_DAILY_SQL}, {_LSQ_SQL.format(src="daily")}
SELECT user_id, n, first_date, last_date, slope, (sy_exact - slope * sx) / n AS intercept
FROM f WHERE n >= 2
"""


def linear_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Next days of every user from the straight-line trend."""
    fit = FC.linear_trend_fit(_daily(spark, tables, USER), USER)
    return FC.linear_forecast(fit, USER, P.FORECAST_DAYS)


def _sql_r4_clip(x: str) -> str:
    return r(f"(CASE WHEN ({x}) < 0 THEN 0.0e0 ELSE ({x}) END)", 4)


LINEAR_FORECAST_SQL = f"""
WITH {_DAILY_SQL}, {_LSQ_SQL.format(src="daily")},
g AS (SELECT *, (sy_exact - slope * sx) / n AS intercept FROM f WHERE n >= 2),
p AS (SELECT user_id, s.step::INTEGER AS step, last_date + s.step::INTEGER AS date,
             intercept + slope * (date_diff('day', first_date, last_date) + s.step) AS v
      FROM g CROSS JOIN range(1, {X.clamp_horizon(P.FORECAST_DAYS) + 1}) s(step))
SELECT user_id, step, date, {_sql_r4_clip("v")} AS kwh, {_sql_r4_clip("v")} AS kwh_lower,
       {_sql_r4_clip("v")} AS kwh_upper, 'linear' AS model_type
FROM p
"""


def linear_holdout_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Holdout error of every user's straight-line trend."""
    return FC.linear_holdout_scores(_daily(spark, tables, USER), USER)


def baseline_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Naive forecast of every user."""
    t = Tables(spark, tables)
    return FC.baseline_for_users(t.app_users, t.energy_usage, P.FORECAST_DAYS, P.AS_OF)


BASELINE_FORECAST_SQL = f"""
WITH k AS (SELECT user_id, kwh, date, row_number() OVER (PARTITION BY user_id ORDER BY date DESC, id DESC) AS rk
           FROM energy_usage),
b AS (SELECT user_id, max(kwh) FILTER (WHERE rk = 1) AS last, max(kwh) FILTER (WHERE rk = 2) AS prev,
             max(date) AS last_date FROM k WHERE rk <= 2 GROUP BY user_id),
p AS (SELECT u.id AS user_id, s.step::INTEGER AS step,
             coalesce(b.last_date, {d(P.AS_OF)}) + s.step::INTEGER AS date,
             b.last + coalesce(b.last - b.prev, 0.0e0) * s.step AS v
      FROM app_users u LEFT JOIN b ON b.user_id = u.id
      CROSS JOIN range(1, {X.clamp_horizon(P.FORECAST_DAYS) + 1}) s(step))
SELECT user_id, step, date, {_sql_r4_clip("v")} AS kwh, {_sql_r4_clip("v")} AS kwh_lower,
       {_sql_r4_clip("v")} AS kwh_upper, 'baseline' AS model_type
FROM p
"""


# --------------------------------------------------------------------------
# Seasonal and residual models


def _models(spark: SparkSession, tables: str, keys: list[str]):
    """The per-row frame of the series of ``keys`` and their residual models, each
    checkpointed, so that no later step fits anything again."""
    shared_folder(spark)
    daily = _daily(spark, tables, keys).checkpoint()
    coefs = S.fit_seasonal(daily, keys).checkpoint()
    frame = FC.series_frame(daily, coefs, keys).checkpoint()
    return coefs, frame, FC.fit_residual(frame, keys).checkpoint()


def seasonal_model_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Seasonal model coefficients of every user's daily series."""
    return S.fit_seasonal(_daily(spark, tables, USER), USER)


def seasonal_residuals(spark: SparkSession, tables: str) -> DataFrame:
    """In-sample residuals of every user's seasonal model."""
    daily = _daily(spark, tables, USER)
    shared_folder(spark)
    coefs = S.fit_seasonal(daily, USER).checkpoint()
    fitted = S.predict_seasonal(coefs, daily, USER)
    return fitted.select(
        "user_id", "ds", "y", S.non_negative("yhat").alias("yhat")
    ).withColumn("residual", F.col("y") - F.col("yhat"))


def residual_model_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the residual trees on every user's series; return the training rows
    with the residual and the model's fitted correction."""
    _, frame, models = _models(spark, tables, USER)
    fitted = FC.correction(models, frame.where(~F.col("test_residual")), USER)
    return fitted.select("user_id", "ds", "y", "yhat", "residual", "correction")


def ensemble_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Seasonal forecast corrected by the residual trees for every user with
    a model."""
    usage = Tables(spark, tables).energy_usage
    coefs, _, models = _models(spark, tables, USER)
    return FC.ensemble_forecast(usage.join(coefs.select("user_id"), "user_id", "left_semi"), coefs, models, USER,
                                P.FORECAST_DAYS)


def holdout_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Seasonal, correction and ensemble values on every user's test rows."""
    _, frame, models = _models(spark, tables, USER)
    return FC.holdout_predictions(frame, models, USER)


def model_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Holdout error of the models of every user's series."""
    _, frame, models = _models(spark, tables, USER)
    return FC.evaluate(frame, models, USER)


def residual_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """The five most important features of the residual trees fitted to the
    pooled daily series."""
    return FC.feature_importance(_models(spark, tables, POOLED)[2])


def train_models(spark: SparkSession, usage: DataFrame, keys: list[str], folder: str, automatic: bool = False) -> DataFrame:
    """Fit the seasonal and residual models of the series of ``keys``, save
    them under ``folder`` (replacing earlier ones) and evaluate the saved
    copies. In ``automatic`` mode, where a seasonal model is already saved there,
    only series that have changed since are fitted. Raises on
    empty input. Returns the evaluation with ``short`` (fewer than 14 rows)."""
    shared_folder(spark)
    daily = X.daily_series(usage, keys).checkpoint()
    if daily.isEmpty():
        raise ValueError("no readings to train on")
    if automatic and FC.models_saved(spark, folder):
        refresh_models(daily, keys, folder)
    else:
        _fit_and_save(daily, keys, folder)
    coefs, models = FC.load_models(spark, folder)
    metrics = FC.evaluate(FC.series_frame(daily, coefs, keys), models, keys)
    return metrics.withColumn("short", F.col("n") < 14)


def _fit_and_save(daily: DataFrame, keys: list[str], folder: str, changed: DataFrame | None = None) -> None:
    """Fit and save models of all series of ``daily``, or of the ``changed`` ones alone."""
    if changed is not None:
        daily = daily.join(changed.select(*keys), keys, "left_semi").checkpoint()
    coefs = S.fit_seasonal(daily, keys).checkpoint()
    marks = FC.series_marks(daily, keys) if changed is None else changed
    FC.save_models(coefs, FC.fit_residual(FC.series_frame(daily, coefs, keys), keys), folder, marks, update=changed is not None)


def refresh_models(daily: DataFrame, keys: list[str], folder: str) -> None:
    """Fit the models saved under ``folder`` anew for the series of ``daily`` that are new or have
    changed since, and leave the others as they are. Models that were saved without the marks
    of their series are taken to fit."""
    saved = FC.load_marks(daily.sparkSession, folder)
    if saved is None:
        return
    changed = FC.changed_series(FC.series_marks(daily, keys), saved, keys).checkpoint()
    if not changed.isEmpty():
        _fit_and_save(daily, keys, folder, changed if keys else None)


def models_folder(spark: SparkSession, tables: str, keys: list[str]) -> str:
    """Where the models of the series of ``keys`` in ``tables`` are kept for later runs."""
    table = hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(lasting_folder(spark), "models", table, "-".join(keys) or "everyone")


_METRIC_COLUMNS = [
    "n", "h_seasonal", "h_residual", "short", "seasonal_mae", "seasonal_rmse", "residual_mae",
    "residual_rmse", "residual_r2", "ensemble_mae", "ensemble_rmse", "ensemble_r2", "lift_pct",
]


def train_forecast_models(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the shared forecaster of everyone's summed daily usage, which is
    trained and saved where none is saved yet."""
    usage = Tables(spark, tables).energy_usage
    m = train_models(spark, usage, POOLED, models_folder(spark, tables, POOLED), automatic=True)
    return m.select(F.lit(None).cast("bigint").alias("user_id"), *_METRIC_COLUMNS)


def train_per_user_models(spark: SparkSession, tables: str) -> DataFrame:
    """Train, save and evaluate a forecaster per user's daily series, replacing those
    that ``forecast_usage`` has used so far."""
    usage = Tables(spark, tables).energy_usage
    return train_models(spark, usage, USER, models_folder(spark, tables, USER)).select("user_id", *_METRIC_COLUMNS)


def tiered_forecast(spark: SparkSession, usage: DataFrame, keys: list[str], folder: str, days: int | None,
                    users: DataFrame | None = None, as_of=P.AS_OF) -> DataFrame:
    """Next ``days`` of each series of ``usage`` from the best tier of the models saved under
    ``folder``. Where none were ever saved, they are trained first, and those of series that
    have changed since are trained anew. With ``users``, those without readings get empty
    rows after ``as_of``."""
    shared_folder(spark)
    daily = X.daily_series(usage, keys).checkpoint()
    if FC.saved_versions(spark, folder):
        refresh_models(daily, keys, folder)
    else:
        _fit_and_save(daily, keys, folder)
    coefs, models = FC.load_models(spark, folder)
    tiers = []
    if coefs is not None:
        modelled = usage.join(coefs.select(*keys), keys, "left_semi")
        tiers.append(FC.seasonal_forecast(coefs, X.last_dates(modelled, keys), keys, days))
        if models is not None:
            tiers.append(FC.ensemble_forecast(modelled, coefs, models, keys, days))
    tiers.append(FC.linear_forecast(FC.linear_trend_fit(daily, keys), keys, days))
    if users is None:
        tiers.append(FC.baseline_forecast(usage, keys, days))
    else:
        tiers.append(FC.baseline_for_users(users, usage, days, as_of))
    return FC.best_tier(tiers, keys)


def forecast_usage(spark: SparkSession, tables: str, days: int | None = P.FORECAST_DAYS, as_of=P.AS_OF) -> DataFrame:
    """Next days of every user from the best tier of the models that
    ``train_per_user_models`` has saved."""
    t = Tables(spark, tables)
    return tiered_forecast(spark, t.energy_usage, USER, models_folder(spark, tables, USER), days, t.app_users, as_of)


def forecast_by_company(spark: SparkSession, tables: str, days: int | None = P.FORECAST_DAYS) -> DataFrame:
    """Next days of every user and supplier from the best tier of their saved models."""
    usage = Tables(spark, tables).energy_usage
    return tiered_forecast(spark, usage, SUPPLIER, models_folder(spark, tables, SUPPLIER), days)


def goal_forecast(spark: SparkSession, tables: str, as_of=P.AS_OF) -> DataFrame:
    """Goals of the month of ``as_of`` that their owners are about to miss: the use so far plus
    the forecast of the remaining days, from models that know no later reading."""
    t = Tables(spark, tables)
    owners = G.goals_of_month(t.goals, as_of).select("user_id").distinct()
    known = t.energy_usage.where(F.col("date") <= F.lit(as_of)).join(owners, "user_id", "left_semi")
    # Their series end at as_of, so these models are kept apart from those of whole series.
    folder = models_folder(spark, tables, USER) + "-for-goals"
    return G.goal_forecast(t.goals, known, tiered_forecast(spark, known, USER, folder, X.MAX_HORIZON), as_of)
