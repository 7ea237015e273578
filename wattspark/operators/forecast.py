"""Daily forecasts per series, from closed-form tiers to the fitted ensemble.

A series is the readings of ``keys`` (``["user_id"]`` per user,
``["user_id", "company"]`` per supplier, ``[]`` for everyone pooled). Tiers,
best first:

* ``ensemble``: the seasonal model corrected by boosted trees fitted to its
  residuals,
* ``seasonal``: the seasonal model alone,
* ``linear``: a least-squares line of daily totals on days since the first,
* ``baseline``: the last reading extended by the last change between readings.

Both models are fitted to each series by itself (``seasonal``, ``residual``).
"""

from __future__ import annotations

import logging
import os
import time

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattspark.functions import round_exact
from wattspark.operators import features as X
from wattspark.operators import residual as R
from wattspark.operators import seasonal as S
from wattspark.operators.numbering import top_k_within
from wattspark.functions import date_value

log = logging.getLogger(__name__)

FORECAST_COLUMNS = ["step", "date", "kwh", "kwh_lower", "kwh_upper", "model_type"]
TIERS = ["ensemble", "seasonal", "linear", "baseline"]


def _r4_clip(x: Column) -> Column:
    return round_exact(S.non_negative(x), 4)


# ---------------------------------------------------------------------------
# Closed-form tiers


def _last_two(usage: DataFrame, keys: list[str]) -> DataFrame:
    last_two = top_k_within(usage, keys, [F.col("date").desc(), F.col("id").desc()], 2, "rank")
    return last_two.groupBy(*keys).agg(
        F.max_by("kwh", F.when(F.col("rank") == 1, F.col("rank"))).alias("_last"),
        F.max_by("kwh", F.when(F.col("rank") == 2, F.col("rank"))).alias("_prev"),
        F.max("date").alias("last_date"),
    )


def _baseline_rows(per: DataFrame, keys: list[str], days: int | None, start: Column) -> DataFrame:
    slope = F.coalesce(F.col("_last") - F.col("_prev"), F.lit(0.0))
    stepped = X.horizon_steps(per, days)
    kwh = _r4_clip(F.col("_last") + slope * F.col("step"))
    return stepped.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        F.date_add(start, F.col("step")).alias("date"),
        kwh.alias("kwh"),
        kwh.alias("kwh_lower"),
        kwh.alias("kwh_upper"),
        F.lit("baseline").alias("model_type"),
    )


def baseline_forecast(usage: DataFrame, keys: list[str], days: int | None) -> DataFrame:
    """Last reading plus the last change times the step, clipped at 0 and
    rounded to 4 places; both bounds equal the point."""
    return _baseline_rows(_last_two(usage, keys), keys, days, F.col("last_date"))


def baseline_for_users(users: DataFrame, usage: DataFrame, days: int | None, as_of) -> DataFrame:
    """Baseline rows for every user; users without readings get dates after
    ``as_of`` and NULL values."""
    per = users.select(F.col("id").alias("user_id")).join(_last_two(usage, ["user_id"]), "user_id", "left")
    return _baseline_rows(per, ["user_id"], days, F.coalesce(F.col("last_date"), date_value(as_of)))


def linear_trend_fit(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Least-squares line of daily totals on days since the series' first
    date, for series with at least two daily rows."""
    indexed = X.with_day_index(daily, keys)
    fit = X.least_squares(indexed, keys)
    bounds = daily.groupBy(*keys).agg(F.min("ds").alias("first_date"), F.max("ds").alias("last_date"))
    return (
        fit.where(F.col("n") >= 2)
        .join(bounds, keys)
        .select(*keys, "n", "first_date", "last_date", "slope", "intercept")
    )


def linear_forecast(fit: DataFrame, keys: list[str], days: int | None) -> DataFrame:
    """Forecast from a line fit: ``intercept + slope * x`` at the days after
    the last date, clipped and rounded; both bounds equal the point."""
    stepped = X.horizon_steps(fit, days)
    x = F.datediff("last_date", "first_date") + F.col("step")
    kwh = _r4_clip(F.col("intercept") + F.col("slope") * x)
    return stepped.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        F.date_add("last_date", F.col("step")).alias("date"),
        kwh.alias("kwh"),
        kwh.alias("kwh_lower"),
        kwh.alias("kwh_upper"),
        F.lit("linear").alias("model_type"),
    )


def _errors(err: Column, actual: Column, test: Column, prefix: str) -> list[Column]:
    """MAE, RMSE and R2 of ``err = actual - predicted`` over rows where
    ``test`` holds (R2 NULL when the actuals do not vary)."""
    e = F.when(test, err)
    a = F.when(test, actual)
    sse = F.sum(e * e)
    sst = F.count(a) * F.var_pop(a)
    return [
        F.avg(F.abs(e)).alias(f"{prefix}_mae"),
        F.sqrt(F.avg(e * e)).alias(f"{prefix}_rmse"),
        F.when(sst > 0, F.lit(1.0) - sse / sst).alias(f"{prefix}_r2"),
    ]


def linear_holdout_scores(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Fit the line on each series without its residual-rule test rows and
    score it on them."""
    split = X.with_day_index(X.holdout_split(daily, keys), keys)
    train = split.where(~F.col("test_residual"))
    fit = X.least_squares(train, keys).where(F.col("slope").isNotNull())
    test = split.where(F.col("test_residual")).join(fit.select(*keys, "slope", "intercept"), keys)
    p = S.non_negative(F.col("intercept") + F.col("slope") * F.col("x"))
    scores = test.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("test_rows"),
                                     *_errors(F.col("y") - p, F.col("y"), F.lit(True), "m"))
    return fit.select(*keys, F.col("n").cast("int").alias("train_rows")).join(scores, keys).select(
        *keys, "train_rows", "test_rows",
        F.col("m_mae").alias("mae"), F.col("m_rmse").alias("rmse"), F.col("m_r2").alias("r2"),
    )


# ---------------------------------------------------------------------------
# Seasonal and residual models


def series_frame(daily: DataFrame, coefs: DataFrame, keys: list[str]) -> DataFrame:
    """Daily rows of modelled series with their training features, holdout
    flags, in-sample seasonal fit (clipped) and residual."""
    feats = X.training_features(daily, keys)
    w = Window.partitionBy(*keys).orderBy("ds")
    numbered = feats.withColumn("row_no", F.row_number().over(w)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int")
    )
    h_res, h_seas = X.holdout_sizes(F.col("n"))
    flagged = numbered.withColumn("h_residual", h_res).withColumn("h_seasonal", h_seas)
    flagged = flagged.withColumn("test_residual", F.col("row_no") > F.col("n") - F.col("h_residual")).withColumn(
        "test_seasonal", F.col("row_no") > F.col("n") - F.col("h_seasonal")
    )
    joined = flagged.join(coefs, keys) if keys else flagged.crossJoin(F.broadcast(coefs))
    fitted = joined.select(*flagged.columns, S.seasonal_value("ds")[0])
    return fitted.withColumn("yhat", S.non_negative("yhat")).withColumn("residual", F.col("y") - F.col("yhat"))


def fit_residual(frame: DataFrame, keys: list[str], trees: int = R.TREES) -> DataFrame:
    """Boosted trees per series that predict its seasonal residual from the 13
    features, fitted to the rows outside its residual test set."""
    return R.fit_series_trees(frame.where(~F.col("test_residual")), keys, X.FEATURES, "ds", "residual", trees)


def correction(models: DataFrame, df: DataFrame, keys: list[str], only: str | None = None) -> DataFrame:
    """``df`` (with the 13 features) with the correction by the residual model of each row's series,
    or of the rows alone where the column ``only`` is true."""
    return R.with_tree_values(df, models, keys, X.FEATURES, "correction", only)


def feature_importance(models: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` features that reduce the error most in all splits of ``models``, as shares
    of the whole reduction, ties by name: rank, feature, importance."""
    names = F.array(*[F.lit(f) for f in X.FEATURES])
    gains = models.select(F.explode(F.arrays_zip(names.alias("feature"), F.col("gains").alias("gain"))).alias("g"))
    per = gains.groupBy("g.feature").agg(F.sum("g.gain").alias("gain"))
    whole = gains.agg(F.sum("g.gain").alias("whole"))
    share = F.coalesce(F.try_divide("gain", "whole"), F.lit(0.0)).alias("importance")
    order = Window.orderBy(F.desc("gain"), "feature")  # over one row per feature
    return per.crossJoin(whole).select(F.row_number().over(order).alias("rank"), "feature", share).where(F.col("rank") <= k)


def seasonal_forecast(coefs: DataFrame, usage_or_last: DataFrame, keys: list[str], days: int | None) -> DataFrame:
    """Seasonal forecast after each series' last date (``last_date`` column):
    point and 80% bounds clipped at 0 and rounded to 4 places."""
    stepped = X.horizon_steps(usage_or_last, days).withColumn("date", F.date_add("last_date", F.col("step")))
    joined = stepped.join(coefs, keys) if keys else stepped.crossJoin(F.broadcast(coefs))
    vals = joined.select(*keys, F.col("step").cast("int").alias("step"), "date", *S.seasonal_value("date"))
    lower = F.least(S.non_negative("yhat_lower"), S.non_negative("yhat"))
    upper = F.greatest(S.non_negative("yhat_upper"), S.non_negative("yhat"))
    return vals.select(
        *keys, "step", "date",
        round_exact(S.non_negative("yhat"), 4).alias("kwh"),
        round_exact(lower, 4).alias("kwh_lower"),
        round_exact(upper, 4).alias("kwh_upper"),
        F.lit("seasonal").alias("model_type"),
    )


def ensemble_forecast(usage: DataFrame, coefs: DataFrame, models: DataFrame, keys: list[str],
                      days: int | None) -> DataFrame:
    """Seasonal point and bounds clipped at 0, plus the residual correction
    computed from the future feature rows, clipped again and rounded."""
    future = X.future_features(usage, keys, days)
    joined = future.join(coefs, keys) if keys else future.crossJoin(F.broadcast(coefs))
    vals = joined.select(*future.columns, *S.seasonal_value("date"))
    corrected = correction(models, vals, keys)

    def adjusted(c: str) -> Column:
        return round_exact(S.non_negative(S.non_negative(c) + F.col("correction")), 4)

    lower = F.least(adjusted("yhat_lower"), adjusted("yhat"))
    upper = F.greatest(adjusted("yhat_upper"), adjusted("yhat"))
    return corrected.select(
        *keys, "step", "date", adjusted("yhat").alias("kwh"), lower.alias("kwh_lower"),
        upper.alias("kwh_upper"), F.lit("ensemble").alias("model_type"),
    )


def holdout_predictions(frame: DataFrame, models: DataFrame, keys: list[str]) -> DataFrame:
    """Seasonal, correction and ensemble values on each series' residual-rule
    test rows (features use actual lags, so these are one-step values)."""
    test = correction(models, frame.where(F.col("test_residual")), keys)
    return test.select(
        *keys, "ds", "y", "yhat", "correction",
        S.non_negative(F.col("yhat") + F.col("correction")).alias("ensemble"),
    )


def evaluate(frame: DataFrame, models: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: holdout sizes, in-sample seasonal error, residual-model
    error on the residual test rows and, from 28 rows, ensemble error and its
    improvement over the seasonal model on the same rows."""
    scored = correction(models, frame, keys, only="test_residual").withColumn("ensemble", S.non_negative(F.col("yhat") + F.col("correction")))
    ts, tr = F.col("test_seasonal"), F.col("test_residual")
    agg = scored.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("h_seasonal").alias("h_seasonal"),
        F.first("h_residual").alias("h_residual"),
        *_errors(F.col("y") - F.col("yhat"), F.col("y"), ts, "seasonal"),
        *_errors(F.col("residual") - F.col("correction"), F.col("residual"), tr, "residual"),
        *_errors(F.col("y") - F.col("ensemble"), F.col("y"), tr, "ensemble"),
        F.avg(F.when(tr, F.abs(F.col("y") - F.col("yhat")))).alias("_m"),
    )
    long_enough = F.col("n") >= 28
    lift = F.when(F.col("_m") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("_m") - F.col("ensemble_mae"), F.col("_m")) * 100.0
    )
    return agg.select(
        *keys, "n", "h_seasonal", "h_residual", "seasonal_mae", "seasonal_rmse",
        "residual_mae", "residual_rmse", "residual_r2",
        F.when(long_enough, F.col("ensemble_mae")).alias("ensemble_mae"),
        F.when(long_enough, F.col("ensemble_rmse")).alias("ensemble_rmse"),
        F.when(long_enough, F.col("ensemble_r2")).alias("ensemble_r2"),
        F.when(long_enough, lift).alias("lift_pct"),
    )


# ---------------------------------------------------------------------------
# Model storage


def series_marks(daily: DataFrame, keys: list[str]) -> DataFrame:
    """A ``mark`` for each daily series that changes with any date or total in it."""
    return daily.groupBy(*keys).agg(F.concat_ws("-", F.count(F.lit(1)), F.bit_xor(F.xxhash64("ds", "y"))).alias("mark"))


def changed_series(now: DataFrame, saved: DataFrame, keys: list[str]) -> DataFrame:
    """Those of the marks ``now`` that ``saved`` lacks or holds with another mark."""
    return now.join(saved, [*keys, "mark"], "left_anti")


def save_models(coefs: DataFrame, models: DataFrame | None, path: str, marks: DataFrame | None = None, update: bool = False) -> str:
    """Save the seasonal coefficients and the residual models as a new version
    under ``path`` and record it in ``path/_versions``. The newest version replaces
    earlier ones for every reader, but an ``update`` only the series that ``marks``
    lists, whose models may then be missing. Nothing is deleted. Returns the
    version's folder."""
    version = f"v{time.time_ns()}{_UPDATE if update else ''}"
    folder = os.path.join(path, version)
    coefs.write.parquet(os.path.join(folder, "seasonal"))
    if models is not None:
        models.write.parquet(os.path.join(folder, "residual"))
    if marks is not None:
        marks.write.parquet(os.path.join(folder, "series"))
    spark = coefs.sparkSession
    spark.createDataFrame([(version,)], "version STRING").write.mode("append").parquet(
        os.path.join(path, "_versions")
    )
    return folder


_UPDATE = "-update"


def saved_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the newest whole version under ``path`` and of the updates since, none where
    nothing was ever saved. Any other fault in reading is raised, as it says nothing about that."""
    try:
        found = spark.read.parquet(os.path.join(path, "_versions"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    whole = found.where(~F.col("version").endswith(_UPDATE)).agg(F.max("version")).first()[0]
    return [os.path.join(path, r.version) for r in found.where(F.col("version") >= whole).orderBy("version").collect()]  # a row per save


def _readable(spark: SparkSession, folder: str, kind: str) -> DataFrame | None:
    try:
        models = spark.read.parquet(os.path.join(folder, kind))
        models.isEmpty()
        return models
    except (PySparkException, Py4JJavaError) as e:
        log.warning("%s models under %s unreadable: %s", kind, folder, e)
        return None


def _newest(spark: SparkSession, folders: list[str], kind: str) -> DataFrame | None:
    """The rows of the first version, with those of series that a later one lists replaced."""
    rows = _readable(spark, folders[0], kind)
    for folder in folders[1:]:
        series, newer = _readable(spark, folder, "series"), _readable(spark, folder, kind)
        if rows is not None and series is not None:
            rows = rows.join(series.drop("mark"), series.drop("mark").columns, "left_anti")
        rows = newer if rows is None else rows if newer is None else rows.unionByName(newer)
    return rows


def load_models(spark: SparkSession, path: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The newest seasonal and residual models under ``path``; those that cannot be
    read are logged and skipped, so forecasts fall back to a lower tier."""
    folders = saved_versions(spark, path)
    if not folders:
        log.warning("no saved models under %s", path)
        return None, None
    return _newest(spark, folders, "seasonal"), _newest(spark, folders, "residual")


def load_marks(spark: SparkSession, path: str) -> DataFrame | None:
    """The marks of the series that the saved models under ``path`` were fitted to, if they were saved."""
    folders = saved_versions(spark, path)
    return _newest(spark, folders, "series") if folders else None


def models_saved(spark: SparkSession, path: str) -> bool:
    """Whether a seasonal model is saved under ``path``."""
    folders = saved_versions(spark, path)
    return bool(folders) and _newest(spark, folders, "seasonal") is not None


def best_tier(candidates: list[DataFrame], keys: list[str]) -> DataFrame:
    """Per series and step, the row of the best tier that produced a value."""
    rank = F.array_position(F.array(*[F.lit(t) for t in TIERS]), F.col("model_type"))
    union = candidates[0]
    for c in candidates[1:]:
        union = union.unionByName(c)
    usable = union.where(F.col("kwh").isNotNull() & ~F.isnan("kwh") | (F.col("model_type") == F.lit("baseline")))
    picked = usable.groupBy(*keys, "step").agg(
        F.min_by(F.struct(*[c for c in FORECAST_COLUMNS if c != "step"]), rank).alias("_best")
    )
    return picked.select(*keys, "step", *[F.col(f"_best.{c}").alias(c) for c in FORECAST_COLUMNS if c != "step"])
