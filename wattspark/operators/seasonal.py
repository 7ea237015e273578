"""Seasonal trend model of daily series (Taylor and Letham 2018, "Forecasting
at Scale"): ``y = g(t) * (1 + s(t))``.

* ``g`` is a piecewise-linear trend with up to 25 changepoints placed over the
  first 80% of the rows; slope changes have a Laplace prior of scale 0.05, an L1
  penalty that leaves most of them at zero.
* ``s`` holds Fourier terms of the week (order 3) and, from 365 daily rows on,
  of the year (order 10), anchored on absolute day numbers so forecasts keep
  the phase.
* The model is fitted by alternating least squares on the scaled series.
* The 80% interval comes from the 10th and 90th percentiles of the in-sample
  residuals, widened to include the point. After the last day of the series it
  grows with the distance, as the slope may change again as it did before.

Fitting runs in ``mapInArrow`` over partitions sorted by series, some series at a
time. A series' daily rows are bounded by the number of days, however many readings
a user has, and Spark spreads the series over the cluster. Prediction is a JVM expression over
the fitted coefficient table, so scoring never leaves Spark.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql import types as T

from wattspark.operators.series import whole_series
from wattspark.session import spread

# Ship this module's code with each task, so executors run the per-series fit
# without the package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR_SCALE = 0.05
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
YEARLY_MIN_ROWS = 365
ROUNDS = 20
INTERVAL = (0.1, 0.9)
# How many standard deviations of a normal distribution lie between its median
# and either end of that interval.
INTERVAL_DEVIATIONS = 1.2815515655446004
# Noise level assumed of a series scaled to a largest magnitude of 1, for the season
# and for the first fit of the trend, which then goes by the residuals; sets the
# strength of the penalties relative to the data.
_NOISE_SCALE = 0.05
# Passes over all slope changes in one fit of the trend, unless it stands still before.
_SWEEPS = 200
_EPOCH = "1970-01-01"
#: Series and rows that are fitted at once.
FITTED_SERIES, FITTED_ROWS = 256, 30_000

#: Products of the slope changes, what is left to fit by each, the penalty and the sizes to start from.
Descent = tuple[np.ndarray, np.ndarray, float, np.ndarray]
#: A fit that asks for descents on its way.
Fit = Generator[Descent, np.ndarray, object]

COEF_FIELDS = [
    T.StructField("fit_rows", T.LongType()),
    T.StructField("t0", T.DateType()),
    T.StructField("span", T.DoubleType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("deltas", T.ArrayType(T.DoubleType())),
    T.StructField("weekly", T.ArrayType(T.DoubleType())),
    T.StructField("yearly", T.ArrayType(T.DoubleType())),
    T.StructField("resid_lower", T.DoubleType()),
    T.StructField("resid_upper", T.DoubleType()),
]


def _fourier(day: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for j in range(1, order + 1):
        a = 2.0 * np.pi * j * day / period
        cols += [np.cos(a), np.sin(a)]
    return np.column_stack(cols) if cols else np.zeros((len(day), 0))


def _ridge(x: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    a = x.T @ x + np.diag(penalty)
    return np.linalg.solve(a, x.T @ y)


def sparse_trend(x: np.ndarray, y: np.ndarray, penalty: float, theta: np.ndarray) -> np.ndarray:
    """Least squares of ``y`` by the columns of ``x`` with an L1 ``penalty`` on all but
    the first two, by coordinate descent from ``theta``."""
    return _together([_sparse_trend(x, y, penalty, theta)])[0]


def _sparse_trend(x: np.ndarray, y: np.ndarray, penalty: float, theta: np.ndarray) -> Fit:
    base, _ = np.linalg.qr(x[:, :2])
    changes = x[:, 2:] - base @ (base.T @ x[:, 2:])  # what level and slope can't take over
    gram, fit = changes.T @ changes, changes.T @ y
    found = yield gram, fit - gram @ theta[2:], penalty, theta[2:]
    line = np.linalg.lstsq(x[:, :2], y - x[:, 2:] @ found, rcond=None)[0]
    return np.concatenate([line, found])


def _together(fits: list[Fit]) -> list:
    """What ``fits`` return; each descent that they ask for runs for all of them at once. None for
    one that fails."""
    results, answers = [None] * len(fits), dict.fromkeys(range(len(fits)))
    while answers:
        asked = {}
        for k, answer in answers.items():
            try:
                asked[k] = fits[k].send(answer)
            except StopIteration as end:
                results[k] = end.value
            except (np.linalg.LinAlgError, ValueError, FloatingPointError):
                pass  # the series falls to a lower forecast tier
        answers = dict(zip(asked, _descend(list(asked.values())))) if asked else {}
    return results


def _descend(problems: list[Descent]) -> list[np.ndarray]:
    """Coordinate descent over the slope changes of many series at once, as numpy takes about as long
    for one number as for those of all. A series that stands still leaves the others."""
    lengths = [len(p[3]) for p in problems]
    width, results = max(lengths), [p[3] for p in problems]
    gram, slack, found = (np.zeros((*shape, len(problems))) for shape in ((width, width), (width,), (width,)))
    for k, ((own, rest, _, start), n) in enumerate(zip(problems, lengths)):
        gram[:n, :n, k], slack[:n, k], found[:n, k] = own.T, rest, start
    penalty, left = np.array([p[2] for p in problems]), np.arange(len(problems))
    sizes = np.einsum("jjk->jk", gram)
    every = sizes > 1e-12
    sizes = np.where(every, sizes, 1.0)
    visited, whole = every, np.ones(len(left), bool)
    for sweep in range(_SWEEPS):
        largest = np.zeros(len(left))
        for j in np.flatnonzero(visited.any(1)):
            pull = slack[j] + sizes[j] * found[j]
            step = np.copysign(np.maximum(np.abs(pull) - penalty, 0.0), pull) / sizes[j] - found[j]
            step = np.where(visited[j], step, 0.0)
            found[j] += step
            slack -= gram[j] * step
            largest = np.fmax(largest, np.abs(step))
        # Those at zero mostly stay there, so they are visited again only once the others stand still.
        still = largest < 1e-7
        done = still & whole if sweep < _SWEEPS - 1 else np.ones(len(left), bool)
        visited, whole = every & (still | (found != 0)), still
        if done.any():
            for k in np.flatnonzero(done):
                results[left[k]] = found[: lengths[left[k]], k].copy()
            if done.all():
                break
            gram, slack, found, sizes, every, visited, penalty, whole, left = (
                a[..., ~done] for a in (gram, slack, found, sizes, every, visited, penalty, whole, left)
            )
    return results


def fit_series(day: np.ndarray, y: np.ndarray) -> dict | None:
    """Fit one series given absolute day numbers and values; None under two
    rows."""
    return fit_many([(day, y)])[0]


def fit_many(series: list[tuple[np.ndarray, np.ndarray]]) -> list[dict | None]:
    """``fit_series`` for each (day, y) of ``series``."""
    return _together([_fit(day, y) for day, y in series])


def _fit(day: np.ndarray, y: np.ndarray) -> Fit:
    order = np.argsort(day, kind="stable")
    day = day[order].astype(float)
    y = y[order].astype(float)
    n = len(y)
    if n < 2:
        return None
    t0 = day[0]
    span = max(day[-1] - t0, 1.0)
    t = (day - t0) / span
    y_scale = float(np.max(np.abs(y))) or 1.0
    yy = y / y_scale

    hist = max(int(np.floor(CHANGEPOINT_RANGE * n)), 1)
    n_cp = min(CHANGEPOINTS, max(hist - 1, 0))
    if n_cp > 0:
        idx = np.unique(np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:])
        cps = np.unique(t[idx])
        cps = cps[(cps > 0) & (cps < 1)]
    else:
        cps = np.zeros(0)
    trend_x = np.column_stack([np.ones(n), t, np.maximum(0.0, t[:, None] - cps[None, :])])
    noise = _NOISE_SCALE**2

    weekly = _fourier(day, 7.0, WEEKLY_ORDER)
    yearly = _fourier(day, 365.25, YEARLY_ORDER) if n >= YEARLY_MIN_ROWS else np.zeros((n, 0))
    season_x = np.column_stack([weekly, yearly])
    season_pen = np.full(season_x.shape[1], _NOISE_SCALE**2 / 100.0)

    s = np.zeros(n)
    beta = np.zeros(season_x.shape[1])
    theta = np.zeros(trend_x.shape[1])
    for _ in range(ROUNDS):
        theta = yield from _sparse_trend(trend_x * (1.0 + s)[:, None], yy, noise / CHANGEPOINT_PRIOR_SCALE, theta)
        g = trend_x @ theta
        if season_x.shape[1]:
            beta = _ridge(season_x * g[:, None], yy - g, season_pen)
            s = season_x @ beta
        noise = float(np.mean((yy - g * (1.0 + s)) ** 2))
    # The penalty has picked the changes; without it they get their full size.
    kept = np.flatnonzero(np.concatenate([[1.0, 1.0], theta[2:]]))
    chosen = trend_x[:, kept] * (1.0 + s)[:, None]
    theta[kept] = _ridge(chosen, yy, np.full(len(kept), 1e-9))
    g = trend_x @ theta
    yhat = y_scale * g * (1.0 + s)
    resid = y - yhat
    lo, hi = np.quantile(resid, INTERVAL)
    nw = weekly.shape[1]
    return {
        "fit_rows": n,
        "t0": dt.date.fromisoformat(_EPOCH) + dt.timedelta(days=int(t0)),
        "span": float(span),
        "y_scale": y_scale,
        "k": float(theta[0]),
        "m": float(theta[1]),
        "changepoints": [float(c) for c in cps],
        "deltas": [float(d) for d in theta[2:]],
        "weekly": [float(b) for b in beta[:nw]],
        "yearly": [float(b) for b in beta[nw:]],
        "resid_lower": float(min(lo, 0.0)),
        "resid_upper": float(max(hi, 0.0)),
    }


def fit_seasonal(daily: DataFrame, keys: list[str]) -> DataFrame:
    """One coefficient row per series of ``(keys, ds, y)`` with at least two
    daily rows."""
    group_keys = keys or ["_series"]
    data = daily if keys else daily.withColumn("_series", F.lit(0))
    data = data.select(*group_keys, F.datediff("ds", F.lit(_EPOCH)).alias("_day"), "y")
    key_fields = [data.schema[k] for k in group_keys]
    schema = T.StructType(key_fields + COEF_FIELDS)

    types = [pa.int64(), pa.date32(), *[pa.float64()] * 4, *[pa.list_(pa.float64())] * 4, *[pa.float64()] * 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_series(batches, group_keys, FITTED_SERIES, FITTED_ROWS):
            day, y = rows["_day"].to_numpy(), rows["y"].to_numpy()
            fits = fit_many([(day[a:b], y[a:b]) for a, b in zip(starts, starts[1:])])
            usable = [k for k, fit in enumerate(fits) if fit is not None and np.isfinite(
                [fit["k"], fit["m"], *fit["deltas"], *fit["weekly"], *fit["yearly"], fit["resid_lower"], fit["resid_upper"]]).all()]
            at = pa.array([starts[k] for k in usable], pa.int64())
            own = {f.name: pa.array([fits[k][f.name] for k in usable], t) for f, t in zip(COEF_FIELDS, types)}
            yield from pa.table({k: rows[k].take(at) for k in group_keys} | own).combine_chunks().to_batches()

    coefs = spread(data, group_keys).sortWithinPartitions(*group_keys, "_day").mapInArrow(run, schema)
    return coefs if keys else coefs.drop("_series")


def seasonal_value(date: Column | str) -> list[Column]:
    """``yhat``, ``yhat_lower`` and ``yhat_upper`` (unclipped) of the model in
    the current row's coefficient columns at ``date``."""
    d = F.col(date) if isinstance(date, str) else date
    t = F.datediff(d, F.col("t0")) / F.col("span")
    day = F.datediff(d, F.lit(_EPOCH)).cast("double")
    trend_changes = F.aggregate(
        F.zip_with("changepoints", "deltas", lambda c, dl: dl * F.greatest(F.lit(0.0), t - c)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    g = F.col("k") + F.col("m") * t + trend_changes

    def fourier(arr: str, period: float) -> Column:
        idx = F.sequence(F.lit(0), F.greatest(F.size(arr) - 1, F.lit(0)))
        terms = F.transform(
            idx,
            lambda i: F.when(
                i < F.size(arr),
                F.col(arr)[i]
                * F.when(
                    i % 2 == 0, F.cos(F.lit(2.0 * np.pi) * (F.floor(i / 2) + 1) * day / F.lit(period))
                ).otherwise(F.sin(F.lit(2.0 * np.pi) * (F.floor(i / 2) + 1) * day / F.lit(period))),
            ).otherwise(F.lit(0.0)),
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)

    season = F.lit(1.0) + fourier("weekly", 7.0) + fourier("yearly", 365.25)
    # The slope keeps changing as often and as much as before, neighbouring changes of one
    # direction counting as one. The last stretch has no changepoints, so its slope is an average.
    squares = F.aggregate(
        "deltas",
        F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("run")),
        lambda acc, v: F.struct(
            (acc["sum"] + v * v + 2 * v * F.when(acc["run"] * v > 0, acc["run"]).otherwise(F.lit(0.0))).alias("sum"),
            (v + F.when(acc["run"] * v > 0, acc["run"]).otherwise(F.lit(0.0))).alias("run"),
        ),
        lambda acc: acc["sum"],
    ) / F.lit(CHANGEPOINT_RANGE)
    ahead = F.greatest(t - 1, F.lit(0.0))
    drift = ahead * F.sqrt(squares * (ahead + (1 - CHANGEPOINT_RANGE)) / 3) * F.col("y_scale") * season
    drift = drift * F.lit(INTERVAL_DEVIATIONS)
    yhat = F.col("y_scale") * g * season
    return [
        yhat.alias("yhat"),
        (yhat - F.hypot(F.col("resid_lower"), drift)).alias("yhat_lower"),
        (yhat + F.hypot(F.col("resid_upper"), drift)).alias("yhat_upper"),
    ]


def predict_seasonal(coefs: DataFrame, dates: DataFrame, keys: list[str], date_col: str = "ds") -> DataFrame:
    """Seasonal values at the given ``(keys, date_col, ...)`` rows; rows of
    series without a model are dropped."""
    joined = dates.join(coefs, keys) if keys else dates.crossJoin(F.broadcast(coefs))
    coef_names = [f.name for f in COEF_FIELDS]
    keep = [c for c in dates.columns]
    return joined.select(*keep, *seasonal_value(date_col)).drop(*[c for c in coef_names if c in keep])


def non_negative(x) -> Column:
    """Clip at 0, keeping NULL as NULL."""
    c = F.col(x) if isinstance(x, str) else x
    return F.when(c < 0, F.lit(0.0)).otherwise(c)
