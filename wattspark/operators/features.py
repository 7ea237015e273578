"""Features of daily series for the forecasting models.

Offsets and frames count rows, not days: a daily series is never made dense,
so a gap between two observed dates changes nothing. No training feature ever
reads the current or a later row.

Means come from exact sums, deviations and slopes from moments around the mean,
so that no reading, however large or small, overflows them or gets lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattspark.functions import CALENDAR_FEATURES, calendar_columns, exact_sum, to_double
from wattspark.operators.numbering import top_k_within
from wattspark.functions import date_value
from wattspark.operators.usage import daily_totals

LAG_FEATURES = ["lag_1", "lag_7", "lag_14", "rolling_mean_7", "rolling_mean_14", "rolling_std_7"]
FEATURES = CALENDAR_FEATURES + LAG_FEATURES
MAX_HORIZON = 90


def _deviation(values: Column, spare: int) -> Column:
    """Standard deviation of an array of n readings, over n - ``spare``: the distances from the running
    mean are added up as the sides of right angles, so that no square overflows or vanishes."""
    start = F.struct(*[F.lit(0.0).alias(k) for k in ("n", "mean", "side")])

    def add(m: Column, x: Column) -> Column:
        off, n = x - m["mean"], m["n"] + 1
        return F.struct(n.alias("n"), (m["mean"] + off / n).alias("mean"), F.hypot(m["side"], off * F.sqrt(m["n"] / n)).alias("side"))

    return F.aggregate(values, start, add, lambda m: F.when(m["n"] >= 2, m["side"] / F.sqrt(m["n"] - spare)).otherwise(0.0))


def _mean(x: str, w: WindowSpec) -> Column:
    return F.try_divide(to_double(exact_sum(x, w)), F.count(x).over(w))


def training_features(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Daily rows with the 13 model features: calendar features, lags of 1, 7
    and 14 rows (0 when too short), means of the 7 and 14 preceding rows and
    the sample deviation of the 7 preceding rows (0 with fewer than two)."""
    w = Window.partitionBy(*keys).orderBy("ds")
    prev7 = w.rowsBetween(-7, -1)
    prev14 = w.rowsBetween(-14, -1)
    zero = F.lit(0.0)
    return daily.select(
        *keys,
        "ds",
        "y",
        *calendar_columns("ds"),
        F.coalesce(F.lag("y", 1).over(w), zero).alias("lag_1"),
        F.coalesce(F.lag("y", 7).over(w), zero).alias("lag_7"),
        F.coalesce(F.lag("y", 14).over(w), zero).alias("lag_14"),
        F.coalesce(_mean("y", prev7), zero).alias("rolling_mean_7"),
        F.coalesce(_mean("y", prev14), zero).alias("rolling_mean_14"),
        _deviation(F.collect_list("y").over(prev7), 1).alias("rolling_std_7"),
    )


def lag_snapshot(usage: DataFrame, keys: list[str]) -> DataFrame:
    """Forecast-time lag features from each series' latest raw readings (date,
    then id, descending; the first 14 kept): a short history gives the oldest
    kept value for a lag, and the deviation is the population one."""
    latest = top_k_within(usage, keys, [F.col("date").desc(), F.col("id").desc()], 14, "rank")
    r = F.col("rank")
    first7 = r <= 7
    n7 = F.count(F.when(first7, 1))
    in_order = F.sort_array(F.collect_list(F.when(first7, F.struct("rank", "kwh"))))
    return latest.groupBy(*keys).agg(
        F.max_by("kwh", F.when(r == 1, r)).alias("lag_1"),
        F.max_by("kwh", F.when(r <= 7, r)).alias("lag_7"),
        F.max_by("kwh", r).alias("lag_14"),
        (to_double(exact_sum(F.when(first7, F.col("kwh")))) / n7).alias("rolling_mean_7"),
        (to_double(exact_sum("kwh")) / F.count(F.lit(1))).alias("rolling_mean_14"),
        _deviation(in_order["kwh"], 0).alias("rolling_std_7"),
    )


def holdout_sizes(n: Column) -> tuple[Column, Column]:
    """Test-set sizes of the residual and the seasonal rule for ``n`` rows."""
    fifth = F.floor(n / 5)
    residual = F.when(n > 28, F.greatest(F.lit(14), fifth)).otherwise(F.greatest(F.lit(1), fifth))
    seasonal = F.least(n, F.greatest(F.lit(7), F.floor(n / 10)))
    return residual.cast("int"), seasonal.cast("int")


def holdout_split(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Daily rows numbered by date, with the series length and whether each row
    is in the test set of the residual and of the seasonal rule."""
    w = Window.partitionBy(*keys).orderBy("ds")
    numbered = daily.withColumn("row_no", F.row_number().over(w)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int")
    )
    h_res, h_seas = holdout_sizes(F.col("n"))
    return numbered.withColumn("h_residual", h_res).withColumn("h_seasonal", h_seas).select(
        "*",
        (F.col("row_no") > F.col("n") - F.col("h_residual")).alias("test_residual"),
        (F.col("row_no") > F.col("n") - F.col("h_seasonal")).alias("test_seasonal"),
    )


def clamp_horizon(days: int | None) -> int:
    """Forecast horizon clamped to 1..90 days (default 7)."""
    return max(1, min(MAX_HORIZON, 7 if days is None else int(days)))


def horizon_steps(df: DataFrame, days: int | None) -> DataFrame:
    """Each row repeated for steps 1..days."""
    return df.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(clamp_horizon(days)))))


def last_dates(usage: DataFrame, keys: list[str]) -> DataFrame:
    """Latest reading date of each series, future-dated readings included."""
    return usage.groupBy(*keys).agg(F.max("date").alias("last_date"))


def forecast_dates(users: DataFrame, usage: DataFrame, days: int | None, as_of) -> DataFrame:
    """Forecast dates of every user: the days after the latest reading, or
    after ``as_of`` for a user without readings."""
    last = last_dates(usage, ["user_id"])
    base = users.select(F.col("id").alias("user_id")).join(last, "user_id", "left")
    start = F.coalesce(F.col("last_date"), date_value(as_of))
    return horizon_steps(base, days).select(
        "user_id",
        F.col("step").cast("int").alias("step"),
        F.date_add(start, F.col("step")).alias("date"),
        F.col("last_date").isNotNull().alias("has_history"),
    )


def future_features(usage: DataFrame, keys: list[str], days: int | None) -> DataFrame:
    """Feature rows of every future date of each series with readings: its
    calendar features beside the series' lag snapshot."""
    base = last_dates(usage, keys).join(lag_snapshot(usage, keys), keys)
    stepped = horizon_steps(base, days).withColumn("date", F.date_add("last_date", F.col("step")))
    return stepped.select(
        *keys, F.col("step").cast("int").alias("step"), "date", *calendar_columns("date"), *LAG_FEATURES
    )


def with_day_index(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Daily rows with ``x``, the days since the series' first date."""
    first = F.min("ds").over(Window.partitionBy(*keys))
    return daily.withColumn("x", F.datediff("ds", first))


def least_squares(df: DataFrame, keys: list[str], x: str = "x", y: str = "y") -> DataFrame:
    """Ordinary least-squares line of ``y`` on integer ``x`` per group: ``n``,
    ``slope`` and ``intercept`` (NULL slope when all ``x`` are equal)."""
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"), F.avg(x).alias("_x"), exact_sum(y).alias("_y")
    )
    return g.select(*keys, "n", "slope", (to_double("_y") / F.col("n") - F.col("slope") * F.col("_x")).alias("intercept"))


def daily_series(usage: DataFrame, keys: list[str]) -> DataFrame:
    """Daily totals ``(keys, ds, y)`` of each series."""
    return daily_totals(usage, keys).select(*keys, "ds", "y")


__all__ = [
    "FEATURES",
    "LAG_FEATURES",
    "clamp_horizon",
    "daily_series",
    "forecast_dates",
    "future_features",
    "holdout_sizes",
    "holdout_split",
    "horizon_steps",
    "lag_snapshot",
    "last_dates",
    "least_squares",
    "training_features",
    "with_day_index",
]
