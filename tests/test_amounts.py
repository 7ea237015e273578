"""Sums of unusual readings, and text that is almost a date."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from wattspark.functions import exact_sum, to_double
from wattspark.functions.parsing import normalize_month, parse_iso_date
from wattspark.functions.rounding import round_exact
from wattspark.operators.advice import json_shape
from wattspark.operators.features import lag_snapshot, least_squares, training_features, with_day_index


def total(spark, readings):
    return spark.createDataFrame([(x,) for x in readings], "kwh double").agg(to_double(exact_sum("kwh"))).first()[0]


def test_tiny_and_huge_readings_add_up(spark):
    assert total(spark, [0.000004] * 1000) == 0.004
    assert total(spark, [1e15, 0.1, 0.2]) == 1e15 + 0.3
    assert total(spark, [1e300, 1.0]) == 1e300
    assert total(spark, [4e-15] * 3) == pytest.approx(1.2e-14)
    assert total(spark, [9e15] * 2000 + [0.5]) == 1.8e19
    assert total(spark, [None]) is None


def test_large_totals_round_like_python(spark):
    values = [5e9 + k * 1.2345671 for k in range(500)]
    rows = spark.createDataFrame([(x,) for x in values], "x double").select("x", round_exact("x", 6).alias("r")).collect()
    assert all(r.r == round(r.x, 6) for r in rows)


def test_rounding_equals_python_on_near_ties(spark):
    draw = random.Random(4)
    values = [draw.randrange(-(10**k), 10**k) / 10**d * f for k in range(1, 16) for d in (2, 3, 5, 7) for f in (1, 0.475, 0.5) for _ in range(12)]
    values += [2.0**53 / 10**4 * f for f in (0.99999, 1, 1.00001)] + [0.5, 1.5, -2.5, 0.125, -0.0, 1e300, 5e-324]
    places = (0, 1, 2, 4, 6)
    rows = spark.createDataFrame([(x,) for x in values], "x double").select("x", *[round_exact("x", n).alias(f"r{n}") for n in places]).collect()
    assert [(r.x, n, r[f"r{n}"]) for r in rows for n in places if r[f"r{n}"] != round(r.x, n)] == []


def test_plans_stay_small_where_roundings_are_nested(spark):
    nested = spark.range(1).select(round_exact(round_exact(F.col("id") * 0.475, 6), 4))
    assert len(nested._jdf.queryExecution().optimizedPlan().toString()) < 20_000


@pytest.mark.parametrize("scale", [1.0, 1e15, 4e-6, 1e300])
def test_unusual_readings_reach_features_and_slopes(spark, scale):
    """Made-up readings of any size give the figures of plain Python."""
    y = [scale * k for k in (1, 3, 2, 5, 4, 4, 7, 6, 9)]
    day = lambda k: dt.date(2024, 1, 1 + k)
    daily = spark.createDataFrame([(1, day(k), v) for k, v in enumerate(y)], "user_id long, ds date, y double")
    last = training_features(daily, ["user_id"]).orderBy("ds").collect()[-1]
    unit = [v / scale for v in y]
    assert last.rolling_std_7 == pytest.approx(statistics.stdev(unit[1:8]) * scale)
    assert last.rolling_mean_7 == pytest.approx(statistics.mean(unit[1:8]) * scale)
    readings = daily.select(F.datediff("ds", F.lit("2024-01-01")).cast("long").alias("id"), "user_id", F.col("ds").alias("date"), F.col("y").alias("kwh"))
    snapshot = lag_snapshot(readings, ["user_id"]).first()
    assert snapshot.rolling_std_7 == pytest.approx(statistics.pstdev(unit[2:]) * scale)
    assert snapshot.lag_14 == y[0] and snapshot.rolling_mean_14 == pytest.approx(statistics.mean(unit) * scale)
    line = least_squares(with_day_index(daily, ["user_id"]), ["user_id"]).first()
    slope, intercept = statistics.linear_regression(range(9), unit)
    assert line.slope == pytest.approx(slope * scale) and line.intercept == pytest.approx(intercept * scale)


def test_line_break_after_a_date_or_month_is_junk(spark):
    rows = spark.createDataFrame([("2024-03-01", "2024-3"), ("2024-03-01\n", "2024-3\n")], "d string, m string")
    assert [tuple(r) for r in rows.select(parse_iso_date("d"), normalize_month("m")).collect()] == [(dt.date(2024, 3, 1), "2024-03"), (None, None)]


def test_deeply_nested_reply_is_no_json(spark):
    deep = "[" * 100_000  # made up: a corrupted reply
    assert spark.createDataFrame([(deep + "]" * 100_000,)], "t string").select(json_shape(F.col("t")).kind).first()[0] is None
