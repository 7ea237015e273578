"""Scalar expressions: exact rounding, emissions, parsing, calendar, JSON."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattspark.functions import (
    co2_kg,
    collapse_space,
    fixed,
    normalize_email,
    normalize_month,
    parse_iso_date,
    parse_number,
    round_exact,
    strip_space,
)
from wattspark.functions.parsing import JsonField, json_body


def one(spark, expr, value, schema="x double"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


@pytest.mark.parametrize(
    "kwh,expected",
    [(6.55, 3.1113), (12.31, 5.8472), (0.01, 0.0047)],
)
def test_emissions_rounded_like_python_on_the_exact_double(spark, kwh, expected):
    assert one(spark, round_exact(co2_kg("x"), 4), kwh) == expected


def test_round_exact_matches_python_on_many_values(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-1e4, 1e4), rng.choice([2, 3, 5])) * 0.475 for _ in range(3000)]
    values += [k / 1000 + 0.0005 for k in range(-500, 500)]  # near-ties
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for n in (1, 2, 4, 6):
        got = [r.r for r in df.select(round_exact("x", n).alias("r")).collect()]
        assert got == [round(v, n) + 0.0 for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_round_exact_property(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.r for r in df.select(round_exact("x", 4).alias("r")).collect()]
    assert got == [round(x, 4) + 0.0 for x in xs]


def test_emission_factor_argument(spark):
    assert one(spark, co2_kg("x"), 100.0) == 47.5
    assert one(spark, co2_kg("x", "0.2"), 100.0) == 20.0
    assert one(spark, co2_kg("x", 0), 100.0) == 0.0
    assert one(spark, co2_kg("x", "abc"), 100.0) == 47.5


def test_fixed_text_rounds_first(spark):
    assert one(spark, fixed("x", 1), 6.55) == "6.5"
    assert one(spark, fixed("x", 1), 71.25) == "71.2"
    assert one(spark, fixed("x", 2), -0.001) == "0.00"


@pytest.mark.parametrize(
    "text,expected",
    [
        (" 5 ", 5.0), ("-1e3", -1000.0), ("1.234e+01", 12.34), (".5", 0.5), ("0", 0.0),
        ("", None), ("1,5", None), ("nan", None), ("inf", None), ("1_000", None), ("12d", None),
        ("abc", None), ("1e999", None), ("5 kWh", None), (None, None),
    ],
)
def test_parse_number(spark, text, expected):
    assert one(spark, parse_number("x"), text, "x string") == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-01", dt.date(2024, 3, 1)),
        ("20240301", dt.date(2024, 3, 1)),
        ("2024-03-01T23:30:00-05:00", dt.date(2024, 3, 1)),
        ("2024-03-01 10:15:00", dt.date(2024, 3, 1)),
        ("2024-03-01T10:15:00.123Z", dt.date(2024, 3, 1)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2024-02-30", None), ("2024-3-1", None), ("2024-03-01 junk", None), ("03/01/2024", None),
        ("2021-W09-5", None), ("2024-03", None), ("", None), ("2023-02-29", None),
    ],
)
def test_parse_iso_date(spark, text, expected):
    assert one(spark, parse_iso_date("x"), text, "x string") == expected


def test_text_cleaning(spark):
    assert one(spark, strip_space("x"), "\t Acme  ", "x string") == "Acme"
    assert one(spark, collapse_space("x"), "  Solvane \t Power  ", "x string") == "Solvane Power"
    assert one(spark, normalize_email("x"), " New@Example.COM \n", "x string") == "new@example.com"
    assert one(spark, normalize_email("x"), "  ", "x string") is None


@pytest.mark.parametrize("m,expected", [("2024-3", "2024-03"), ("2024-03", "2024-03"), ("2024-13", None),
                                        ("March", None), ("2024-00", None), (None, None)])
def test_normalize_month(spark, m, expected):
    assert one(spark, normalize_month("x"), m, "x string") == expected


def test_json_fields_tell_absent_null_number_and_text_apart(spark):
    df = spark.createDataFrame([('{"a": null, "b": 0, "c": "0", "d": false, "e": " 2.5 "}',)], "body string")
    v = json_body("body")
    a, b, c, d, e, z = (JsonField(v, k) for k in "abcdez")
    r = df.select(
        a.present.alias("a_present"), a.is_null.alias("a_null"), z.present.alias("z_present"),
        b.number.alias("b_num"), c.text.alias("c_text"), c.number.alias("c_num"),
        d.truthy().alias("d_truth"), e.number_or_numeric_text().alias("e_val"),
    ).first()
    assert r.a_present and r.a_null and not r.z_present
    assert r.b_num == 0.0 and r.c_text == "0" and r.c_num is None
    assert r.d_truth is False and r.e_val == 2.5
    assert df.select(F.lit(1)).count() == 1
