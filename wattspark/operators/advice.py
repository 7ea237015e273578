"""Energy-saving tips: routing, advice-service requests, reply checks, cache.

Per user and day, tips come from a fresh cache, from fixed onboarding tips
(no recent readings), or from an external advice service whose replies arrive
as a table. Only a reply that is one complete JSON array is accepted; anything
else gives fixed fallback tips. Accepted tips are cached for the day;
onboarding and fallback tips never are.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattspark.functions import date_value, fixed, strip_space
from wattspark.operators.usage import recent_usage, usage_profile

# Ship this module's code with each task, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tips given to users without recent readings.
ONBOARDING_TIPS = [
    "Record a meter reading every day for a week to see your daily pattern.",
    "Add each electricity supplier you use so their totals can be compared.",
    "Set a monthly goal and an alert threshold to hear when use runs high.",
]
# Tips given when the advice service fails or sends something unusable.
FALLBACK_TIPS = [
    "Turn off lights and unplug chargers in rooms you are not using.",
    "Run washing machines and dishwashers only with full loads.",
    "Lower the heating or cooling set point by one degree.",
]
RECENT_DAYS = 30


def _json_text(tips: list[str]) -> str:
    return json.dumps(tips, ensure_ascii=False)


_SHAPE = T.StructType([T.StructField("kind", T.StringType()), T.StructField("length", T.IntegerType())])


@F.pandas_udf(_SHAPE)
def json_shape(texts: pd.Series) -> pd.DataFrame:
    """Kind (``array``, ``object``, ``scalar``) and array length of text that
    is exactly one JSON value after trimming white space; NULL kind otherwise."""
    kinds, lengths = [], []
    for t in texts:
        kind = length = None
        if isinstance(t, str) and t.strip():
            try:
                v = json.loads(t.strip(), parse_constant=_reject)
            except (ValueError, RecursionError):  # the latter from very deeply nested text
                v = _INVALID
            if v is not _INVALID:
                if isinstance(v, list):
                    kind, length = "array", len(v)
                elif isinstance(v, dict):
                    kind = "object"
                else:
                    kind = "scalar"
        kinds.append(kind)
        lengths.append(length)
    return pd.DataFrame({"kind": kinds, "length": pd.array(lengths, dtype="Int32")})


_INVALID = object()


def _reject(name: str):
    raise ValueError(f"not JSON: {name}")


def tips_routing(users: DataFrame, usage: DataFrame, as_of) -> DataFrame:
    """Per user: ``cached`` (a non-empty cache dated ``as_of`` that is valid
    JSON), ``onboarding`` (no readings dated on or after ``as_of - 30``) or
    ``generate``."""
    active = recent_usage(usage, as_of, RECENT_DAYS).select("user_id").distinct().withColumn("_active", F.lit(True))
    u = users.select(F.col("id").alias("user_id"), "tips_cache", "tips_cache_date")
    joined = u.join(active, "user_id", "left")
    fresh = (
        F.col("tips_cache").isNotNull()
        & (F.length(strip_space("tips_cache")) > 0)
        & (F.col("tips_cache_date") == date_value(as_of))
        & json_shape("tips_cache").kind.isNotNull()
    )
    route = (
        F.when(fresh, F.lit("cached"))
        .when(F.col("_active").isNull(), F.lit("onboarding"))
        .otherwise(F.lit("generate"))
    )
    return joined.select("user_id", route.alias("route"), "tips_cache")


def tips_requests(routes: DataFrame, usage: DataFrame, as_of) -> DataFrame:
    """One advice request per user routed to ``generate``, with the recent
    figures to one decimal and a prompt asking for three tips as JSON."""
    profiles = usage_profile(usage, as_of, RECENT_DAYS)
    wanted = routes.where(F.col("route") == F.lit("generate")).select("user_id")
    p = profiles.join(wanted, "user_id", "left_semi")
    total_text = fixed("total_kwh", 1)
    co2_text = fixed("co2_kg", 1)
    avg_text = fixed("avg_daily_kwh", 1)
    peak_text = fixed("peak_kwh", 1)
    companies_text = F.array_join("companies", ", ")
    peak_date_text = F.date_format("peak_date", "yyyy-MM-dd")
    prompt = F.concat(
        F.lit("Here is a household's electricity use over the last 30 days. Total: "), total_text,
        F.lit(" kWh. Emissions: "), co2_text, F.lit(" kg CO2. Average per recorded day: "), avg_text,
        F.lit(" kWh. Suppliers: "), companies_text, F.lit(". Largest single reading: "), peak_text,
        F.lit(" kWh on "), peak_date_text, F.lit(" from "), F.col("peak_company"),
        F.lit(". Reply with exactly three short, practical energy-saving tips as a JSON array of strings."),
    )
    return p.select(
        "user_id",
        total_text.alias("total_text"),
        co2_text.alias("co2_text"),
        avg_text.alias("avg_text"),
        companies_text.alias("companies_text"),
        peak_date_text.alias("peak_date_text"),
        peak_text.alias("peak_kwh_text"),
        "peak_company",
        prompt.alias("prompt"),
    )


def _lit_json(tips: list[str]) -> Column:
    return F.lit(_json_text(tips))


def resolve_tips(routes: DataFrame, replies: DataFrame, as_of) -> DataFrame:
    """For users routed to ``generate``: the day's reply (the smallest text
    when there are several) accepted when it is one complete JSON array, else
    the fallback tips. ``cache_write`` marks accepted replies."""
    day = replies.where(F.col("asked_on") == date_value(as_of)).groupBy("user_id").agg(
        F.min("response").alias("response")
    )
    wanted = routes.where(F.col("route") == F.lit("generate")).select("user_id")
    joined = wanted.join(day, "user_id", "left")
    trimmed = strip_space("response")
    shape = json_shape(trimmed)
    staged = joined.select("user_id", trimmed.alias("_reply"), shape.alias("_shape"))
    ok = F.col("_shape.kind") == F.lit("array")
    return staged.select(
        "user_id",
        (~F.coalesce(ok, F.lit(False))).alias("fallback"),
        F.coalesce(ok, F.lit(False)).alias("cache_write"),
        F.when(ok, F.col("_reply")).otherwise(_lit_json(FALLBACK_TIPS)).alias("tips_json"),
        F.when(ok, F.col("_shape.length")).otherwise(F.lit(len(FALLBACK_TIPS))).cast("int").alias("tip_count"),
    )


def daily_tips(routes: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every user's tips of the day with their source: ``cached``,
    ``onboarding``, ``generated`` or ``fallback``."""
    joined = routes.join(resolved, "user_id", "left")
    cache_len = json_shape("tips_cache").length
    source = (
        F.when(F.col("route") == F.lit("cached"), F.lit("cached"))
        .when(F.col("route") == F.lit("onboarding"), F.lit("onboarding"))
        .when(F.col("fallback"), F.lit("fallback"))
        .otherwise(F.lit("generated"))
    )
    tips = (
        F.when(F.col("route") == F.lit("cached"), F.col("tips_cache"))
        .when(F.col("route") == F.lit("onboarding"), _lit_json(ONBOARDING_TIPS))
        .otherwise(F.col("tips_json"))
    )
    count = (
        F.when(F.col("route") == F.lit("cached"), cache_len)
        .when(F.col("route") == F.lit("onboarding"), F.lit(len(ONBOARDING_TIPS)))
        .otherwise(F.col("tip_count"))
    )
    return joined.select("user_id", source.alias("source"), tips.alias("tips_json"), count.cast("int").alias("tip_count"))


def refresh_tips_cache(users: DataFrame, resolved: DataFrame, as_of) -> DataFrame:
    """Users with accepted tips get them as their cache dated ``as_of``; every
    other user is unchanged."""
    writes = resolved.where(F.col("cache_write")).select(
        F.col("user_id").alias("id"), F.col("tips_json").alias("_new_cache")
    )
    joined = users.join(writes, "id", "left")
    hit = F.col("_new_cache").isNotNull()
    return joined.select(
        *[
            F.when(hit, F.col("_new_cache")).otherwise(F.col("tips_cache")).alias("tips_cache")
            if c == "tips_cache"
            else F.when(hit, date_value(as_of)).otherwise(F.col("tips_cache_date")).alias("tips_cache_date")
            if c == "tips_cache_date"
            else F.col(c)
            for c in users.columns
        ]
    )
