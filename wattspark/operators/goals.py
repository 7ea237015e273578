"""Monthly goals: progress against actual use, duplicates, and batched upserts.

A goal's month is text meant as ``YYYY-MM``; ``YYYY-M`` names the same month
and is normalized wherever months are compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattspark.functions import (
    co2_kg,
    exact_sum,
    month_key,
    normalize_month,
    round_exact,
    to_double,
)
from wattspark.functions.emissions import emission_factor
from wattspark.functions.parsing import with_json_fields
from wattspark.operators.features import MAX_HORIZON
from wattspark.sources.tables import GOAL_COLUMNS

TARGETS = ("kwh_target", "co2_target_kg")


def goal_progress(goals: DataFrame, usage: DataFrame, month: str | None = None) -> DataFrame:
    """Every goal (optionally only those whose month text equals ``month``)
    with the actual energy and emissions of its calendar month and the
    percentage of each target reached (NULL for a null or zero target)."""
    g = goals if month is None else goals.where(F.col("month") == F.lit(month))
    g = g.withColumn("_month", normalize_month("month"))
    owners = g.select("user_id").distinct()
    monthly = (
        usage.join(owners, "user_id", "left_semi")
        .groupBy("user_id", month_key("date").alias("_month"))
        .agg(exact_sum("kwh").alias("_dec"))
    )
    joined = g.join(monthly, ["user_id", "_month"], "left")
    actual = F.coalesce(to_double("_dec"), F.lit(0.0))
    staged = joined.select(*GOAL_COLUMNS[:-1], actual.alias("_actual"), co2_kg(actual).alias("_co2"))

    def pct(value: str, target: str):
        t = F.col(target)
        return F.when(t.isNotNull() & (t != F.lit(0.0)), round_exact(F.col(value) / t * F.lit(100.0), 1))

    return staged.select(
        "id",
        "user_id",
        "month",
        "kwh_target",
        "co2_target_kg",
        round_exact("_actual", 4).alias("actual_kwh"),
        round_exact("_co2", 4).alias("actual_co2_kg"),
        pct("_actual", "kwh_target").alias("kwh_pct"),
        pct("_co2", "co2_target_kg").alias("co2_pct"),
    )


def goals_of_month(goals: DataFrame, day: dt.date) -> DataFrame:
    """The goals for the calendar month of ``day``."""
    return goals.where(normalize_month("month") == F.lit(f"{day:%Y-%m}"))


def goal_forecast(goals: DataFrame, usage: DataFrame, forecasts: DataFrame, as_of: dt.date) -> DataFrame:
    """Every goal for the month of ``as_of`` with its owner's energy so far, what ``forecasts``
    (``user_id``, ``date``, ``kwh``) expects of the remaining days, and whether both together
    exceed a target (NULL for a null or zero one).

    ``forecast_kwh`` is NULL where the forecasts can't reach the end of the month: for owners
    without readings, or whose last reading lies too far back. Only the energy so far counts then."""
    first = as_of.replace(day=1)
    end = (first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    current = goals_of_month(goals, as_of)
    owners = current.select("user_id").distinct()
    so_far = usage.where(F.col("date") <= F.lit(as_of)).join(owners, "user_id", "left_semi").groupBy("user_id").agg(
        exact_sum(F.when(F.col("date") >= F.lit(first), F.col("kwh"))).alias("_used"), F.max("date").alias("_last")
    )
    ahead = forecasts.where(F.col("date").between(F.lit(as_of + dt.timedelta(days=1)), F.lit(end)))
    expected = ahead.groupBy("user_id").agg(exact_sum("kwh").alias("_expected"))
    reached = F.datediff(F.lit(end), "_last") <= MAX_HORIZON
    forecast = F.lit(0.0) if as_of == end else F.when(reached, round_exact(to_double("_expected"), 4))
    figures = current.join(so_far, "user_id", "left").join(expected, "user_id", "left").select(
        *GOAL_COLUMNS[:-1],
        F.coalesce(round_exact(to_double("_used"), 4), F.lit(0.0)).alias("actual_kwh"),
        forecast.alias("forecast_kwh"),
    )
    projected = figures.withColumn("projected_kwh", F.col("actual_kwh") + F.coalesce("forecast_kwh", F.lit(0.0)))
    projected = projected.withColumn("projected_co2_kg", F.col("projected_kwh") * emission_factor())

    def at_risk(value: str, target: str) -> Column:
        return F.when(F.col(target) != 0, F.col(value) > F.col(target))

    return projected.select(
        "*",
        at_risk("projected_kwh", "kwh_target").alias("kwh_at_risk"),
        at_risk("projected_co2_kg", "co2_target_kg").alias("co2_at_risk"),
    )


def duplicate_goals(goals: DataFrame) -> DataFrame:
    """(user, calendar month) pairs with more than one goal, with their ids and
    the distinct month spellings."""
    g = goals.withColumn("_month", normalize_month("month")).where(F.col("_month").isNotNull())
    grouped = g.groupBy("user_id", F.col("_month").alias("month")).agg(
        F.count(F.lit(1)).alias("goals"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.array_sort(F.collect_set(F.col("month"))).alias("spellings"),
    )
    return grouped.where(F.col("goals") >= 2)


# ---------------------------------------------------------------------------
# Goal requests


def parse_goal_requests(patches: DataFrame) -> DataFrame:
    """Typed goal requests: the target month (from the body or the sending
    time), each target's presence and value, and the first failing check."""
    staged, fields = with_json_fields(patches, "body", ["month", *TARGETS])
    month = fields["month"]
    month_text = F.when(month.present, normalize_month(month.text)).otherwise(month_key("sent_at"))
    cols = [
        "seq",
        "user_id",
        "sent_at",
        month_text.alias("month"),
        (month.present & month_text.isNull()).alias("_bad_month"),
    ]
    for t in TARGETS:
        f = fields[t]
        clears = (
            f.is_null
            | (f.is_number & (F.try_variant_get(f.raw, "$", "double") == F.lit(0.0)))
            | (f.is_string & (f.text == F.lit("")))
            | (f.is_bool & ~f.boolean)
        )
        value = F.when(clears, F.lit(None).cast("double")).otherwise(f.number_or_numeric_text())
        ok = ~f.present | clears | value.isNotNull()
        cols += [f.present.alias(f"{t}_present"), value.alias(t), (~ok).alias(f"_bad_{t}")]
    parsed = staged.select(*cols)
    reason = (
        F.when(F.col("_bad_month"), F.struct(F.lit("bad_month").alias("reason"), F.lit(None).cast("string").alias("field")))
        .when(F.col("_bad_kwh_target"), F.struct(F.lit("bad_number").alias("reason"), F.lit("kwh_target").alias("field")))
        .when(
            F.col("_bad_co2_target_kg"),
            F.struct(F.lit("bad_number").alias("reason"), F.lit("co2_target_kg").alias("field")),
        )
    )
    return parsed.withColumn("_rejection", reason).select(
        "*", F.col("_rejection.reason").alias("reason"), F.col("_rejection.field").alias("field")
    ).drop("_rejection", "_bad_month", "_bad_kwh_target", "_bad_co2_target_kg")


def goal_request_rejects(patches: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Goal requests that are refused, with the reason and failing field.
    ``requests`` may pass already parsed requests."""
    req = requests if requests is not None else parse_goal_requests(patches)
    return req.where(F.col("reason").isNotNull()).select("seq", "user_id", "reason", "field")


def upsert_goals(goals: DataFrame, patches: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Apply goal requests in ``seq`` order, keyed by (user, calendar month).

    Each target takes the value of the last valid request that carries it; the
    existing goal with the lowest id is the one updated; a month without a goal
    gets a new one, created by its first valid request (id above every existing
    id, offset by that request's ``seq``). Every goal is returned with its month
    normalized. ``requests`` may pass already parsed requests.
    """
    req = (requests if requests is not None else parse_goal_requests(patches)).where(F.col("reason").isNull())
    aggs = [F.min_by(F.struct("seq", "sent_at"), "seq").alias("_first")]
    for t in TARGETS:
        aggs += [
            F.max(F.col(f"{t}_present")).alias(f"{t}_set"),
            F.max_by(F.col(t), F.when(F.col(f"{t}_present"), F.col("seq"))).alias(f"{t}_new"),
        ]
    changes = req.groupBy("user_id", "month").agg(*aggs)

    existing = goals.withColumn("_norm", F.coalesce(normalize_month("month"), F.col("month")))
    first_goal = Window.partitionBy("user_id", "_norm").orderBy("id")
    existing = existing.withColumn("_is_target", F.row_number().over(first_goal) == 1)

    matched = existing.join(
        changes.withColumnRenamed("month", "_norm").withColumn("_is_target", F.lit(True)),
        ["user_id", "_norm", "_is_target"],
        "left",
    )

    def merged(t: str):
        return F.when(F.col(f"{t}_set").eqNullSafe(True), F.col(f"{t}_new")).otherwise(F.col(t))

    updated = matched.select(
        "id", "user_id", F.col("_norm").alias("month"), merged("kwh_target").alias("kwh_target"),
        merged("co2_target_kg").alias("co2_target_kg"), "created_at",
    )

    top = goals.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))
    fresh = changes.join(existing.select("user_id", F.col("_norm").alias("month")).distinct(), ["user_id", "month"],
                         "left_anti")
    added = fresh.crossJoin(F.broadcast(top)).select(
        (F.col("_max_id") + F.col("_first.seq")).alias("id"),
        "user_id",
        "month",
        F.when(F.col("kwh_target_set"), F.col("kwh_target_new")).alias("kwh_target"),
        F.when(F.col("co2_target_kg_set"), F.col("co2_target_kg_new")).alias("co2_target_kg"),
        F.col("_first.sent_at").alias("created_at"),
    )
    return updated.unionByName(added)

