"""Threshold alerts on month-to-date energy, and the messages they send."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspark.functions import exact_sum, fixed, month_key, strip_space, to_double
from wattspark.operators.usage import month_to_date


def active_alert_users(users: DataFrame) -> DataFrame:
    """Users whose alerts are on: enabled, with a threshold that is neither
    null nor 0 (a negative threshold is active)."""
    return users.where(
        F.col("alert_email_enabled").eqNullSafe(True)
        & F.col("alert_threshold_kwh").isNotNull()
        & (F.col("alert_threshold_kwh") != F.lit(0.0))
    )


def threshold_alerts(users: DataFrame, usage: DataFrame, as_of) -> DataFrame:
    """Users whose month-to-date energy on ``as_of`` (no upper date bound)
    has reached their threshold."""
    active = active_alert_users(users)
    mtd = month_to_date(active, usage, as_of)
    return (
        active.select(F.col("id").alias("user_id"), "email", "alert_threshold_kwh")
        .join(mtd, "user_id")
        .where(F.col("month_to_date_kwh") >= F.col("alert_threshold_kwh"))
        .select("user_id", "email", "month_to_date_kwh", "alert_threshold_kwh")
    )


def alert_outbox(alerts: DataFrame, users: DataFrame) -> DataFrame:
    """One plain-text e-mail per alert: recipient, subject and body with the
    month-to-date total and the threshold to one decimal; the greeting uses the
    name, or a generic one when the name is missing or blank."""
    named = alerts.join(users.select(F.col("id").alias("user_id"), "name"), "user_id", "left")
    total_text = fixed("month_to_date_kwh", 1)
    threshold_text = fixed("alert_threshold_kwh", 1)
    name = strip_space("name")
    greeting = F.when(F.coalesce(F.length(name), F.lit(0)) > 0, F.concat(F.lit("Hello "), F.col("name"), F.lit(",")))
    greeting = greeting.otherwise(F.lit("Hello,"))
    body = F.concat(
        greeting,
        F.lit("\n\nMonth to date: "),
        total_text,
        F.lit(" kWh\nAlert level: "),
        threshold_text,
        F.lit(" kWh\n"),
    )
    return named.select(
        "user_id",
        F.col("email").alias("recipient"),
        F.concat(F.lit("Month to date: "), total_text, F.lit(" kWh")).alias("subject"),
        body.alias("body"),
        total_text.alias("total_text"),
        threshold_text.alias("threshold_text"),
    )


def monthly_alert_history(users: DataFrame, usage: DataFrame) -> DataFrame:
    """For users with active alerts, every month with readings and whether its
    total reached the user's current threshold."""
    active = active_alert_users(users).select(F.col("id").alias("user_id"), "alert_threshold_kwh")
    monthly = (
        usage.join(active.select("user_id"), "user_id", "left_semi")
        .groupBy("user_id", month_key("date").alias("month"))
        .agg(to_double(exact_sum("kwh")).alias("total_kwh"))
    )
    return monthly.join(active, "user_id").select(
        "user_id",
        "month",
        "total_kwh",
        "alert_threshold_kwh",
        (F.col("total_kwh") >= F.col("alert_threshold_kwh")).alias("reached"),
    )
