"""User accounts: provisioning from sign-ins, settings changes, public view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspark.functions import normalize_email, strip_space
from wattspark.functions.parsing import with_json_fields
from wattspark.sources.tables import USER_COLUMNS

PUBLIC_COLUMNS = ["id", "email", "name", "alert_threshold_kwh", "alert_email_enabled", "created_at"]
NAME_LIMIT = 200


def public_profiles(users: DataFrame) -> DataFrame:
    """Accounts without their cached advice."""
    return users.select(*PUBLIC_COLUMNS)


def provision_users(users: DataFrame, sign_ins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Create one account per first-seen normalized e-mail.

    Existing accounts never change. A new account takes the raw name and time
    of its lowest-``seq`` sign-in and an id above every existing id, offset by
    that ``seq``. Returns ``(users, rejected)``: all accounts, and the sign-ins
    whose e-mail is empty after normalizing.
    """
    s = sign_ins.withColumn("_email", normalize_email("email"))
    rejected = s.where(F.col("_email").isNull()).drop("_email")
    firsts = s.where(F.col("_email").isNotNull()).groupBy("_email").agg(
        F.min_by(F.struct("seq", "name", "signed_in_at"), "seq").alias("_first")
    )
    known = users.select(normalize_email("email").alias("_email"))
    fresh = firsts.join(known, "_email", "left_anti")
    top = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))
    added = fresh.crossJoin(F.broadcast(top)).select(
        (F.col("_max_id") + F.col("_first.seq")).alias("id"),
        F.col("_email").alias("email"),
        F.col("_first.name").alias("name"),
        F.lit(None).cast("double").alias("alert_threshold_kwh"),
        F.lit(False).alias("alert_email_enabled"),
        F.lit(None).cast("string").alias("tips_cache"),
        F.lit(None).cast("date").alias("tips_cache_date"),
        F.col("_first.signed_in_at").alias("created_at"),
    )
    return users.select(*USER_COLUMNS).unionByName(added), rejected


def parse_setting_requests(users: DataFrame, patches: DataFrame) -> DataFrame:
    """Typed settings requests with each field's presence and value, and the
    first failing check (``not_found``, ``bad_number``, ``bad_name``)."""
    staged, fields = with_json_fields(patches, "body", ["alert_email_enabled", "alert_threshold_kwh", "name"])
    enabled, threshold, name = fields["alert_email_enabled"], fields["alert_threshold_kwh"], fields["name"]
    flag_text = F.lower(strip_space(enabled.text))
    flag = F.when(enabled.is_string & flag_text.isin("true", "false"), flag_text == F.lit("true")).otherwise(
        enabled.truthy()
    )
    threshold_value = threshold.number_or_numeric_text()
    name_value = F.when(name.is_string, F.substring(name.text, 1, NAME_LIMIT))
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    parsed = staged.join(known, "user_id", "left").select(
        "seq",
        "user_id",
        "sent_at",
        F.coalesce(F.col("_known"), F.lit(False)).alias("_known"),
        enabled.present.alias("enabled_present"),
        flag.alias("alert_email_enabled"),
        threshold.present.alias("threshold_present"),
        threshold_value.alias("alert_threshold_kwh"),
        (threshold.present & ~threshold.is_null & threshold_value.isNull()).alias("_bad_number"),
        name.present.alias("name_present"),
        name_value.alias("name"),
        (name.present & ~name.is_null & ~name.is_string).alias("_bad_name"),
    )
    reason = (
        F.when(~F.col("_known"), F.lit("not_found"))
        .when(F.col("_bad_number"), F.lit("bad_number"))
        .when(F.col("_bad_name"), F.lit("bad_name"))
    )
    return parsed.withColumn("reason", reason).drop("_known", "_bad_number", "_bad_name")


def settings_request_rejects(users: DataFrame, patches: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Settings requests that are refused, with the reason. ``requests`` may
    pass already parsed requests."""
    req = requests if requests is not None else parse_setting_requests(users, patches)
    return req.where(F.col("reason").isNotNull()).select("seq", "user_id", "reason")


def patch_settings(users: DataFrame, patches: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Apply settings requests per user in ``seq`` order: each field takes the
    value of the last valid request that carries it; absent fields stay.
    ``requests`` may pass already parsed requests."""
    req = (requests if requests is not None else parse_setting_requests(users, patches)).where(
        F.col("reason").isNull()
    )
    fields = {
        "alert_email_enabled": "enabled_present",
        "alert_threshold_kwh": "threshold_present",
        "name": "name_present",
    }
    aggs = []
    for f, present in fields.items():
        aggs += [
            F.max(F.col(present)).alias(f"_{f}_set"),
            F.max_by(F.col(f), F.when(F.col(present), F.col("seq"))).alias(f"_{f}_new"),
        ]
    changes = req.groupBy("user_id").agg(*aggs).withColumnRenamed("user_id", "id")
    joined = users.join(changes, "id", "left")
    out = []
    for c in USER_COLUMNS:
        if c in fields:
            out.append(F.when(F.col(f"_{c}_set").eqNullSafe(True), F.col(f"_{c}_new")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)

