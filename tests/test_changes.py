"""Validation and batched changes: edits, goals, settings, sign-ins."""

import json

import pytest

from helpers import CORE_GOALS, CORE_USAGE, CORE_USERS, by_key, goals_df, rows, usage_df, users_df
from wattspark.operators import goals as G
from wattspark.operators import users as US

T0 = "2024-03-20 10:00:00"


def patches(spark, bodies, action="update"):
    """Patch rows: (seq, user_id, body dict or text[, action])."""
    out = []
    for b in bodies:
        seq, user, body = b[:3]
        act = b[3] if len(b) > 3 else action
        out.append((seq, user, act, body if isinstance(body, str) else json.dumps(body), T0))
    return spark.createDataFrame(out, "seq bigint, user_id bigint, action string, body string, sent_at string") \
        .selectExpr("seq", "user_id", "action", "body", "cast(sent_at as timestamp_ntz) as sent_at")


@pytest.fixture(scope="module")
def usage(spark):
    return usage_df(spark, CORE_USAGE)


def body_patches(spark, rows):
    out = [(seq, user, json.dumps(body), sent) for seq, user, body, sent in rows]
    return spark.createDataFrame(out, "seq bigint, user_id bigint, body string, sent_at string") \
        .selectExpr("seq", "user_id", "body", "cast(sent_at as timestamp_ntz) as sent_at")


def test_goal_upserts(spark):
    goals = goals_df(spark, CORE_GOALS)
    p = body_patches(spark, [
        (1, 1, {"month": "2024-02", "kwh_target": 0}, T0),
        (2, 3, {"co2_target_kg": 4}, T0),
        (3, 1, {"month": "2024-13", "kwh_target": 5}, T0),
        (4, 1, {"month": "2024-3", "kwh_target": "0"}, T0),
        (5, 1, {"kwh_target": True}, T0),
        (6, 2, {"month": "2024-03", "co2_target_kg": "  "}, T0),
    ])
    out = {(r.user_id, r.month): r for r in G.upsert_goals(goals, p).collect()}
    assert out[(1, "2024-02")].kwh_target is None and out[(1, "2024-02")].co2_target_kg == 30.0
    assert out[(1, "2024-03")].kwh_target == 0.0
    new = out[(3, "2024-03")]
    assert new.co2_target_kg == 4.0 and new.kwh_target is None and new.id == 4 + 2
    rej = {r.seq: (r.reason, r.field) for r in G.goal_request_rejects(p).collect()}
    assert rej == {3: ("bad_month", None), 5: ("bad_number", "kwh_target"), 6: ("bad_number", "co2_target_kg")}


def test_duplicate_goals_normalize_months(spark):
    goals = goals_df(spark, [(1, 1, "2023-04", 1.0, None), (2, 1, "2023-4", 2.0, None), (3, 1, "2023-05", 1.0, None)])
    r = G.duplicate_goals(goals).first()
    assert (r.month, r.goals, r.ids, r.spellings) == ("2023-04", 2, [1, 2], ["2023-04", "2023-4"])


def test_settings_patches(spark):
    users = users_df(spark, CORE_USERS)
    p = body_patches(spark, [
        (1, 1, {"alert_threshold_kwh": None}, T0),
        (2, 2, {"alert_email_enabled": "false", "name": "N" * 250}, T0),
        (3, 3, {"alert_email_enabled": "yes", "alert_threshold_kwh": "abc"}, T0),
        (4, 3, {"alert_email_enabled": 0}, T0),
        (5, 9, {"name": "ghost"}, T0),
        (6, 4, {"name": 5}, T0),
    ])
    out = by_key(US.patch_settings(users, p), "id")
    assert out[1]["alert_threshold_kwh"] is None
    assert out[2]["alert_email_enabled"] is False and len(out[2]["name"]) == 200
    assert out[3]["alert_email_enabled"] is False and out[3]["alert_threshold_kwh"] == 5.0
    rej = {r.seq: r.reason for r in US.settings_request_rejects(users, p).collect()}
    assert rej == {3: "bad_number", 5: "not_found", 6: "bad_name"}


def test_provisioning_is_case_and_space_blind(spark):
    users = users_df(spark, CORE_USERS)
    s = spark.createDataFrame(
        [(1, " New@Example.com ", "First", T0), (2, "new@example.com", "Second", T0), (3, "ONE@example.com", "x", T0),
         (4, "  ", "blank", T0), (5, None, "none", T0)],
        "seq bigint, email string, name string, signed_in_at string",
    ).selectExpr("seq", "email", "name", "cast(signed_in_at as timestamp_ntz) as signed_in_at")
    out, rejected = US.provision_users(users, s)
    got = by_key(out, "email")
    assert len(got) == 5 and got["new@example.com"]["name"] == "First" and got["new@example.com"]["id"] == 5
    assert got["one@example.com"]["name"] == "One" and rejected.count() == 2
