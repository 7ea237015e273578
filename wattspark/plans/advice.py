"""Daily advice jobs: routing, requests, reply checks, tips and the cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattspark.operators import advice as V
from wattspark.plans import defaults as P
from wattspark.plans import sql as Q
from wattspark.plans.reports import USAGE_PROFILE_SQL
from wattspark.plans.sql import d
from wattspark.session import run_folder
from wattspark.sources.snapshots import write_snapshot
from wattspark.sources.tables import Tables


def _routes(t: Tables) -> DataFrame:
    return V.tips_routing(t.app_users, t.energy_usage, P.AS_OF)


def tips_routing(spark: SparkSession, tables: str) -> DataFrame:
    """Where every user's tips come from on the run day."""
    return _routes(Tables(spark, tables)).select("user_id", "route")


def tips_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Advice requests of the users who need new tips."""
    t = Tables(spark, tables)
    return V.tips_requests(_routes(t), t.energy_usage, P.AS_OF)


def resolve_tips(spark: SparkSession, tables: str) -> DataFrame:
    """Checked advice-service replies of the users who needed new tips."""
    t = Tables(spark, tables)
    return V.resolve_tips(_routes(t), t.tip_replies, P.AS_OF)


def daily_tips(spark: SparkSession, tables: str) -> DataFrame:
    """Every user's tips of the run day; writes the advice requests and the
    refreshed users' cache."""
    t = Tables(spark, tables)
    out = run_folder(spark, "daily_tips")
    routes = _routes(t).checkpoint()
    write_snapshot(V.tips_requests(routes, t.energy_usage, P.AS_OF), out, "tips_requests")
    resolved = V.resolve_tips(routes, t.tip_replies, P.AS_OF)
    write_snapshot(V.refresh_tips_cache(t.app_users, resolved, P.AS_OF), out, "app_users")
    return V.daily_tips(routes, resolved)


def refresh_tips_cache(spark: SparkSession, tables: str) -> DataFrame:
    """Users with the day's accepted tips cached; writes the new snapshot."""
    t = Tables(spark, tables)
    resolved = V.resolve_tips(_routes(t), t.tip_replies, P.AS_OF)
    users = V.refresh_tips_cache(t.app_users, resolved, P.AS_OF)
    return write_snapshot(users, run_folder(spark, "refresh_tips_cache"), "app_users")


# --------------------------------------------------------------------------
# The same results as DuckDB SQL


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_ROUTES_SQL = f"""
act AS (SELECT DISTINCT user_id FROM energy_usage WHERE date >= {d(P.AS_OF)} - INTERVAL {V.RECENT_DAYS} DAY),
routes AS (
  SELECT u.id AS user_id, u.tips_cache,
    CASE WHEN u.tips_cache IS NOT NULL AND length({Q.trim("u.tips_cache")}) > 0 AND u.tips_cache_date = {d(P.AS_OF)}
              AND coalesce(json_valid({Q.trim("u.tips_cache")}), false) THEN 'cached'
         WHEN act.user_id IS NULL THEN 'onboarding' ELSE 'generate' END AS route
  FROM app_users u LEFT JOIN act ON act.user_id = u.id
)"""

TIPS_ROUTING_SQL = f"WITH {_ROUTES_SQL} SELECT user_id, route FROM routes"

_RESOLVED_SQL = f"""
{_ROUTES_SQL},
day AS (SELECT user_id, min(response) AS response FROM tip_replies WHERE asked_on = {d(P.AS_OF)} GROUP BY user_id),
rep AS (
  SELECT r.user_id, {Q.trim("day.response")} AS reply,
    coalesce(json_valid({Q.trim("day.response")}) AND json_type(TRY_CAST({Q.trim("day.response")} AS JSON)) = 'ARRAY',
             false) AS ok
  FROM routes r LEFT JOIN day ON day.user_id = r.user_id WHERE r.route = 'generate'
),
resolved AS (
  SELECT user_id, NOT ok AS fallback, ok AS cache_write,
    CASE WHEN ok THEN reply ELSE {_sql_text(V._json_text(V.FALLBACK_TIPS))} END AS tips_json,
    (CASE WHEN ok THEN json_array_length(reply::JSON) ELSE {len(V.FALLBACK_TIPS)} END)::INTEGER AS tip_count
  FROM rep
)"""

RESOLVE_TIPS_SQL = f"WITH {_RESOLVED_SQL} SELECT * FROM resolved"

DAILY_TIPS_SQL = f"""
WITH {_RESOLVED_SQL}
SELECT r.user_id,
  CASE WHEN r.route = 'cached' THEN 'cached' WHEN r.route = 'onboarding' THEN 'onboarding'
       WHEN s.fallback THEN 'fallback' ELSE 'generated' END AS source,
  CASE WHEN r.route = 'cached' THEN r.tips_cache
       WHEN r.route = 'onboarding' THEN {_sql_text(V._json_text(V.ONBOARDING_TIPS))} ELSE s.tips_json END AS tips_json,
  (CASE WHEN r.route = 'cached' THEN
          CASE WHEN json_type(TRY_CAST({Q.trim("r.tips_cache")} AS JSON)) = 'ARRAY'
               THEN json_array_length({Q.trim("r.tips_cache")}::JSON) END
        WHEN r.route = 'onboarding' THEN {len(V.ONBOARDING_TIPS)} ELSE s.tip_count END)::INTEGER AS tip_count
FROM routes r LEFT JOIN resolved s ON s.user_id = r.user_id
"""

REFRESH_TIPS_CACHE_SQL = f"""
WITH {_RESOLVED_SQL}
SELECT u.id, u.email, u.name, u.alert_threshold_kwh, u.alert_email_enabled,
  CASE WHEN s.cache_write THEN s.tips_json ELSE u.tips_cache END AS tips_cache,
  CASE WHEN s.cache_write THEN {d(P.AS_OF)} ELSE u.tips_cache_date END AS tips_cache_date,
  u.created_at
FROM app_users u LEFT JOIN resolved s ON s.user_id = u.id
"""

TIPS_REQUESTS_SQL = f"""
WITH {_ROUTES_SQL},
prof AS ({USAGE_PROFILE_SQL}),
f AS (
  SELECT p.user_id, {Q.fixed("total_kwh", 1)} AS total_text, {Q.fixed("co2_kg", 1)} AS co2_text,
    {Q.fixed("avg_daily_kwh", 1)} AS avg_text, array_to_string(companies, ', ') AS companies_text,
    strftime(peak_date, '%Y-%m-%d') AS peak_date_text, {Q.fixed("peak_kwh", 1)} AS peak_kwh_text, peak_company
  FROM prof p JOIN routes r ON r.user_id = p.user_id WHERE r.route = 'generate'
)
SELECT *, 'Here is a household''s electricity use over the last 30 days. Total: ' || total_text
  || ' kWh. Emissions: ' || co2_text || ' kg CO2. Average per recorded day: ' || avg_text
  || ' kWh. Suppliers: ' || companies_text || '. Largest single reading: ' || peak_kwh_text || ' kWh on '
  || peak_date_text || ' from ' || peak_company
  || '. Reply with exactly three short, practical energy-saving tips as a JSON array of strings.' AS prompt
FROM f
"""
