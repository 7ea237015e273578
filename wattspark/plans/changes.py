"""Jobs that validate raw requests and apply them to the stored tables.

Jobs that change a table write the new snapshot (and the rejected requests)
into a fresh folder under the session's shared folder and return the result
read back from there; the tables they read are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattspark.functions.parsing import DATE_PATTERN, NUMBER_PATTERN, WHITESPACE_CLASS
from wattspark.operators import alerts as A
from wattspark.operators import edits as E
from wattspark.operators import goals as G
from wattspark.operators import ingest as I
from wattspark.operators import users as US
from wattspark.plans import defaults as P
from wattspark.plans import sql as Q
from wattspark.plans.sql import co2, d, exact_sum, r
from wattspark.session import run_folder
from wattspark.sources.requests import read_usage_json
from wattspark.sources.snapshots import append_rows, month_of, with_months, write_months, write_snapshot
from wattspark.sources.tables import Tables

def _sql_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _sql_number(x: str) -> str:
    t = _sql_trim(x)
    return (
        f"(CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _sql_date(x: str) -> str:
    digits = f"replace(regexp_extract({x}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{8}})', 1), '-', '')"
    return f"(CASE WHEN regexp_matches({x}, '{DATE_PATTERN}') THEN try_strptime({digits}, '%Y%m%d')::DATE END)"


_SQL_REASON = f"""CASE
  WHEN company IS NULL OR length({_sql_trim("company")}) = 0 OR kwh IS NULL OR date IS NULL OR date = ''
    THEN 'missing_field'
  WHEN {_sql_number("kwh")} IS NULL THEN 'bad_number'
  WHEN {_sql_date("date")} IS NULL THEN 'bad_date'
END"""

# --------------------------------------------------------------------------
# Reading submissions


def validate_usage_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw submission with its parsed values or rejection reason."""
    v = I.validate_submissions(Tables(spark, tables).usage_submissions)
    return v.select("seq", "user_id", "valid", "reason", "company", "kwh", "date")


VALIDATE_USAGE_SUBMISSIONS_SQL = f"""
WITH v AS (SELECT *, {_SQL_REASON} AS reason FROM usage_submissions)
SELECT seq, user_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN {_sql_trim("company")} END AS company,
       CASE WHEN reason IS NULL THEN {_sql_number("kwh")} END AS kwh,
       CASE WHEN reason IS NULL THEN {_sql_date("date")} END AS date
FROM v
"""


def ingest_rejects_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Daily counts of accepted and rejected submissions by reason."""
    return I.rejects_summary(I.validate_submissions(Tables(spark, tables).usage_submissions))


INGEST_REJECTS_SUMMARY_SQL = f"""
WITH v AS (SELECT *, {_SQL_REASON} AS reason FROM usage_submissions)
SELECT received_at::DATE AS received_on, coalesce(reason, 'valid') AS outcome,
       count(*) AS submissions, count(DISTINCT user_id) AS users
FROM v GROUP BY 1, 2
"""


def ingest_usage_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Validate submissions, quarantine the rejected ones, append the valid
    ones as new readings, then write the threshold alerts of the run day."""
    t = Tables(spark, tables)
    return _ingest(t, t.usage_submissions, run_folder(spark, "ingest_usage_batch"))


def ingest_usage_json(spark: SparkSession, path: str, tables: str) -> DataFrame:
    """The same for submissions sent as JSON lines under ``path``. Lines that are no JSON
    object are written to a quarantine of their own as they came."""
    out = run_folder(spark, "ingest_usage_json")
    submissions, unreadable = read_usage_json(spark, path)
    unreadable.write.text(f"{out}/unreadable_lines")
    return _ingest(Tables(spark, tables), submissions, out)


def _ingest(t: Tables, submissions: DataFrame, out: str) -> DataFrame:
    usage = t.energy_usage
    validated = I.validate_submissions(submissions)
    write_snapshot(I.quarantine(validated), out, "quarantine")
    new_rows = I.readings_from_submissions(validated, usage)
    # Appending adds files: the stored table's files plus the new ones form
    # the readings table the alerts are evaluated on. Nothing is copied.
    appended = append_rows(new_rows, out, "energy_usage_appended")
    readings = usage.unionByName(appended.drop("seq"))
    alerts = A.threshold_alerts(t.app_users, readings, P.AS_OF)
    write_snapshot(A.alert_outbox(alerts, t.app_users), out, "alert_outbox")
    return appended


INGEST_USAGE_BATCH_SQL = f"""
WITH v AS (SELECT *, {_SQL_REASON} AS reason FROM usage_submissions)
SELECT seq, (SELECT coalesce(max(id), 0) FROM energy_usage) + row_number() OVER (ORDER BY seq) AS id, user_id,
       {_sql_trim("company")} AS company, {_sql_date("date")} AS date, {_sql_number("kwh")} AS kwh, notes,
       received_at AS created_at
FROM v WHERE reason IS NULL
"""


# --------------------------------------------------------------------------
# Reading edits


def usage_edit_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Edit and delete requests that would be refused, with the reason."""
    t = Tables(spark, tables)
    return E.usage_edit_rejects(t.energy_usage, t.usage_patches)


def apply_usage_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the batch of edits and deletions; write the months of the readings that it
    touches as a new snapshot, and the rejected requests."""
    t = Tables(spark, tables)
    return edited_snapshot(t.energy_usage, t.usage_patches, run_folder(spark, "apply_usage_edits"))


def edited_snapshot(usage: DataFrame, patches: DataFrame, folder: str) -> DataFrame:
    """The readings after the batch ``patches``. Only months with edited readings are written to
    ``folder``; with ``usage``, ``with_months`` opens the same snapshot again later."""
    # Requests are parsed once for all outputs; they are few next to the readings.
    requests = E.parse_edit_requests(usage, patches).persist()
    write_snapshot(E.usage_edit_rejects(usage, patches, requests), folder, "rejected_edits")
    months = E.edited_months(requests)
    touched = usage.where(month_of().isin(months))
    write_months(E.apply_usage_edits(touched, patches, requests), months, folder, "energy_usage")
    requests.unpersist()
    return with_months(usage, folder, "energy_usage")


_EDIT_REQUESTS_SQL = f"""
m AS (SELECT seq, any_value(user_id) AS user_id, any_value(action) AS action, any_value(body) AS body
      FROM usage_patches GROUP BY seq),
p AS (
  SELECT seq, user_id, action,
    CASE WHEN {Q.j_type("body", "id")} IN ('UBIGINT', 'BIGINT')
              AND TRY_CAST(json_extract_string(body, '$.id') AS HUGEINT) > 0
         THEN TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) END AS tid,
    {Q.j_present("body", "company")} AS company_present, {Q.j_text("body", "company")} AS company,
    {Q.j_present("body", "company")} AND ({Q.j_type("body", "company")} IS DISTINCT FROM 'VARCHAR'
      OR length({Q.j_text("body", "company")}) > 200) AS bad_company,
    {Q.j_present("body", "date")} AS date_present, {Q.iso_date(Q.j_text("body", "date"))} AS date,
    {Q.j_present("body", "kwh")} AS kwh_present, {Q.j_number_or_text("body", "kwh")} AS kwh,
    {Q.j_present("body", "notes")} AS notes_present, {Q.j_text("body", "notes")} AS notes,
    {Q.j_present("body", "notes")} AND {Q.j_type("body", "notes")} <> 'NULL'
      AND ({Q.j_type("body", "notes")} <> 'VARCHAR' OR length({Q.j_text("body", "notes")}) > 500) AS bad_notes
  FROM m
),
o AS (SELECT p.*, e.user_id AS owner FROM p LEFT JOIN energy_usage e ON e.id = p.tid),
dl AS (SELECT tid, min(seq) AS deleted_at FROM o WHERE owner = user_id AND action = 'delete' GROUP BY tid),
q AS (
  SELECT o.*, CASE
    WHEN tid IS NULL THEN 'id_required'
    WHEN owner IS NULL OR owner <> user_id OR seq > coalesce(dl.deleted_at, seq) THEN 'not_found'
    WHEN action = 'update' AND date_present AND date IS NULL THEN 'bad_date'
    WHEN action = 'update' AND kwh_present AND kwh IS NULL THEN 'bad_number'
    WHEN action = 'update' AND bad_company THEN 'bad_company'
    WHEN action = 'update' AND bad_notes THEN 'bad_notes'
  END AS reason
  FROM o LEFT JOIN dl USING (tid)
)"""

USAGE_EDIT_REJECTS_SQL = f"""
WITH {_EDIT_REQUESTS_SQL}
SELECT seq, user_id, action, reason FROM q WHERE reason IS NOT NULL
"""


def _last(field: str) -> str:
    return (f"bool_or({field}_present) AS {field}_set, "
            f"arg_max_null({field}, CASE WHEN {field}_present THEN seq END) AS {field}_new")


APPLY_USAGE_EDITS_SQL = f"""
WITH {_EDIT_REQUESTS_SQL},
ok AS (SELECT * FROM q WHERE reason IS NULL),
gone AS (SELECT DISTINCT tid FROM ok WHERE action = 'delete'),
ch AS (SELECT tid, {_last("company")}, {_last("date")}, {_last("kwh")}, {_last("notes")}
       FROM ok WHERE action = 'update' GROUP BY tid)
SELECT e.id, e.user_id,
  CASE WHEN ch.company_set THEN ch.company_new ELSE e.company END AS company,
  CASE WHEN ch.date_set THEN ch.date_new ELSE e.date END AS date,
  CASE WHEN ch.kwh_set THEN ch.kwh_new ELSE e.kwh END AS kwh,
  CASE WHEN ch.notes_set THEN ch.notes_new ELSE e.notes END AS notes,
  e.created_at
FROM energy_usage e LEFT JOIN ch ON ch.tid = e.id
WHERE e.id NOT IN (SELECT tid FROM gone)
"""


# --------------------------------------------------------------------------
# Goals


def goal_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Progress of every monthly goal."""
    t = Tables(spark, tables)
    return G.goal_progress(t.goals, t.energy_usage)


_SQL_MONTH = """(CASE WHEN regexp_matches({x}, '^([0-9]{{4}})-([0-9]{{1,2}})$')
   AND TRY_CAST(regexp_extract({x}, '^([0-9]{{4}})-([0-9]{{1,2}})$', 2) AS INTEGER) BETWEEN 1 AND 12
  THEN regexp_extract({x}, '^([0-9]{{4}})-([0-9]{{1,2}})$', 1) || '-' ||
       lpad(regexp_extract({x}, '^([0-9]{{4}})-([0-9]{{1,2}})$', 2), 2, '0') END)"""


def _sql_month(x: str) -> str:
    return _SQL_MONTH.format(x=x)


GOAL_PROGRESS_SQL = f"""
WITH m AS (SELECT user_id, strftime(date, '%Y-%m') AS nm, {exact_sum("kwh")} AS dec FROM energy_usage GROUP BY 1, 2),
g AS (SELECT g.*, coalesce(m.dec::VARCHAR::DOUBLE, 0.0e0) AS a FROM goals g LEFT JOIN m
      ON m.user_id = g.user_id AND m.nm = {_sql_month("g.month")}),
c AS (SELECT *, {co2("a")} AS c FROM g)
SELECT id, user_id, month, kwh_target, co2_target_kg, {r("a", 4)} AS actual_kwh, {r("c", 4)} AS actual_co2_kg,
       CASE WHEN kwh_target IS NOT NULL AND kwh_target <> 0 THEN {r("a / kwh_target * 100.0e0", 1)} END AS kwh_pct,
       CASE WHEN co2_target_kg IS NOT NULL AND co2_target_kg <> 0 THEN {r("c / co2_target_kg * 100.0e0", 1)} END
         AS co2_pct
FROM c
"""


def duplicate_goals(spark: SparkSession, tables: str) -> DataFrame:
    """Users with more than one goal for the same calendar month."""
    return G.duplicate_goals(Tables(spark, tables).goals)


DUPLICATE_GOALS_SQL = f"""
WITH g AS (SELECT *, {_sql_month("month")} AS nm FROM goals)
SELECT user_id, nm AS month, count(*) AS goals, list_sort(list(id)) AS ids,
       list_sort(list(DISTINCT month)) AS spellings
FROM g WHERE nm IS NOT NULL GROUP BY user_id, nm HAVING count(*) >= 2
"""


def goal_request_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Goal requests that would be refused, with the reason."""
    return G.goal_request_rejects(Tables(spark, tables).goal_patches)


def upsert_goals(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the goal requests; write the new goals and the rejected requests."""
    t = Tables(spark, tables)
    out = run_folder(spark, "upsert_goals")
    requests = G.parse_goal_requests(t.goal_patches).persist()
    write_snapshot(G.goal_request_rejects(t.goal_patches, requests), out, "rejected_goal_requests")
    result = write_snapshot(G.upsert_goals(t.goals, t.goal_patches, requests), out, "goals")
    requests.unpersist()
    return result


def _target_sql(key: str) -> str:
    clears = (f"coalesce({Q.j_type('body', key)} = 'NULL' OR ({Q.j_is_number('body', key)} "
              f"AND {Q.j_number('body', key)} = 0) OR {Q.j_text('body', key)} = '' OR {Q.j_type('body', key)} = "
              f"'BOOLEAN' AND json_extract_string(body, '$.{key}') = 'false', false)")
    return (f"{Q.j_present('body', key)} AS {key}_present, "
            f"CASE WHEN {clears} THEN NULL ELSE {Q.j_number_or_text('body', key)} END AS {key}, "
            f"{Q.j_present('body', key)} AND NOT {clears} AND {Q.j_number_or_text('body', key)} IS NULL AS bad_{key}")


_GOAL_REQUESTS_SQL = f"""
gp AS (
  SELECT seq, user_id, sent_at,
    CASE WHEN {Q.j_present("body", "month")} THEN {Q.month(Q.j_text("body", "month"))}
         ELSE strftime(sent_at, '%Y-%m') END AS month,
    {Q.j_present("body", "month")} AS month_present,
    {_target_sql("kwh_target")}, {_target_sql("co2_target_kg")}
  FROM goal_patches
),
gq AS (
  SELECT *, CASE WHEN month_present AND month IS NULL THEN 'bad_month'
                 WHEN bad_kwh_target THEN 'bad_number' WHEN bad_co2_target_kg THEN 'bad_number' END AS reason,
            CASE WHEN month_present AND month IS NULL THEN NULL WHEN bad_kwh_target THEN 'kwh_target'
                 WHEN bad_co2_target_kg THEN 'co2_target_kg' END AS field
  FROM gp
)"""

GOAL_REQUEST_REJECTS_SQL = f"""
WITH {_GOAL_REQUESTS_SQL}
SELECT seq, user_id, reason, field FROM gq WHERE reason IS NOT NULL
"""

UPSERT_GOALS_SQL = f"""
WITH {_GOAL_REQUESTS_SQL},
ch AS (
  SELECT user_id, month, min(seq) AS first_seq, arg_min(sent_at, seq) AS first_sent,
         {_last("kwh_target")}, {_last("co2_target_kg")}
  FROM gq WHERE reason IS NULL GROUP BY user_id, month
),
g AS (
  SELECT *, coalesce({Q.month("month")}, month) AS norm,
         row_number() OVER (PARTITION BY user_id, coalesce({Q.month("month")}, month) ORDER BY id) = 1 AS is_target
  FROM goals
),
upd AS (
  SELECT g.id, g.user_id, g.norm AS month,
    CASE WHEN ch.kwh_target_set THEN ch.kwh_target_new ELSE g.kwh_target END AS kwh_target,
    CASE WHEN ch.co2_target_kg_set THEN ch.co2_target_kg_new ELSE g.co2_target_kg END AS co2_target_kg,
    g.created_at
  FROM g LEFT JOIN ch ON g.is_target AND ch.user_id = g.user_id AND ch.month = g.norm
),
added AS (
  SELECT (SELECT coalesce(max(id), 0) FROM goals) + first_seq AS id, user_id, month,
    CASE WHEN kwh_target_set THEN kwh_target_new END AS kwh_target,
    CASE WHEN co2_target_kg_set THEN co2_target_kg_new END AS co2_target_kg,
    first_sent AS created_at
  FROM ch WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.user_id = ch.user_id AND g.norm = ch.month)
)
SELECT * FROM upd UNION ALL SELECT * FROM added
"""


# --------------------------------------------------------------------------
# Accounts


def public_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts without cached advice."""
    return US.public_profiles(Tables(spark, tables).app_users)


PUBLIC_PROFILES_SQL = "SELECT id, email, name, alert_threshold_kwh, alert_email_enabled, created_at FROM app_users"


def provision_users(spark: SparkSession, tables: str) -> DataFrame:
    """Create accounts for first-time sign-ins; write the new users and the
    rejected sign-ins."""
    t = Tables(spark, tables)
    out = run_folder(spark, "provision_users")
    users, rejected = US.provision_users(t.app_users, t.sign_ins)
    write_snapshot(rejected, out, "rejected_sign_ins")
    return write_snapshot(users, out, "app_users")


PROVISION_USERS_SQL = f"""
WITH s AS (SELECT *, lower({_sql_trim("email")}) AS e FROM sign_ins),
f AS (SELECT e, arg_min_null(name, seq) AS name, arg_min_null(signed_in_at, seq) AS ts, min(seq) AS seq
      FROM s WHERE e IS NOT NULL AND e <> '' GROUP BY e),
n AS (SELECT * FROM f WHERE e NOT IN (SELECT lower({_sql_trim("email")}) FROM app_users))
SELECT * FROM app_users
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM app_users) + seq, e, name, NULL::VARCHAR::DOUBLE, false, NULL::VARCHAR,
       NULL::DATE, ts
FROM n
"""


def settings_request_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Settings requests that would be refused, with the reason."""
    t = Tables(spark, tables)
    return US.settings_request_rejects(t.app_users, t.setting_patches)


def patch_user_settings(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the settings requests; write the new users and the rejects."""
    t = Tables(spark, tables)
    out = run_folder(spark, "patch_user_settings")
    requests = US.parse_setting_requests(t.app_users, t.setting_patches).persist()
    write_snapshot(US.settings_request_rejects(t.app_users, t.setting_patches, requests), out, "rejected_settings")
    result = write_snapshot(US.patch_settings(t.app_users, t.setting_patches, requests), out, "app_users")
    requests.unpersist()
    return result


_TRUTHY = f"""CASE
  WHEN {Q.j_type("body", "alert_email_enabled")} = 'VARCHAR'
       AND lower({Q.trim(Q.j_text("body", "alert_email_enabled"))}) IN ('true', 'false')
    THEN lower({Q.trim(Q.j_text("body", "alert_email_enabled"))}) = 'true'
  WHEN {Q.j_type("body", "alert_email_enabled")} = 'NULL' THEN false
  WHEN {Q.j_type("body", "alert_email_enabled")} = 'BOOLEAN'
    THEN json_extract_string(body, '$.alert_email_enabled') = 'true'
  WHEN {Q.j_is_number("body", "alert_email_enabled")}
    THEN TRY_CAST(json_extract_string(body, '$.alert_email_enabled') AS DOUBLE) <> 0
  WHEN {Q.j_type("body", "alert_email_enabled")} = 'VARCHAR'
    THEN length({Q.j_text("body", "alert_email_enabled")}) > 0
  ELSE json_extract(body, '$.alert_email_enabled')::VARCHAR NOT IN ('{{}}', '[]')
END"""

_SETTING_REQUESTS_SQL = f"""
sp AS (
  SELECT s.seq, s.user_id, u.id IS NOT NULL AS known,
    {Q.j_present("body", "alert_email_enabled")} AS alert_email_enabled_present,
    {_TRUTHY} AS alert_email_enabled,
    {Q.j_present("body", "alert_threshold_kwh")} AS alert_threshold_kwh_present,
    {Q.j_number_or_text("body", "alert_threshold_kwh")} AS alert_threshold_kwh,
    {Q.j_present("body", "name")} AS name_present,
    substring({Q.j_text("body", "name")}, 1, 200) AS name,
    {Q.j_present("body", "alert_threshold_kwh")} AND {Q.j_type("body", "alert_threshold_kwh")} <> 'NULL'
      AND {Q.j_number_or_text("body", "alert_threshold_kwh")} IS NULL AS bad_number,
    {Q.j_present("body", "name")} AND {Q.j_type("body", "name")} NOT IN ('NULL', 'VARCHAR') AS bad_name
  FROM setting_patches s LEFT JOIN app_users u ON u.id = s.user_id
),
sq AS (
  SELECT *, CASE WHEN NOT known THEN 'not_found' WHEN bad_number THEN 'bad_number'
                 WHEN bad_name THEN 'bad_name' END AS reason
  FROM sp
)"""

SETTINGS_REQUEST_REJECTS_SQL = f"""
WITH {_SETTING_REQUESTS_SQL}
SELECT seq, user_id, reason FROM sq WHERE reason IS NOT NULL
"""

PATCH_USER_SETTINGS_SQL = f"""
WITH {_SETTING_REQUESTS_SQL},
ch AS (SELECT user_id, {_last("alert_email_enabled")}, {_last("alert_threshold_kwh")}, {_last("name")}
       FROM sq WHERE reason IS NULL GROUP BY user_id)
SELECT u.id, u.email,
  CASE WHEN ch.name_set THEN ch.name_new ELSE u.name END AS name,
  CASE WHEN ch.alert_threshold_kwh_set THEN ch.alert_threshold_kwh_new ELSE u.alert_threshold_kwh END
    AS alert_threshold_kwh,
  CASE WHEN ch.alert_email_enabled_set THEN ch.alert_email_enabled_new ELSE u.alert_email_enabled END
    AS alert_email_enabled,
  u.tips_cache, u.tips_cache_date, u.created_at
FROM app_users u LEFT JOIN ch ON ch.user_id = u.id
"""


# --------------------------------------------------------------------------
# Alerts


def threshold_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Users whose month-to-date energy reached their threshold on the run day."""
    t = Tables(spark, tables)
    return A.threshold_alerts(t.app_users, t.energy_usage, P.AS_OF)


_SQL_ACTIVE = "alert_email_enabled AND alert_threshold_kwh IS NOT NULL AND alert_threshold_kwh <> 0"

THRESHOLD_ALERTS_SQL = f"""
WITH s AS (SELECT user_id, {exact_sum("kwh")}::VARCHAR::DOUBLE AS t FROM energy_usage
           WHERE date >= date_trunc('month', {d(P.AS_OF)}) GROUP BY user_id)
SELECT u.id AS user_id, u.email, coalesce(s.t, 0.0e0) AS month_to_date_kwh, u.alert_threshold_kwh
FROM app_users u LEFT JOIN s ON s.user_id = u.id
WHERE {_SQL_ACTIVE} AND coalesce(s.t, 0.0e0) >= u.alert_threshold_kwh
"""


def alert_outbox(spark: SparkSession, tables: str) -> DataFrame:
    """The run day's alert e-mails; the outbox table is written."""
    t = Tables(spark, tables)
    box = A.alert_outbox(A.threshold_alerts(t.app_users, t.energy_usage, P.AS_OF), t.app_users)
    return write_snapshot(box, run_folder(spark, "alert_outbox"), "alert_outbox")


ALERT_OUTBOX_SQL = f"""
WITH a AS ({THRESHOLD_ALERTS_SQL}),
t AS (SELECT a.*, u.name, {Q.fixed("month_to_date_kwh", 1)} AS total_text,
             {Q.fixed("a.alert_threshold_kwh", 1)} AS threshold_text
      FROM a LEFT JOIN app_users u ON u.id = a.user_id)
SELECT user_id, email AS recipient, 'Month to date: ' || total_text || ' kWh' AS subject,
  CASE WHEN coalesce(length({Q.trim("name")}), 0) > 0 THEN 'Hello ' || name || ',' ELSE 'Hello,' END
  || chr(10) || chr(10) || 'Month to date: ' || total_text
  || ' kWh' || chr(10) || 'Alert level: ' || threshold_text || ' kWh' || chr(10) AS body,
  total_text, threshold_text
FROM t
"""


def monthly_alert_history(spark: SparkSession, tables: str) -> DataFrame:
    """Months whose totals reached the users' current thresholds."""
    t = Tables(spark, tables)
    return A.monthly_alert_history(t.app_users, t.energy_usage)


MONTHLY_ALERT_HISTORY_SQL = f"""
WITH m AS (SELECT user_id, strftime(date, '%Y-%m') AS month, {exact_sum("kwh")}::VARCHAR::DOUBLE AS total_kwh
           FROM energy_usage GROUP BY 1, 2)
SELECT m.user_id, month, total_kwh, u.alert_threshold_kwh, total_kwh >= u.alert_threshold_kwh AS reached
FROM m JOIN app_users u ON u.id = m.user_id WHERE {_SQL_ACTIVE}
"""
