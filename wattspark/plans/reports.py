"""Reporting jobs over the stored readings, users and goals.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Beside each job is DuckDB SQL stating the same result over views of
the same tables; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattspark.operators import usage as U
from wattspark.plans import defaults as P
from wattspark.plans.sql import co2, d, exact_sum, fixed, r
from wattspark.sources.tables import Tables

# --------------------------------------------------------------------------
# Reading-level views


def usage_with_emissions(spark: SparkSession, tables: str) -> DataFrame:
    """Every reading with its CO2 under an explicitly supplied factor."""
    return U.with_emissions(Tables(spark, tables).energy_usage, P.EMISSION_FACTOR)


USAGE_WITH_EMISSIONS_SQL = f"""
SELECT id, user_id, company, date, kwh, notes, created_at,
       {r(f"kwh * {float(P.EMISSION_FACTOR)!r}e0", 6)} AS co2_kg
FROM energy_usage
"""


def usage_history(spark: SparkSession, tables: str, company: str | None = None, start=None, end=None) -> DataFrame:
    """Readings with emissions, in date order per user; all of them unless a supplier or dates are given."""
    return U.usage_history(Tables(spark, tables).energy_usage, company, start, end)


USAGE_HISTORY_SQL = f"""
SELECT id, user_id, company, date, kwh, notes, created_at, {co2("kwh")} AS co2_kg,
       row_number() OVER (PARTITION BY user_id ORDER BY date, id) AS position
FROM energy_usage
"""


def recent_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Readings of the trailing period before the run day, future ones included."""
    return U.recent_usage(Tables(spark, tables).energy_usage, P.AS_OF, P.RECENT_DAYS)


RECENT_USAGE_SQL = f"""
SELECT * FROM energy_usage WHERE date >= {d(P.AS_OF)} - INTERVAL {P.RECENT_DAYS} DAY
"""


def user_companies(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct supplier names per user."""
    return U.user_companies(Tables(spark, tables).energy_usage)


USER_COMPANIES_SQL = "SELECT DISTINCT user_id, company FROM energy_usage"


def repeated_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings recorded more than once under different ids."""
    return U.repeated_readings(Tables(spark, tables).energy_usage)


REPEATED_READINGS_SQL = """
SELECT min(id) AS first_id, user_id, company, date, kwh, notes, count(*) AS copies,
       list_sort(list(id)) AS ids
FROM energy_usage
GROUP BY user_id, company, date, kwh, notes
HAVING count(*) >= 2
"""


def company_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Supplier spellings that differ only in case or white space."""
    return U.company_name_variants(Tables(spark, tables).energy_usage)


_WS = r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

COMPANY_NAME_VARIANTS_SQL = f"""
WITH spellings AS (
  SELECT user_id, company, count(*) AS n,
         lower(regexp_replace(regexp_replace(company, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')) AS normalized
  FROM energy_usage GROUP BY user_id, company
)
SELECT user_id, normalized, list_sort(list(company)) AS variants, sum(n)::BIGINT AS readings
FROM spellings GROUP BY user_id, normalized HAVING count(*) >= 2
"""


def reading_lag_report(spark: SparkSession, tables: str) -> DataFrame:
    """On-time, back-dated, future-dated and untimed readings per user."""
    return U.reading_lag_report(Tables(spark, tables).energy_usage, P.MIN_LAG_DAYS)


READING_LAG_REPORT_SQL = f"""
WITH l AS (SELECT user_id, created_at, date_diff('day', date, created_at::DATE) AS lag FROM energy_usage)
SELECT user_id,
  count(*) FILTER (WHERE created_at IS NOT NULL AND lag >= 0 AND lag < {P.MIN_LAG_DAYS}) AS on_time,
  count(*) FILTER (WHERE created_at IS NOT NULL AND lag >= {P.MIN_LAG_DAYS}) AS backdated,
  count(*) FILTER (WHERE created_at IS NOT NULL AND lag < 0) AS future,
  count(*) FILTER (WHERE created_at IS NULL) AS unknown,
  max(lag)::INTEGER AS max_lag_days
FROM l GROUP BY user_id
"""

# --------------------------------------------------------------------------
# Supplier and month aggregates


def company_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's suppliers with total energy and emissions, by name."""
    return U.company_totals(Tables(spark, tables).energy_usage)


COMPANY_TOTALS_SQL = f"""
WITH s AS (SELECT user_id, company, {exact_sum("kwh")}::VARCHAR::DOUBLE AS t FROM energy_usage GROUP BY user_id, company)
SELECT user_id, company, {r("t", 4)} AS total_kwh, {r(co2("t"), 4)} AS total_co2_kg,
       (row_number() OVER (PARTITION BY user_id ORDER BY company))::INTEGER AS position
FROM s
"""


def company_benchmarks(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Supplier comparison per user, over all readings unless dates are given."""
    return U.company_benchmarks(Tables(spark, tables).energy_usage, start, end)


COMPANY_BENCHMARKS_SQL = f"""
WITH s AS (
  SELECT user_id, company, {exact_sum("kwh")} AS dec, count(*) AS records, count(DISTINCT date) AS days
  FROM energy_usage
  GROUP BY user_id, company
), t AS (
  SELECT *, dec::VARCHAR::DOUBLE AS v, (sum(dec) OVER (PARTITION BY user_id))::VARCHAR::DOUBLE AS u,
         row_number() OVER (PARTITION BY user_id ORDER BY dec DESC, company) AS rank
  FROM s
)
SELECT user_id, company, {r("v", 4)} AS total_kwh, {r(co2("v"), 4)} AS co2_kg, days, records,
       {r("v / days", 4)} AS avg_daily_kwh,
       CASE WHEN u > 0 THEN {r("v / u * 100.0e0", 1)} ELSE 0.0e0 END AS pct_of_total,
       {r("u", 4)} AS user_total_kwh, rank::INTEGER AS rank
FROM t
"""


def monthly_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Energy, records and emissions per user and month."""
    return U.monthly_totals(Tables(spark, tables).energy_usage)


MONTHLY_TOTALS_SQL = f"""
WITH s AS (
  SELECT user_id, strftime(date, '%Y-%m') AS month, {exact_sum("kwh")}::VARCHAR::DOUBLE AS total_kwh, count(*) AS records
  FROM energy_usage GROUP BY 1, 2
)
SELECT user_id, month, total_kwh, records, {r(co2("total_kwh"), 4)} AS co2_kg FROM s
"""


def monthly_company_emissions(spark: SparkSession, tables: str) -> DataFrame:
    """Energy and emissions per user, supplier and month."""
    return U.monthly_company_emissions(Tables(spark, tables).energy_usage)


MONTHLY_COMPANY_EMISSIONS_SQL = f"""
WITH s AS (
  SELECT user_id, company, strftime(date, '%Y-%m') AS month, {exact_sum("kwh")}::VARCHAR::DOUBLE AS t, count(*) AS records
  FROM energy_usage GROUP BY 1, 2, 3
)
SELECT user_id, company, month, {r("t", 4)} AS total_kwh, {r(co2("t"), 4)} AS co2_kg, records FROM s
"""


def month_to_date_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's energy since the start of the run day's month."""
    t = Tables(spark, tables)
    return U.month_to_date(t.app_users, t.energy_usage, P.AS_OF)


MONTH_TO_DATE_USAGE_SQL = f"""
SELECT u.id AS user_id, coalesce(s.dec::VARCHAR::DOUBLE, 0.0e0) AS month_to_date_kwh
FROM app_users u LEFT JOIN (
  SELECT user_id, {exact_sum("kwh")} AS dec FROM energy_usage
  WHERE date >= date_trunc('month', {d(P.AS_OF)}) GROUP BY user_id
) s ON s.user_id = u.id
"""


def peak_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's largest single reading."""
    return U.peak_readings(Tables(spark, tables).energy_usage)


PEAK_READINGS_SQL = """
SELECT user_id, id, date, company, kwh FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kwh DESC, id) AS rn FROM energy_usage
) WHERE rn = 1
"""


def usage_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Recent-usage profile of every user with recent readings."""
    return U.usage_profile(Tables(spark, tables).energy_usage, P.AS_OF, P.RECENT_DAYS)


USAGE_PROFILE_SQL = f"""
WITH rec AS (SELECT * FROM energy_usage WHERE date >= {d(P.AS_OF)} - INTERVAL {P.RECENT_DAYS} DAY),
agg AS (
  SELECT user_id, {exact_sum("kwh")}::VARCHAR::DOUBLE AS total_kwh, list_sort(list(DISTINCT company)) AS companies,
         count(DISTINCT date) AS days
  FROM rec GROUP BY user_id
),
pk AS (
  SELECT user_id, id AS peak_id, date AS peak_date, company AS peak_company, kwh AS peak_kwh FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kwh DESC, id) AS rn FROM rec
  ) WHERE rn = 1
)
SELECT a.user_id, total_kwh, {co2("total_kwh")} AS co2_kg, companies, total_kwh / days AS avg_daily_kwh,
       peak_id, peak_date, peak_company, peak_kwh
FROM agg a JOIN pk USING (user_id)
"""


def report_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Report header of every user."""
    t = Tables(spark, tables)
    return U.report_totals(t.app_users, t.energy_usage, P.AS_OF)


REPORT_TOTALS_SQL = f"""
WITH s AS (SELECT user_id, {exact_sum("kwh")}::VARCHAR::DOUBLE AS t FROM energy_usage GROUP BY user_id),
j AS (SELECT u.id AS user_id, coalesce(s.t, 0.0e0) AS t FROM app_users u LEFT JOIN s ON s.user_id = u.id)
SELECT user_id, {d(P.AS_OF)} AS generated_on, {fixed("t", 2)} AS total_kwh_text,
       {fixed(co2("t"), 2)} AS total_co2_text
FROM j
"""

# --------------------------------------------------------------------------
# Daily series


def daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per-user daily energy series."""
    return U.daily_totals(Tables(spark, tables).energy_usage)


DAILY_TOTALS_SQL = f"""
SELECT user_id, date AS ds, {exact_sum("kwh")}::VARCHAR::DOUBLE AS y, count(*) AS records
FROM energy_usage GROUP BY user_id, date
"""


def pooled_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """One daily series summed over all users and suppliers."""
    return U.daily_totals(Tables(spark, tables).energy_usage, [])


POOLED_DAILY_TOTALS_SQL = f"""
SELECT date AS ds, {exact_sum("kwh")}::VARCHAR::DOUBLE AS y, count(*) AS records FROM energy_usage GROUP BY date
"""


def series_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Size and range of each user's daily series."""
    return U.series_summary(Tables(spark, tables).energy_usage)


SERIES_SUMMARY_SQL = f"""
WITH daily AS (
  SELECT user_id, date AS ds, {exact_sum("kwh")}::VARCHAR::DOUBLE AS y, count(*) AS records
  FROM energy_usage GROUP BY user_id, date
)
SELECT user_id, sum(records)::BIGINT AS records, count(*) AS days, min(ds) AS first_date, max(ds) AS last_date,
       min(y) AS min_y, max(y) AS max_y, sum(y::DECIMAL(38,10))::VARCHAR::DOUBLE / count(*) AS mean_y, count(*) < 14 AS short
FROM daily GROUP BY user_id
"""


def cost_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Cost per user and month at a fixed tariff."""
    return U.cost_estimate(Tables(spark, tables).energy_usage, P.PRICE_PER_KWH)


COST_ESTIMATE_SQL = f"""
WITH s AS (SELECT user_id, strftime(date, '%Y-%m') AS month, {exact_sum("kwh")}::VARCHAR::DOUBLE AS total_kwh
           FROM energy_usage GROUP BY 1, 2)
SELECT user_id, month, total_kwh, total_kwh * {P.PRICE_PER_KWH!r}e0 AS cost FROM s
"""


def peak_days(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's highest-consumption days."""
    return U.peak_days(Tables(spark, tables).energy_usage, P.PEAK_DAYS)


PEAK_DAYS_SQL = f"""
WITH daily AS (SELECT user_id, date AS ds, {exact_sum("kwh")}::VARCHAR::DOUBLE AS y FROM energy_usage GROUP BY user_id, date)
SELECT user_id, rank::INTEGER AS rank, ds, y FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY y DESC, ds) AS rank FROM daily
) WHERE rank <= {P.PEAK_DAYS}
"""


def calendar_features(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar features of every date in the users' daily series."""
    return U.calendar_features(Tables(spark, tables).energy_usage)


CALENDAR_FEATURES_SQL = """
SELECT user_id, ds, (isodow(ds) - 1)::INTEGER AS day_of_week, dayofyear(ds)::INTEGER AS day_of_year,
       month(ds)::INTEGER AS month, quarter(ds)::INTEGER AS quarter,
       (CASE WHEN isodow(ds) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend,
       weekofyear(ds)::INTEGER AS week_of_year, day(ds)::INTEGER AS day_of_month
FROM (SELECT DISTINCT user_id, date AS ds FROM energy_usage)
"""

# --------------------------------------------------------------------------
# Estimates


def approx_company_days(spark: SparkSession, tables: str) -> DataFrame:
    """Supplier figures with estimated active days."""
    return U.approx_company_days(Tables(spark, tables).energy_usage)


def daily_usage_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate percentiles of each user's daily totals."""
    return U.daily_usage_quantiles(Tables(spark, tables).energy_usage)


def approx_active_users_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated active users per month."""
    return U.approx_active_users_by_month(Tables(spark, tables).energy_usage)
