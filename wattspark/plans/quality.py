"""Jobs that find and mend doubtful readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattspark.functions.parsing import WHITESPACE_CLASS
from wattspark.operators import quality as Y
from wattspark.plans import sql as Q
from wattspark.session import run_folder
from wattspark.sources.snapshots import write_snapshot
from wattspark.sources.tables import Tables


def clean_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Readings with one spelling per supplier and without double submissions, for right totals
    and comparisons. The readings left out are written beside them."""
    out = run_folder(spark, "clean_usage")
    named = Y.unify_companies(Tables(spark, tables).energy_usage)
    write_snapshot(Y.double_submissions(named), out, "removed_readings")
    return write_snapshot(Y.first_submissions(named), out, "energy_usage")


CLEAN_USAGE_SQL = f"""
WITH tidy AS (SELECT *, regexp_replace({Q.trim("company")}, '{WHITESPACE_CLASS}+', ' ', 'g') AS name FROM energy_usage),
best AS (
  SELECT user_id, lower(name) AS supplier, name AS best FROM tidy GROUP BY user_id, name
  QUALIFY row_number() OVER (PARTITION BY user_id, lower(name) ORDER BY count(*) DESC, name) = 1
)
SELECT id, t.user_id, best AS company, date, kwh, notes, created_at
FROM tidy t JOIN best b ON t.user_id = b.user_id AND lower(t.name) = b.supplier
QUALIFY row_number() OVER (PARTITION BY t.user_id, best, date, kwh, notes ORDER BY id) = 1
"""


def suspect_readings(spark: SparkSession, tables: str, factor: float = 10.0) -> DataFrame:
    """Readings far above what the same user usually records."""
    return Y.suspect_readings(Tables(spark, tables).energy_usage, factor)


SUSPECT_READINGS_SQL = """
WITH sorted AS (SELECT user_id, list(kwh ORDER BY kwh) AS l FROM energy_usage WHERE kwh > 0 GROUP BY user_id),
usual AS (SELECT user_id, (l[(len(l) + 1) // 2] + l[len(l) // 2 + 1]) / 2 AS usual_kwh FROM sorted)
SELECT id, u.user_id, company, date, kwh, usual_kwh, kwh / usual_kwh AS times_usual
FROM energy_usage u JOIN usual m ON u.user_id = m.user_id WHERE kwh > 10 * usual_kwh
"""
