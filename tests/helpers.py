"""Small tables built by the tests, and row comparison helpers."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from wattspark.sources.tables import SCHEMAS

D = dt.date


def usage_df(spark, rows):
    """energy_usage rows: (id, user_id, company, date, kwh, notes[, created_at])."""
    full = [tuple(r) + (None,) * (7 - len(r)) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["energy_usage"])


def users_df(spark, rows):
    """app_users rows: (id, email, name, threshold, enabled, tips_cache, cache_date[, created_at])."""
    full = [tuple(r) + (None,) * (8 - len(r)) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["app_users"])


def goals_df(spark, rows):
    full = [tuple(r) + (None,) * (6 - len(r)) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["goals"])


# The core fixture: three users with readings, one without.
CORE_USAGE = [
    (1, 1, "Acme", D(2024, 2, 13), 10.0, None),
    (2, 1, "Acme", D(2024, 2, 14), 20.0, 'a, "b"'),
    (3, 1, "Acme", D(2024, 2, 29), 30.0, ""),
    (4, 1, "Acme", D(2024, 3, 1), 40.0, None),
    (5, 1, "Acme", D(2024, 3, 1), 5.0, None),
    (6, 1, "Borealis", D(2024, 3, 10), 40.0, None),
    (7, 1, "acme", D(2024, 4, 2), 15.0, None),
    (8, 2, "Acme", D(2024, 3, 5), 8.0, None),
    (9, 2, "Solar", D(2024, 3, 6), -8.0, None),
    (10, 3, "Acme", D(2024, 3, 15), 12.5, None),
]
CORE_USERS = [
    (1, "one@example.com", "One", 100.0, True),
    (2, "two@example.com", "Two", 0.0, True),
    (3, "three@example.com", "Three", 5.0, False),
    (4, "four@example.com", "Four", 50.0, True),
]
CORE_GOALS = [
    (1, 1, "2024-02", 50.0, 30.0),
    (2, 1, "2024-03", 100.0, None),
    (3, 2, "2024-03", 0.0, 10.0),
    (4, 4, "2024-03", 20.0, None),
]
AS_OF = D(2024, 3, 15)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df, *cols):
    sel = df.select(*cols) if cols else df
    return sorted((tuple(norm(x) for x in r) for r in sel.collect()), key=repr)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
