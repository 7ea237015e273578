"""Approximate aggregates against exact brute-force answers at sf0.01."""

import math
from collections import defaultdict

from wattspark.operators import usage as U
from wattspark.sources.tables import Tables


def test_quantiles_land_near_the_exact_rank(spark, sf001):
    usage = Tables(spark, sf001).energy_usage
    daily = defaultdict(list)
    for r in U.daily_totals(usage).collect():
        daily[r.user_id].append(r.y)
    for r in U.daily_usage_quantiles(usage).collect():
        ys = sorted(daily[r.user_id])
        n = len(ys)
        assert r.days == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * n)
            lo = ys.index(got) + 1
            hi = n - ys[::-1].index(got)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_estimated_distinct_counts_within_five_percent(spark, sf001):
    usage = Tables(spark, sf001).energy_usage
    rows = usage.select("user_id", "company", "date").collect()
    days = defaultdict(set)
    users = defaultdict(set)
    for r in rows:
        days[(r.user_id, r.company)].add(r.date)
        users[r.date.strftime("%Y-%m")].add(r.user_id)
    for r in U.approx_company_days(usage).collect():
        exact = len(days[(r.user_id, r.company)])
        assert abs(r.days_approx - exact) <= 0.05 * exact
    for r in U.approx_active_users_by_month(usage).collect():
        exact = len(users[r.month])
        assert abs(r.users_approx - exact) <= 0.05 * exact
