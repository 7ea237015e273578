"""Tips routing, reply checks, daily tips and the cache."""

import datetime as dt

from helpers import D, by_key, usage_df, users_df
from wattspark.operators import advice as V

AS_OF = D(2024, 3, 15)


def replies_df(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, asked_on date, response string")


def test_routing_resolution_and_cache(spark):
    # Made-up cached tips and service replies for the test.
    users = users_df(spark, [
        (1, "a@x", "A", None, None, '["keep"]', AS_OF),
        (2, "b@x", "B", None, None, None, None),
        (3, "c@x", "C", None, None, "not json", AS_OF),
        (4, "d@x", "D", None, None, '["old"]', D(2024, 3, 1)),
        (5, "e@x", "E", None, None, None, None),
        (6, "f@x", "F", None, None, None, None),
    ])
    recent = [(i, u, "Acme", AS_OF - dt.timedelta(days=3), 5.0, None) for i, u in enumerate([1, 3, 4, 5, 6], 1)]
    old = [(10, 2, "Acme", AS_OF - dt.timedelta(days=31), 5.0, None)]
    usage = usage_df(spark, recent + old)
    replies = replies_df(spark, [
        (3, AS_OF, '  ["a","b","c"] '),
        (4, AS_OF, "[]"),
        (5, AS_OF, '{"a":1}'),
        (6, AS_OF, "```json\n[\"a\"]\n```"),
        (6, AS_OF - dt.timedelta(days=1), '["yesterday"]'),
    ])
    routes = V.tips_routing(users, usage, AS_OF)
    r = {x.user_id: x.route for x in routes.collect()}
    assert r == {1: "cached", 2: "onboarding", 3: "generate", 4: "generate", 5: "generate", 6: "generate"}
    res = by_key(V.resolve_tips(routes, replies, AS_OF), "user_id")
    assert res[3]["cache_write"] and res[3]["tip_count"] == 3 and not res[3]["fallback"]
    assert res[4]["cache_write"] and res[4]["tip_count"] == 0
    assert res[5]["fallback"] and res[6]["fallback"] and not res[6]["cache_write"]
    tips = by_key(V.daily_tips(routes, V.resolve_tips(routes, replies, AS_OF)), "user_id")
    assert [tips[u]["source"] for u in range(1, 7)] == ["cached", "onboarding", "generated", "generated",
                                                       "fallback", "fallback"]
    assert tips[1]["tips_json"] == '["keep"]' and tips[5]["tip_count"] == 3
    cache = by_key(V.refresh_tips_cache(users, V.resolve_tips(routes, replies, AS_OF), AS_OF), "id")
    assert cache[3]["tips_cache_date"] == AS_OF and cache[4]["tips_cache"] == "[]"
    assert cache[5]["tips_cache"] is None and cache[2]["tips_cache_date"] is None and cache[1]["tips_cache"] == '["keep"]'


def test_requests_carry_the_recent_figures(spark):
    users = users_df(spark, [(1, "a@x", "A")])
    usage = usage_df(spark, [(1, 1, "Beta", AS_OF, 6.55, None), (2, 1, "Alpha", AS_OF, 65.0, None)])
    req = V.tips_requests(V.tips_routing(users, usage, AS_OF), usage, AS_OF).first()
    assert (req.total_text, req.companies_text, req.peak_kwh_text, req.peak_company) == (
        "71.5", "Alpha, Beta", "65.0", "Alpha")
    assert req.total_text in req.prompt and "JSON array" in req.prompt
