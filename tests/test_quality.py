"""Double submissions, supplier spellings and readings far above the usual."""

from helpers import D, rows, usage_df
from wattspark.operators import quality as Y

DAY = D(2024, 3, 1)


def test_spellings_and_double_submissions(spark):
    usage = usage_df(spark, [
        (1, 1, "Acme  Power", DAY, 5.0, None),
        (2, 1, " acme power", DAY, 5.0, None),  # the same as 1 once the names are unified
        (3, 1, "acme power", DAY, 5.0, ""),
        (4, 1, "ACME POWER", DAY, 6.0, None),
        (5, 2, "ACME POWER", DAY, 5.0, "x"),
        (6, 2, "Acme Power", DAY, 5.0, "x"),
    ])
    named = Y.unify_companies(usage)
    clean = Y.first_submissions(named)
    assert rows(clean, "id", "company") == [(1, "acme power"), (3, "acme power"), (4, "acme power"), (5, "ACME POWER")]
    assert rows(Y.double_submissions(named), "id", "kept_id") == [(2, 1), (6, 5)]
    assert rows(Y.first_submissions(Y.unify_companies(clean))) == rows(clean)


def test_usual_reading_is_the_exact_median(spark):
    usage = usage_df(spark, [(k, 1, "A", DAY, v, None) for k, v in enumerate([1.0, 2.0, 4.0, 100.0, 0.0, -5.0])]
                     + [(k, 2, "A", DAY, v, None) for k, v in enumerate([3.0, 3.0, 30.0, 30.00001, 3.0], 10)]
                     + [(20, 3, "A", DAY, -1.0, None)])
    assert rows(Y.usual_usage(usage)) == [(1, 3.0), (2, 3.0)]
    assert rows(Y.suspect_readings(usage), "id", "usual_kwh") == [(13, 3.0), (3, 3.0)]
    assert rows(Y.suspect_readings(usage_df(spark, []))) == []
