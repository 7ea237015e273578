"""Streaming jobs over small landing folders built here, restarted from their
checkpoints between batches."""

import datetime as dt
import random
from fractions import Fraction

import pandas as pd
import pytest

from helpers import users_df
from wattspark.sources.tables import SCHEMAS
from wattspark.streaming import jobs as J

T = dt.datetime


def land(spark, folder, rows):
    df = spark.createDataFrame(rows, SCHEMAS["usage_submissions"])
    df.coalesce(1).write.mode("append").parquet(folder)


def run(start, spark, landing, batches, sink, ckpt):
    for rows in batches:
        land(spark, landing, rows)
        q = start(J.submission_stream(spark, landing), sink, ckpt)
        q.awaitTermination()


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")


# One enabled user with threshold 100; every reading arrives in March 2024.
ALERT_BATCHES = [
    [(1, 1, "Acme", "60", "2024-03-01", None, T(2024, 3, 1, 9))],
    [(2, 1, "Acme", "40", "2024-03-10", None, T(2024, 3, 10, 9)),
     (3, 1, "Acme", "500", "2024-02-20", None, T(2024, 3, 10, 10))],
    [(4, 1, "Acme", "-10", "2024-03-11", None, T(2024, 3, 11, 9)),
     (5, 1, "Acme", "15", "2024-04-02", None, T(2024, 3, 12, 9)),
     (6, 2, "Acme", "999", "2024-03-12", None, T(2024, 3, 12, 9)),
     (7, 1, "Acme", "abc", "2024-03-12", None, T(2024, 3, 12, 10))],
]


def test_alerts_fire_after_every_qualifying_reading(spark, folders):
    landing, sink, ckpt = folders
    users = users_df(spark, [(1, "a@x", "A", 100.0, True)])
    run(lambda s, o, c: J.start_alerts(s, users, o, c), spark, landing, ALERT_BATCHES, sink, ckpt)
    fired = sorted((r.seq, r.month_to_date_kwh) for r in J.alert_rows(J.read_sink(spark, sink), False).collect())
    assert fired == [(2, 100.0), (3, 100.0), (5, 105.0)]


def test_alerts_once_per_month(spark, folders):
    landing, sink, ckpt = folders
    users = users_df(spark, [(1, "a@x", "A", 100.0, True)])
    run(lambda s, o, c: J.start_alerts(s, users, o, c, once_per_month=True), spark, landing, ALERT_BATCHES, sink, ckpt)
    fired = [(r.month, r.seq) for r in J.alert_rows(J.read_sink(spark, sink), True).collect()]
    assert fired == [("2024-03", 2)]


def test_running_totals_count_late_readings_and_survive_restarts(spark, folders):
    landing, sink, ckpt = folders
    batches = [
        [(1, 1, "A", "1.5", "2024-03-01", None, T(2024, 3, 1)), (1, 1, "A", "1.5", "2024-03-01", None, T(2024, 3, 1))],
        [(2, 1, "A", "2", "2019-12-31", None, T(2024, 3, 2)), (3, 1, "A", "bad", "2024-03-01", None, T(2024, 3, 2))],
        [(4, 1, "A", "0.25", "2024-03-09", None, T(2024, 3, 9))],
    ]
    run(J.start_monthly_totals, spark, landing, batches, sink, ckpt)
    got = sorted(tuple(r) for r in J.latest(J.read_sink(spark, sink), ["user_id", "month"]).collect())
    assert got == [(1, "2019-12", 2.0, 1), (1, "2024-03", 3.25, 3)]


def test_alert_totals_are_exact_for_readings_of_any_size_across_restarts(spark, folders):
    landing, sink, ckpt = folders
    rng = random.Random(5)
    sizes = ["1e15", "1e-7", "0.1", "-1e15", "2.00001", "3e20", "-3e20", "0.3"]
    rows = [
        (seq, 1, "Acme", rng.choice(sizes), f"2024-0{rng.randint(1, 6)}-15", None, T(2024, 1 + seq // 15, 1 + seq % 15))
        for seq in range(60)
    ]
    users = users_df(spark, [(1, "a@x", "A", -1e300, True)])
    run(lambda s, o, c: J.start_alerts(s, users, o, c), spark, landing, [rows[:25], rows[25:40], rows[40:]], sink, ckpt)
    got = {r.seq: r.month_to_date_kwh for r in J.alert_rows(J.read_sink(spark, sink), False).collect()}
    assert got == {
        row[0]: float(sum(Fraction(r[3]) for r in rows[: i + 1] if r[4][:7] >= row[6].strftime("%Y-%m")))
        for i, row in enumerate(rows)
    }


def test_month_to_date_counts_only_months_from_the_arrival_on():
    totals = {}
    reading = ["2024-03", "2024-03", "2024-02", "2024-03", "2024-04"]
    assert list(J.month_to_date(["2024-03"] * 5, reading, [60, 40, 500, -10, 15], totals)) == [60, 100, 100, 90, 105]
    assert totals == {"2024-02": 500, "2024-03": 90, "2024-04": 15}
    # The last one arrived in March and was delivered late.
    assert list(J.month_to_date(["2024-04", "2024-03"], ["2024-04", "2024-03"], [5, 1], totals)) == [20, 111]


def test_readings_without_an_alert_build_no_output():
    class State:
        exists = False

        def update(self, value):
            self.get = value

    rows = pd.DataFrame({
        "user_id": 1, "seq": [2, 1], "received_at": pd.to_datetime(["2024-03-02", "2024-03-01"]), "arrival": "2024-03",
        "date": [dt.date(2024, 3, 1), dt.date(2024, 2, 1)], "month": ["2024-03", "2024-02"], "kwh": [3.0, 4.0],
        "active": True, "alert_threshold_kwh": 10.0,
    })
    state = State()
    assert list(J._alert_step(False)((1,), iter([rows]), state)) == []
    assert dict(zip(*state.get[:2])) == {"2024-02": "4.0", "2024-03": "3.0"}


def test_users_that_share_a_state_keep_totals_and_alerts_of_their_own():
    class State:
        exists = False

        def update(self, value):
            self.get, self.exists = value, True

    def arrive(day, readings):
        users, seqs, kwh = zip(*readings)
        rows = pd.DataFrame({
            "user_id": users, "seq": seqs, "received_at": pd.Timestamp(2024, 3, day), "arrival": "2024-03", "month": "2024-03",
            "kwh": kwh, "active": True, "alert_threshold_kwh": 10.0,
        })
        return [tuple(r) for out in step((0,), iter([rows]), state) for r in out[["user_id", "seq", "month_to_date_kwh"]].to_numpy()]

    step, state = J._alert_step(True), State()
    assert arrive(1, [(2, 1, 6.0), (1, 2, 6.0), (3, 3, 1.0)]) == []
    assert arrive(2, [(2, 5, 5.0), (1, 4, 3.0)]) == [(2, 5, 11.0)]
    assert arrive(3, [(1, 7, 1.5), (2, 6, 9.0)]) == [(1, 7, 10.5)]
    assert arrive(4, [(1, 8, 1.0), (2, 9, 1.0), (3, 10, 1.0)]) == []
