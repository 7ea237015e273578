"""Structured Streaming jobs over the stream of reading submissions.

* Source: submissions as Parquet files landing in a folder, read with a fixed
  text schema in arrival order (``maxFilesPerTrigger`` files per micro-batch).
* Sinks: every sink is a ``foreachBatch`` writer that replaces the folder
  ``batch_id=<n>`` of its table. A micro-batch replayed after a restart from
  the checkpoint rewrites the same folder, so nothing is lost or repeated.
* Running totals use Spark's stateful aggregation without a watermark: a
  reading of any age must still update its month or day, and the state is
  bounded by the number of keys, not of rows. Aggregated sinks are change
  logs; ``latest`` gives the current value per key.
* Threshold alerts keep exact per-user month totals in ``applyInPandasWithState``
  and go through each user's readings of a micro-batch in arrival order. Many users
  share a state, as every state costs as much time as hundreds of readings.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterable, Iterator
from decimal import Context, Decimal

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattspark.functions import exact_sum, month_key, to_double
from wattspark.operators.alerts import active_alert_users
from wattspark.operators.ingest import rejects_summary, validate_submissions
from wattspark.sources.tables import SCHEMAS

# Ship this module's code with each task, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Ids of streamed readings: the largest stored id, plus the micro-batch number
# times this stride, plus Spark's per-batch unique row id (which stays below
# the stride for fewer than 2048 partitions of fewer than 2^33 rows).
BATCH_ID_STRIDE = 1 << 44


def submission_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Submissions landing as Parquet files in ``landing``, every field as
    text, in file arrival order."""
    return (
        spark.readStream.schema(SCHEMAS["usage_submissions"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def batch_writer(folder: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to
    ``folder/batch_id=<n>``, replacing what a failed attempt left there."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch, batch_id) if prepare else batch
        out.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))

    return write


def read_sink(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Every row written to a sink folder, with its ``batch_id``."""
    reader = spark.read.option("basePath", folder)
    if schema:
        reader = reader.schema(schema + ", batch_id BIGINT")
    return reader.parquet(folder)


def latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Current value per key of an aggregate change log: its last update."""
    cols = [c for c in changes.columns if c not in keys and c != "batch_id"]
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def _start(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ---------------------------------------------------------------------------
# Ingest


def start_ingest(submissions: DataFrame, existing_ids: DataFrame, sinks: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Validate streamed submissions; append valid ones as readings (new ids)
    to ``sinks/readings`` and rejected ones with their reason to
    ``sinks/quarantine``."""
    top = existing_ids.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        validated = validate_submissions(batch).withColumn("_row", F.monotonically_increasing_id())
        validated = validated.crossJoin(F.broadcast(top)).withColumn(
            "id", F.col("_max_id") + F.lit(1) + F.lit(batch_id) * F.lit(BATCH_ID_STRIDE) + F.col("_row")
        ).persist()
        readings = validated.where("valid").select(
            "seq", "id", "user_id", "company", "date", "kwh", "notes", F.col("received_at").alias("created_at")
        )
        rejected = validated.where("NOT valid").select(
            "seq", "user_id", F.col("raw_company").alias("company"), F.col("raw_kwh").alias("kwh"),
            F.col("raw_date").alias("date"), "notes", "received_at", "reason",
        )
        readings.write.mode("overwrite").parquet(os.path.join(sinks, "readings", f"batch_id={batch_id}"))
        rejected.write.mode("overwrite").parquet(os.path.join(sinks, "quarantine", f"batch_id={batch_id}"))
        validated.unpersist()

    return _start(submissions.writeStream.foreachBatch(write), checkpoint, available_now)


# ---------------------------------------------------------------------------
# Running totals


def _valid_readings(submissions: DataFrame) -> DataFrame:
    return validate_submissions(submissions).where("valid")


def start_monthly_totals(submissions: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running kWh and reading count per user and reading month."""
    agg = _valid_readings(submissions).groupBy("user_id", month_key("date").alias("month")).agg(
        exact_sum("kwh").alias("_dec"), F.count(F.lit(1)).alias("readings")
    )
    out = agg.select("user_id", "month", to_double("_dec").alias("total_kwh"), "readings")
    return _start(out.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint, available_now)


def start_daily_totals(submissions: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running daily series per user from the streamed readings."""
    agg = _valid_readings(submissions).groupBy("user_id", F.col("date").alias("ds")).agg(
        exact_sum("kwh").alias("_dec"), F.count(F.lit(1)).alias("readings")
    )
    out = agg.select("user_id", "ds", to_double("_dec").alias("y"), "readings")
    return _start(out.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint, available_now)


def start_ingest_quality(submissions: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running per-day counts of accepted and rejected submissions."""
    v = validate_submissions(submissions)
    agg = v.groupBy(F.to_date("received_at").alias("received_on"),
                    F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("submissions"), F.collect_set("user_id").alias("_users")
    )
    out = agg.select("received_on", "outcome", "submissions", F.size("_users").cast("bigint").alias("users"))
    return _start(out.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint, available_now)


# ---------------------------------------------------------------------------
# Threshold alerts

ALERT_SCHEMA = (
    "user_id BIGINT, month STRING, seq BIGINT, received_at TIMESTAMP_NTZ, "
    "month_to_date_kwh DOUBLE, alert_threshold_kwh DOUBLE"
)
# State of a group of users: the total of each user's reading months as decimal text, and
# the users and arrival months already alerted.
ALERT_STATE = (
    "months ARRAY<STRING>, totals ARRAY<STRING>, users ARRAY<BIGINT>, alerted ARRAY<STRING>, alerted_users ARRAY<BIGINT>"
)
# Groups that the users are dealt to. A checkpoint can only be continued with the same number.
ALERT_GROUPS = 1024
# So many digits hold sums of any doubles, from 1.8e308 down to 5e-324, without rounding.
_EXACT = Context(prec=1000)


def month_to_date(arrival: Iterable[str], reading_month: Iterable[str], kwh: Iterable[float],
                  totals: dict[str, Decimal]) -> Iterator[float]:
    """Month-to-date total after each reading of one user, in arrival order: the exact
    sum of the readings so far whose month is that of the arrival or a later one.

    ``totals`` holds the sum of each month's readings and is brought up to date."""
    since, counted = None, Decimal(0)
    for arrived, month, reading in zip(arrival, reading_month, kwh):
        amount = Decimal(repr(float(reading)))
        totals[month] = _EXACT.add(totals.get(month, Decimal(0)), amount)
        if arrived != since:
            since, counted = arrived, Decimal(0)
            for other, total in totals.items():
                if other >= since:
                    counted = _EXACT.add(counted, total)
        elif month >= since:
            counted = _EXACT.add(counted, amount)
        yield float(counted)


def _alert_step(once_per_month: bool):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        months, totals, users, alerted, alerted_users = state.get if state.exists else ([], [], [], [], [])
        carried = {}
        for user, month, total in zip(users, months, totals):
            carried.setdefault(user, {})[month] = total
        sent = set(zip(alerted_users, alerted))
        # Plain arrays, as pandas takes milliseconds for a few rows and most users have few.
        parts = list(batches)
        rows = {c: np.concatenate([p[c].to_numpy() for p in parts]) for c in parts[0].columns}
        order = np.lexsort([rows["seq"], rows["received_at"], rows["user_id"]])
        rows = {c: values[order] for c, values in rows.items()}
        mtd = np.empty(len(order))
        found, starts = np.unique(rows["user_id"], return_index=True)
        for user, start, end in zip(found.tolist(), starts, [*starts[1:], len(order)]):
            own = {m: Decimal(t) for m, t in carried.get(user, {}).items()}
            readings = (rows[c][start:end] for c in ("arrival", "month", "kwh"))
            mtd[start:end] = np.fromiter(month_to_date(*readings, own), float, end - start)
            carried[user] = {m: str(t) for m, t in own.items()}
        threshold = rows["alert_threshold_kwh"].astype(float)
        fires = np.flatnonzero(rows["active"].astype(bool) & ~np.isnan(threshold) & (mtd >= np.nan_to_num(threshold)))
        if once_per_month:
            first = {}
            for k, user, month in zip(fires, rows["user_id"][fires].tolist(), rows["arrival"][fires]):
                first.setdefault((user, month), k)
            fires = np.array([k for alert, k in first.items() if alert not in sent], int)
            sent |= set(first)
        kept, sent = [(m, t, user) for user, own in carried.items() for m, t in own.items()], sorted(sent)
        state.update((*([k[i] for k in kept] for i in range(3)), [month for _, month in sent], [user for user, _ in sent]))
        if len(fires):
            yield pd.DataFrame({
                "user_id": rows["user_id"][fires], "month": rows["arrival"][fires], "seq": rows["seq"][fires],
                "received_at": rows["received_at"][fires], "month_to_date_kwh": mtd[fires],
                "alert_threshold_kwh": threshold[fires],
            })

    return step


def start_alerts(submissions: DataFrame, users: DataFrame, sink: str, checkpoint: str,
                 once_per_month: bool = False, available_now: bool = True) -> StreamingQuery:
    """Evaluate the month-to-date threshold alert after every valid streamed
    reading, per user in arrival order; with ``once_per_month`` a user fires
    at most once per arrival month. Users missing from ``users`` never fire."""
    readings = _valid_readings(submissions).select(
        "user_id", "seq", "received_at", month_key("received_at").alias("arrival"), month_key("date").alias("month"), "kwh"
    )
    active = active_alert_users(users).select(
        F.col("id").alias("user_id"), F.lit(True).alias("active"), "alert_threshold_kwh"
    )
    # Readings without a user can't fire.
    known = readings.where(F.col("user_id").isNotNull()).withColumn("users", F.pmod(F.xxhash64("user_id"), F.lit(ALERT_GROUPS)))
    joined = known.join(active, "user_id", "left").withColumn("active", F.coalesce("active", F.lit(False)))
    fired = joined.groupBy("users").applyInPandasWithState(
        _alert_step(once_per_month), ALERT_SCHEMA, ALERT_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return _start(fired.writeStream.outputMode("append").foreachBatch(batch_writer(sink)), checkpoint, available_now)


def alert_rows(alerts: DataFrame, once_per_month: bool) -> DataFrame:
    """Fired alerts in the shape of the outbox: every firing reading, or the
    first one per user and arrival month."""
    if once_per_month:
        return alerts.select("user_id", "month", "seq", "received_at", "month_to_date_kwh", "alert_threshold_kwh")
    return alerts.select("user_id", "seq", "received_at", "month_to_date_kwh", "alert_threshold_kwh")


def quality_from_batch(submissions: DataFrame) -> DataFrame:
    """The same counts as the quality stream, from a static table."""
    return rejects_summary(validate_submissions(submissions))


__all__ = [
    "alert_rows",
    "batch_writer",
    "latest",
    "quality_from_batch",
    "read_sink",
    "start_alerts",
    "start_daily_totals",
    "start_ingest",
    "start_ingest_quality",
    "start_monthly_totals",
    "submission_stream",
]
