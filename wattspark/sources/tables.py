"""Typed scans of the stored tables and the raw request logs.

Every table is read with its declared schema, so a scan never infers types and
Parquet only decodes the columns a query keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas (Spark DDL) of the tables the engine reads.
SCHEMAS = {
    "energy_usage": (
        "id BIGINT, user_id BIGINT, company STRING, date DATE, kwh DOUBLE, "
        "notes STRING, created_at TIMESTAMP_NTZ"
    ),
    "app_users": (
        "id BIGINT, email STRING, name STRING, alert_threshold_kwh DOUBLE, "
        "alert_email_enabled BOOLEAN, tips_cache STRING, tips_cache_date DATE, "
        "created_at TIMESTAMP_NTZ"
    ),
    "goals": (
        "id BIGINT, user_id BIGINT, month STRING, kwh_target DOUBLE, "
        "co2_target_kg DOUBLE, created_at TIMESTAMP_NTZ"
    ),
    "usage_submissions": (
        "seq BIGINT, user_id BIGINT, company STRING, kwh STRING, date STRING, "
        "notes STRING, received_at TIMESTAMP_NTZ"
    ),
    "usage_patches": "seq BIGINT, user_id BIGINT, action STRING, body STRING, sent_at TIMESTAMP_NTZ",
    "goal_patches": "seq BIGINT, user_id BIGINT, body STRING, sent_at TIMESTAMP_NTZ",
    "setting_patches": "seq BIGINT, user_id BIGINT, body STRING, sent_at TIMESTAMP_NTZ",
    "sign_ins": "seq BIGINT, email STRING, name STRING, signed_in_at TIMESTAMP_NTZ",
    "tip_replies": "user_id BIGINT, asked_on DATE, response STRING",
}

USAGE_COLUMNS = ["id", "user_id", "company", "date", "kwh", "notes", "created_at"]
USER_COLUMNS = [
    "id",
    "email",
    "name",
    "alert_threshold_kwh",
    "alert_email_enabled",
    "tips_cache",
    "tips_cache_date",
    "created_at",
]
GOAL_COLUMNS = ["id", "user_id", "month", "kwh_target", "co2_target_kg", "created_at"]


def table_path(location: str, table: str) -> str:
    """Where ``table`` lives under ``location``: a ``<table>.parquet`` file or
    folder."""
    return os.path.join(location, f"{table}.parquet")


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Typed Parquet scan of one table under ``location``."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(location, table))


def read_jdbc(spark: SparkSession, url: str, table: str, num_partitions: int, lower_id: int, upper_id: int,
              properties: dict | None = None) -> DataFrame:
    """Scan of a table held in a relational database, split into
    ``num_partitions`` parallel reads on ranges of its ``id`` key."""
    df = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    cols = [c.split()[0] for c in SCHEMAS[table].split(", ")]
    types = {c.split()[0]: c.split()[1] for c in SCHEMAS[table].split(", ")}
    return df.select([df[c].cast(types[c]).alias(c) for c in cols])


class Tables:
    """Lazy typed access to the tables under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.location, name)
        raise AttributeError(name)
