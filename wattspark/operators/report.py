"""Printable usage report: formatted detail lines and a per-user header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspark.functions import co2_kg, fixed
from wattspark.operators.numbering import number_within
from wattspark.operators.usage import report_totals


def report_lines(usage: DataFrame) -> DataFrame:
    """One formatted line per reading: ISO date, supplier, kWh and CO2 with two
    decimals, notes ('' when missing), numbered per user oldest first."""
    lines = usage.select(
        "user_id",
        "id",
        "date",
        F.date_format("date", "yyyy-MM-dd").alias("date_text"),
        "company",
        fixed("kwh", 2).alias("kwh_text"),
        fixed(co2_kg("kwh"), 2).alias("co2_text"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
    )
    numbered = number_within(lines, "user_id", "date", ["id"], "line_no")
    return numbered.select("user_id", "line_no", "date_text", "company", "kwh_text", "co2_text", "notes")


def report_headers(users: DataFrame, usage: DataFrame, as_of) -> DataFrame:
    """Header of every user's report: generation date and totals."""
    return report_totals(users, usage, as_of)
