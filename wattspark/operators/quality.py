"""Readings that look wrong: double submissions, mixed spellings, likely typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattspark.functions import collapse_space
from wattspark.sources.tables import USAGE_COLUMNS

# Bands per doubling of a value in which the search for a median narrows down.
_BANDS = 64.0


def unify_companies(usage: DataFrame) -> DataFrame:
    """Readings with each supplier written one way per user: of the spellings that differ only
    in case or white space the most frequent one, without extra white space; ties go to the
    smallest in code-point order."""
    spellings = usage.groupBy("user_id", "company").agg(F.count(F.lit(1)).alias("_n"))
    spellings = spellings.withColumn("_tidy", collapse_space("company")).withColumn("_supplier", F.lower("_tidy"))
    counted = spellings.groupBy("user_id", "_supplier", "_tidy").agg(F.sum("_n").alias("_n"))
    best = counted.groupBy("user_id", "_supplier").agg(F.min(F.struct(-F.col("_n"), F.col("_tidy").alias("name"))).alias("_best"))
    names = spellings.join(best, ["user_id", "_supplier"]).select("user_id", "company", F.col("_best.name").alias("_name"))
    return usage.join(names, ["user_id", "company"]).withColumn("company", F.col("_name")).select(*USAGE_COLUMNS)


def first_submissions(usage: DataFrame) -> DataFrame:
    """Readings without double submissions, which are equal in user, company, date, kWh and
    notes (nulls equal); the one with the lowest id stays."""
    first = usage.groupBy("user_id", "company", "date", F.col("kwh").alias("_kwh"), "notes").agg(
        F.min("id").alias("id"), F.min_by("kwh", "id").alias("kwh"), F.min_by("created_at", "id").alias("created_at")
    )
    return first.select(*USAGE_COLUMNS)


def double_submissions(usage: DataFrame) -> DataFrame:
    """The readings that ``first_submissions`` leaves out, with the id of the one kept."""
    keys = ["user_id", "company", "date", "kwh", "notes"]
    repeated = usage.groupBy(*keys).agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    r = repeated.select("kept_id", *[F.col(k).alias(f"_{k}") for k in keys])
    same = [F.col(k) == F.col(f"_{k}") for k in keys[:-1]] + [F.col("notes").eqNullSafe(F.col("_notes"))]
    return usage.join(r, same).where(F.col("id") != F.col("kept_id")).select(*USAGE_COLUMNS, "kept_id")


def usual_usage(usage: DataFrame) -> DataFrame:
    """The exact median of each user's readings above 0 kWh (``user_id, usual_kwh``).

    Counts per narrow band of values show in which bands the middle lies, and only
    values there are put in order, so no task sorts all readings of a user."""
    values = usage.where("kwh > 0").groupBy("user_id", "kwh").agg(F.count(F.lit(1)).alias("n"))
    values = values.withColumn("band", F.floor(F.log2("kwh") * F.lit(_BANDS)))
    user, band = Window.partitionBy("user_id"), Window.partitionBy("user_id", "band")
    bands = (
        values.groupBy("user_id", "band").agg(F.sum("n").alias("n"))
        .select("user_id", "band", "n", (F.sum("n").over(user.orderBy("band")) - F.col("n")).alias("before"), F.sum("n").over(user).alias("total"))
        .withColumn("low", F.expr("(total + 1) div 2")).withColumn("high", F.expr("total div 2 + 1"))
        .where("before < high and before + n >= low").drop("n", "total")
    )
    upto = F.col("before") + F.sum("n").over(band.orderBy("kwh"))
    middle = values.join(bands, ["user_id", "band"]).withColumn("upto", upto).groupBy("user_id").agg(
        F.min(F.when(F.col("upto") >= F.col("low"), F.col("kwh"))).alias("a"),
        F.min(F.when(F.col("upto") >= F.col("high"), F.col("kwh"))).alias("b"),
    )
    return middle.select("user_id", ((F.col("a") + F.col("b")) / 2).alias("usual_kwh"))


def suspect_readings(usage: DataFrame, factor: float = 10.0) -> DataFrame:
    """Readings more than ``factor`` times their user's usual reading, probably mistyped."""
    found = usage.join(usual_usage(usage), "user_id").where(F.col("kwh") > F.lit(float(factor)) * F.col("usual_kwh"))
    return found.select("id", "user_id", "company", "date", "kwh", "usual_kwh", (F.col("kwh") / F.col("usual_kwh")).alias("times_usual"))
