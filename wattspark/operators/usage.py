"""Reading-level views and the aggregates the application reports.

All operators take DataFrames and return DataFrames, for every user at once.
Sums are exact (decimal) and converted to the nearest double; reported figures
are rounded exactly (``round_exact``). Aggregations go from the finest key to
the coarsest so that each shuffle moves pre-aggregated rows, and nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattspark.functions import (
    calendar_columns,
    co2_kg,
    collapse_space,
    date_value,
    exact_sum,
    fixed,
    month_key,
    round_exact,
    sum_totals,
    to_double,
)
from wattspark.operators.numbering import number_within
from wattspark.sources.tables import USAGE_COLUMNS


def for_users(df: DataFrame, users: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows owned by the given users (a semi join on the owner)."""
    return df.join(users.select(F.col("id").alias(key)), key, "left_semi")


def with_emissions(usage: DataFrame, factor=None) -> DataFrame:
    """Every reading plus ``co2_kg``, its emissions rounded exactly to 6 places.
    ``factor`` is a number, numeric text or None (the default grid factor)."""
    return usage.withColumn("co2_kg", co2_kg("kwh", factor))


def usage_history(usage: DataFrame, company: str | None = None, start=None, end=None) -> DataFrame:
    """Readings filtered by exact company and inclusive date bounds (an absent
    or empty argument means no filter), with emissions and their position in
    each user's date order."""
    df = usage
    if company:
        df = df.where(F.col("company") == F.lit(company))
    if start not in (None, ""):
        df = df.where(F.col("date") >= date_value(start))
    if end not in (None, ""):
        df = df.where(F.col("date") <= date_value(end))
    df = with_emissions(df)
    return number_within(df, "user_id", "date", ["id"], "position").select(*USAGE_COLUMNS, "co2_kg", "position")


def recent_usage(usage: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Readings dated on or after ``as_of - days``: ``days + 1`` calendar days
    ending on ``as_of``, plus every future-dated reading."""
    return usage.where(F.col("date") >= F.date_sub(date_value(as_of), days))


def user_companies(usage: DataFrame) -> DataFrame:
    """Distinct supplier names per user, compared exactly."""
    return usage.select("user_id", "company").distinct()


def company_totals(usage: DataFrame) -> DataFrame:
    """Per user and exact supplier name: total kWh and CO2 (4 places), and the
    supplier's position in code-point name order."""
    sums = usage.groupBy("user_id", "company").agg(to_double(exact_sum("kwh")).alias("_sum"))
    w = Window.partitionBy("user_id").orderBy("company")
    return sums.select(
        "user_id",
        "company",
        round_exact("_sum", 4).alias("total_kwh"),
        round_exact(co2_kg("_sum"), 4).alias("total_co2_kg"),
        F.row_number().over(w).alias("position"),
    )


def company_benchmarks(usage: DataFrame, start=None, end=None) -> DataFrame:
    """Compare each user's suppliers within inclusive date bounds: totals,
    emissions, active days, records, daily average, share of the user's total
    and rank by energy."""
    df = usage
    if start is not None:
        df = df.where(F.col("date") >= date_value(start))
    if end is not None:
        df = df.where(F.col("date") <= date_value(end))
    # Finest key first: one row per active day, then per supplier.
    per_day = df.groupBy("user_id", "company", "date").agg(
        exact_sum("kwh").alias("_day_sum"), F.count(F.lit(1)).alias("_day_rows")
    )
    per_company = per_day.groupBy("user_id", "company").agg(
        sum_totals("_day_sum").alias("_dec"),
        F.sum("_day_rows").alias("records"),
        F.count(F.lit(1)).alias("days"),
    )
    user = Window.partitionBy("user_id")
    ranked = Window.partitionBy("user_id").orderBy(to_double("_dec").desc(), F.col("_dec.exact").desc(), F.col("company"))
    staged = per_company.select(
        "user_id",
        "company",
        "records",
        "days",
        to_double("_dec").alias("_sum"),
        to_double(sum_totals("_dec", user)).alias("_user_sum"),
        F.row_number().over(ranked).alias("rank"),
    )
    share = F.when(F.col("_user_sum") > 0, F.col("_sum") / F.col("_user_sum") * F.lit(100.0)).otherwise(
        F.lit(0.0)
    )
    return staged.select(
        "user_id",
        "company",
        round_exact("_sum", 4).alias("total_kwh"),
        round_exact(co2_kg("_sum"), 4).alias("co2_kg"),
        "days",
        "records",
        round_exact(F.col("_sum") / F.col("days"), 4).alias("avg_daily_kwh"),
        round_exact(share, 1).alias("pct_of_total"),
        round_exact("_user_sum", 4).alias("user_total_kwh"),
        "rank",
    )


def monthly_totals(usage: DataFrame) -> DataFrame:
    """Total kWh, records and CO2 (4 places) per user and reading month."""
    sums = usage.groupBy("user_id", month_key("date").alias("month")).agg(
        to_double(exact_sum("kwh")).alias("total_kwh"), F.count(F.lit(1)).alias("records")
    )
    return sums.withColumn("co2_kg", round_exact(co2_kg("total_kwh"), 4))


def monthly_company_emissions(usage: DataFrame) -> DataFrame:
    """Energy (4 places), CO2 (4 places) and records per user, exact supplier
    name and reading month."""
    sums = usage.groupBy("user_id", "company", month_key("date").alias("month")).agg(
        to_double(exact_sum("kwh")).alias("_sum"), F.count(F.lit(1)).alias("records")
    )
    return sums.select(
        "user_id",
        "company",
        "month",
        round_exact("_sum", 4).alias("total_kwh"),
        round_exact(co2_kg("_sum"), 4).alias("co2_kg"),
        "records",
    )


def month_to_date(users: DataFrame, usage: DataFrame, as_of) -> DataFrame:
    """Each user's kWh dated on or after the first day of ``as_of``'s month,
    with no upper bound; 0 without readings. One row per user."""
    sums = (
        usage.where(F.col("date") >= F.trunc(date_value(as_of), "month"))
        .groupBy("user_id")
        .agg(exact_sum("kwh").alias("_dec"))
    )
    return users.select(F.col("id").alias("user_id")).join(sums, "user_id", "left").select(
        "user_id", F.coalesce(to_double("_dec"), F.lit(0.0)).alias("month_to_date_kwh")
    )


def _peak_struct() -> Column:
    # Largest kWh, ties to the lowest id.
    return F.struct(F.col("kwh"), (-F.col("id")).alias("_neg_id"))


def peak_readings(usage: DataFrame) -> DataFrame:
    """Each user's single largest reading (ties to the lowest id), as stored."""
    peak = usage.groupBy("user_id").agg(
        F.max_by(F.struct("id", "date", "company", "kwh"), _peak_struct()).alias("p")
    )
    return peak.select("user_id", "p.id", "p.date", "p.company", "p.kwh")


def usage_profile(usage: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Recent-usage profile per user over ``recent_usage``: exact total, CO2,
    sorted distinct suppliers, average per observed day and the peak reading."""
    recent = recent_usage(usage, as_of, days)
    per_day = recent.groupBy("user_id", "date").agg(
        exact_sum("kwh").alias("_dec"),
        F.collect_set("company").alias("_companies"),
        F.max_by(F.struct("id", "date", "company", "kwh"), _peak_struct()).alias("_peak"),
        F.max(_peak_struct()).alias("_peak_key"),
    )
    per_user = per_day.groupBy("user_id").agg(
        sum_totals("_dec").alias("_dec"),
        F.count(F.lit(1)).alias("_days"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_companies")))).alias("companies"),
        F.max_by("_peak", "_peak_key").alias("p"),
    )
    total = to_double("_dec")
    return per_user.select(
        "user_id",
        total.alias("total_kwh"),
        co2_kg(total).alias("co2_kg"),
        "companies",
        (total / F.col("_days")).alias("avg_daily_kwh"),
        F.col("p.id").alias("peak_id"),
        F.col("p.date").alias("peak_date"),
        F.col("p.company").alias("peak_company"),
        F.col("p.kwh").alias("peak_kwh"),
    )


def report_totals(users: DataFrame, usage: DataFrame, as_of) -> DataFrame:
    """Report header per user (readings or not): generation date and the total
    kWh and CO2 as two-decimal text."""
    sums = usage.groupBy("user_id").agg(exact_sum("kwh").alias("_dec"))
    joined = users.select(F.col("id").alias("user_id")).join(sums, "user_id", "left")
    total = F.coalesce(to_double("_dec"), F.lit(0.0))
    return joined.select(
        "user_id",
        date_value(as_of).alias("generated_on"),
        fixed(total, 2).alias("total_kwh_text"),
        fixed(co2_kg(total), 2).alias("total_co2_text"),
    )


def daily_totals(usage: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per series and observed date: ``y`` the exact daily sum, and the
    number of readings. Missing dates stay missing."""
    keys = ["user_id"] if keys is None else keys
    return usage.groupBy(*keys, F.col("date").alias("ds")).agg(
        to_double(exact_sum("kwh")).alias("y"), F.count(F.lit(1)).alias("records")
    )


def series_summary(usage: DataFrame, keys: list[str] | None = None, min_days: int = 14) -> DataFrame:
    """Size and range of each daily series; ``short`` flags fewer than
    ``min_days`` days."""
    keys = ["user_id"] if keys is None else keys
    daily = daily_totals(usage, keys)
    return daily.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("days"),
        F.min("ds").alias("first_date"),
        F.max("ds").alias("last_date"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        to_double(exact_sum("y")).alias("_sum_y"),
    ).select(
        *keys, "records", "days", "first_date", "last_date", "min_y", "max_y",
        (F.col("_sum_y") / F.col("days")).alias("mean_y"),
        (F.col("days") < min_days).alias("short"),
    )


def cost_estimate(usage: DataFrame, price_per_kwh: float) -> DataFrame:
    """kWh and cost (unrounded) per user and month at ``price_per_kwh``."""
    if price_per_kwh is None:
        raise ValueError("price_per_kwh is required: there is no default tariff")
    sums = usage.groupBy("user_id", month_key("date").alias("month")).agg(
        to_double(exact_sum("kwh")).alias("total_kwh")
    )
    return sums.withColumn("cost", F.col("total_kwh") * F.lit(float(price_per_kwh)))


def peak_days(usage: DataFrame, k: int, keys: list[str] | None = None) -> DataFrame:
    """Each series' ``k`` highest daily totals, ranked, ties to the earlier date."""
    keys = ["user_id"] if keys is None else keys
    daily = daily_totals(usage, keys)
    w = Window.partitionBy(*keys).orderBy(F.col("y").desc(), F.col("ds"))
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*keys, "rank", "ds", "y")
    )


def calendar_features(usage: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Calendar features of every date in the daily series."""
    keys = ["user_id"] if keys is None else keys
    daily = daily_totals(usage, keys)
    return daily.select(*keys, "ds", *calendar_columns("ds"))


def repeated_readings(usage: DataFrame) -> DataFrame:
    """Groups of readings equal in user, company, date, kWh and notes (nulls
    equal), with their ids; nothing is removed."""
    groups = usage.groupBy("user_id", "company", "date", "kwh", "notes").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"),
        F.array_sort(F.collect_list("id")).alias("ids"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "first_id", "user_id", "company", "date", "kwh", "notes", "copies", "ids"
    )


def company_name_variants(usage: DataFrame) -> DataFrame:
    """Supplier spellings per user that differ only in case or white space."""
    spellings = usage.groupBy("user_id", "company").agg(F.count(F.lit(1)).alias("_n"))
    normalized = spellings.withColumn("normalized", F.lower(collapse_space("company")))
    groups = normalized.groupBy("user_id", "normalized").agg(
        F.array_sort(F.collect_list("company")).alias("variants"),
        F.sum("_n").alias("readings"),
    )
    return groups.where(F.size("variants") >= 2)


def reading_lag_report(usage: DataFrame, min_lag_days: int) -> DataFrame:
    """Per user: readings entered on time, back-dated by ``min_lag_days`` or
    more, future-dated, or without an entry time; and the largest lag."""
    lag = F.datediff(F.to_date("created_at"), F.col("date"))
    known = F.col("created_at").isNotNull()
    return usage.groupBy("user_id").agg(
        F.count(F.when(known & (lag >= 0) & (lag < min_lag_days), 1)).alias("on_time"),
        F.count(F.when(known & (lag >= min_lag_days), 1)).alias("backdated"),
        F.count(F.when(known & (lag < 0), 1)).alias("future"),
        F.count(F.when(~known, 1)).alias("unknown"),
        F.max(lag).alias("max_lag_days"),
    )


def approx_company_days(usage: DataFrame, log2_size: int = 14) -> DataFrame:
    """Company figures with distinct active days estimated by a HyperLogLog sketch
    of up to ``2**log2_size`` registers instead of counted exactly."""
    sums = usage.groupBy("user_id", "company").agg(
        F.count(F.lit(1)).alias("records"),
        to_double(exact_sum("kwh")).alias("_sum"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_date("date"), F.lit(log2_size))).alias("days_approx"),
    )
    return sums.select("user_id", "company", "records", round_exact("_sum", 4).alias("total_kwh"), "days_approx")


def daily_usage_quantiles(usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each user's daily totals
    (Greenwald-Khanna summaries merged across partitions)."""
    daily = daily_totals(usage)
    q = daily.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("y", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("user_id", "days", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90"))


def approx_active_users_by_month(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact reading counts and estimated distinct users per reading month."""
    return usage.groupBy(month_key("date").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("user_id", rsd).alias("users_approx"),
    )
