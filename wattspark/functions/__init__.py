"""Column expressions shared by the operators: exact rounding and sums,
emissions, parsing of raw text and JSON, and calendar features."""
from wattspark.functions.emissions import DEFAULT_FACTOR, co2_kg, emission_factor
from wattspark.functions.parsing import (
    JsonField,
    collapse_space,
    date_value,
    json_body,
    month_key,
    month_start,
    normalize_email,
    normalize_month,
    parse_iso_date,
    parse_number,
    strip_space,
)
from wattspark.functions.rounding import exact_sum, fixed, round_exact, sum_totals, to_double

__all__ = [
    "DEFAULT_FACTOR",
    "JsonField",
    "co2_kg",
    "collapse_space",
    "date_value",
    "emission_factor",
    "exact_sum",
    "fixed",
    "json_body",
    "month_key",
    "month_start",
    "normalize_email",
    "normalize_month",
    "parse_iso_date",
    "parse_number",
    "round_exact",
    "strip_space",
    "sum_totals",
    "to_double",
]
