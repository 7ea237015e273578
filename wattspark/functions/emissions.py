"""Conversion of energy to CO2 emissions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattspark.functions.parsing import parse_number
from wattspark.functions.rounding import round_exact, sql_round_exact

# Grid emission factor in kg CO2e per kWh used when none (or no number) is given.
DEFAULT_FACTOR = 0.475


def emission_factor(factor=None) -> Column:
    """A usable factor. ``factor`` may be None, a number, text or a Column;
    numbers and numeric text are kept (0 included), anything else falls back to
    the default."""
    if factor is None:
        return F.lit(DEFAULT_FACTOR)
    if isinstance(factor, (int, float)) and not isinstance(factor, bool):
        return F.lit(float(factor))
    c = factor if isinstance(factor, Column) else F.lit(str(factor))
    return F.coalesce(parse_number(c.cast("string")), F.lit(DEFAULT_FACTOR))


def co2_kg(kwh, factor=None) -> Column:
    """kg of CO2 for ``kwh``: the product rounded exactly to 6 decimals."""
    k = F.col(kwh) if isinstance(kwh, str) else kwh
    return round_exact(k * emission_factor(factor), 6)


def sql_co2_kg(kwh: str) -> str:
    """``co2_kg`` as DuckDB SQL over a double expression, default factor."""
    return sql_round_exact(f"({kwh}) * {DEFAULT_FACTOR!r}e0", 6)
