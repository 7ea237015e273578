"""Exact decimal rounding and exact sums as native Column expressions.

Reported figures are rounded the way a careful person would round the stored
double: on its exact binary value, with exact ties going to the even digit.
Neither Spark's ``round`` (half up on a decimal image) nor ``bround`` does that
for products such as ``6.55 * 0.475``, so the rounding below recovers the exact
error of the scaling product by splitting the value in two (after Dekker 1971)
and only breaks ties that are real.

Sums are exact and don't depend on the order in which partitions are combined.
Readings of whole hundred-thousandths of a kWh, nearly all, are added as longs,
as fast as a double sum; any other reading is added as a decimal of twelve places,
and what that leaves over, or a reading too large for it, as a double.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Splits a double into two halves: 2**27 + 1.
_SPLITTER = 134217729.0

# Integer units per kWh in which most readings are whole.
UNITS_PER_KWH = 100000

# Readings and totals as decimals, and the size from which readings are added as doubles instead,
# which hold no fractions there. Ten billion readings just below it fit one total.
AMOUNT = "decimal(38,12)"
LARGEST_AMOUNT = 1e16


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_exact(x, n: int) -> Column:
    """Round ``x`` to ``n`` decimals on its exact binary value, ties to even.

    Doubles from 2^53 / 10^n on lie further apart than such decimals and stay as they
    are. Negative zero comes out as 0.0. Plans grow with every mention of ``x``, so it
    is mentioned as seldom as possible.
    """
    x, s = _col(x), F.lit(float(10**n))
    head = x.cast("float").cast("double")  # so short that its product with s is exact, like that of the rest
    rest = (head * s - x * s) + (x - head) * s  # what the product x * s has lost
    off = x * s - F.rint(x * s)
    step = F.when((F.abs(off) == F.lit(0.5)) & (rest * off > 0), off * 2).otherwise(F.lit(0.0))
    return F.when(F.abs(x) < F.lit(2.0**53 / 10**n), (F.rint(x * s) + step) / s).otherwise(x) + F.lit(0.0)


def fixed(x, n: int) -> Column:
    """Exact rounding to ``n`` places written with exactly ``n`` decimals."""
    return F.format_string(f"%.{n}f", round_exact(x, n))


def exact_sum(x, over: WindowSpec | None = None) -> Column:
    """The sum of a reading column, or of a window of it, whatever the order: a total to be
    used with ``to_double`` and ``sum_totals``. NULL without readings."""
    x = _col(x)
    of = (lambda c: c.over(over)) if over is not None else (lambda c: c)
    count = F.rint(x * F.lit(float(UNITS_PER_KWH)))
    whole = (F.abs(x) < F.lit(1e6)) & (count / F.lit(float(UNITS_PER_KWH)) == x)
    amount = F.when(F.abs(x) < F.lit(LARGEST_AMOUNT), x).otherwise(F.lit(0.0)).cast(AMOUNT)
    quick = of(F.sum(F.when(whole, count.cast("long")))).cast("decimal(20,0)") / F.lit(UNITS_PER_KWH)
    rest = of(F.sum(F.when(~whole, amount)))
    exact = F.coalesce(quick, F.lit(0)).cast(AMOUNT) + F.coalesce(rest, F.lit(0).cast(AMOUNT))
    beyond = F.coalesce(of(F.sum(F.when(~whole, x - amount.cast("double")))), F.lit(0.0))
    return F.when(of(F.count(x)) > 0, F.struct(exact.cast(AMOUNT).alias("exact"), beyond.alias("beyond")))


def sum_totals(total, over: WindowSpec | None = None) -> Column:
    """The sum of totals of ``exact_sum``, or of a window of them."""
    of = (lambda c: c.over(over)) if over is not None else (lambda c: c)
    total = _col(total)
    exact, beyond = of(F.sum(total["exact"])), of(F.sum(total["beyond"]))
    return F.when(exact.isNotNull(), F.struct(exact.cast(AMOUNT).alias("exact"), beyond.alias("beyond")))


def to_double(total) -> Column:
    """A total as a double."""
    total = _col(total)
    return total["exact"].cast("double") + total["beyond"]


def sql_round_exact(x: str, n: int) -> str:
    """The same rounding as DuckDB SQL text over the double expression ``x``."""
    s = f"{float(10**n)!r}e0"
    p = f"(({x}) * {s})"
    hi = f"((({x}) * {_SPLITTER!r}e0) - ((({x}) * {_SPLITTER!r}e0) - ({x})))"
    err = f"(({hi} * {s} - {p}) + (({x}) - {hi}) * {s})"
    r = f"round_even({p}, 0)"
    return (
        f"(CASE WHEN abs({p} - {r}) = 0.5e0 AND {err} <> 0e0 "
        f"THEN ({p} + sign({err}) * 0.5e0) / {s} ELSE {r} / {s} END + 0.0e0)"
    )
