"""Helpers that write the engine's rounding and sums as DuckDB SQL text, for the
SQL statements the jobs are tested against."""

from wattspark.functions.emissions import sql_co2_kg
from wattspark.functions.parsing import DATE_PATTERN, MONTH_PATTERN, NUMBER_PATTERN, WHITESPACE_CLASS
from wattspark.functions.rounding import sql_round_exact

EXACT_SUM = "sum(({x})::DECIMAL(38,10))"


def r(x: str, n: int) -> str:
    """Exact rounding of a double expression to ``n`` places."""
    return sql_round_exact(x, n)


def co2(x: str) -> str:
    """Emissions of a kWh expression at the default factor, 6 places."""
    return sql_co2_kg(x)


def exact_sum(x: str) -> str:
    return EXACT_SUM.format(x=x)


def fixed(x: str, n: int) -> str:
    """Exactly rounded and written with ``n`` decimals."""
    return f"printf('%.{n}f', {r(x, n)})"


def d(day) -> str:
    return f"DATE '{day.isoformat()}'"


# --------------------------------------------------------------------------
# JSON request bodies and text, matching wattspark.functions.parsing



def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def number(x: str) -> str:
    """Finite number from text, else NULL."""
    t = trim(x)
    return (f"(CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def iso_date(x: str) -> str:
    digits = f"replace(regexp_extract({x}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{8}})', 1), '-', '')"
    return f"(CASE WHEN regexp_matches({x}, '{DATE_PATTERN}') THEN try_strptime({digits}, '%Y%m%d')::DATE END)"


def month(x: str) -> str:
    p = MONTH_PATTERN
    return (f"(CASE WHEN regexp_matches({x}, '{p}') AND TRY_CAST(regexp_extract({x}, '{p}', 2) AS INTEGER) "
            f"BETWEEN 1 AND 12 THEN regexp_extract({x}, '{p}', 1) || '-' || lpad(regexp_extract({x}, '{p}', 2), 2, '0') "
            f"END)")


def j_type(body: str, key: str) -> str:
    return f"json_type({body}, '$.{key}')"


def j_present(body: str, key: str) -> str:
    return f"coalesce(json_exists({body}, '$.{key}'), false)"


def j_is_number(body: str, key: str) -> str:
    return f"({j_type(body, key)} IN ('UBIGINT', 'BIGINT', 'DOUBLE'))"


def j_text(body: str, key: str) -> str:
    return f"(CASE WHEN {j_type(body, key)} = 'VARCHAR' THEN json_extract_string({body}, '$.{key}') END)"


def j_number(body: str, key: str) -> str:
    v = f"TRY_CAST(json_extract_string({body}, '$.{key}') AS DOUBLE)"
    return f"(CASE WHEN {j_is_number(body, key)} AND isfinite({v}) THEN {v} END)"


def j_number_or_text(body: str, key: str) -> str:
    return f"coalesce({j_number(body, key)}, {number(j_text(body, key))})"
