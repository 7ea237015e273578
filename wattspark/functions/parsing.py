"""Parsing of raw request text into typed values, as native Column expressions.

Requests arrive as text (form fields, JSON bodies, CSV lines). Spark's own casts
are more lenient than the rules the application promises (``try_cast`` to
double takes ``1d``; to date it takes ``2024-3-1``), so every parse here is a
regular-expression guard followed by a cast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() treats as white space, written so that
# both Java regular expressions and RE2 (used by DuckDB) read the same class.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_SPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A finite decimal in plain or exponent form; no separators, words or suffixes.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# YYYY-MM-DD or YYYYMMDD, optionally followed by 'T' or a space and a time of
# day with optional fraction and UTC offset.
DATE_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})"
    r"([T ]([01][0-9]|2[0-3])(:?[0-5][0-9](:?[0-5][0-9]([.,][0-9]+)?)?)?"
    r"(Z|[+-]([01][0-9]|2[0-3])(:?[0-5][0-9])?)?)?\z"
)
_DATE_PART = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})"

# A month written YYYY-M or YYYY-MM.
MONTH_PATTERN = r"^([0-9]{4})-([0-9]{1,2})\z"


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def date_value(d) -> Column:
    """A date parameter as a Column: a Column, a ``datetime.date`` or ISO text."""
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def strip_space(s) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(s), _EDGE_SPACE, "")


def collapse_space(s) -> Column:
    """Strip, and turn every inner run of white space into one space."""
    return F.regexp_replace(strip_space(s), f"{WHITESPACE_CLASS}+", " ")


def normalize_email(s) -> Column:
    """Stripped, lower-cased e-mail address; NULL when nothing is left."""
    e = F.lower(strip_space(s))
    return F.when(F.length(e) > 0, e)


def parse_number(s) -> Column:
    """A finite double from text in plain or exponent form (surrounding white
    space allowed), else NULL."""
    t = strip_space(s)
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_iso_date(s) -> Column:
    """The calendar date of an ISO date or date-time text; the time and any
    offset are dropped without conversion. NULL for anything else, including
    days that do not exist."""
    s = _col(s)
    digits = F.regexp_replace(F.regexp_extract(s, _DATE_PART, 1), "-", "")
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(digits, "yyyyMMdd"))


def normalize_month(m) -> Column:
    """``YYYY-M`` or ``YYYY-MM`` with a month of 1..12 as ``YYYY-MM``, else NULL."""
    m = _col(m)
    year = F.regexp_extract(m, MONTH_PATTERN, 1)
    mon = F.regexp_extract(m, MONTH_PATTERN, 2)
    ok = m.rlike(MONTH_PATTERN) & mon.try_cast("int").between(1, 12)
    return F.when(ok, F.concat(year, F.lit("-"), F.lpad(mon, 2, "0")))


def month_key(d) -> Column:
    """``YYYY-MM`` of a date or timestamp."""
    return F.date_format(_col(d), "yyyy-MM")


def month_start(m) -> Column:
    """First day of a normalized ``YYYY-MM`` month."""
    return F.try_to_date(F.concat(_col(m), F.lit("-01")), "yyyy-MM-dd")


# ---------------------------------------------------------------------------
# JSON request bodies. A key that is present with null differs from an absent
# key, and a number differs from numeric text, so bodies are read as variants.

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


class JsonField:
    """Typed views of one top-level key of a JSON object held in a variant."""

    def __init__(self, variant: Column, key: str):
        self.raw = F.try_variant_get(variant, f"$.{key}", "variant")
        self.type = F.schema_of_variant(self.raw)

    @classmethod
    def from_raw(cls, raw: Column) -> "JsonField":
        """A field whose raw variant value is already a column."""
        f = cls.__new__(cls)
        f.raw = raw
        f.type = F.schema_of_variant(raw)
        return f

    @property
    def present(self) -> Column:
        return self.raw.isNotNull()

    @property
    def is_null(self) -> Column:
        return self.present & F.is_variant_null(self.raw)

    @property
    def is_string(self) -> Column:
        return self.type == F.lit("STRING")

    @property
    def is_bool(self) -> Column:
        return self.type == F.lit("BOOLEAN")

    @property
    def is_number(self) -> Column:
        return self.type.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | self.type.startswith("DECIMAL")

    @property
    def is_integer(self) -> Column:
        """Written without a point: such a number is a decimal only beyond the range of a long."""
        beyond = F.try_variant_get(self.raw, "$", "decimal(38,0)").try_cast("bigint").isNull()
        return self.type.isin(*_INTEGER_TYPES) | (self.type.rlike(r"^DECIMAL\([0-9]+,0\)$") & beyond)

    @property
    def text(self) -> Column:
        return F.when(self.is_string, F.try_variant_get(self.raw, "$", "string"))

    @property
    def number(self) -> Column:
        v = F.when(self.is_number, F.try_variant_get(self.raw, "$", "double"))
        return F.when(F.abs(v) < F.lit(float("inf")), v)

    @property
    def integer(self) -> Column:
        return F.when(self.is_integer, F.try_variant_get(self.raw, "$", "decimal(38,0)"))

    @property
    def boolean(self) -> Column:
        return F.when(self.is_bool, F.try_variant_get(self.raw, "$", "boolean"))

    def number_or_numeric_text(self) -> Column:
        """A JSON number, or a string that reads as a finite number."""
        return F.coalesce(self.number, parse_number(self.text))

    def truthy(self) -> Column:
        """Python-style truth of the value: false for null, 0, '' and empty
        containers."""
        js = F.to_json(self.raw)
        return (
            F.when(self.is_null, F.lit(False))
            .when(self.is_bool, self.boolean)
            .when(self.is_number, F.try_variant_get(self.raw, "$", "double") != F.lit(0.0))
            .when(self.is_string, F.length(self.text) > 0)
            .otherwise(~js.isin("{}", "[]"))
        )


def json_body(body) -> Column:
    """Parse a JSON object body into a variant; NULL for text that is not JSON."""
    return F.try_parse_json(_col(body))


def with_json_fields(df, body: str, keys: list[str]):
    """``df`` with the body parsed once and each key's raw value projected
    once (``_json_<key>``), so that the many typed views of a field read a
    column instead of parsing the body again. Returns the frame and a
    ``JsonField`` per key."""
    parsed = df.withColumn("_json", json_body(body))
    raws = [F.try_variant_get(F.col("_json"), f"$.{k}", "variant").alias(f"_json_{k}") for k in keys]
    staged = parsed.select("*", *raws).drop("_json")
    return staged, {k: JsonField.from_raw(F.col(f"_json_{k}")) for k in keys}
