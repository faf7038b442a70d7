"""Column functions that turn loosely typed feed values into typed columns.

Every function takes and returns a ``Column`` and compiles to built-in Spark
expressions, so coercion runs inside whole-stage code generation on the
executors. Bad input gives null rather than failing the job; the ``strict``
variants raise instead, for callers that prefer to stop on dirty data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# NaN and Infinity in any letter case, optionally signed.
SPECIAL_PATTERN = r"(?i)^[+-]?(nan|infinity)$"
# An optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Characters stripped from both ends of text before it is parsed.
WHITESPACE = " \t\n\r\f\u000b"
# Values a sensor sends when it has no reading.
SENTINELS = ("unavailable", "unknown")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Text with white space removed at both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_number_text(c: Column | str) -> Column:
    """True when trimmed text is a decimal or exponent number (no NaN or Infinity)."""
    return F.coalesce(trim_ws(c).rlike(NUMBER_PATTERN), F.lit(False))


def is_special_text(c: Column | str) -> Column:
    """True when trimmed text is NaN or Infinity in any letter case."""
    return F.coalesce(trim_ws(c).rlike(SPECIAL_PATTERN), F.lit(False))


def number_from_text(c: Column | str) -> Column:
    """Trimmed numeric text as a double; NaN and Infinity included; anything else null."""
    t = trim_ws(c)
    low = F.lower(t)
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(low.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
        .when(low == "-infinity", F.lit(float("-inf")))
        .when(low.rlike(r"^\+?infinity$"), F.lit(float("inf")))
    )


def finite_number_from_text(c: Column | str) -> Column:
    """Trimmed text as a double only when it is a finite decimal or exponent number."""
    t = trim_ws(c)
    d = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def strict_number_from_text(c: Column | str, what: str = "value") -> Column:
    """Like ``number_from_text`` but fails the job on text that is not null and not a number."""
    parsed = number_from_text(c)
    return F.when(
        _col(c).isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"not a number in {what}: "), _col(c))),
    ).otherwise(parsed)


def integer_from_text(c: Column | str) -> Column:
    """Trimmed text holding an optionally signed integer as a long; else null."""
    t = trim_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def value_class(c: Column | str) -> Column:
    """Class of a stored reading text: numeric, special, sentinel, empty, null or other."""
    raw = _col(c)
    t = trim_ws(raw)
    return (
        F.when(raw.isNull(), "null")
        .when(t.rlike(NUMBER_PATTERN), "numeric")
        .when(t.rlike(SPECIAL_PATTERN), "special")
        .when(raw.isin(*SENTINELS), "sentinel")
        .when(t == "", "empty")
        .otherwise("other")
    )


# --- JSON values held in a VARIANT -------------------------------------------------------


def json_kind(v: Column, j: Column | None = None) -> Column:
    """JSON type of a variant value: string, number, boolean, array, object, or null.

    An absent path (SQL NULL) and a JSON null both give ``null``. ``j`` may pass the value's
    JSON text when a column already holds it, so it is rendered once.
    """
    j = F.to_json(v) if j is None else j
    first = F.substring(j, 1, 1)
    return (
        F.when(j.isNull() | (j == "null"), "null")
        .when(first == '"', "string")
        .when(first == "{", "object")
        .when(first == "[", "array")
        .when(j.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def json_text(v: Column) -> Column:
    """A variant value as text: strings as they are, other values as compact JSON, null as null."""
    return F.try_variant_get(v, "$", "string")


def json_double(v: Column, j: Column | None = None) -> Column:
    """A JSON number, or numeric text (NaN and Infinity included), as a double; else null."""
    kind = json_kind(v, j)
    return (
        F.when(kind == "number", F.try_variant_get(v, "$", "double"))
        .when(kind == "string", number_from_text(F.try_variant_get(v, "$", "string")))
    )


def json_long(v: Column, j: Column | None = None) -> Column:
    """A JSON integer as is, a JSON number with a fraction truncated toward zero,
    or text holding an optionally signed integer; else null."""
    kind = json_kind(v, j)
    return (
        F.when(kind == "number", F.try_variant_get(v, "$", "bigint"))
        .when(kind == "string", integer_from_text(F.try_variant_get(v, "$", "string")))
    )


def epoch_date(seconds: Column | str) -> Column:
    """UTC calendar day of epoch seconds; null only when no date is that far away."""
    return F.date_from_unix_date(F.floor(_col(seconds) / 86400).try_cast("int"))
