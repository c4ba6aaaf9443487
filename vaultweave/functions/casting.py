"""Hard rules: strict casts of source text to declared types.

A cast either succeeds or yields null and marks a failure, so a loader can
quarantine the row with the raw value instead of hashing a guessed value.  The
rules are regular expressions plus ``try_`` casts, all JVM-side.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A hard rule: a text column and its declared type to the typed column, null where the text fails.
Cast = Callable[[Column, str], Column]

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NUMERIC_TEXT = r"^[+-]?(?=\.?[0-9])([0-9]{0,29})(\.([0-9]{0,9}))?\z"
DATE_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def empty_as_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def cast_integer(text: Column) -> Column:
    """Optional sign and digits within 64 bits, after trimming blanks."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def cast_float(text: Column) -> Column:
    """Optional sign, digits with at most one point, optional exponent; finite."""
    t = F.trim(text)
    d = t.try_cast("double")
    return F.when(t.rlike(FLOAT_TEXT) & ~F.isnan(d) & (F.abs(d) != float("inf")), d)


def cast_numeric(text: Column, precision: int = 38, scale: int = 9) -> Column:
    """Optional sign and digits with at most one point, at most 29 integer and 9 fraction digits."""
    t = F.trim(text)
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast(T.DecimalType(precision, scale)))


def cast_date(text: Column) -> Column:
    """A real calendar date written year-month-day with hyphens."""
    t = F.trim(text)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-M-d"))


def cast_bool(text: Column) -> Column:
    t = F.lower(F.trim(text))
    return F.when(t.isin("true", "1", "t", "yes"), F.lit(True)).when(t.isin("false", "0", "f", "no"), F.lit(False))


def cast_timestamp(text: Column) -> Column:
    return parse_source_time(text)


def cast_declared(text: Column, technical_type: str) -> Column:
    """Strict cast of a text column to a declared model type; null when it fails."""
    kind = technical_type.upper()
    if kind == "STRING":
        return text
    if kind == "INTEGER":
        return cast_integer(text)
    if kind == "FLOAT":
        return cast_float(text)
    if kind == "NUMERIC":
        return cast_numeric(text)
    if kind == "DATE":
        return cast_date(text)
    if kind == "TIMESTAMP":
        return cast_timestamp(text)
    if kind == "BOOL":
        return cast_bool(text)
    raise ValueError(f"unknown declared type {technical_type!r}")


# ISO-like source times: yyyy, yyyy-MM, yyyy-MM-dd, then optionally a space or T,
# HH:mm:ss, a fraction of 1 to 6 digits and a zone Z or +HH:MM / -HH:MM.
SOURCE_TIME = (
    r"^([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?\z"
)


def parse_source_time(text: Column) -> Column:
    """UTC instant of a source time text; null when the text is not a valid time.

    Missing parts take their lowest value and a missing zone means UTC.  The date
    and time must exist: ``2024-02-30`` or ``25:00:00`` give null.
    """
    t = F.trim(text)
    # up to the seconds, what the text lacks is taken from the first instant of a year; after a fraction only a zone can lack
    rest = (F.when(F.length(t) < 20, F.substring(F.lit("0000-01-01T00:00:00Z"), F.length(t) + 1, F.lit(20)))
            .when(t.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), F.lit("")).otherwise(F.lit("Z")))
    return F.when(t.rlike(SOURCE_TIME), F.concat(t, rest).try_cast("timestamp"))


def cast_widened(text: Column, technical_type: str) -> Column:
    """:func:`cast_declared`, and besides it dates as dd/MM/yyyy and numbers with a comma in place of the point."""
    strict, t = cast_declared(text, technical_type), F.trim(text)
    if technical_type.upper() == "DATE":
        return F.coalesce(strict, F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(t, "dd/MM/yyyy")))
    if technical_type.upper() == "NUMERIC":
        return F.coalesce(strict, F.when(t.rlike(r"^[^.,]*,[^.,]*\z"), cast_numeric(F.replace(t, F.lit(","), F.lit(".")))))
    return strict


def cast_failures(df: DataFrame, types: Mapping[str, str], id_cols: Sequence[str], cast: Cast = cast_declared) -> DataFrame:
    """One row per (row, field) whose non-null text fails its declared cast.

    Columns: the id columns, ``reason`` ('cast'), ``field`` and ``raw_value``
    (the cell exactly as given).  Built as one ``stack`` over the checked fields,
    so the input is scanned once.
    """
    checks = []
    for name, kind in types.items():
        if kind.upper() == "STRING":
            continue
        raw = empty_as_null(F.col(f"`{name}`"))
        failed = raw.isNotNull() & cast(raw, kind).isNull()
        checks.append(F.struct(F.lit(name).alias("field"), F.when(failed, F.col(f"`{name}`")).alias("raw_value")))
    exploded = df.select(*[F.col(c) for c in id_cols], F.explode(F.array(*checks)).alias("chk"))
    return exploded.where("chk.raw_value IS NOT NULL").select(
        *id_cols, F.lit("cast").alias("reason"), F.col("chk.field").alias("field"), F.col("chk.raw_value").alias("raw_value")
    )
