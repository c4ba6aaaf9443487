"""Canonical text rendering of column values for vault hash keys.

Every hash key and change hash (HDIFF) is the MD5 of rendered values joined by a
delimiter.  A stored key must never change, so the rendering is fixed and typed:

* text as it is (no trimming, case folding or Unicode normalisation)
* integers in decimal
* booleans ``True`` / ``False``
* dates ``yyyy-MM-dd``
* timestamps ``yyyy-MM-dd HH:mm:ss.ffffff`` (UTC wall clock for instants)
* doubles in the shortest form that reads back to the same value, with at
  least one decimal place (``17.0``, ``21168.23``), and in scientific form
  ``1e+16`` / ``1.5e-05`` when ``|x| >= 1e16`` or ``0 < |x| < 1e-4``;
  ``nan``, ``inf``, ``-inf`` and ``-0.0`` as such
* decimals as plain digits without trailing fractional zeros or point
* null as a token, ``None`` by default

Everything is a JVM-side expression, so hashing stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "None"

def _strip_zeros(digits: Column) -> Column:
    return F.regexp_replace(digits, r"0+$", "")


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


# Shortest round-trip decimal text of a double (the Schubfach algorithm), from the
# jackson-core library that ships with Spark; Java 17's Double.toString is not
# always shortest.
_SHORTEST_DOUBLE = ("com.fasterxml.jackson.core.io.schubfach.DoubleToDecimal", "toString")


def shortest_double(x: Column) -> Column:
    """Shortest round-trip text of a double in Java's layout (``2.5E7``, ``0.0411``)."""
    return F.java_method(F.lit(_SHORTEST_DOUBLE[0]), F.lit(_SHORTEST_DOUBLE[1]), x)


def _plain(x: Column) -> Column:
    # Java and Python both write 1e-3 <= |x| < 1e7 in plain notation with at least one decimal
    return (F.abs(x) >= 1e-3) & (F.abs(x) < 1e7)


def _layout(neg: Column, digits: Column, point: Column) -> Column:
    """Python repr layout of +-0.<digits> * 10^point."""
    sign = F.when(neg, F.lit("-")).otherwise(F.lit(""))
    n = F.length(digits)
    sci_exp = point - 1
    mantissa = F.when(n > 1, F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, 2, 400))).otherwise(digits)
    scientific = F.concat(
        sign, mantissa, F.lit("e"), F.when(sci_exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(sci_exp) < 10, F.lit("0")).otherwise(F.lit("")), F.abs(sci_exp).cast("string"),
    )
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    whole = F.concat(sign, digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    mixed = F.concat(sign, F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.lit(400)))
    return (F.when((sci_exp < -4) | (sci_exp >= 16), scientific)
            .when(point <= 0, small).when(point >= n, whole).otherwise(mixed))


def add_double_text(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: the shortest round-trip text of double ``src`` in Python's repr layout.

    Short values in the plain range take Java's cast as it is; other values take
    the shortest digits and are laid out from their exponent.  Three stacked
    projections keep every sub-expression single.
    """
    x = _col(src)
    t = f"{out}__"
    java = x.cast("string")
    special = x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")) | (x == 0.0)
    df = df.withColumns({
        t + "java": java,
        t + "quick": special | (_plain(x) & (F.length(java) <= 16)),
    })
    java, quick = _col(t + "java"), _col(t + "quick")
    df = df.withColumn(t + "sd", F.when(~quick, shortest_double(x)))
    sd = _col(t + "sd")
    sci = ~quick & ~_plain(x)
    mant = F.substring_index(sd, "E", 1)
    df = df.withColumns({
        t + "neg": sd.startswith("-"),
        t + "digits": F.when(sci, F.regexp_replace(F.replace(F.replace(mant, F.lit("-"), F.lit("")), F.lit("."), F.lit("")),
                                                   r"0+$", "")),
        t + "point": F.when(sci, F.substring_index(sd, "E", -1).try_cast("int") + 1),
    })
    text = (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(x == 0.0, F.when(java.startswith("-"), F.lit("-0.0")).otherwise(F.lit("0.0")))
        .when(quick, java)
        .when(_plain(x), sd)
        .otherwise(_layout(_col(t + "neg"), _col(t + "digits"), _col(t + "point")))
    )
    return df.withColumn(out, text).drop(t + "java", t + "quick", t + "sd", t + "neg", t + "digits", t + "point")


def render_decimal(c: Column) -> Column:
    """Plain decimal digits without trailing fractional zeros or point: 4.5, 4."""
    return F.call_function("format_number", c, F.lit("0." + "#" * 38))


def render_timestamp(c: Column, data_type: T.DataType) -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff``; instants are shown as UTC wall clock."""
    if isinstance(data_type, T.TimestampType):
        c = F.to_utc_timestamp(c, F.current_timezone())
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def render(c: Column, data_type: T.DataType, null_token: str = NULL_TOKEN) -> Column:
    """Text of a value as it enters a hash; never null."""
    if isinstance(data_type, T.StringType):
        text = c
    elif isinstance(data_type, T.BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        raise TypeError("doubles are rendered with add_double_text, ahead of the hash")
    elif isinstance(data_type, T.DecimalType):
        text = render_decimal(c)
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        text = render_timestamp(c, data_type)
    elif isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        text = c.cast("string")
    elif isinstance(data_type, T.BinaryType):
        text = F.hex(c)
    else:
        raise TypeError(f"no hash rendering for type {data_type.simpleString()}")
    return F.coalesce(text, F.lit(null_token))
