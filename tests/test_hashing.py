import hashlib
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import types as T

from vaultweave.functions.hashing import escaped_hash_columns, hash_columns, hash_row


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_text_and_null_rendering(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("x|y", "z")], "c1 string, c2 string")
    got = {(r.c1, r.c2): r.hk for r in hash_columns(df, "hk", ["c1", "c2"]).collect()}
    assert got[("a", None)] == md5("a|None")
    assert got[(None, "a")] == md5("None|a")
    assert got[("a", None)] != got[(None, "a")]
    assert got[("x|y", "z")] == md5("x|y|z")


def test_typed_rendering(spark):
    schema = T.StructType([
        T.StructField("i", T.LongType()), T.StructField("d", T.DoubleType()),
        T.StructField("n", T.DecimalType(38, 9)), T.StructField("dt", T.DateType()),
        T.StructField("ts", T.TimestampType()), T.StructField("b", T.BooleanType()),
    ])
    rows = [
        (17, 17.0, Decimal("4.500000000"), date(2024, 2, 29),
         datetime(2024, 1, 2, 3, 4, 5, 6, tzinfo=timezone.utc), True),
        (-3, 21168.23, Decimal("4.000000000"), None, None, False),
        (0, 1e16, Decimal("0E-9"), None, None, None),
        (1, 1.5e-05, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    out = hash_columns(df, "hk", ["i", "d", "n", "dt", "ts", "b"]).orderBy("i").collect()
    expected = {
        -3: "-3|21168.23|4|None|None|False",
        0: "0|1e+16|0|None|None|None",
        1: "1|1.5e-05|None|None|None|None",
        17: "17|17.0|4.5|2024-02-29|2024-01-02 03:04:05.000006|True",
    }
    for r in out:
        assert r.hk == md5(expected[r.i]), r


def test_shortest_double_matches_python_repr(spark):
    values = [0.1, 0.3, 1 / 3, 123456.789, 2.5e-4, 9999999.0, 12345678.9, 1e15, 123.0, -0.0, -42.125]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.hk for r in hash_columns(df, "hk", ["x"]).collect()]

    def text(v: float) -> str:
        r = repr(v)
        return r if ("e" in r or "." in r) else r + ".0"

    assert got == [md5(text(v)) for v in values]


def test_escaping_avoids_delimiter_collisions(spark):
    # the two rows render to the same joined text without escaping
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), ("plain", None)], "x string, y string")
    plain = [r.hk for r in hash_columns(df, "hk", ["x", "y"]).collect()]
    escaped = [r.hk for r in escaped_hash_columns(df, "hk", ["x", "y"]).collect()]
    assert plain[0] == plain[1]
    assert escaped[0] != escaped[1]
    assert escaped[2] == plain[2] == md5("plain|None")


def test_row_fingerprint_covers_all_columns(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "k bigint, v string")
    got = [r.fp for r in hash_row(df, "fp").collect()]
    assert got == [md5("1|a"), md5("1|b")]
